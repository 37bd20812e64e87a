"""Remove repeated passages by comparing content-defined blocks, and windows where blocks differ.

Texts are cut into overlapping blocks at anchors, short word sequences chosen by
their hash, so that a repeated passage is cut alike wherever it stands. Blocks are
grouped by anchor and content: one that also stands earlier is repeated as a whole.
A run of such blocks is called a factor. Where it ends inside a block, the block is
compared with all others of the same anchor window by window.

Every task first compares its own blocks, and sends at most one of each anchor on
to be compared with those of other tasks. So a passage that stands in a third of all
texts is spread over all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import settled
from agora.llm.words import VISIBLE, longs, mix, span_hashes, word_blocks, word_hashes

WINDOW = 20
ANCHOR = 5
# A block's place packs its first window and its number of windows, at most WINDOW.
PACK = 32
# What is known of a block: nothing yet, that it stands earlier too, that a factor ends
# in it, or that its anchor stands in several surroundings.
OPEN, REPEATED, END, MIXED = range(4)


def _blocks(block, window: int) -> tuple[np.ndarray, ...]:
    """Per reference block: anchor hash, content hash, text, first word, number of windows."""
    words = word_hashes(block)
    n = len(words)
    anchor = min(ANCHOR, window)
    owner = block.owner()
    if n < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    grams = span_hashes(words, np.arange(n - anchor + 1), np.arange(anchor, n + 1))
    count = n - window + 1
    least, chosen = grams[:count].copy(), np.arange(count)
    for shift in range(1, window - anchor + 1):
        value = grams[shift : shift + count]
        lower = value < least
        np.copyto(least, value, where=lower)
        np.copyto(chosen, np.arange(shift, shift + count), where=lower)
    whole = np.flatnonzero(owner[:count] == owner[window - 1 :])
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(chosen[whole]) != 0) | (np.diff(owner[whole]) != 0)
    at = np.flatnonzero(new)
    first = whole[at]
    windows = np.diff(np.append(at, len(whole)))
    content = span_hashes(words, first, first + windows + window - 1)
    return least[first], content, owner[first], first, windows


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row: the words left after removing repeated passages.

    Words are runs without ASCII white space; ``kept`` joins those that stay by
    single spaces. A word goes if it lies in a window of ``window`` words whose
    sequence also starts earlier: in a text with a smaller id, or before it in the
    same text. Windows are judged on the texts as given. Null, empty and short
    texts lose nothing. Repeated rows count as one text in one place, so none of them
    repeats another; an id must not stand for different texts.
    """
    texts = docs.select("doc_id", "text")
    blocks = settled(_parsed(texts, window))
    ends = _repeated_windows(texts.join(blocks.select("doc_id", "ends").where("size(ends) > 0"), "doc_id"), window)
    lists = blocks.select("doc_id", "repeated").union(ends).groupBy("doc_id").agg(F.flatten(F.collect_list("repeated")).alias("places"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places").to_pylist()
            n_words, n_removed, kept = [], [], []
            for block in word_blocks(batch.column("text"), VISIBLE):
                marks = np.zeros(len(block.starts) + 1, np.int64)
                for i in range(block.texts):
                    if found := places[block.first + i]:
                        place = np.array(found)
                        first = block.bounds[i] + place // PACK
                        np.add.at(marks, first, 1)
                        np.add.at(marks, np.minimum(first + place % PACK + window - 1, block.bounds[i + 1]), -1)
                stays = np.cumsum(marks[:-1]) == 0
                text = block.data.tobytes()
                for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                    left = a + np.flatnonzero(stays[a:b])
                    spans = zip(block.starts[left].tolist(), block.ends[left].tolist(), strict=True)
                    n_words.append(int(b - a))
                    n_removed.append(int(b - a - len(left)))
                    kept.append(b" ".join([text[s:e] for s, e in spans]))
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(lists, "doc_id", "left").mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept string")


def _compare(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Order blocks by anchor, content and position, and say what each of them turns out to be.

    Returns the order, the findings, and which blocks are the first of their anchor.
    """
    order = np.lexsort((place, doc, content, anchor))
    a, c = anchor[order], content[order]
    leads = np.ones(len(order), bool)
    leads[1:] = a[1:] != a[:-1]
    new = leads.copy()
    new[1:] |= c[1:] != c[:-1]
    group = np.cumsum(leads) - 1
    mixed = (np.bincount(group, new) > 1) | (np.bincount(group, known[order] == MIXED) > 0)
    # The first place of a content; copies of a document share its places.
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    d, p = doc[order], place[order]
    again = (d != d[head]) | (p != p[head])
    return order, np.where(again, REPEATED, np.where(mixed[group], END, OPEN)), leads


def _sent(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One task's blocks, compared with each other; those that other tasks must see keep their anchor."""
    order, found, leads = _compare(anchor, content, doc, place, np.zeros(len(anchor), np.int64))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    found = np.where(leads & (found == END), MIXED, found)
    # The others are done; they travel by their position, evenly spread.
    route = np.where(leads, anchor, mix(doc.astype(np.uint64) * np.uint64(PACK) + place.astype(np.uint64)))
    content = np.where(leads, content, np.uint64(0))
    return pa.record_batch([longs(route), longs(content), pa.array(doc), pa.array(place * 4 + found)], ["anchor", "content", "doc_id", "place"])


def _received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the blocks of several tasks, sorted by anchor; yields repeated blocks and those with a factor's end."""
    held: list[np.ndarray] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
        if not held:
            return
        rows = np.concatenate(held, axis=1)
        # The last anchor may go on in the next batch.
        whole = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1]))
        held = [rows[:, whole:]]
        anchor, content, doc, place = rows[:, :whole]
        known, place = place % 4, place // 4
        found = known.copy()
        ask = np.flatnonzero((known == OPEN) | (known == MIXED))
        order, findings, _ = _compare(anchor[ask], content[ask], doc[ask], place[ask], known[ask])
        found[ask[order]] = findings
        kept = found != OPEN
        yield pa.record_batch([pa.array(doc[kept]), pa.array(place[kept].astype(np.int32)), pa.array(found[kept] == REPEATED)], ["doc_id", "place", "again"])
        if batch is None:
            return


def _merged(sent: DataFrame) -> DataFrame:
    """``(doc_id, place, again)`` of blocks that :func:`_sent` has sent."""
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_received, "doc_id long, place int, again boolean")


def _parsed(texts: DataFrame, window: int) -> DataFrame:
    """Per text with any: places of the ``repeated`` blocks, and of those in which factors end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("doc_id").to_numpy(), []
            for block in word_blocks(batch.column("text"), VISIBLE):
                anchor, content, text, first, windows = _blocks(block, window)
                parts.append((anchor, content, ids[block.first + text], (first - block.bounds[text]) * PACK + windows))
            if parts:
                yield _sent(*(np.concatenate(c) for c in zip(*parts, strict=True)))

    found = _merged(texts.mapInArrow(cut, "anchor long, content long, doc_id long, place long"))
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("again"), F.col("place"))).alias("repeated"), F.collect_list(F.when(~F.col("again"), F.col("place"))).alias("ends")
    )


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Per text, places of the single windows inside ``ends`` that also stand earlier in such a block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends, parts = batch.column("doc_id").to_numpy(), batch.column("ends"), []
            for block in word_blocks(batch.column("text"), VISIBLE):
                place = [np.array(ends[block.first + i].as_py(), np.int64) for i in range(block.texts)]
                text, place = np.repeat(np.arange(block.texts), [len(p) for p in place]), np.concatenate(place)
                windows = place % PACK
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                start, text = np.repeat(place // PACK, windows) + step, np.repeat(text, windows)
                first = block.bounds[text] + start
                parts.append((span_hashes(word_hashes(block), first, first + window), ids[block.first + text], start * PACK + 1))
            if parts:
                content, doc, place = (np.concatenate(c) for c in zip(*parts, strict=True))
                yield _sent(content, np.zeros_like(content), doc, place)

    found = _merged(texts.mapInArrow(compare, "anchor long, content long, doc_id long, place long")).where("again")
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("repeated"))

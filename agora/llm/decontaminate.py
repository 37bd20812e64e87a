"""Find benchmark passages in documents by Wu-Manber search over words.

A passage is a window of consecutive benchmark words. The search looks at the
last two words under the current position: a shift table says how far the next
possible window end lies, so most positions are skipped. Where the shift is zero,
the two words select a bucket of windows, which are compared word by word and
finally as text.
"""

from __future__ import annotations

import functools
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import appended, unused
from agora.llm.words import ALPHANUMERIC, mix, word_blocks, word_hashes

WINDOW = 13
# Text of benchmark items that is held in memory at once; more items are searched in several blocks.
BLOCK_CHARS = 32_000_000
# Search positions are dealt out in stretches that advance side by side.
STRETCH = 256
FOUND = "n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>"


class Windows:
    """All windows of one length: shift table, suffix buckets and the windows themselves."""

    def __init__(self, length: int, texts: dict[bytes, set[str]]):
        self.length = length
        self.suffix = min(2, length)
        self.texts = sorted(texts)
        self.items = [sorted(texts[t]) for t in self.texts]
        block = next(word_blocks(pa.array([b" ".join(self.texts)]), ALPHANUMERIC))
        words = word_hashes(block).reshape(len(self.texts), length)
        self.bits = np.uint64(max(16, (4 * words.size).bit_length()))
        self.shifts = np.full(1 << int(self.bits), length - self.suffix + 1, np.int64)
        for end in range(self.suffix - 1, length):
            np.minimum.at(self.shifts, self.slot(self.key(words, end)), length - 1 - end)
        keys = self.key(words, length - 1)
        self.order = np.argsort(keys, kind="stable")
        self.words, self.keys = words[self.order], keys[self.order]

    def key(self, words: np.ndarray, end) -> np.ndarray:
        """A hash of the suffix block that ends at word ``end``."""
        last = words[..., end]
        return mix(last + np.uint64(3) * words[..., end - 1]) if self.suffix == 2 else last

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (np.uint64(64) - self.bits)).astype(np.int64)

    def search(self, block, words: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Start word and window number of every occurrence in a block of texts."""
        low, high = block.bounds[:-1] + self.length - 1, block.bounds[1:]
        count = np.maximum(0, -((low - high) // STRETCH))
        part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(low, count) + part * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(high, count))
        ends = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[self.slot(self.key(words, at))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(ends)
        key = self.key(words, ends)
        member, last = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
        starts, windows = [np.zeros(0, np.int64)], []
        while True:
            left = member < last
            ends, member, last = ends[left], member[left], last[left]
            if not len(ends):
                return np.concatenate(starts), windows
            same = np.ones(len(ends), bool)
            for back in range(self.length):
                same &= words[ends - back] == self.words[member, self.length - 1 - back]
            found, numbers = ends[same] - self.length + 1, self.order[member[same]].tolist()
            real = [self._is(block, a, w) for a, w in zip(found.tolist(), numbers, strict=True)]
            starts.append(found[real] if real else found)
            windows += [w for w, r in zip(numbers, real, strict=True) if r]
            member = member + 1

    def _is(self, block, start: int, window: int) -> bool:
        ends = zip(block.starts[start : start + self.length], block.ends[start : start + self.length], strict=True)
        return b" ".join(block.data[a:b].tobytes() for a, b in ends) == self.texts[window]


def compile_items(rows: list[tuple], window: int = WINDOW) -> list[Windows]:
    """Windows of ``(item id, text)`` rows, by length; an item shorter than a window is one window."""
    by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in rows:
        for block in word_blocks(pa.array([text], pa.string()), ALPHANUMERIC, lower=True):
            words = [block.data[a:b].tobytes() for a, b in zip(block.starts, block.ends, strict=True)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                by_length[size][b" ".join(words[i : i + size])].add("" if item is None else str(item))
    return [Windows(length, texts) for length, texts in sorted(by_length.items())]


def search_texts(column: pa.Array, patterns: list[Windows]) -> pa.Array:
    """Per text: number of words, stretches of words inside occurrences, and the items that occur."""
    n_words, spans, items = [], [], []
    for block in word_blocks(column, ALPHANUMERIC, lower=True):
        words = word_hashes(block)
        marks = np.zeros(len(words) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for pattern in patterns:
            starts, windows = pattern.search(block, words)
            np.add.at(marks, starts, 1)
            np.add.at(marks, starts + pattern.length, -1)
            for text, window in zip((np.searchsorted(block.bounds, starts, "right") - 1).tolist(), windows, strict=True):
                found[text].update(pattern.items[window])
        n_words += np.diff(block.bounds).tolist()
        inside = np.cumsum(marks[:-1]) > 0
        for text in range(block.texts):
            if text in found:
                a, b = block.bounds[text : text + 2]
                edges = np.flatnonzero(np.diff(inside[a:b].astype(np.int8), prepend=0, append=0)).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
            else:
                spans.append([])
            items.append(sorted(found[text] - {""}) if text in found else [])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"]
    )


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, drop: tuple[str, ...] = ()) -> tuple[DataFrame, str]:
    """``docs`` with a column of what was found in ``text``, and that column's name.

    The column holds ``n_words``, ``spans`` (merged stretches of hit words, as word
    positions) and ``items`` (ids as text, sorted). Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lower-cased. Null and empty texts
    have no words. An item without words never occurs; one without an id marks
    words but is not listed. Items with one text are each listed; repeated rows
    count once. Items are held in memory in blocks of bounded size, one block per
    column pass, so the benchmark may be larger than memory.
    """
    items = items.select(F.col("item_id"), F.col("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    columns = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        patterns = compile_items([tuple(r) for r in part.collect()], window)
        columns.append(unused(docs, "found"))
        last = k == blocks - 1
        compute = functools.partial(_search_batch, patterns)
        docs = appended(docs, f"`{columns[-1]}` struct<{FOUND}>", compute, drop if last else ())
    if blocks > 1:
        docs = docs.withColumn(columns[0], _merged([F.col(c) for c in columns])).drop(*columns[1:])
    return docs, columns[0]


def _search_batch(patterns: list[Windows], batch: pa.RecordBatch) -> pa.Array:
    return search_texts(batch.column("text"), patterns)


def _merged(found: list) -> F.Column:
    """One result from those of several item blocks: overlapping stretches joined, items united."""
    spans = F.array_sort(F.flatten(F.array(*[f["spans"] for f in found])))
    empty = F.slice(spans, 1, 0)

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.aggregate(spans, empty, add).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found])))).alias("items"),
    )


def hit_words(found: F.Column) -> F.Column:
    """Number of words inside occurrences."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(found: F.Column) -> F.Column:
    """True where at least a twentieth of the words lie inside occurrences."""
    return (F.size(found["spans"]) > 0) & (20 * hit_words(found) >= found["n_words"])

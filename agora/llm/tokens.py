"""Token files: texts as token ids, compressed by a grammar and readable from any position.

Documents are laid out in the order of their ids and cut into shards. In each shard
frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Re-Pair). A shard is stored as one row: its symbols, the rule behind each new symbol,
and how many ids a rule stands for, so that a reader finds any position by adding up
lengths and expands only what it needs.
"""

from __future__ import annotations

import ctypes
import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.tables import joined
from agora.llm.words import byte_set

# Bytes of text in one task's range of documents, and in a shard. A longer text has a shard to itself.
RANGE_BYTES = 1 << 26
SHARD_BYTES = 1 << 23
# Distinct words whose ids a task remembers from shard to shard.
KNOWN_WORDS = 1_500_000
# A pair becomes a rule if it stands at least this often in a shard. Passes end when one
# shortens the shard by less than a fiftieth.
LEAST = 64
GAIN = 50
SLOT_BITS = 18
# Bytes of ids that a reader hands on at once.
OUT_BYTES = 1 << 22
# A space before one of these bytes starts a new token wherever it stands. Left out are
# white space and the first bytes of characters that may be white space.
STARTS_WORD = byte_set((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))
SHARD = "part int, shard int, n_ids long, doc_ids array<{kind}>, ends array<long>, width int, terminals int, symbols binary, rules binary, lengths binary"


class Encoder:
    """Encodes many texts at once; where the tokenizer allows it, each distinct word only once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.terminals = self.tokenizer.get_vocab_size()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        plain = all(t["content"].isascii() and " " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])
        byte_level = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.by_word = plain and byte_level and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
        if self.by_word:
            self.bytes = np.zeros(self.terminals, np.int64)
            for token, number in self.tokenizer.get_vocab().items():
                self.bytes[number] = len(token)  # one character stands for one byte
            self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.starts = pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(1, np.int32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The library's own result takes some hundred bytes for each id, so few texts are encoded at a time.
        some = (texts[i : i + 16] for i in range(0, len(texts), 16))
        return [np.array(e.ids, np.int32) for part in some for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the position after each text's last id."""
        if not self.by_word:
            ids = self._ids(texts.cast(pa.string()).to_pylist())
            ends = np.cumsum([len(i) + 1 for i in ids])
            return np.insert(np.concatenate(ids), ends - np.arange(1, len(ids) + 1), end), ends
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        spaces = np.flatnonzero(data[:-1] == 0x20)
        spaces = spaces[STARTS_WORD[data[spaces + 1]]]
        cuts = np.sort(np.concatenate([bounds, spaces[spaces > bounds[0]]]).astype(np.int32))
        # A text that starts with a space is cut there twice; the empty piece does no harm.
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), texts.buffers()[2]]).dictionary_encode()
        known = self._learn(pieces.dictionary)
        # The end id is one more piece after the last one of each text.
        last = np.searchsorted(cuts, bounds[1:], side="left")
        order = np.insert(known[pieces.indices.to_numpy()], last, len(self.words))
        ids, starts = np.append(self.ids, np.int32(end)), np.append(self.starts, np.int32(len(self.ids) + 1))
        counts = np.diff(starts)[order]
        after = np.cumsum(counts)
        return _runs(ids, starts[order], counts), after[last + np.arange(len(last))]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode the pieces that are new, and return where each one is remembered."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        place = pc.fill_null(pc.index_in(pieces, value_set=self.words), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        place[new] = len(self.words) + np.arange(len(new))
        pieces = pieces.take(pa.array(new))
        ids, starts = self._distinct(pieces)
        self.words = pa.concat_arrays([self.words, pieces])
        self.starts = np.append(self.starts, (len(self.ids) + starts[1:]).astype(np.int32))
        self.ids = np.append(self.ids, ids)
        return place

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces one after another, and where each one's begin."""
        spaced = pc.starts_with(pieces, b" ").to_numpy(zero_copy_only=False)
        inner, outer = np.flatnonzero(spaced), np.flatnonzero(~spaced)
        # Pieces that start with a space are encoded together; the ids' bytes tell where each one ends.
        joined = pieces.take(pa.array(inner))
        bounds = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1]
        text = joined.buffers()[2]
        cuts = [*bounds[:-1:1000].tolist(), int(bounds[-1])]
        found = self._ids([text[a:b].to_pybytes().decode() for a, b in pairwise(cuts)])
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), bounds[1:], side="left") + 1
        alone = self._ids(pieces.take(pa.array(outer)).cast(pa.string()).to_pylist())
        ids = np.concatenate([ids, *alone])
        counts = np.zeros(len(pieces), np.int64)
        counts[inner], counts[outer] = np.diff(ends, prepend=0), [len(a) for a in alone]
        order = np.concatenate([inner, outer])
        first = np.zeros(len(pieces), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        starts = np.append(0, np.cumsum(counts))
        return _runs(ids, first, counts), starts


def _runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` values from each of ``starts``, one run after another, copied a few at a time to save memory."""
    parts = []
    for i in range(0, len(starts), 1 << 17):
        count = counts[i : i + (1 << 17)]
        ends = np.cumsum(count)
        parts.append(values[np.repeat(starts[i : i + (1 << 17)] - ends + count, count) + np.arange(ends[-1])])
    return np.concatenate(parts) if parts else values[:0]


def give_back_memory() -> None:
    """Return freed memory to the system, so that idle Python workers don't hold it beside a busy one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def shorten(ids: np.ndarray, terminals: int, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols until that saves little: ``(symbols, rules)``.

    Rule ``i`` is the pair behind symbol ``terminals + i``; it may hold symbols of
    earlier rules. Every pass replaces the pairs that stand at least a sixteenth as
    often as the most frequent one. Where chosen pairs overlap, every other one is
    replaced, from the left.
    """
    bits = 16 if terminals < 1 << 16 else 32
    kind, wide = np.dtype(f"u{bits // 8}"), np.dtype(f"u{bits // 4}")
    symbols, rules, before = ids.astype(kind), np.zeros((0, 2), kind), 2 * len(ids)
    while len(symbols) > 1 and before - len(symbols) >= before / GAIN:
        before = len(symbols)
        pairs = symbols[:-1].astype(wide) << wide.type(bits) | symbols[1:]
        ordered = np.sort(pairs)
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(heads, len(ordered)))
        often = np.flatnonzero(counts >= max(least, counts.max() // 16))
        room = (1 << bits) - terminals - len(rules)
        chosen = ordered[heads[np.sort(often[np.argsort(-counts[often], kind="stable")[:room]])]]
        if not len(chosen):
            break
        # A table by hash finds each pair's rule; of two pairs with one hash, the other waits for the next pass.
        table = np.full(1 << SLOT_BITS, -1, np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at]
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        apart = (place - first) % 2 == 0
        at, rule = at[apart], rule[apart]
        symbols[at] = terminals + len(rules) + rule
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        new = np.stack([chosen >> wide.type(bits), chosen & wide.type((1 << bits) - 1)], axis=1)
        rules = np.concatenate([rules, new.astype(kind)])
    return symbols, rules


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * pairs.dtype.type(2654435761)) >> pairs.dtype.type(8 * pairs.itemsize - SLOT_BITS)


def rule_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = [1] * terminals
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[terminals:], np.uint32)


class Shard:
    """Reads ids of one stored shard from any position."""

    _single: dict[int, list[bytes]] = {}

    def __init__(self, width: int, terminals: int, symbols: bytes, rules: bytes, lengths: bytes):
        self.symbols = np.frombuffer(symbols, f"<u{width}")
        if terminals not in self._single:
            packed = np.arange(terminals, dtype="<u4").tobytes()
            self._single[terminals] = [packed[i : i + 4] for i in range(0, len(packed), 4)]
        self.text = self._single[terminals].copy()
        for a, b in np.frombuffer(rules, f"<u{width}").reshape(-1, 2).tolist():
            self.text.append(self.text[a] + self.text[b])
        sizes = np.concatenate([np.ones(terminals, np.int64), np.frombuffer(lengths, "<u4")])
        self.ends = np.cumsum(sizes[self.symbols])

    def ids(self, first: int, last: int) -> bytes:
        """Ids ``first`` to ``last``, the latter not included, as little-endian unsigned 32-bit integers."""
        if first >= last:
            return b""
        a, b = np.searchsorted(self.ends, [first, last - 1], side="right")
        before = int(self.ends[a - 1]) if a else 0
        ids = b"".join(map(self.text.__getitem__, self.symbols[a : b + 1].tolist()))
        return ids[4 * (first - before) : 4 * (last - before)]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int = 0) -> None:
    """Encode ``text`` of all rows, append ``end`` to each, and store the ids in the order of ``doc_id``.

    ``tokenizer`` is the path of a definition file of the tokenizers library; it is
    read here and travels with the job. Null counts as empty, so such a text is its
    end id alone. Rows that repeat an id stand next to each other, in the order of
    their texts. A null id comes first. A table without rows gives files without shards.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(definition), TaskContext.get().partitionId()
        for number, (doc_ids, texts) in enumerate(_shares(batches)):
            ids, ends = encoder.encode(texts, end)
            symbols, rules = shorten(ids, encoder.terminals)
            lengths = rule_lengths(rules, encoder.terminals)
            packed = [a.astype(a.dtype.newbyteorder("<")).tobytes() for a in (symbols, rules, lengths)]
            values = [part, number, len(ids), doc_ids, ends, symbols.itemsize, encoder.terminals, *packed]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(doc_ids.type), pa.list_(pa.int64()), pa.int32(), pa.int32(), *[pa.binary()] * 3]
            yield pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)
            give_back_memory()

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = SHARD.format(kind=rows.schema["doc_id"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = rows.repartitionByRange(1 + size // RANGE_BYTES, "doc_id")
    ranges.sortWithinPartitions("doc_id", "text").mapInArrow(encode, schema).write.parquet(folder)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of consecutive rows, about ``SHARD_BYTES`` of text at a time."""
    held, size = [], 0

    def whole() -> tuple[pa.Array, pa.Array]:
        table = pa.Table.from_batches(held).combine_chunks()
        return table["doc_id"].combine_chunks(), table["text"].combine_chunks()

    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = int(ends[first - 1]) if first else 0
            count = max(int(np.searchsorted(ends, done + SHARD_BYTES - size, side="right")) - first, 0 if held else 1)
            if count:
                held.append(batch.slice(first, count))
                size += int(ends[first + count - 1]) - done
                first += count
            if first < batch.num_rows:
                yield whole()
                held, size = [], 0
    if held:
        yield whole()


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """All stored shards with ``first``, the position of each one's first id among all ids."""
    shards = spark.read.parquet(folder)
    sizes = shards.select("part", "shard", "n_ids")
    # One row per task that wrote files.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    firsts = sizes.join(parts, "part").select("part", "shard", (F.col("before") + within).alias("first"))
    return joined(shards, firsts, ["part", "shard"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document: its first position among all ids, and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    shards = _placed(spark, folder)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _rows(b)):
            shard = Shard(*(row[c].as_py() for c in ("width", "terminals", "symbols", "rules", "lengths")))
            ends = np.array(row["ends"].as_py(), np.int64)
            starts = np.append(0, ends[:-1])
            cuts = np.flatnonzero(np.diff(4 * ends // OUT_BYTES, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(ends)], strict=True):
                if a < b:
                    ids = [shard.ids(s, e) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
                    yield pa.record_batch([row["doc_ids"].values.slice(a, b - a), pa.array(starts[a:b] + row["first"].as_py()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return shards.mapInArrow(read, f"doc_id {kind}, start long, ids binary")


def read_span(spark: SparkSession, folder: str, first: int, count: int) -> DataFrame:
    """``(start, ids)`` for ids ``first`` to ``first + count`` of all, one row per shard that holds some.

    Only those shards are read, and only the symbols that cover the span are expanded.
    """
    shards = _placed(spark, folder).where((F.col("first") < first + count) & (F.col("first") + F.col("n_ids") > first))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _rows(b)):
            shard = Shard(*(row[c].as_py() for c in ("width", "terminals", "symbols", "rules", "lengths")))
            before = row["first"].as_py()
            a, b = max(first - before, 0), min(first + count - before, row["n_ids"].as_py())
            yield pa.record_batch([pa.array([before + a]), pa.array([shard.ids(a, b)], pa.binary())], ["start", "ids"])

    return shards.mapInArrow(read, "start long, ids binary")


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i] for name in batch.schema.names}

"""Near-duplicate texts by SimHash: fingerprints of word shingles, linked by few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import connected_components, local_roots
from agora.llm.tables import settled
from agora.llm.words import VISIBLE, word_blocks

SEED = 42
TILE = 512
# Fingerprints that one task compares with each other or with another such share.
SHARE = 8192
# One bit of a byte in each byte of a 64-bit lane: adding lanes counts eight bits at once.
_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
SPREAD = np.ascontiguousarray(_bits).view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row ``(doc_id, fingerprint)`` per text, over all its word shingles, repeats included.

    A-Z is lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle has one shingle, all its words. A bit is set where
    more than half of the shingles' XXH64 values set it. Null and empty texts have
    fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_block_prints(b, shingle) for b in word_blocks(batch.column(1), VISIBLE, lower=True)]
            if prints:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(prints).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _block_prints(block, shingle: int) -> np.ndarray:
    out = np.zeros(block.texts, np.uint64)
    if not len(block.starts):
        return out
    # Words joined by single spaces: each word and the one separator that follows it.
    inside = VISIBLE[block.data]
    keep = inside.copy()
    keep[block.ends] = True
    text = np.where(inside, block.data, 32).astype(np.uint8)[keep].tobytes()
    ends = np.cumsum(block.ends - block.starts + 1) - 1
    starts = ends - (block.ends - block.starts)
    counts = np.diff(block.bounds)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owners = np.repeat(np.arange(block.texts), shingles)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = block.bounds[owners] + place
    last = np.minimum(first + shingle, block.bounds[owners + 1]) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[first].tolist(), ends[last].tolist(), strict=True)
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), np.uint64, len(owners))
    # Eight bit counts share a lane of 64 bits, so at most 255 shingles are added before widening.
    cuts = np.flatnonzero(place % 255 == 0)
    lanes = np.add.reduceat(SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)], cuts, axis=0)
    full = np.flatnonzero(shingles)
    sets = np.add.reduceat(lanes.view(np.uint8).reshape(len(cuts), 64).astype(np.int64), np.searchsorted(owners[cuts], full), axis=0)
    out[full] = np.packbits(2 * sets > shingles[full, None], axis=1).view(">u8").ravel()
    return out


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` with one row per input row;
    ``component_id`` is the smallest id of the group. Equal fingerprints are
    compared once, whatever the number of copies. Fingerprints within the radius
    agree in at least one of ``radius + 1`` bit ranges, so only those that share
    a range are compared, exactly, in tiles. Repeated ids are separate rows of one
    document; other columns are ignored.
    """
    prints = settled(fingerprints(docs, shingle))
    classes = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(_links(classes, radius))
    found = settled(
        classes.join(groups, F.col("first") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "first").alias("component_id")
        )
    )
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(classes: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all fingerprints within the radius of each other."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    ranges = [
        F.struct(F.lit(i).alias("range"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    ranged = classes.select("fingerprint", "first", F.explode(F.array(*ranges)).alias("r")).select("fingerprint", "first", "r.*")
    # A range value that many fingerprints share is cut into shares; every pair of shares meets once.
    large = ranged.groupBy("range", "bits").count().where(F.col("count") > SHARE)
    large = large.select("range", "bits", F.ceil(F.col("count") / SHARE).cast("int").alias("shares"))
    shares = F.coalesce("shares", F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), shares).cast("int")
    met = (
        ranged.join(large, ["range", "bits"], "left")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), shares - 1)))
        .select(
            F.xxhash64("range", "bits", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
            "fingerprint",
            "first",
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, firsts in _runs(batches):
            a, b = _close_pairs(prints, radius)
            if len(a):
                root = local_roots(len(prints), a, b)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.record_batch([pa.array(firsts[linked]), pa.array(firsts[root[linked]])], ["a", "b"])

    # Two tiles with one hash would merely be compared with each other as well.
    return met.repartition("tile").sortWithinPartitions("tile", F.bit_count("fingerprint")).mapInArrow(run, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and ids of each run of equal tiles that has two rows or more."""
    held = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        cuts = np.flatnonzero(np.diff(rows[0])) + 1
        cuts = np.concatenate([[0], cuts])
        for i in np.flatnonzero(np.diff(cuts) > 1):
            part = rows[:, cuts[i] : cuts[i + 1]]
            yield part[1].view(np.uint64), part[2]
        held = rows[:, cuts[-1] :]
    if held is not None and held.shape[1] > 1:
        yield held[1].view(np.uint64), held[2]


def _close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within the radius; ``prints`` is sorted by the number of set bits."""
    ones = np.bitwise_count(prints)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(prints), TILE):
        tile = prints[i : i + TILE, None]
        most = int(ones[min(i + TILE, len(prints)) - 1]) + radius
        for j in range(i, len(prints), TILE):
            if ones[j] > most:  # neither this tile nor any later one can be within the radius
                break
            a, b = np.nonzero(np.bitwise_count(tile ^ prints[None, j : j + TILE]) <= radius)
            keep = a + i < b + j
            left.append(a[keep] + i)
            right.append(b[keep] + j)
    return np.concatenate(left), np.concatenate(right)

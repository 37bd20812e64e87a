"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

The search prunes as LEMP does. Rows lie in buckets of similar length, and a bucket
keeps the sorted values of every coordinate. An anchor that asks for a high score skips
buckets of short rows; in the others its largest coordinates allow only a range of
values each, and only rows inside all of these ranges are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.tables import settled

# Rows and anchors that one task compares at a time.
SHARE_ROWS = 1 << 18
SHARE_ANCHORS = 1 << 16
# Rows are dealt into this many shares or fewer, as long as a share stays within its size:
# every share is visited by all anchors, a hundredth of the rows.
SHARES = 64
LEAST_SHARE = 2048
BUCKET = 4096
# Coordinates of an anchor that narrow down its candidates, and the part of a bucket up
# to which that is cheaper than scoring the whole bucket.
FOCUS = 4
NARROW = 0.1
FOUND = "anchor_id long, band int, vec_id long, score long"


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    ``vectors`` holds ``(vec_id, embedding, label)``. Components are multiplied by
    ``scale`` and rounded down, so scores are whole inner products and compare exactly.
    An anchor's positives are the ``positives`` best other rows of its label. For each,
    the best ``negatives`` rows of other labels are returned that score at least
    ``share[0]`` and at most ``share[1]`` hundredths of it. Equal scores go by the smaller
    ``vec_id``. Nothing else is left out: pruning only skips rows that can't be returned.

    Rows without id or label, and vectors that are null or hold a null, NaN or infinite
    component, take no part. Missing last components count as zero. Repeated rows are
    separate rows, but none is a positive of an anchor with its id; of anchors that
    share an id the one with the smallest label, then vector, is taken.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", anchors.alias("asks"))
    asking = rows.where("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "embedding")).alias("a"))
    asking = settled(asking.select("anchor_id", "a.*"))
    rows = rows.drop("asks")
    size = rows.select("vec_id").count(), asking.count()

    any_score = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    near = _best(rows, asking.withColumn("bands", any_score), size, scale, positives, same=True)
    near = settled(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")))

    # Whole numbers n with share[0] * p <= 100 * n <= share[1] * p; there are none for negative p.
    near_enough = near.where("positive_score >= 0")
    low, high = F.expr(f"(positive_score * {share[0]} + 99) DIV 100"), F.expr(f"(positive_score * {share[1]}) DIV 100")
    band = F.struct("place", low.alias("low"), high.alias("high"))
    bands = near_enough.groupBy("anchor_id").agg(F.sort_array(F.collect_list(band)).alias("bands"))
    far = _best(rows, asking.join(bands, "anchor_id"), size, scale, negatives, same=False)
    far = far.select("anchor_id", (F.col("band") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(rows: DataFrame, asking: DataFrame, size: tuple[int, int], scale: int, k: int, same: bool) -> DataFrame:
    """``(anchor_id, band, vec_id, score, rank)``: the best ``k`` rows within each of an anchor's bands of scores.

    Rows are dealt into shares and anchors into blocks, and every share meets every
    block, so a task holds one of each whatever the size of the tables or of a label.
    """
    shares = max(1, min(SHARES, size[0] // LEAST_SHARE), -(-size[0] // SHARE_ROWS))
    blocks = max(1, -(-size[1] // SHARE_ANCHORS))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")
    every_block, every_share = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shares - 1))
    left = rows.select("*", number.alias("share"), F.explode(every_block).alias("block"))
    right = asking.select("*", block.alias("block"), F.explode(every_share).alias("share"))

    def search(share: pa.Table, anchors: pa.Table) -> pa.Table:
        found = best_in_bands(*_columns(share, "vec_id", scale), *_columns(anchors, "anchor_id", scale), _bands(anchors), k, same)
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["anchor_id", "band", "vec_id", "score"])

    found = left.groupBy("share", "block").cogroup(right.groupBy("share", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _columns(table: pa.Table, key: str, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled vectors; short vectors are filled up with zeros."""
    vectors = table["embedding"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return table[key].to_numpy(), table["label"].to_numpy(), out


def _bands(anchors: pa.Table) -> list[list[tuple[int, int]]]:
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    return [[(least if b["low"] is None else b["low"], most if b["high"] is None else b["high"]) for b in row] for row in anchors["bands"].to_pylist()]


class Bucket:
    """Rows of similar length, with the sorted values of every coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, focus: np.ndarray, angles: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may have ``cosine`` with a direction at ``angles`` to the axes ``focus``; None if too many to be worth listing."""
        if cosine <= 0:
            return None
        # A row within this angle of the anchor has an angle to each axis that differs by no more.
        apart = np.arccos(min(cosine, 1.0)) + 1e-6
        low, high = np.cos(np.minimum(angles + apart, np.pi)) - 1e-9, np.cos(np.maximum(angles - apart, 0)) + 1e-9
        spans = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, side="right")) for f, a, b in zip(focus, low, high, strict=True)]
        least = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        first, last = spans[least]
        if last - first > NARROW * len(self.ids):
            return None
        rows = self.order[first:last, focus[least]]
        inside = self.unit[np.ix_(rows, focus)]
        return rows[((inside >= low) & (inside <= high)).all(axis=1)]


def best_in_bands(ids, labels, vectors, anchor_ids, anchor_labels, anchors, bands, k, same) -> tuple[list, list, list, list]:
    """``(anchor, band, id, score)`` columns: each anchor's best ``k`` rows within each of its bands.

    With ``same`` only other rows of the anchor's label count, else only rows of other labels.
    """
    out: tuple[list, list, list, list] = ([], [], [], [])
    if not len(ids) or not len(anchor_ids):
        return out
    width = max(vectors.shape[1], anchors.shape[1])
    vectors, anchors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, anchors))
    # Sums of whole numbers below 2**53 are exact in double precision, larger ones need whole-number arithmetic.
    exact = np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0) * max(width, 1) < 2**53
    kind = np.float64 if exact else np.int64
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    reach = np.sqrt((anchors**2).sum(axis=1))
    unit = anchors / np.maximum(reach, 1e-300)[:, None]
    whole = anchors.astype(kind)
    focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
    angles = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
    none = np.zeros(0, np.int64)
    held = [[(none, none)] * len(b) for b in bands]
    # The score below which a row is of no use to an anchor: the lowest that any of its bands still takes.
    floor = np.array([min((low for low, _ in b), default=np.inf) for b in bands], np.float64)

    def take(a: int, bucket: Bucket, rows: np.ndarray, scores: np.ndarray) -> None:
        own = bucket.labels[rows] == anchor_labels[a]
        fits = own & (bucket.ids[rows] != anchor_ids[a]) if same else ~own
        found, scores = bucket.ids[rows][fits], scores[fits]
        limits = []
        for band, (low, high) in enumerate(bands[a]):
            inside = (scores >= low) & (scores <= high)
            s, i = (np.concatenate(c) for c in zip(held[a][band], (scores[inside], found[inside]), strict=True))
            best = np.lexsort((i, -s))[:k]
            held[a][band] = s[best], i[best]
            limits.append(s[best[-1]] if len(best) == k else low)
        floor[a] = min(limits)

    for first in range(0, len(order), BUCKET):
        at = order[first : first + BUCKET]
        bucket = Bucket(ids[at], labels[at], vectors[at], lengths[at])
        numbers, most = bucket.vectors.astype(kind), reach * bucket.longest
        wide = []
        for a in np.flatnonzero(most * (1 + 1e-9) >= floor).tolist():
            rows = bucket.candidates(focus[a], angles[a], floor[a] / most[a]) if most[a] > 0 else None
            if rows is None:
                wide.append(a)
            elif len(rows):
                take(a, bucket, rows, (numbers[rows] @ whole[a]).astype(np.int64))
        for some in (wide[i : i + 1024] for i in range(0, len(wide), 1024)):
            scores = (whole[some] @ numbers.T).astype(np.int64)
            useful = scores >= floor[some, None]
            for i in np.flatnonzero(useful.any(axis=1)).tolist():
                rows = np.flatnonzero(useful[i])
                take(some[i], bucket, rows, scores[i, rows])
    for a, kept in enumerate(held):
        for band, (scores, found) in enumerate(kept):
            for column, values in zip(out, ([anchor_ids[a]] * len(found), [band] * len(found), found, scores), strict=True):
                column.extend(values)
    return out

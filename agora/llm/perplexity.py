"""Score texts by cross-entropy difference between a target and a background language model.

Both models are interpolated n-gram models over the same vocabulary, the bytes of
lower-cased UTF-8 text, with the same orders and smoothing. A text whose loss per
token is lower under the target model resembles the target.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import appended
from agora.llm.words import raw_blocks

ORDER = 4
# N-grams of one order are counted in this many hash buckets, which bounds the models' size.
BUCKET_BITS = 19
SMOOTHING = 2.0
LOSSES = "n_tokens: long, target_loss: double, background_loss: double, score: double"


def _grams(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text of every token, and the buckets of the n-grams of each order that end at it.

    Every text starts after ``ORDER - 1`` spaces, so its first tokens have full contexts.
    """
    gap = b" " * (ORDER - 1)
    joined = gap + gap.join(t.lower() for t in texts)
    data = np.frombuffer(joined, np.uint8).astype(np.uint32)
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(owner)) + (ORDER - 1) * (owner + 1)
    grams, value = [], np.zeros(len(data), np.uint32)
    for order in range(ORDER):
        value[order:] |= data[: len(data) - order] << np.uint32(8 * order)
        grams.append(((value * np.uint32(0x9E3779B1)) ^ (value >> np.uint32(15)))[at] >> np.uint32(32 - BUCKET_BITS))
    return owner, grams


def count_grams(texts: DataFrame) -> np.ndarray:
    """N-gram counts, ``[2, ORDER, buckets]``, over ``(text, target)`` rows: of all rows, and of the target ones.

    Every task counts its own texts; sums per bucket are formed on the executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, ORDER, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            target = np.array(batch.column(1).to_pylist(), bool)
            for first, block in raw_blocks(batch.column(0)):
                owner, grams = _grams(block)
                chosen = target[first : first + len(block)][owner]
                for order, buckets in enumerate(grams):
                    counts[0, order] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
                    counts[1, order] += np.bincount(buckets[chosen], minlength=1 << BUCKET_BITS)
        order, bucket = np.nonzero(counts[0])
        for i in range(0, len(order), 50_000):
            o, b = order[i : i + 50_000], bucket[i : i + 50_000]
            place = ((o << BUCKET_BITS) + b).astype(np.int32)
            yield pa.record_batch([pa.array(place), pa.array(counts[0, o, b]), pa.array(counts[1, o, b])], ["place", "n", "n_target"])

    rows = texts.select("text", "target").mapInArrow(count, "place int, n long, n_target long")
    table = rows.groupBy("place").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    counts = np.zeros((2, ORDER << BUCKET_BITS), np.float32)
    place = table["place"].to_numpy()
    counts[0, place], counts[1, place] = table["n"].to_numpy(), table["n_target"].to_numpy()
    return counts.reshape(2, ORDER, -1)


def _losses(counts: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    """Negative log-probability of every token: each order's estimate is drawn towards the next lower one's."""
    total = counts[0].sum()
    chance = (counts[0][grams[0]] + 1) / (total + 256)
    context = None
    for order in range(1, ORDER):
        # The context of a token is the n-gram that ends one token earlier.
        context = np.empty(len(grams[0]), np.float32)
        context[1:] = counts[order - 1][grams[order - 1][:-1]]
        context[:1] = 0
        seen = np.minimum(counts[order][grams[order]], context)
        chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
    return -np.log(chance)


def _score_batch(counts: np.ndarray, batch: pa.RecordBatch) -> pa.Array:
    parts = []
    for _, texts in raw_blocks(batch.column("text")):
        owner, grams = _grams(texts)
        n = np.bincount(owner, minlength=len(texts))
        parts.append(np.stack([n, *(np.bincount(owner, _losses(c, grams), len(texts)) / np.maximum(n, 1) for c in counts)]))
    n, background, target = np.concatenate(parts, axis=1)
    empty = n == 0
    columns = [pa.array(n.astype(np.int64)), *(pa.array(x, mask=empty) for x in (target, background, background - target))]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "target_loss", "background_loss", "score"])


def score_difference(docs: DataFrame, targets: DataFrame, column: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a new ``column`` of losses per token and their difference; high scores resemble the target.

    ``targets`` holds the ``doc_id`` of every text the target model learns from; the
    background model learns from all texts. Null and empty texts have no tokens and
    null losses. Without any target text the target model knows only that all
    tokens are equally likely.
    """
    ids = targets.select("doc_id").distinct().withColumn("target", F.lit(True))
    # Any number of ids fits: each task holds those of its own share, and texts are not sorted.
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(ids.hint("shuffle_hash"), "doc_id", "left")
    counts = count_grams(texts.select("text", F.coalesce("target", F.lit(False)).alias("target")))
    return appended(docs, f"`{column}` struct<{LOSSES}>", functools.partial(_score_batch, counts), drop)

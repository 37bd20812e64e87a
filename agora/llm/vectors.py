"""Near-duplicate embeddings by sorted projection passes.

A pass hashes every vector by the sides of random planes through its label's mean it
lies on and sorts the vectors by the concatenated bits, so that close vectors mostly
become neighbours. Each vector is compared with a bounded window of those before it.
Passes go on until more of them join no further components, inside which all pairs
are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import connected_components, local_roots
from agora.llm.tables import settled

WINDOW = 512
BITS = 62
# Rows of one component that a task compares with each other or with as many others.
TILE = 2048


def passes_needed(rows: int, cosine: float, spread: float = 1.0, recall: float = 0.999) -> int:
    """Passes after which a pair at the threshold has been neighbours with the given probability.

    Seen from their mean, two vectors at an angle agree on a plane's side with
    probability ``1 - angle / pi`` and must agree on enough leading bits for a window
    to span the rest. ``spread`` is the mean squared distance of unit vectors from
    their mean. The angle counts as 60 degrees at most: beyond that, most vectors lie
    within the threshold of each other and join through many pairs.
    """
    half = min(0.5, math.sqrt(max(0.0, 1 - cosine) / 2 / max(spread, 1e-9)))
    agree = 1 - 2 * math.asin(half) / math.pi
    met = agree ** max(1.0, math.log2(max(2, rows) / WINDOW))
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - met))) if met < 1 else 4


def near_vectors(vectors: DataFrame, cosine: float = 0.93, seed: int = 5) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``(vec_id, embedding, label)``.

    Vectors are linked if their labels are equal and not null and their cosine in
    double precision is at least ``cosine``. Vectors that are null, all zero, or hold
    null or non-finite components link with nothing; a shorter vector is compared
    as if zeros followed. Equal vectors of one label travel through the passes as
    one. Repeated ids are separate rows that link with each other.
    """
    usable = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = settled(rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    longest = classes.agg(F.max(F.size("embedding"))).first()[0]
    groups = _components(classes, longest or 1, cosine, seed)
    members = classes.join(groups, F.col("first") == F.col("node"), "left").withColumn("component", F.coalesce("component", "first"))
    linked = settled(_link_counts(settled(members.drop("node")), longest or 1, cosine))
    found = rows.join(linked, ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("usable"), F.col("others") + F.col("copies") - 1).otherwise(0).alias("n_links"),
        F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    )
    return found


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """Rows of one Arrow list column as unit vectors in double precision, padded with zeros."""
    out = np.zeros((len(column), size))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _means(classes: DataFrame, size: int) -> DataFrame:
    """``(label, rows, mean)``: how many vectors each label has, and the mean of them as unit vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            sums = np.zeros((len(labels.dictionary), size))
            codes = labels.indices.to_numpy()
            np.add.at(sums, codes, _unit(batch.column("embedding"), size))
            counts = np.bincount(codes, minlength=len(sums))
            yield pa.record_batch([labels.dictionary, pa.array(counts), pa.array(list(sums), pa.list_(pa.float64()))], ["label", "rows", "sums"])

    label = classes.schema["label"].dataType.simpleString()
    parts = classes.select("label", "embedding").mapInArrow(add, f"label {label}, rows long, sums array<double>")
    places = parts.select("label", "rows", F.posexplode("sums").alias("place", "part")).groupBy("label", "place")
    mean = places.agg(F.sum("rows").alias("rows"), (F.sum("part") / F.sum("rows")).alias("value"))
    listed = F.array_sort(F.collect_list(F.struct("place", "value")))["value"]
    return mean.groupBy("label").agg(F.max("rows").alias("rows"), listed.alias("mean"))


def _components(classes: DataFrame, size: int, cosine: float, seed: int) -> DataFrame:
    """``(node, component)`` of first ids, from passes that go on until further ones join nothing."""
    means = settled(_means(classes, size))
    spread = 1 - F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x)
    crowded = means.where(F.col("rows") > WINDOW).select("rows", spread).collect()
    passes = max((passes_needed(rows, cosine, wide) for rows, wide in crowded), default=4)
    centred = settled(classes.select("label", "first", "embedding").join(means.select("label", "mean"), "label"))
    links = settled(_window_pairs(centred, size, cosine, passes, seed))
    while True:
        groups = settled(connected_components(links))
        seed += 1
        more = _window_pairs(centred, size, cosine, math.ceil(passes / 2), seed)
        for end in ("a", "b"):
            found = groups.select(F.col("node").alias(end), F.col("component").alias("top"))
            more = more.join(found, end, "left").withColumn(end, F.coalesce("top", end)).drop("top")
        more = settled(more.where("a <> b").distinct())
        if more.isEmpty():
            return groups
        links = links.union(more.select("a", "b"))


def _window_pairs(classes: DataFrame, size: int, cosine: float, passes: int, seed: int) -> DataFrame:
    """Links ``(a, b)`` between first ids that windows of any pass have confirmed."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((size, passes * BITS)).astype(np.float32)
        places = np.int64(1) << np.arange(BITS, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                away = _unit(part.column("embedding"), size) - part.column("mean").flatten().to_numpy().reshape(-1, size)
                sides = (away.astype(np.float32) @ planes > 0).reshape(part.num_rows, passes, BITS)
                keys = pa.array(list(sides @ places), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("first"), part.column("embedding"), keys], names=["label", "first", "embedding", "keys"])

    label = classes.schema["label"].dataType.simpleString()
    vector = classes.schema["embedding"].dataType.simpleString()
    first = classes.schema["first"].dataType.simpleString()
    keyed = classes.mapInArrow(project, f"label {label}, first {first}, embedding {vector}, keys array<long>")
    order = ["pass", "label", "key", "first"]
    ranked = keyed.select("first", "embedding", "label", F.posexplode("keys").alias("pass", "key"))
    ranked = ranked.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranked.select("first", "embedding", F.xxhash64("pass", "label").alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups, units = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                # The window reaches back into the rows before this part.
                ids = np.concatenate([ids[-WINDOW:], part.column("first").to_numpy()])
                groups = np.concatenate([groups[-WINDOW:], part.column("group").to_numpy()])
                units = np.concatenate([units[-WINDOW:], _unit(part.column("embedding"), size)])
                for row in range(len(ids) - part.num_rows, len(ids), 256):
                    low, high = max(0, row - WINDOW), min(row + 256, len(ids))
                    close = units[row:high] @ units[low:high].T >= cosine
                    close &= groups[row:high, None] == groups[None, low:high]
                    right, left = np.nonzero(np.tril(close, row - low - 1))
                    if len(left):
                        root = local_roots(high - low, left, right + row - low)
                        at = np.flatnonzero(root != np.arange(len(root)))
                        yield pa.record_batch([pa.array(ids[low + at]), pa.array(ids[low + root[at]])], ["a", "b"])

    return numbered.mapInArrow(compare, "a long, b long").distinct()


def _link_counts(members: DataFrame, size: int, cosine: float) -> DataFrame:
    """Per class, how many vectors outside it lie within the threshold, compared exactly inside components.

    A large component is cut into tiles and every pair of tiles is one piece of
    work, so no component is gathered in one task.
    """
    sizes = members.groupBy("component").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    met = (
        members.join(settled(sizes), "component")
        .withColumn("tiles", tiles)
        .withColumn("mine", F.pmod(F.xxhash64("first"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "component",
            F.least("mine", "other").alias("low"),
            F.greatest("mine", "other").alias("high"),
            (F.col("mine") <= F.col("other")).alias("left_side"),
            "first",
            "copies",
            "embedding",
        )
    )
    order = ["component", "low", "high"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches, order):
            unit = _unit(part.column("embedding").combine_chunks(), size)
            first, copies = part.column("first").to_numpy(), part.column("copies").to_numpy()
            near = np.zeros(len(first), np.int64)
            left = part.column("left_side").to_numpy()
            same = part.column("low")[0].as_py() == part.column("high")[0].as_py()
            a, b = (np.arange(len(first)),) * 2 if same else (np.flatnonzero(left), np.flatnonzero(~left))
            for i in range(0, len(a), 256):
                rows = a[i : i + 256]
                close = _close(unit, rows, b, cosine)
                if same:
                    close &= rows[:, None] != b[None, :]
                near[rows] += close @ copies[b]
                if not same:
                    near[b] += copies[rows] @ close
            yield pa.record_batch([pa.array(first), pa.array(near)], ["first", "near"])

    near = met.repartition(*order).sortWithinPartitions(*order).mapInArrow(count, "first long, near long")
    near = near.groupBy("first").agg(F.sum("near").alias("others"))
    return members.join(near, "first", "left").select("label", "embedding", "component", "copies", F.coalesce("others", F.lit(0)).alias("others"))


def _close(unit: np.ndarray, rows: np.ndarray, columns: np.ndarray, cosine: float) -> np.ndarray:
    return unit[rows] @ unit[columns].T >= cosine


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(values[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)

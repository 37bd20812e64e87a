"""Connected components of a link table, found with joins and minima only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import settled


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and the links between them, each node's smallest reachable node."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce links ``(a, b)`` to ``(node, component)``, the smallest node reachable.

    The smallest node of a component has no row of its own; a node without a row is its own component. Links to itself, repeated links and
    links with a null end are ignored. Each pass hangs the neighbours of every
    node under the smallest of them, first the larger, then the smaller ones,
    until nothing changes; the number of passes grows with the logarithm of the
    longest path, and no component is ever gathered in one place.
    """
    edges = settled(
        links.dropna(subset=["a", "b"])
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high <> low")
        .distinct()
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("x"), F.col("low").alias("y")).union(edges.select("low", "high"))
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        larger = settled(larger.distinct())
        least = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(least, "x").where("y <> m").select(F.col("y").alias("high"), F.col("m").alias("low"))
        edges = settled(smaller.union(least).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum over all rows: equal for equal link tables."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
    return row[0], row[1]

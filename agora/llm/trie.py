"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

Every conversation becomes a path, one fixed-size item a turn, and paths are sorted
across all tasks. In sorted order neighbours share the most first turns. Each task
joins its neighbours with union-find, those with the longest common start first, and
every join is a node at which conversations part. What lies on the border between two
tasks is added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import joined, settled

# An item: 16 bytes that stand for role and text, and the number of words in 4 more.
HASH, ITEM = 16, 20
# Ids of equal conversations are put together in blocks of this many bits' worth first.
BLOCK_BITS = 12
NODE = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string())]
)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: each conversation's turns in order, as bytes that sort and compare like them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    words = F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    item = F.concat(F.substring(content, 1, 2 * HASH), F.lpad(words, 2 * (ITEM - HASH), "0"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", item.alias("item"))
    if conversations is not None:
        alone = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(alone, allowMissingColumns=True)
    items = F.sort_array(F.collect_list(F.when(F.col("item").isNotNull(), F.struct("turn", "item"))))
    path = F.unhex(F.array_join(F.transform(items, lambda t: t["item"]), ""))
    return rows.dropna(subset=["conv_id"]).groupBy("conv_id").agg(path.alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` holds ``(conv_id, turn, role, text)``. Turns follow each other by
    ``turn``, null first, those of equal number by content; null roles and texts
    count as empty, repeated rows as repeated turns. Rows without ``conv_id`` are left
    out. ``conversations`` may name conversations that have no turns. Without any
    conversation there is no node.

    A node's members are the conversations that start with its turns. Returned are
    ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``;
    ``n_convs``, the number of members; ``n_children``; ``n_leaves``, the childless nodes
    in the subtree; ``saved_tokens``, the words that needn't be read again if every
    shared turn in the subtree is read once; and ``ends_sha256``, a digest of the ids of
    members that end here, ascending and joined by commas.

    A task holds the paths of its range, 20 bytes a turn, so a single conversation must
    fit in a task that way.
    """
    block = F.shiftright("conv_id", BLOCK_BITS)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    equal = paths(turns, conversations).groupBy("path", block.alias("block")).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))
    ordered = settled(equal.repartitionByRange("path").sortWithinPartitions("path", "block"))
    shared = _borders(ordered)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(*shared.get(TaskContext.get().partitionId(), (-1, -1)))
        for path, n, least, ends in _distinct(batches):
            forest.add(path, n, least, ends)
        columns = forest.nodes()
        for first in range(0, len(columns[0]), 10_000):
            yield pa.record_batch([pa.array(c[first : first + 10_000], f.type) for c, f in zip(columns, NODE, strict=True)], schema=NODE)

    kinds = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string"}
    nodes = settled(ordered.mapInArrow(build, ", ".join(f"{f.name} {kinds[f.type]}" for f in NODE)))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("key IS NOT NULL").groupBy("key")
    border = settled(parts.agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    whole = nodes.where("key IS NULL").unionByName(border, allowMissingColumns=True)
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_parent"))
    none = hashlib.sha256(b"").hexdigest()
    return joined(whole, parents, ["parent_key"], "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "border_parent").alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // ITEM
    if a[: high * ITEM] == b[: high * ITEM]:
        return high
    while high - low > 1:  # they share the first ``low`` turns and not the first ``high``
        middle = (low + high) // 2
        if a[low * ITEM : middle * ITEM] == b[low * ITEM : middle * ITEM]:
            low = middle
        else:
            high = middle
    return low


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, how many turns its first path shares with the path before it, and its last with the one after."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column("path")[0] if first is None else first
                last = batch.column("path")[batch.num_rows - 1]
        if first is not None:
            part = TaskContext.get().partitionId()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([first.as_py()], pa.binary()), pa.array([last.as_py()], pa.binary())], ["part", "first", "last"])

    # Two paths of each partition come to the driver.
    found = sorted(ordered.select("path").mapInArrow(ends, "part int, first binary, last binary").collect())
    if not found:
        return {}
    inner = [common_turns(bytes(a["last"]), bytes(b["first"])) for a, b in pairwise(found)]
    return {row["part"]: borders for row, borders in zip(found, pairwise([-1, *inner, -1]), strict=True)}


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Join the sorted blocks of equal paths: path, number of conversations, smallest id, digest of all ids."""
    held = None
    for batch in batches:
        for path, n, least, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "least", "ids")), strict=True):
            if held and held[0] == path:
                held[1] += n
                held[3].update(b"," + ids.encode())
                continue
            if held:
                yield held[0], held[1], held[2], held[3].hexdigest()
            held = [path, n, least, hashlib.sha256(ids.encode())]
    if held:
        yield held[0], held[1], held[2], held[3].hexdigest()


class Group:
    """Neighbouring paths that union-find has joined, and the node at ``depth`` that is still growing above them."""

    __slots__ = ("children", "depth", "ends", "first", "inner", "last", "leaves", "least", "n", "new_children", "saved")

    def __init__(self, at: int, depth: int, n: int, least: int, ends: str | None):
        self.first = self.last = at
        self.depth, self.n, self.least, self.ends = depth, n, least, ends
        self.inner, self.new_children, self.leaves, self.saved = False, 0, 0, 0
        self.children: list[int] = []  # rows of nodes whose parent this will be


class Forest:
    """The trie over one task's sorted paths.

    ``left`` and ``right`` say how many turns the first and last path share with their
    neighbours in other tasks. Nodes within that reach get a ``key``: their numbers
    count this task's share only, so that the shares of all tasks add up.
    """

    def __init__(self, left: int, right: int):
        self.left, self.right = left, right
        self.paths: list[bytes] = []
        self.groups: list[Group] = []
        self.out: list[list] = [[] for _ in NODE]

    def add(self, path: bytes, n: int, least: int, ends: str) -> None:
        self.groups.append(Group(len(self.paths), len(path) // ITEM, n, least, ends))
        self.paths.append(path)

    def nodes(self) -> list[list]:
        """The columns of all nodes; call it once, after the last path."""
        if not self.paths:
            return self.out
        edges = [(common_turns(a, b), i) for i, (a, b) in enumerate(pairwise(self.paths))]
        edges.sort(key=lambda edge: -edge[0])
        root = list(range(len(self.paths)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for depth, i in edges:
            a, b = find(i), find(i + 1)
            root[b] = a
            self.groups[a] = self._merged(self._raised(self.groups[a], depth), self._raised(self.groups[b], depth))
        self._raised(self.groups[find(0)], -1)
        return self.out

    def _merged(self, a: Group, b: Group) -> Group:
        """One group of two neighbours whose growing nodes are the same."""
        if len(a.children) < len(b.children):
            a.children, b.children = b.children, a.children
        a.children += b.children
        a.last, a.n, a.least, a.ends = b.last, a.n + b.n, min(a.least, b.least), a.ends or b.ends
        a.inner, a.new_children = a.inner or b.inner, a.new_children + b.new_children
        a.leaves, a.saved = a.leaves + b.leaves, a.saved + b.saved
        return a

    def _raised(self, group: Group, depth: int) -> Group:
        """Write the group's nodes below ``depth`` and let its growing node be the one there."""
        path, out = self.paths[group.first], self.out
        while group.depth > depth:
            d = group.depth
            before = group.first == 0 and d <= self.left
            after = group.last == len(self.paths) - 1 and d <= self.right
            if not group.inner and not (after and d == len(path) // ITEM):
                group.leaves = 1
            words = int.from_bytes(path[d * ITEM - ITEM + HASH : d * ITEM], "big") if d else 0
            group.saved += (group.n - (not before)) * words
            key = hashlib.sha256(path[: d * ITEM]).digest() if before or after else None
            row = len(out[0])
            values = (key, None, group.least, d, None, group.n, group.new_children, group.leaves, group.saved, group.ends)
            for column, value in zip(out, values, strict=True):
                column.append(value)
            for child in group.children:
                out[1][child] = key
                out[4][child] = None if key else group.least
            group.children, group.inner, group.new_children, group.ends, group.depth = [row], True, int(not before), None, d - 1
        return group

"""Property graph projected from the detail tables, and merges into a stored graph.

Nodes are ``(label, node_id, properties)``; a pinned post is identified by its
community and post together. Edges are directed, typed and carry at most a
reaction and a time. An edge exists only where both end nodes exist. For
most edges that is already guaranteed by the detail tables' foreign keys,
so only reactions, whose targets are deliberately not checked at load, are
semi-joined against the target nodes.

Merging is set-based: new nodes overwrite the properties they carry and keep
the rest; new edges are added unless an identical one exists. Both are
idempotent, so rerunning a projection changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.history import row_map
from agora.specs import BY_TABLE


@dataclass(frozen=True)
class NodeSpec:
    label: str
    table: str

    @property
    def key(self) -> str:
        return BY_TABLE[self.table].key[0]

    @property
    def props(self) -> tuple[str, ...]:
        return tuple(f for f in BY_TABLE[self.table].fields if f != self.key)


NODES = (
    NodeSpec("User", "users"),
    NodeSpec("Post", "posts"),
    NodeSpec("Comment", "comments"),
    NodeSpec("Community", "communities"),
    NodeSpec("Media", "media"),
    NodeSpec("Reaction", "reactions"),
)
NODE_BY_LABEL = {n.label: n for n in NODES}


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with any NULL never become graph elements."""
    return df.na.drop("any")


def nodes(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """Nodes of one label: ``label``, ``node_id`` and the properties as columns."""
    spec = NODE_BY_LABEL[label]
    df = drop_incomplete(tables[spec.table])
    return df.select(F.lit(label).alias("label"), F.col(spec.key).alias("node_id"), *spec.props)


def pinned_post_nodes(tables: dict[str, DataFrame]) -> DataFrame:
    """PinnedPost nodes, identified by (community_id, post_id) together."""
    df = drop_incomplete(tables["pinned_posts"])
    return df.select(F.lit("PinnedPost").alias("label"), "community_id", "post_id")


def pinned_post_vertices(tables: dict[str, DataFrame]) -> DataFrame:
    """PinnedPost nodes in the shape of :func:`vertices`; both ids together, as JSON, make the node id."""
    key = F.to_json(F.array("community_id", "post_id"))
    props = F.create_map(F.lit("community_id"), F.col("community_id"), F.lit("post_id"), F.col("post_id"))
    return pinned_post_nodes(tables).select("label", key.alias("node_id"), props.alias("props"), F.lit(None).cast("timestamp").alias("created_at"))


def vertices(tables: dict[str, DataFrame]) -> DataFrame:
    """All keyed nodes in one shape: ``label, node_id, props map<string,string>, created_at``.

    ``props`` holds every column including the key property, times written as
    ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC.
    """
    parts = [
        drop_incomplete(tables[spec.table]).select(
            F.lit(spec.label).alias("label"),
            F.col(spec.key).alias("node_id"),
            row_map(BY_TABLE[spec.table]).alias("props"),
            F.col("created_at"),
        )
        for spec in NODES
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class EdgeSpec:
    name: str
    rel: str
    table: str
    src_label: str
    src: str
    dst_label: str
    dst: str
    time: str | None = None
    reaction: bool = False
    target_type: str | None = None  # reactions: which targets this edge covers
    check_dst: str | None = None  # table whose key the destination must be


EDGES = (
    EdgeSpec("friends_with", "FRIENDS_WITH", "friends", "User", "user_id", "User", "friend_id", "created_at"),
    EdgeSpec("posted", "POSTED", "posts", "User", "user_id", "Post", "post_id", "created_at"),
    EdgeSpec("member_of", "MEMBER_OF", "group_members", "User", "user_id", "Community", "community_id", "joined_at"),
    EdgeSpec("commented", "COMMENTED", "comments", "User", "user_id", "Comment", "comment_id", "created_at"),
    EdgeSpec("on", "ON", "comments", "Comment", "comment_id", "Post", "post_id"),
    EdgeSpec(
        "reacted_post", "REACTED", "reactions", "User", "user_id", "Post", "target_id", "created_at",
        reaction=True, target_type="post", check_dst="posts",
    ),
    EdgeSpec(
        "reacted_comment", "REACTED", "reactions", "User", "user_id", "Comment", "target_id", "created_at",
        reaction=True, target_type="comment", check_dst="comments",
    ),
    EdgeSpec("pinned", "PINNED", "pinned_posts", "Community", "community_id", "Post", "post_id"),
    EdgeSpec("attached_to", "ATTACHED_TO", "media", "Media", "media_id", "Post", "attached_to_post"),
)
EDGE_BY_NAME = {e.name: e for e in EDGES}


def edges(tables: dict[str, DataFrame], name: str, distinct: bool = True) -> DataFrame:
    """Edges of one kind: ``src``, ``dst`` and the edge's properties, distinct by default.

    Endpoints implied by a foreign key of the source table are not checked
    again; a reaction's target is semi-joined against the target's table.
    """
    spec = EDGE_BY_NAME[name]
    df = drop_incomplete(tables[spec.table])
    if spec.target_type:
        df = df.filter(F.col("target_type") == spec.target_type)
    if spec.check_dst:
        target_key = BY_TABLE[spec.check_dst].key[0]
        targets = tables[spec.check_dst].select(F.col(target_key).alias(spec.dst))
        df = df.join(targets, on=spec.dst, how="left_semi")
    cols = [F.col(spec.src).alias("src"), F.col(spec.dst).alias("dst")]
    if spec.reaction:
        cols.append(F.col("reaction"))
    if spec.time:
        cols.append(F.col(spec.time))
    out = df.select(*cols)
    return out.distinct() if distinct else out


def edge_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every projected edge in the stored shape ``rel, src_label, src, dst_label, dst, reaction, ts``.

    Not deduplicated per kind: the merge removes repeats once, over all kinds.
    """
    parts = []
    for spec in EDGES:
        e = edges(tables, spec.name, distinct=False)
        parts.append(
            e.select(
                F.lit(spec.rel).alias("rel"),
                F.lit(spec.src_label).alias("src_label"),
                "src",
                F.lit(spec.dst_label).alias("dst_label"),
                "dst",
                (F.col("reaction") if spec.reaction else F.lit(None).cast("string")).alias("reaction"),
                (F.col(spec.time) if spec.time else F.lit(None).cast("timestamp")).alias("ts"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


EDGE_COLUMNS = ("rel", "src_label", "src", "dst_label", "dst", "reaction", "ts")


def merge_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored edges unchanged, plus each distinct new edge not already stored.

    Identity is the whole row with NULLs equal to each other (a friendship
    without a time matches another without one). The anti join is an
    equi-join on all seven columns, so it shuffles rather than broadcasting a
    graph that grows with the data.
    """
    old = old.select(*EDGE_COLUMNS)
    fresh = new.select(*EDGE_COLUMNS).distinct()
    cond = [fresh[c].eqNullSafe(old[c]) for c in EDGE_COLUMNS]
    added = fresh.join(old, on=cond, how="left_anti")
    return old.unionByName(added)


NODE_COLUMNS = ("label", "node_id", "props", "created_at")


def merge_vertices(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert nodes by (label, node_id).

    Properties given by the new node replace the stored ones; stored keys it
    does not give are kept. ``created_at`` is the new one when present.
    """
    o = old.select(*NODE_COLUMNS).alias("o")
    n = new.select(*NODE_COLUMNS).alias("n")
    joined = o.join(
        n, (F.col("o.label") == F.col("n.label")) & (F.col("o.node_id") == F.col("n.node_id")), "full_outer"
    )
    new_keys = F.map_keys(F.col("n.props"))
    kept = F.map_filter(F.col("o.props"), lambda k, v: ~F.array_contains(new_keys, k))
    props = (
        F.when(F.col("n.props").isNull(), F.col("o.props"))
        .when(F.col("o.props").isNull(), F.col("n.props"))
        .otherwise(F.map_concat(kept, F.col("n.props")))
    )
    return joined.select(
        F.coalesce("n.label", "o.label").alias("label"),
        F.coalesce("n.node_id", "o.node_id").alias("node_id"),
        props.alias("props"),
        F.coalesce("n.created_at", "o.created_at").alias("created_at"),
    )


def node_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Nodes that are missing from the stored graph, extra in it, or stale: ``change, label, node_id``.

    A stored node is stale if an expected property is absent or different;
    further properties don't matter. Repeated stored nodes give one row.
    """
    s = stored.select("label", "node_id", F.col("props").alias("old"), F.lit(True).alias("is_stored"))
    e = expected.select("label", "node_id", F.col("props").alias("new"), F.lit(True).alias("is_expected"))
    differs = F.exists(
        F.map_entries("new"), lambda p: ~F.try_element_at(F.col("old"), p["key"]).eqNullSafe(p["value"])
    )
    change = (
        F.when(F.col("is_stored").isNull(), F.lit("missing"))
        .when(F.col("is_expected").isNull(), F.lit("extra"))
        .when(F.col("old").isNull() | differs, F.lit("stale"))
    )
    found = s.join(e, ["label", "node_id"], "full_outer").select(change.alias("change"), "label", "node_id")
    return found.filter(F.col("change").isNotNull()).distinct()


def edge_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Edges on one side only, with ``change`` (missing or extra); NULLs equal each other, repeats count once.

    One aggregation over both sides takes the place of two anti joins.
    """
    sides = stored.select(*EDGE_COLUMNS, F.lit(True).alias("is_stored")).unionByName(
        expected.select(*EDGE_COLUMNS, F.lit(False).alias("is_stored"))
    )
    found = sides.groupBy(*EDGE_COLUMNS).agg(F.bool_or("is_stored").alias("old"), F.bool_and("is_stored").alias("only_old"))
    change = F.when(~F.col("old"), F.lit("missing")).when(F.col("only_old"), F.lit("extra"))
    return found.select(change.alias("change"), *EDGE_COLUMNS).filter(F.col("change").isNotNull())


def drift(old_nodes: DataFrame, old_edges: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every difference between the stored graph and the one the detail tables give.

    PinnedPost nodes are left out on both sides. For a node, ``src_label`` and
    ``src`` hold its label and id and the other edge columns are NULL.
    """
    nodes_ = node_drift(old_nodes.filter(F.col("label") != "PinnedPost"), vertices(tables)).select(
        F.lit("node").alias("kind"), "change", F.col("label").alias("src_label"), F.col("node_id").alias("src")
    )
    edges_ = edge_drift(old_edges, edge_rows(tables)).select(F.lit("edge").alias("kind"), "change", *EDGE_COLUMNS)
    return edges_.unionByName(nodes_, allowMissingColumns=True)

"""Graph jobs: nodes and edges projected from the detail tables, and merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.operators import graph as G
from agora.plans.detail import detail_load
from agora.session import job, scratch_path
from agora.sources.stream import read_table


def _tables(spark, root):
    return detail_load(spark, root).tables()


@job
def nodes_user(spark, root):
    """User nodes with name and creation time."""
    return G.nodes(_tables(spark, root), "User")


@job
def nodes_post(spark, root):
    """Post nodes with author, text and creation time."""
    return G.nodes(_tables(spark, root), "Post")


@job
def nodes_comment(spark, root):
    """Comment nodes with post, author, text and creation time."""
    return G.nodes(_tables(spark, root), "Comment")


@job
def nodes_community(spark, root):
    """Community nodes with title and creation time."""
    return G.nodes(_tables(spark, root), "Community")


@job
def nodes_media(spark, root):
    """Media nodes with type, url, post and creation time."""
    return G.nodes(_tables(spark, root), "Media")


@job
def nodes_pinned_post(spark, root):
    """PinnedPost nodes keyed by community and post together."""
    return G.pinned_post_nodes(_tables(spark, root))


@job
def nodes_reaction(spark, root):
    """Reaction nodes, dangling targets included."""
    return G.nodes(_tables(spark, root), "Reaction")


def _edges(spark, root, name):
    return G.edges(_tables(spark, root), name)


@job
def edges_friends_with(spark, root):
    """Directed FRIENDS_WITH edges, one per accepted friendship row."""
    return _edges(spark, root, "friends_with")


@job
def edges_posted(spark, root):
    """POSTED edges from author to post."""
    return _edges(spark, root, "posted")


@job
def edges_member_of(spark, root):
    """MEMBER_OF edges from user to community with the join time."""
    return _edges(spark, root, "member_of")


@job
def edges_commented(spark, root):
    """COMMENTED edges from author to comment."""
    return _edges(spark, root, "commented")


@job
def edges_on(spark, root):
    """ON edges from comment to its post."""
    return _edges(spark, root, "on")


@job
def edges_reacted_post(spark, root):
    """REACTED edges from user to an existing post; reactions differing only in id make one edge."""
    return _edges(spark, root, "reacted_post")


@job
def edges_reacted_comment(spark, root):
    """REACTED edges from user to an existing comment."""
    return _edges(spark, root, "reacted_comment")


@job
def edges_pinned(spark, root):
    """PINNED edges from community to post."""
    return _edges(spark, root, "pinned")


@job
def edges_attached_to(spark, root):
    """ATTACHED_TO edges from media to post."""
    return _edges(spark, root, "attached_to")


@job
def merge_edges(spark, root):
    """The stored edges plus every projected edge not stored yet."""
    return G.merge_edges(read_table(spark, root, "graph_edges"), G.edge_rows(_tables(spark, root)))


@job
def merge_vertices(spark, root):
    """The stored nodes upserted with every projected node."""
    return G.merge_vertices(read_table(spark, root, "graph_nodes"), G.vertices(_tables(spark, root)))


@job
def graph_drift(spark, root):
    """Nodes and edges that the stored graph lacks, has too many, or holds out of date."""
    return G.drift(read_table(spark, root, "graph_nodes"), read_table(spark, root, "graph_edges"), _tables(spark, root))


@job
def dds_to_graph(spark, root, target=None):
    """Project the detail tables into the graph, merge into the stored graph and write it.

    The merged nodes and edges are written as new tables under ``target``
    (a fresh folder under the checkpoint root by default), never over the
    stored graph being read. Returns element counts per label and type,
    before and after the merge.
    """
    tables = _tables(spark, root)
    old_nodes = read_table(spark, root, "graph_nodes")
    old_edges = read_table(spark, root, "graph_edges")
    target = target or scratch_path(spark, "graph")
    nodes = G.vertices(tables).unionByName(G.pinned_post_vertices(tables))
    G.merge_vertices(old_nodes, nodes).write.mode("error").parquet(f"{target}/graph_nodes")
    G.merge_edges(old_edges, G.edge_rows(tables)).write.mode("error").parquet(f"{target}/graph_edges")
    new_nodes = spark.read.parquet(f"{target}/graph_nodes")
    new_edges = spark.read.parquet(f"{target}/graph_edges")

    def counts(df, col, kind, state):
        return df.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias(state)).withColumn(
            "kind", F.lit(kind)
        )

    before = counts(old_nodes, "label", "node", "before").unionByName(counts(old_edges, "rel", "edge", "before"))
    after = counts(new_nodes, "label", "node", "after").unionByName(counts(new_edges, "rel", "edge", "after"))
    return before.join(after, ["kind", "name"], "full_outer").select(
        "kind",
        "name",
        F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("after", F.lit(0)).alias("after"),
    )

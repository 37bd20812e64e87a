"""Graph projection and merges agree with the reference SQL; merges are idempotent."""

import pytest
from pyspark.sql import functions as F

from agora.operators import graph as G
from agora.plans import detail, graph, graph_sql
from agora.sources.stream import read_table
from tests.oracle import assert_same, duck

NAMES = [
    "nodes_user",
    "nodes_post",
    "nodes_comment",
    "nodes_community",
    "nodes_media",
    "nodes_pinned_post",
    "nodes_reaction",
    "edges_friends_with",
    "edges_posted",
    "edges_member_of",
    "edges_commented",
    "edges_on",
    "edges_reacted_post",
    "edges_reacted_comment",
    "edges_pinned",
    "edges_attached_to",
    "merge_edges",
    "merge_vertices",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_graph_matches_sql(spark, sf001, con, name):
    df = getattr(graph, name)(spark, sf001)
    assert_same(df, con, getattr(graph_sql, f"{name.upper()}_SQL"), name)


def test_merges_are_idempotent(spark, sf001):
    tables = detail.detail_load(spark, sf001).tables()
    old_nodes = read_table(spark, sf001, "graph_nodes")
    old_edges = read_table(spark, sf001, "graph_edges")
    new_nodes, new_edges = G.vertices(tables), G.edge_rows(tables)
    once_n = G.merge_vertices(old_nodes, new_nodes)
    twice_n = G.merge_vertices(once_n, new_nodes)

    def comparable(df):
        return df.withColumn("props", F.array_sort(F.map_entries("props")))

    a, b = comparable(once_n), comparable(twice_n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    once_e = G.merge_edges(old_edges, new_edges)
    twice_e = G.merge_edges(once_e, new_edges)
    assert once_e.count() == twice_e.count()


def test_reactions_differing_only_in_id_make_one_edge(spark):
    rows = [
        ("r1", "u1", "post", "p1", "like", "2024-03-01 10:00:00"),
        ("r2", "u1", "post", "p1", "like", "2024-03-01 10:00:00"),
        ("r3", "u1", "post", "missing", "like", "2024-03-01 10:00:00"),
    ]
    reactions = spark.createDataFrame(
        rows, "reaction_id string, user_id string, target_type string, target_id string, reaction string, c string"
    ).selectExpr("*", "CAST(c AS timestamp) AS created_at").drop("c")
    posts = spark.createDataFrame([("p1", "u1", "t", None)], "post_id string, user_id string, text string, created_at timestamp")
    tables = {"reactions": reactions, "posts": posts}
    assert G.edges(tables, "reacted_post").count() == 1
    assert G.nodes(tables, "Reaction").count() == 3

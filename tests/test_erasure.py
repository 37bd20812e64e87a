"""Erased users leave every layer, and a load from what is left doesn't bring them back."""

from pyspark.sql import functions as F

from agora.operators.deletion import cascade, removed_keys
from agora.operators.detail import DetailLoad
from agora.plans import maintenance
from agora.sources.stream import stream_events
from agora.specs import SPECS


def test_load_from_the_remaining_events_gives_the_remaining_rows(spark, sf0001, tmp_path):
    target = str(tmp_path / "out")
    erased = maintenance.erase_users(spark, sf0001, target)
    assert {r.source for r in erased.select("source").distinct().collect()} == {"stream", "bucket"}
    asked = spark.read.parquet(f"{sf0001}/deletion_requests.parquet").select("user_id").distinct()
    raw = spark.read.parquet(f"{target}/raw")
    # At equal times the stream comes first; its topics don't sort before bucket names by themselves.
    topic = F.concat(F.when(F.col("source") == "stream", "0").otherwise("1"), "topic")
    records = raw.select(topic.alias("topic"), "kafka_partition", "kafka_offset", "kafka_ts", F.col("event_json").alias("value"))
    again = DetailLoad(stream_events(records).cache())
    for spec in SPECS:
        left = spark.read.parquet(f"{target}/dds/{spec.table}")
        loaded = again.table(spec.table)
        assert left.count() > 0
        assert left.exceptAll(loaded).isEmpty() and loaded.exceptAll(left).isEmpty(), spec.table
    users = spark.read.parquet(f"{target}/dds/users")
    assert users.join(asked, "user_id", "left_semi").isEmpty()
    nodes, edges = (spark.read.parquet(f"{target}/{name}") for name in ("graph_nodes", "graph_edges"))
    known = spark.read.parquet(f"{sf0001}/graph_nodes.parquet").where("label = 'User'").select(F.col("node_id").alias("user_id"))
    gone = asked.join(known, "user_id").select(F.col("user_id").alias("node_id"))
    assert nodes.where("label = 'User'").join(gone, "node_id", "left_semi").isEmpty()
    assert edges.where("src_label = 'User'").join(gone, F.col("src") == F.col("node_id"), "left_semi").isEmpty()


def test_removed_keys_are_those_that_the_cascade_takes_away_each_once(spark):
    keys = {
        "users": [("u1",), ("u2",)], "communities": [("c1",)], "posts": [("p1", "u1"), ("p2", "u2")],
        "comments": [("k1", "p1", "u1"), ("k2", "p1", "u2"), ("k3", "p2", "u1"), ("k4", "p2", "u2")],
        "media": [("m1", "p1"), ("m2", "p2")], "group_members": [("c1", "u1"), ("c1", "u2")],
        "pinned_posts": [("c1", "p1"), ("c1", "p2")], "friends": [("u1", "u2"), ("u2", "u1"), ("u2", "u3")],
        "likes": [("l1", "u1"), ("l2", "u2")], "reactions": [("r1", "u1"), ("r2", "u2")],
    }
    columns = {"posts": "post_id string, user_id string", "comments": "comment_id string, post_id string, user_id string", "media": "media_id string, attached_to_post string"}
    columns |= {"likes": "like_id string, user_id string", "reactions": "reaction_id string, user_id string"}
    tables = {s.table: spark.createDataFrame(keys[s.table], columns.get(s.table, ", ".join(f"{k} string" for k in s.key))) for s in SPECS}
    deleted = spark.createDataFrame([("u1",)], "user_id string")
    removed = sorted(tuple(r) for r in removed_keys(tables, deleted).collect())
    left = cascade(tables, deleted)
    gone = []
    for s in SPECS:
        for r in tables[s.table].select(*s.key).exceptAll(left[s.table].select(*s.key)).collect():
            gone.append((s.type, r[0], r[1] if len(s.key) > 1 else ""))
    assert removed == sorted(gone)
    assert [k for entity, k, _ in removed if entity == "comment"] == ["k1", "k2", "k3"]

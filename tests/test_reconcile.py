"""Bucket events compared with the stream, over made-up events."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from agora.operators.detail import DetailLoad
from agora.operators.reconcile import lost_events
from agora.plans import detail
from agora.session import written
from agora.sources.stream import decode_records


def user(name, at="2024-03-01 10:00:00", key="u1", **more):
    return json.dumps({"type": "user", "user_id": key, "name": name, "created_at": at, **more})


def test_events_the_stream_lost_or_contradicts(spark, tmp_path):
    at = [datetime(2024, 3, day) for day in range(1, 6)]
    stream = [user("Ada"), user("Eve", key="u2"), "broken {", user("Bo", at="never", key="u3")]
    rows = [("users", 0, i, at[0], v) for i, v in enumerate(stream)]
    same = user("Ada", at="2024-03-01T12:00:00+02:00", client="app").replace("Ada", "\\u0041da")
    objects = [
        ("b", "late", at[3], f"[{same}, {user('Eva', key='u2')}, {user('Cy', key='u4')}]"),
        ("b", "early", at[1], f"{user('Cy', key='u4')}\n{user('Bo', key='u3')}\n{user('Di', at='', key='u5')}"),
        ("b", "pair", at[2], json.dumps({"type": "friend", "user_id": "u1", "friend_id": "u1", "created_at": "2024-03-01 10:00:00"})),
    ]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string").write.parquet(f"{tmp_path}/event_stream.parquet")
    table = spark.createDataFrame(objects, "bucket string, object_key string, last_modified timestamp, content string")
    table.filter("object_key <> 'late'").write.parquet(f"{tmp_path}/landing_objects.parquet")
    table.filter("object_key = 'late'").write.parquet(f"{tmp_path}/outage_objects.parquet")
    found = {(r.entity, r.key_1, r.fields["name"], r.status, r.first_modified) for r in detail.reconcile_sources(spark, str(tmp_path)).collect()}
    assert found == {("user", "u2", "Eva", "different", at[3]), ("user", "u4", "Cy", "missing", at[1]), ("user", "u3", "Bo", "missing", at[1])}


def test_the_stream_is_passed_over_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    def records(*values):
        rows = [("users", 0, i, datetime(2024, 3, 1), v) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")

    stream = records(user("Ada"), user("Eve", key="u2"), user("Bo", at="never", key="u3"))
    bucket = written(decode_records(records(user("Ada"), user("Eva", key="u2"), user("Bo", key="u3"))), str(tmp_path / "bucket"))
    found = lost_events(decode_records(stream.withColumn("value", F.udf(read)("value"))), bucket).collect()
    assert {(r.key_1, r.status) for r in found} == {("u2", "different"), ("u3", "missing")}
    assert reads.value == 3


def test_records_are_stored_before_they_are_filtered(spark, sf0001, tmp_path):
    events = detail.all_events(spark, sf0001, str(tmp_path / "events"))
    stored = spark.read.parquet(str(tmp_path / "events"))
    assert stored.filter("entity IS NULL").count() > 0
    assert events.count() == stored.filter("entity IS NOT NULL").count() > 0


def test_failed_events_are_stored_once(spark, sf0001):
    kept = []

    def keep(name, df):
        kept.append(name)
        return df

    load = DetailLoad(detail.staged_events(spark, sf0001), keep=keep)
    rejected = load.rejected()
    assert load.rejected().count() == rejected.count() > 0
    assert kept.count("failed") == 1 and len(kept) == len(set(kept))

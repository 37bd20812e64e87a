"""Ingestion, maintenance, deletion, backfill and stream jobs against reference SQL and plain Python."""

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from agora.plans import backfill, detail, detail_sql, ingest, jobs_sql, maintenance, marts_sql, publish, streams
from agora.specs import EVENT_TYPES
from tests.oracle import assert_same, duck

SQL_CASES = [
    (ingest.unprocessed_objects, jobs_sql.UNPROCESSED_OBJECTS_SQL),
    (ingest.ingest_report, jobs_sql.INGEST_REPORT_SQL),
    (maintenance.latest_by_key, jobs_sql.LATEST_BY_KEY_SQL),
    (maintenance.conform_mart, jobs_sql.CONFORM_MART_SQL),
    (maintenance.compact_table, jobs_sql.COMPACT_TABLE_SQL),
    (maintenance.replace_days, jobs_sql.REPLACE_DAYS_SQL),
    (maintenance.user_deletion_cascade, jobs_sql.USER_DELETION_CASCADE_SQL),
    (maintenance.deletion_impact, jobs_sql.DELETION_IMPACT_SQL),
    (backfill.daily_marts_backfill, marts_sql.DAILY_PLATFORM_STATS_SQL),
    (backfill.late_data_rebuild, jobs_sql.LATE_DATA_REBUILD_SQL),
    (detail.raw_to_dds, detail_sql.RAW_TO_DDS_SQL),
    (streams.incremental_dds_stream, detail_sql.DDS_POSTS_SQL),
    (streams.streaming_activity_counts, jobs_sql.STREAMING_ACTIVITY_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql, job.__name__)


def _python_elements(content):
    """Elements of one object by the plain-Python reading of the payload rules."""
    try:
        doc = json.loads(content)
        if isinstance(doc, list):
            return "array", doc
        if isinstance(doc, dict):
            return "object", [doc]
    except ValueError:
        pass
    out = []
    for line in content.split("\n"):
        line = line.strip(" ")
        if not line:
            continue
        try:
            out.append(json.loads(line))
        except ValueError:
            continue
    return "lines", out


def _is_event(e):
    return isinstance(e, dict) and isinstance(e.get("type"), str) and e["type"] in EVENT_TYPES


def _landing(sf_dir):
    con = duckdb.connect()
    return con.sql(f"SELECT object_key, content FROM '{sf_dir}/landing_objects.parquet'").fetchall()


def test_explode_payloads_matches_python(spark, sf001):
    want = set()
    for key, content in _landing(sf001):
        kind, elements = _python_elements(content)
        for i, e in enumerate(elements):
            want.add((key, kind, i, json.dumps(e, sort_keys=True), _is_event(e)))
    got = {
        (r.object_key, r.kind, r.position, json.dumps(json.loads(r.element_json), sort_keys=True), r.is_event)
        for r in ingest.explode_payloads(spark, sf001).collect()
    }
    assert got == want


def test_objects_to_raw_lands_events_of_new_objects(spark, sf001):
    con = duckdb.connect()
    seen = {
        r[0]
        for r in con.sql(
            f"SELECT object_key FROM '{sf001}/object_ledger.parquet' WHERE storage = 'minio'"
        ).fetchall()
    }
    want = set()
    for key, content in _landing(sf001):
        if key in seen:
            continue
        _, elements = _python_elements(content)
        for i, e in enumerate(elements):
            if _is_event(e):
                want.add((e["type"], key, i, json.dumps(e, sort_keys=True)))
    got = {
        (r.entity, r.object_key, r.position, json.dumps(json.loads(r.event_json), sort_keys=True))
        for r in ingest.objects_to_raw(spark, sf001).collect()
    }
    assert got == want


def test_mark_processed_adds_each_new_name_once(spark, sf001):
    old = spark.read.parquet(os.path.join(sf001, "object_ledger.parquet"))
    new = ingest.mark_processed(spark, sf001)
    report = ingest.ingest_report(spark, sf001)
    processed = {r.object_key for r in report.filter("status = 'processed'").collect()}
    top = old.agg(F.max("id")).first()[0]
    added = new.join(old.select("id"), "id", "left_anti").collect()
    assert {r.object_key for r in added} == processed
    assert all(r.id > top and r.etag == r.object_key and r.storage == "minio" for r in added)
    assert new.count() == old.count() + len(added)
    assert new.select("storage", "object_key").distinct().count() == new.count()


def test_published_events_read_back_as_the_same_tables(spark, sf001, tmp_path):
    from agora.operators.detail import DetailLoad
    from agora.sources.stream import decode_records

    records = publish.publish_events(spark, sf001).select(
        "topic",
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(dt.datetime(2024, 5, 1)).cast("timestamp").alias("kafka_ts"),
        "value",
    )
    path = str(tmp_path / "published")
    records.write.parquet(path)
    events = decode_records(spark.read.parquet(path)).filter("entity IS NOT NULL").drop("reason")
    again = DetailLoad(events)
    original = detail.detail_load(spark, sf001)
    for table in ("users", "posts", "comments", "media", "friends", "reactions", "pinned_posts"):
        a, b = again.table(table), original.table(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_export_batch_holds_one_days_object_events(spark, sf001):
    rows = publish.export_batch(spark, sf001).collect()
    assert rows and all(r.object_key.startswith("batch_2024-03-01_") for r in rows)
    types = {json.loads(r.value)["type"] for r in rows}
    assert types <= {"community", "group_member", "media", "pinned_post"}


def test_stream_to_raw_lands_every_event_record(spark, sf001, con):
    got = streams.stream_to_raw(spark, sf001).drop("loaded_at")
    sql = detail_sql.ROUTE_EVENTS_SQL.replace(
        "SELECT topic, entity, count(*) AS records FROM ev GROUP BY topic, entity",
        "SELECT entity, topic, kafka_partition, kafka_offset, kafka_ts, "
        "(SELECT value FROM event_stream s WHERE s.topic = ev.topic AND s.kafka_partition = ev.kafka_partition "
        "AND s.kafka_offset = ev.kafka_offset) AS event_json FROM ev",
    )
    assert_same(got, con, sql, "stream_to_raw")


def test_backfill_rerun_leaves_one_set_of_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    backfill.daily_marts_backfill(spark, sf001, "2024-03-01", "2024-03-10", target=target)
    backfill.daily_marts_backfill(spark, sf001, "2024-03-05", "2024-03-12", target=target)
    stored = spark.read.parquet(f"{target}/daily_platform_stats")
    assert stored.count() == 12 and stored.select("dt").distinct().count() == 12
    single = backfill.daily_marts_backfill(spark, sf001, "2024-03-07", "2024-03-07", target=str(tmp_path / "one"))
    a = stored.filter("dt = DATE'2024-03-07'").select(*single.columns)
    assert a.exceptAll(single).count() == 0 and single.exceptAll(a).count() == 0


def test_second_detail_load_changes_nothing(spark, sf001, tmp_path):
    from agora.specs import SPECS

    target = str(tmp_path / "dds")
    first = {r.entity: (r.ok, r.errors) for r in detail.raw_to_dds(spark, sf001, target=target).collect()}
    before = {s.table: spark.read.parquet(f"{target}/{s.table}").count() for s in SPECS}
    rejects = spark.read.parquet(f"{target}/_rejected").count()
    detail.raw_to_dds(spark, sf001, target=target)
    after = {s.table: spark.read.parquet(f"{target}/{s.table}").count() for s in SPECS}
    assert before == after
    assert spark.read.parquet(f"{target}/_rejected").count() == rejects
    assert sum(ok + err for ok, err in first.values()) > 0

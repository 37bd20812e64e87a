"""Loads that stop halfway or run twice, inputs in several files, and tables as written."""

import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agora.functions.json import ONLY_STRINGS, parse_object, string_fields
from agora.functions.times import parse_event_time
from agora.operators import detail as D
from agora.operators import tables
from agora.plans import detail, graph, ingest, maintenance, marts, publish, streams
from agora.sources.objects import payload_elements, read_bucket
from agora.sources.stream import stream_events
from agora.specs import SPECS


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def in_files(spark, sf0001, tmp_path_factory):
    """The smallest tables, with the stream as a folder of three files."""
    root = tmp_path_factory.mktemp("tables")
    spark.read.parquet(f"{sf0001}/event_stream.parquet").repartition(3).write.parquet(f"{root}/event_stream.parquet")
    return str(root)


def test_streams_read_every_file_of_a_folder(spark, sf0001, in_files):
    landed = streams.stream_to_raw(spark, in_files).drop("loaded_at")
    assert same(landed, streams.stream_to_raw(spark, sf0001).drop("loaded_at"))
    assert same(streams.stream_restart_resume(spark, in_files), landed)
    assert same(streams.incremental_dds_stream(spark, in_files), detail.dds_posts(spark, sf0001))


def test_interrupted_detail_load_is_finished_by_the_next(spark, sf0001, tmp_path, monkeypatch):
    whole = detail.raw_to_dds(spark, sf0001, target=str(tmp_path / "whole"))
    target, added, calls = str(tmp_path / "stopped"), D.DetailLoad.added, []

    def stops(self, table):
        calls.append(table)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return added(self, table)

    monkeypatch.setattr(D.DetailLoad, "added", stops)
    with pytest.raises(KeyboardInterrupt):
        detail.raw_to_dds(spark, sf0001, target=target)
    monkeypatch.undo()
    assert same(detail.raw_to_dds(spark, sf0001, target=target), whole)
    for name in [*(s.table for s in SPECS), "_rejected"]:
        assert same(spark.read.parquet(f"{target}/{name}"), spark.read.parquet(f"{tmp_path}/whole/{name}")), name


def test_events_accepted_later_leave_the_quarantine(spark, tmp_path):
    at = "2024-03-05 10:11:12"
    post = json.dumps({"type": "post", "post_id": "p1", "user_id": "u1", "text": "made up", "created_at": at})
    user = json.dumps({"type": "user", "user_id": "u1", "name": "made up", "created_at": at})
    rows = [("posts", 0, 0, post), ("users", 0, 0, user), ("posts", 0, 1, '{"type": "post"}')]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string").withColumn("kafka_ts", F.lit(at).cast("timestamp"))
    target, held = str(tmp_path), []
    for part in (records.where("topic = 'posts'"), records):
        detail.load_detail(spark, stream_events(part), target)
        held.append(sorted((r.kafka_offset, r.reason) for r in spark.read.parquet(f"{target}/_rejected").collect()))
    assert held == [[(0, "parent"), (1, "field")], [(1, "field")]]


def test_object_load_repeats_nothing(spark, sf0001, tmp_path, monkeypatch):
    once = ingest.objects_to_raw(spark, sf0001).drop("loaded_at")
    work, entries = str(tmp_path), ingest.O.new_entries

    def stops(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest.O, "new_entries", stops)
    with pytest.raises(KeyboardInterrupt):  # after the raw rows, before the ledger
        ingest.objects_to_raw(spark, sf0001, work=work)
    monkeypatch.setattr(ingest.O, "new_entries", entries)
    for _ in range(2):
        assert same(ingest.objects_to_raw(spark, sf0001, work=work).drop("loaded_at"), once)
    report = spark.read.parquet(f"{work}/report")
    assert report.where("status = 'processed'").count() > 0
    assert report.count() == 2 * spark.read.parquet(f"{sf0001}/landing_objects.parquet").count()


@pytest.mark.parametrize("job", [marts.daily_platform_stats, marts.community_daily_stats, marts.social_graph_stats, marts.social_user_centrality])
def test_mart_days_are_replaced_whole(spark, sf0001, tmp_path, job):
    target = str(tmp_path)
    first = job(spark, sf0001, "2024-03-01", "2024-03-08", target=target).cache()
    assert first.count() > 0
    job(spark, sf0001, "2024-03-04", "2024-03-10", target=target)
    stored = spark.read.parquet(f"{target}/{job.__name__}").select(*first.columns)
    assert same(stored.where("dt <= DATE'2024-03-08'"), first)
    assert stored.where("dt > DATE'2024-03-08'").select("dt").distinct().count() == 2


def test_days_without_new_rows_are_cleared(spark, tmp_path):
    path, days = str(tmp_path / "mart"), tables.day_list("2024-03-01", "2024-03-03")
    rows = spark.createDataFrame([(d, f"user_{i}", i, 0.5) for i, d in enumerate(days)], tables.CENTRALITY_SCHEMA)

    def stored():
        return sorted((str(r.dt), r.user_id) for r in tables.read_partitioned(spark, path, tables.CENTRALITY_SCHEMA).collect())

    tables.replace_days(spark, path, rows.where("degree < 0"), days)
    assert stored() == []
    tables.replace_days(spark, path, rows, days)
    tables.replace_days(spark, path, rows.where("degree = 0").withColumn("user_id", F.lit("new")), days[:2])
    assert stored() == [("2024-03-01", "new"), ("2024-03-03", "user_2")]


def test_compacted_files_keep_the_order(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "scratch_path", lambda *_: str(tmp_path / "compacted"))
    maintenance.compact_table(spark, sf001)
    files = glob.glob(f"{tmp_path}/compacted/month=*/*.parquet")
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(["dt", "user_id"]).to_pylist()
        keys = [(r["dt"], r["user_id"]) for r in rows]
        assert keys == sorted(keys)


def test_text_after_a_closed_value_is_not_an_event(spark):
    texts = ['{"type":"x"}] junk', '{"type":"x"}] [{"b":2}', '{"type":"x"}}', '{"type":"x"', ' {"type":"a]b"} ', '{"type":"x"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_object(F.col("t"), ("type",)).isNotNull()).collect()
    assert [r[0] for r in rows] == [False, False, False, False, True, True]
    times = spark.createDataFrame([("2024-03-05 10:11:12\n",), ("2024-03-05 10:11:12",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time(F.col("t"))).collect()] == [True, False]


def test_element_text_is_kept(spark):
    texts = ['{"b": 1.50, "a": 2}', '[{"b": "x", "a": 2}, "s", null]', '{"b": 1.50}\nnot json\n 7 ']
    rows = spark.createDataFrame(enumerate(texts), "object_key int, content string")
    got = [(r.object_key, r.element_json.replace(" ", "")) for r in payload_elements(rows).orderBy("object_key", "position").collect()]
    assert got == [(0, '{"b":1.50,"a":2}'), (1, '{"b":"x","a":2}'), (1, '"s"'), (1, "null"), (2, '{"b":1.50}'), (2, "7")]


def test_exported_objects_read_back(spark, sf001, tmp_path):
    folder = str(tmp_path / "bucket")
    rows = publish.export_batch(spark, sf001, folder=folder).collect()
    back = payload_elements(read_bucket(spark, folder, "b")).collect()
    decode = lambda pairs: sorted((key, json.dumps(json.loads(value), sort_keys=True)) for key, value in pairs)
    assert rows and decode((r.object_key, r.value) for r in rows) == decode((r.object_key, r.element_json) for r in back)


def test_graph_stores_pinned_posts_once(spark, sf0001, tmp_path):
    graph.dds_to_graph(spark, sf0001, target=str(tmp_path))
    nodes = spark.read.parquet(f"{tmp_path}/graph_nodes")
    pins = nodes.where("label = 'PinnedPost'")
    assert pins.count() == detail.dds_pinned_posts(spark, sf0001).count() > 0
    assert nodes.select("label", "node_id").distinct().count() == nodes.count()


@pytest.mark.parametrize("job", [detail.dds_friends, detail.dds_group_members, detail.dds_pinned_posts, graph.edges_reacted_post, graph.edges_reacted_comment])
def test_hot_keys_are_shuffled_anew_after_the_last_join(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    last_join = next(i for i, line in enumerate(lines) if "Join" in line)
    above = lines[:last_join]
    shuffle = next(i for i, line in enumerate(above) if "Exchange hashpartitioning" in line)
    assert any("Aggregate" in line for line in above[:shuffle])


def test_only_strings_are_decoded_as_text(spark):
    # Made-up events: the first three take the short way, the others hold something else than strings.
    texts = {
        '{"type": "post", "text": "a\\u0041\\n"}': ("post", "aA\n"),
        '{"type": "x", "type": "post"}': ("post", None),
        '{"text": "' + "\\n" * 100_000 + '"}': (None, "\n" * 100_000),
        '{"type": "post", "text": 5}': ("post", None),
        '{"type": "post", "text": null, "more": [{"text": "b"}]}': ("post", None),
        '{"type": "post"} {"type": "post"}': None,
        '{"type": "\\x"}': None,
        '["type"]': None,
    }
    value = F.col("t")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", value.rlike(ONLY_STRINGS), string_fields(value, ("type", "text"))).collect()
    assert {r[0]: r[2] and tuple(r[2]) for r in rows} == texts
    assert [r[1] for r in rows] == [True] * 3 + [False] * 5

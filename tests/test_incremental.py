"""The incremental detail load: late parents wake what waits for them, and lookups read only the partitions they need."""

import pytest
from pyspark.sql import functions as F

from agora.operators.batches import acceptance
from agora.sources.stream import decode_records, read_records
from agora.specs import SPECS
from agora.streaming.incremental import IncrementalDetail


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.fixture(scope="module")
def cut():
    """Which of three batches a record arrives in."""
    days = ["2024-03-08", "2024-03-20"]
    return sum((F.col("kafka_ts") >= F.lit(d).cast("timestamp")).cast("int") for d in days)


@pytest.fixture(scope="module")
def loaded(spark, sf0001, cut, tmp_path_factory):
    load = IncrementalDetail(spark, str(tmp_path_factory.mktemp("incremental")))
    records = read_records(spark, sf0001)
    for number in (0, 1, 1, 2):  # a repeated batch changes nothing
        load.process(records.filter(cut == number), number)
    return load


def test_tables_equal_the_closed_form(spark, sf0001, cut, loaded):
    events = decode_records(read_records(spark, sf0001)).filter("entity IS NOT NULL").drop("reason").cache()
    accepted = acceptance(events, cut)
    for spec in SPECS:
        assert same(loaded.table(spec.table), accepted[spec.type].filter("won").select(*spec.fields)), spec.table
    late = accepted["comment"].filter("won AND accepted > arrival")
    assert late.count() > 0
    found = loaded.orphan_retries("comment").filter("accepted_dt IS NOT NULL")
    assert same(found.select("comment_id"), late.select("comment_id"))


def test_a_small_batch_reads_few_partitions(spark, sf0001, tmp_path, monkeypatch):
    load, plans, write = IncrementalDetail(spark, str(tmp_path), ("users", "posts")), [], IncrementalDetail._write

    def noted(self, df, *parts, by=("batch_id",)):
        plans.append((parts, df._jdf.queryExecution().executedPlan().toString()))
        write(self, df, *parts, by=by)

    monkeypatch.setattr(IncrementalDetail, "_write", noted)
    records = read_records(spark, sf0001)
    load.process(records, 0)
    plans.clear()
    load.process(records.filter("value LIKE '%\"post\"%'").limit(3), 1)
    lookup = next(plan for parts, plan in plans if parts == ("tables", "posts"))
    assert "SubqueryAdaptiveBroadcast dynamicpruning" in lookup


def test_few_files_hold_the_waiting_events_of_a_batch(spark, sf0001, tmp_path):
    load = IncrementalDetail(spark, str(tmp_path))
    load.process(read_records(spark, sf0001), 0)
    buckets = list((tmp_path / "waiting").glob("bucket=*/batch_id=0"))
    assert buckets and all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)

"""Jobs over a stream that has no records yet."""

import pytest

from agora.plans import detail, graph, marts, streams


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    spark.read.parquet(f"{sf0001}/event_stream.parquet").limit(0).write.parquet(f"{folder}/event_stream.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [detail.dds_comments, detail.load_report, graph.edges_on, streams.stream_to_raw, streams.retry_orphans])
def test_no_records_give_no_rows(spark, root, job):
    assert job(spark, root).collect() == []


def test_every_report_day_is_there(spark, root):
    rows = marts.daily_platform_stats(spark, root).collect()
    assert len(rows) == 45 and all(r.dau == r.mau == 0 for r in rows)


def test_stored_user_sets_start_empty(spark, root):
    rows = marts.stored_active_users(spark, root).collect()
    assert len(rows) == 45 and all(r.dau == r.wau == r.mau == 0 for r in rows)

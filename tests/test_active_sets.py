"""Stored daily user sets give exact counts from each day's own facts, also when facts come late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.operators import active_sets, marts

DAY = dt.date(2024, 3, 1)


def facts(spark, rows):
    """Made-up posts of ``(user, days after DAY)``; comments and reactions are empty."""
    at = F.expr(f"timestamp'{DAY} 12:00:00' + make_interval(0, 0, 0, days)")
    posts = spark.createDataFrame(rows, "user_id string, days int").select("user_id", at.alias("created_at"))
    return {"posts": posts, "comments": posts.limit(0), "reactions": posts.limit(0)}


def counts(rows):
    return [(r.dt, r.dau, r.wau, r.mau) for r in sorted(rows.collect(), key=lambda r: r.dt)]


@pytest.fixture(scope="module")
def history():
    # u0 comes daily, u1 weekly, u2 once; repeated rows and users first seen later are included.
    rows = [("u0", d) for d in range(40)] + [("u1", d) for d in range(0, 40, 7)] + [("u2", 3), ("u2", 3)]
    return rows + [(f"v{n}", 20 + n % 15) for n in range(300)]


def test_each_day_is_stored_from_its_own_facts(spark, tmp_path, history):
    folder, last = str(tmp_path), DAY + dt.timedelta(days=39)
    for days in (range(0, 35), range(35, 38), (38,), (39,), (39,)):
        own = facts(spark, [r for r in history if r[1] in days])
        active_sets.store_days(spark, own, folder, [DAY + dt.timedelta(days=d) for d in days])
    want = counts(marts.active_users(facts(spark, history), spark, DAY, last))
    assert counts(active_sets.count_active(spark, folder, DAY, last)) == want
    assert counts(active_sets.count_active(spark, folder, last, last)) == want[-1:]
    numbers = spark.read.parquet(f"{folder}/numbers")
    assert numbers.count() == numbers.select("user_id").distinct().count() == numbers.select("shard", "number").distinct().count() == 303


def test_late_and_withdrawn_facts_change_their_day_only(spark, tmp_path, history):
    folder, last = str(tmp_path), DAY + dt.timedelta(days=39)
    active_sets.store_days(spark, facts(spark, history), folder, [DAY + dt.timedelta(days=d) for d in range(40)])
    late = [r for r in history if r[1] not in (3, 30)] + [("w0", 3)]
    active_sets.store_days(spark, facts(spark, late), folder, [DAY + dt.timedelta(days=d) for d in (3, 30)])
    assert counts(active_sets.count_active(spark, folder, DAY, last)) == counts(marts.active_users(facts(spark, late), spark, DAY, last))


def test_no_facts_give_zeros(spark, tmp_path):
    active_sets.store_days(spark, facts(spark, []), str(tmp_path), [DAY])
    assert counts(active_sets.count_active(spark, str(tmp_path), DAY, DAY)) == [(DAY, 0, 0, 0)]


def test_large_shards_spread_over_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(active_sets, "SHARDS", 1)
    active_sets.store_days(spark, facts(spark, [(f"u{n}", n % 2) for n in range(70_000)]), str(tmp_path), [DAY, DAY + dt.timedelta(days=1)])
    second = DAY + dt.timedelta(days=1)
    assert counts(active_sets.count_active(spark, str(tmp_path), second, second)) == [(second, 35_000, 70_000, 70_000)]

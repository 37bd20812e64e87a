"""Marts agree with the reference SQL, and their laws hold."""

import pytest
from pyspark.sql import functions as F

from agora.operators import engagement
from agora.plans import marts, marts_sql
from tests.oracle import assert_same, duck

EXACT = [
    "daily_counts",
    "user_daily_activity",
    "dau",
    "wau",
    "mau",
    "stored_active_users",
    "interactions_per_post",
    "stickiness",
    "daily_platform_stats",
    "community_daily_stats",
    "community_members_daily",
    "friendships_as_of",
    "degree_by_user",
    "social_graph_stats",
    "social_user_centrality",
    "user_activation",
    "friend_recommendations",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", EXACT)
def test_mart_matches_sql(spark, sf001, con, name):
    df = getattr(marts, name)(spark, sf001)
    assert_same(df, con, getattr(marts_sql, f"{name.upper()}_SQL"), name)


def test_active_user_laws(spark, sf001):
    rows = marts.daily_platform_stats(spark, sf001).collect()
    assert len(rows) == 45
    for r in rows:
        assert r.dau <= r.wau <= r.mau
        assert 0.0 <= r.dau_wau_ratio <= 1.0 and 0.0 <= r.wau_mau_ratio <= 1.0


def test_approx_within_five_percent(spark, sf001):
    exact = {r.dt: r for r in marts.daily_platform_stats(spark, sf001).collect()}
    for r in marts.approx_active_users(spark, sf001).collect():
        e = exact[r.dt]
        for k in ("dau", "wau", "mau"):
            want, got = getattr(e, k), getattr(r, k)
            if want == 0:
                assert got == 0
            else:
                assert abs(got - want) <= 0.05 * want, (r.dt, k, got, want)


def test_graph_stats_non_decreasing(spark, sf001):
    rows = sorted(marts.social_graph_stats(spark, sf001).collect(), key=lambda r: r.dt)
    totals = [r.total_friendships for r in rows]
    assert totals == sorted(totals)


def test_degrees_sum_to_twice_friendships(spark, sf001):
    deg = marts.degree_by_user(spark, sf001).groupBy("dt").agg(F.sum("degree").alias("s"))
    stats = marts.social_graph_stats(spark, sf001)
    bad = deg.join(stats, "dt").filter(F.col("s") != 2 * F.col("total_friendships"))
    assert bad.count() == 0


def test_recommendations_over_blocks_of_friends(spark, monkeypatch):
    monkeypatch.setattr(engagement, "BLOCK_FRIENDS", 3)
    monkeypatch.setattr(engagement, "TASK_PAIRS", 20)
    pairs = {("a", f"b{i}") for i in range(12)} | {("b1", "b2"), ("b3", "c"), ("b4", "c"), ("c", "d")}
    friends = {}
    for a, b in pairs:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    expected = set()
    for u in friends:
        shared = {c: len(friends[u] & friends[c]) for c in friends if c != u and c not in friends[u] and friends[u] & friends[c]}
        best = sorted(shared, key=lambda c: (-shared[c], c))[:4]
        expected |= {(u, c, shared[c], i) for i, c in enumerate(best, 1)}
    found = engagement.recommendations(spark.createDataFrame(sorted(pairs), "user_a string, user_b string"), k=4)
    assert sorted(map(tuple, found.select("user_id", "candidate_id", "common_friends", "rank").collect())) == sorted(expected)

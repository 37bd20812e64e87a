"""Mart jobs over a warehouse folder, for a range of report days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.functions.times import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, as_date
from agora.operators import active_sets as A
from agora.operators import engagement as E
from agora.operators import marts as M
from agora.operators import tables as W
from agora.plans.detail import detail_load
from agora.plans.maintenance import WAREHOUSE_SCHEMAS
from agora.session import job, scratch_path


def _stored(spark, name, rows, first, last, target):
    """Replace the report days of a mart table under ``target`` by ``rows``; return them as written."""
    path = f"{target or scratch_path(spark, 'marts')}/{name}"
    schema = WAREHOUSE_SCHEMAS[name][0]
    W.replace_days(spark, path, W.conform(rows, schema), W.day_list(first, last))
    written = W.read_partitioned(spark, path, schema)
    return written.filter(F.col("dt").between(F.lit(as_date(first)), F.lit(as_date(last))))


def _tables(spark, root):
    return detail_load(spark, root).tables()


@job
def daily_counts(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Posts, comments and reactions created on each report day."""
    return M.daily_counts(_tables(spark, root), spark, first, last)


@job
def user_daily_activity(spark, root):
    """Per user and day, the posts, comments and reactions they authored."""
    return M.user_daily_activity(_tables(spark, root))


def _actives(spark, root, first, last):
    return M.active_users(_tables(spark, root), spark, first, last)


@job
def dau(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Distinct active users per report day."""
    return _actives(spark, root, first, last).select("dt", "dau")


@job
def wau(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Distinct active users in the seven days ending each report day."""
    return _actives(spark, root, first, last).select("dt", "wau")


@job
def mau(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Distinct active users in the thirty days ending each report day."""
    return _actives(spark, root, first, last).select("dt", "mau")


@job
def interactions_per_post(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """(comments + reactions) / posts of each report day, 0.0 without posts."""
    stats = M.daily_platform_stats(_tables(spark, root), spark, first, last)
    return stats.select("dt", "interactions_per_post")


@job
def stickiness(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """DAU / WAU and WAU / MAU per report day."""
    a = _actives(spark, root, first, last)
    return a.select(
        "dt",
        M.ratio(F.col("dau"), F.col("wau")).alias("dau_wau_ratio"),
        M.ratio(F.col("wau"), F.col("mau")).alias("wau_mau_ratio"),
    )


@job
def daily_platform_stats(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Write the platform mart's report days under ``target``, one row each, and return them."""
    rows = M.daily_platform_stats(_tables(spark, root), spark, first, last)
    return _stored(spark, "daily_platform_stats", rows, first, last, target)


@job
def community_daily_stats(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Write the community mart's report days, under the platform-wide id ``__all__``, and return them."""
    rows = M.community_daily_stats(_tables(spark, root), spark, first, last)
    return _stored(spark, "community_daily_stats", rows, first, last, target)


@job
def approx_active_users(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """DAU, WAU and MAU estimated from per-day sketches, for very large activity tables."""
    return M.approx_active_users(_tables(spark, root), spark, first, last)


@job
def stored_active_users(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, days=None, target=None):
    """Exact DAU, WAU and MAU from the daily user sets kept under ``target``, after storing those of ``days``.

    By default these are all days that the report range reads. Once they are stored, a
    new report day needs only its own facts: ``first=d, last=d, days=[d]``.
    """
    folder = f"{target or scratch_path(spark, 'marts')}/active_users"
    if days is None:
        days = W.day_list(as_date(first) - dt.timedelta(days=29), last)
    A.store_days(spark, _tables(spark, root), folder, days)
    return A.count_active(spark, folder, first, last)


def _pairs(spark, root):
    return M.friendships_as_of(detail_load(spark, root).table("friends"))


@job
def friendships_as_of(spark, root):
    """Undirected friendships with the first report day on which each counts."""
    return _pairs(spark, root)


@job
def degree_by_user(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Distinct friends of each befriended user on each report day."""
    return M.degree_by_user(_pairs(spark, root), first, last)


@job
def social_graph_stats(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Write average friends per befriended user and number of friendships per report day, and return them."""
    rows = M.social_graph_stats(_pairs(spark, root), spark, first, last)
    return _stored(spark, "social_graph_stats", rows, first, last, target)


@job
def social_user_centrality(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Write each befriended user's degree relative to that day's largest degree, and return the rows."""
    rows = M.social_user_centrality(M.degree_by_user(_pairs(spark, root), first, last))
    return _stored(spark, "social_user_centrality", rows, first, last, target)


@job
def community_members_daily(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Per community and report day: new members that day and members so far."""
    return M.community_members_daily(_tables(spark, root), spark, first, last)


@job
def posts_engagement_daily(spark, root, target=None):
    """Write comments and reactions received per post and day, every day of the input, and return them.

    The table is written under ``target``; each day with responses is replaced whole.
    Events are only ever added, so no day loses its last response.
    """
    path = f"{target or scratch_path(spark, 'marts')}/posts_engagement_daily"
    rows = E.post_engagement(_tables(spark, root)).hint("rebalance", "dt")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
    stored = spark.read.schema("post_id string, comments bigint, reactions bigint, dt date").parquet(path)
    return stored.select("dt", "post_id", "comments", "reactions")


@job
def retention_cohorts(spark, root):
    """Of the users first active in a week, how many are active in each later week."""
    return E.retention(_tables(spark, root))


@job
def user_influence(spark, root):
    """Every user's influence: responses count more from users who draw responses themselves."""
    tables = _tables(spark, root)
    return E.influence(spark, tables["users"], E.responses(tables))


@job
def user_activation(spark, root, days=7):
    """Per registration week, how many new users post, respond, make friends or join a community in their first ``days`` days."""
    return E.activation(_tables(spark, root), days)


@job
def friend_recommendations(spark, root, k=10):
    """People you may know: for each user, the ``k`` who share most friends with them and aren't friends yet."""
    return E.recommendations(_pairs(spark, root), k)

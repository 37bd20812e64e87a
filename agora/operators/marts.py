"""Daily marts: activity counts, exact and approximate active users, friendship degrees.

A report day ``d`` is the UTC day ``[d, d+1)``; its week is ``[d-6, d+1)`` and
its month ``[d-29, d+1)``. Every mart takes the report range as two dates, so
a single day and a backfill are the same plan.

Scale notes. Activity is reduced to distinct user-days before any window, so
a user who posts a million times costs at most one row per day. Rolling
distinct counts never use a window over all users: each user-day covers the
report days up to the user's next active day, so the spans never overlap and
a plain count per day is exact. Per-day maxima are joined back with a
broadcast whose size is bounded by the number of report days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.times import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, as_date, report_days

ALL_COMMUNITIES = "__all__"


def _d(value) -> Column:
    return F.lit(as_date(value))


def in_days(ts: Column, first, last) -> Column:
    """``ts`` within ``[first 00:00, last+1 00:00)`` UTC, as a pushable range filter."""
    return (ts >= _midnight(first)) & (ts < _midnight(as_date(last) + dt.timedelta(days=1)))


def _midnight(day) -> Column:
    """00:00 UTC of ``day`` as a timestamp literal, whatever the local zone of the Python process."""
    return F.lit(dt.datetime.combine(as_date(day), dt.time(), tzinfo=dt.timezone.utc))


def activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Authors of posts, comments and reactions at their creation time; likes never count."""
    parts = [
        tables[name].select("user_id", "created_at", F.lit(kind).alias("kind"))
        for name, kind in (("posts", "post"), ("comments", "comment"), ("reactions", "reaction"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fill_days(days: DataFrame, per_day: DataFrame, zeros: dict) -> DataFrame:
    """Left join per-day results onto the report days and fill the gaps.

    ``per_day`` has at most one row per report day, so its broadcast is bounded.
    """
    out = days.join(F.broadcast(per_day), "dt", "left")
    return out.fillna(zeros)


def daily_counts(tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, per_user=None) -> DataFrame:
    """Posts, comments and reactions created on each report day; empty days give zeros.

    Summed from the per-user daily table, which the platform mart shares with
    the active-user counts, so the facts are scanned and shuffled once.
    """
    per_user = per_user if per_user is not None else user_days(tables, first, last)
    per_day = (
        per_user.filter(F.col("dt").between(_d(first), _d(last)))
        .groupBy("dt")
        .agg(
            F.sum("posts").cast("bigint").alias("posts"),
            F.sum("comments").cast("bigint").alias("comments"),
            F.sum("reactions").cast("bigint").alias("reactions"),
        )
    )
    return fill_days(report_days(spark, first, last), per_day, {"posts": 0, "comments": 0, "reactions": 0})


def user_daily_activity(tables) -> DataFrame:
    """Per user and UTC day, the posts, comments and reactions they authored."""
    return (
        activity(tables)
        .groupBy(F.to_date("created_at").alias("dt"), "user_id")
        .agg(
            F.count_if(F.col("kind") == "post").alias("posts"),
            F.count_if(F.col("kind") == "comment").alias("comments"),
            F.count_if(F.col("kind") == "reaction").alias("reactions"),
        )
    )


def user_days(tables, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """Per-user activity counts for the days the report range reads (29 days of look-back included)."""
    first, last = as_date(first), as_date(last)
    lookback = first - dt.timedelta(days=29)
    act = activity(tables).filter(in_days(F.col("created_at"), lookback, last))
    return act.groupBy(F.to_date("created_at").alias("dt"), "user_id").agg(
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_if(F.col("kind") == "reaction").alias("reactions"),
    )


def active_users(tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, per_user=None) -> DataFrame:
    """Exact DAU, WAU and MAU for each report day.

    Distinct user-days from 29 days before the first report day (the
    per-user daily table, one row per user and day) are the only input to
    the window. A user-day ``u, a`` with the user's next active day
    ``n`` covers report days ``e`` in ``[a, min(a + 29, n - 1)]``: ``a`` is then
    the latest active day not after ``e``, so every (user, day) counted in a
    month appears once, and ``e - a`` tells whether it also counts in the day
    (0) and the week (at most 6).
    """
    first, last = as_date(first), as_date(last)
    per_user = per_user if per_user is not None else user_days(tables, first, last)
    active = per_user.select("user_id", F.col("dt").alias("day"))
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = active.withColumn("next_day", nxt)
    start = F.greatest(F.col("day"), _d(first))
    end = F.least(
        F.date_add("day", 29),
        F.coalesce(F.date_sub("next_day", 1), F.date_add("day", 29)),
        _d(last),
    )
    covered = spans.filter(start <= end).select(
        "day", F.explode(F.sequence(start, end)).alias("dt")
    )
    gap = F.datediff("dt", "day")
    per_day = covered.groupBy("dt").agg(
        F.count_if(gap == 0).alias("dau"),
        F.count_if(gap <= 6).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )
    return fill_days(report_days(spark, first, last), per_day, {"dau": 0, "wau": 0, "mau": 0})


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 or either is NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def daily_platform_stats(tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """The platform mart: counts, interactions per post, actives and stickiness per day."""
    per_user = user_days(tables, first, last)
    counts = daily_counts(tables, spark, first, last, per_user)
    actives = active_users(tables, spark, first, last, per_user)
    joined = counts.join(actives, "dt")
    return joined.select(
        "dt",
        F.col("posts").cast("bigint").alias("total_posts"),
        F.col("comments").cast("bigint").alias("total_comments"),
        F.col("reactions").cast("bigint").alias("total_reactions"),
        ratio(F.col("comments") + F.col("reactions"), F.col("posts")).alias("interactions_per_post"),
        F.col("dau").cast("bigint").alias("dau"),
        F.col("wau").cast("bigint").alias("wau"),
        F.col("mau").cast("bigint").alias("mau"),
        ratio(F.col("dau"), F.col("wau")).alias("dau_wau_ratio"),
        ratio(F.col("wau"), F.col("mau")).alias("wau_mau_ratio"),
    )


def community_daily_stats(tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """New memberships, posts, comments and reactions per day, under one community id.

    Posts carry no community, so the mart is platform-wide: ``community_id`` is
    always ``__all__``.
    """
    joins = tables["group_members"].select(
        "user_id", F.col("joined_at").alias("created_at"), F.lit("member").alias("kind")
    )
    act = activity(tables).unionByName(joins).filter(in_days(F.col("created_at"), first, last))
    per_day = act.groupBy(F.to_date("created_at").alias("dt")).agg(
        F.count_if(F.col("kind") == "member").alias("new_members"),
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_if(F.col("kind") == "reaction").alias("reactions"),
    )
    filled = fill_days(
        report_days(spark, first, last),
        per_day,
        {"new_members": 0, "posts": 0, "comments": 0, "reactions": 0},
    )
    return filled.select(
        "dt",
        F.lit(ALL_COMMUNITIES).alias("community_id"),
        *[F.col(c).cast("bigint").alias(c) for c in ("new_members", "posts", "comments", "reactions")],
    )


def approx_active_users(
    tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, lg_config_k: int = 14
) -> DataFrame:
    """DAU, WAU and MAU from per-day HyperLogLog sketches.

    One sketch per activity day (a few kilobytes however many users), then
    each report day unions the sketches of its trailing 1, 7 and 30 days. With
    ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    counts are exact and an empty window is 0.
    """
    first, last = as_date(first), as_date(last)
    lookback = first - dt.timedelta(days=29)
    sketches = (
        activity(tables)
        .filter(in_days(F.col("created_at"), lookback, last))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    start = F.greatest(F.col("day"), _d(first))
    end = F.least(F.date_add("day", 29), _d(last))
    spread = sketches.filter(start <= end).select(
        "day", "sketch", F.explode(F.sequence(start, end)).alias("dt")
    )
    gap = F.datediff("dt", "day")

    def estimate(cond: Column) -> Column:
        merged = F.hll_union_agg(F.when(cond, F.col("sketch")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint")

    per_day = spread.groupBy("dt").agg(
        estimate(gap == 0).alias("dau"), estimate(gap <= 6).alias("wau"), estimate(gap <= 29).alias("mau")
    )
    return fill_days(report_days(spark, first, last), per_day, {"dau": 0, "wau": 0, "mau": 0})


# --- friendship graph -------------------------------------------------------


def first_counting_day(ts: Column) -> Column:
    """The first report day whose cutoff ``d 23:59:59.000000`` is not before ``ts``."""
    return F.to_date(ts + F.expr("INTERVAL 999999 MICROSECONDS"))


def friendships_as_of(friends: DataFrame) -> DataFrame:
    """Unordered friendships with the first report day on which each counts.

    Both directions and repeats collapse into one pair; the earliest row of
    either direction decides. A partial ``min`` per pair before the shuffle
    keeps hot users (thousands of friends) cheap.
    """
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return friends.groupBy(a.alias("user_a"), b.alias("user_b")).agg(
        F.min(first_counting_day(F.col("created_at"))).alias("first_dt")
    )


def _pair_ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("user_a").alias("user_id"), "first_dt").unionByName(
        pairs.select(F.col("user_b").alias("user_id"), "first_dt")
    )


def degree_by_user(pairs: DataFrame, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """Distinct friends of each befriended user on each report day.

    New friends per (user, day) are summed into a running degree; each running
    value holds from its day until the user's next change, clipped to the
    report range, so the window sees at most one row per user and day.
    """
    first, last = as_date(first), as_date(last)
    new = (
        _pair_ends(pairs.filter(F.col("first_dt") <= _d(last)))
        .groupBy("user_id", "first_dt")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    w = Window.partitionBy("user_id").orderBy("first_dt")
    running = new.select(
        "user_id",
        "first_dt",
        F.sum("added").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("degree"),
        F.lead("first_dt").over(w).alias("next_dt"),
    )
    start = F.greatest(F.col("first_dt"), _d(first))
    end = F.least(F.coalesce(F.date_sub("next_dt", 1), _d(last)), _d(last))
    return running.filter(start <= end).select(
        F.explode(F.sequence(start, end)).alias("dt"), "user_id", F.col("degree").cast("bigint")
    )


def _cumulative_by_day(per_day: DataFrame, value: str, first, last) -> DataFrame:
    """Running total of ``value`` over report days; ``per_day`` has one row per first day."""
    start = F.greatest(F.col("first_dt"), _d(first))
    return (
        per_day.filter(F.col("first_dt") <= _d(last))
        .select(F.explode(F.sequence(start, _d(last))).alias("dt"), F.col(value))
        .groupBy("dt")
        .agg(F.sum(value).alias(value))
    )


def social_graph_stats(pairs: DataFrame, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """Average friends per befriended user and number of friendships, per report day.

    Needs no per-user rows: friendships and befriended users are both running
    counts by first day, and the average is ``2 * pairs / users``.
    """
    pair_days = pairs.groupBy("first_dt").agg(F.count(F.lit(1)).alias("pairs"))
    user_first = _pair_ends(pairs).groupBy("user_id").agg(F.min("first_dt").alias("first_dt"))
    user_days = user_first.groupBy("first_dt").agg(F.count(F.lit(1)).alias("users"))
    p = _cumulative_by_day(pair_days, "pairs", first, last)
    u = _cumulative_by_day(user_days, "users", first, last)
    days = report_days(spark, first, last)
    out = days.join(F.broadcast(p), "dt", "left").join(F.broadcast(u), "dt", "left").fillna({"pairs": 0, "users": 0})
    return out.select(
        "dt",
        ratio(F.col("pairs") * 2, F.col("users")).alias("avg_friends"),
        F.col("pairs").cast("bigint").alias("total_friendships"),
    )


def social_user_centrality(degrees: DataFrame) -> DataFrame:
    """Degree over that day's largest degree, so the best-connected users score 1.0."""
    top = degrees.groupBy("dt").agg(F.max("degree").alias("_top"))
    return degrees.join(F.broadcast(top), "dt").select(
        "dt",
        "user_id",
        "degree",
        (F.col("degree").cast("double") / F.col("_top").cast("double")).alias("degree_centrality"),
    )


def community_members_daily(tables, spark, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """Per community and report day: members who joined that day and members so far.

    Joins are reduced to one row per (community, day) before the running sum,
    so a community that draws a third of all memberships still gives the
    window at most one row per day. Communities appear from their first
    member on; days before that have no row.
    """
    first, last = as_date(first), as_date(last)
    joined = (
        tables["group_members"]
        .filter(F.col("joined_at") < _midnight(last + dt.timedelta(days=1)))
        .groupBy("community_id", F.to_date("joined_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("joined"))
    )
    w = Window.partitionBy("community_id").orderBy("day")
    running = joined.select(
        "community_id",
        "day",
        "joined",
        F.sum("joined").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("members"),
        F.lead("day").over(w).alias("next_day"),
    )
    start = F.greatest(F.col("day"), _d(first))
    end = F.least(F.coalesce(F.date_sub("next_day", 1), _d(last)), _d(last))
    spread = running.filter(start <= end).select(
        "community_id", "day", "joined", "members", F.explode(F.sequence(start, end)).alias("dt")
    )
    return spread.select(
        "dt",
        "community_id",
        F.when(F.col("dt") == F.col("day"), F.col("joined")).otherwise(F.lit(0)).cast("bigint").alias("new_members"),
        F.col("members").cast("bigint").alias("members"),
    )

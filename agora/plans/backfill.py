"""Building and rebuilding the four daily marts for ranges of report days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.times import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, as_date
from agora.operators import marts as M
from agora.operators import tables as W
from agora.operators.detail import DetailLoad
from agora.plans.detail import read_detail, staged_events, write_detail
from agora.plans.maintenance import WAREHOUSE_SCHEMAS
from agora.session import job, scratch_path

MARTS = ("daily_platform_stats", "community_daily_stats", "social_graph_stats", "social_user_centrality")


def compute_mart(tables: dict[str, DataFrame], spark, name: str, first, last) -> DataFrame:
    """One mart for ``first..last`` from the detail tables, cast to its table schema."""
    if name == "daily_platform_stats":
        df = M.daily_platform_stats(tables, spark, first, last)
    elif name == "community_daily_stats":
        df = M.community_daily_stats(tables, spark, first, last)
    else:
        pairs = M.friendships_as_of(tables["friends"])
        if name == "social_graph_stats":
            df = M.social_graph_stats(pairs, spark, first, last)
        else:
            df = M.social_user_centrality(M.degree_by_user(pairs, first, last))
    return W.conform(df, WAREHOUSE_SCHEMAS[name][0])


def write_marts(spark, tables: dict[str, DataFrame], target: str, days, marts=MARTS) -> dict[str, str]:
    """Replace ``days`` in each mart table under ``target``; returns the table paths."""
    days = sorted({as_date(d) for d in days})
    paths = {}
    for name in marts:
        paths[name] = f"{target.rstrip('/')}/{name}"
        W.replace_days(spark, paths[name], compute_mart(tables, spark, name, days[0], days[-1]), days)
    return paths


def backfill(spark, tables, target: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Every mart for every day of the range, replacing those days; one plan per mart, not per day."""
    return write_marts(spark, tables, target, W.day_list(first, last))


def _stored_detail(spark, root, target: str) -> tuple[DetailLoad, dict[str, DataFrame]]:
    """The detail tables stored under ``target/dds``, loading only keys not stored yet."""
    path = f"{target}/dds"
    load = DetailLoad(staged_events(spark, root), read_detail(spark, path))
    return load, write_detail(spark, load, path)


@job
def daily_marts_backfill(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Store the detail tables, write the four marts for the range, return the platform mart as written."""
    target = target or scratch_path(spark, "marts")
    _, tables = _stored_detail(spark, root, target)
    paths = backfill(spark, tables, target, first, last)
    written = W.read_partitioned(spark, paths["daily_platform_stats"], WAREHOUSE_SCHEMAS["daily_platform_stats"][0])
    return written.filter(F.col("dt").between(F.lit(as_date(first)), F.lit(as_date(last))))


def _last_stale_day(arrival: F.Column) -> F.Column:
    """Latest report day ``e`` whose build time ``e+1 00:00`` is strictly before ``arrival``."""
    return F.date_sub(F.to_date(arrival - F.expr("INTERVAL 1 MICROSECOND")), 1)


def stale_days(load: DetailLoad, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """(mart, dt) pairs built before a fact of theirs arrived, within the report range.

    Each report day ``e`` counts as built at ``e+1 00:00``. Activity created on
    ``d`` feeds the platform mart for ``d..d+29`` and the community mart on
    ``d``; a membership feeds the community mart on its join day; a friendship
    feeds the graph marts from its first counting day on. Facts are first
    reduced to one row per (mart, first affected day) with the latest arrival,
    since the stale days of one such group are nested ranges.
    """
    first, last = as_date(first), as_date(last)
    activity = [
        load.winners(kind).select(F.to_date("created_at").alias("day"), "kafka_ts")
        for kind in ("post", "comment", "reaction")
    ]
    act = activity[0].unionByName(activity[1]).unionByName(activity[2])
    joins = load.winners("group_member").select(F.to_date("joined_at").alias("day"), "kafka_ts")
    friends = load.winners("friend").select(M.first_counting_day(F.col("created_at")).alias("day"), "kafka_ts")

    def spans(df: DataFrame, marts: tuple[str, ...], width: int | None) -> DataFrame:
        grouped = df.groupBy("day").agg(F.max(_last_stale_day(F.col("kafka_ts"))).alias("hi"))
        end = F.col("hi") if width is None else F.least(F.col("hi"), F.date_add("day", width))
        end = F.least(end, F.lit(last))
        start = F.greatest(F.col("day"), F.lit(first))
        days = grouped.filter(start <= end).select(F.explode(F.sequence(start, end)).alias("dt"))
        return days.select(F.explode(F.array(*[F.lit(m) for m in marts])).alias("mart"), "dt")

    parts = [
        spans(act, ("daily_platform_stats",), 29),
        spans(act.unionByName(joins), ("community_daily_stats",), 0),
        spans(friends, ("social_graph_stats", "social_user_centrality"), None),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def rebuild_stale(spark, tables: dict[str, DataFrame], target: str, stale: DataFrame) -> None:
    """Rebuild exactly the stale days of each mart table under ``target``."""
    by_mart: dict[str, list[dt.date]] = {}
    for row in stale.collect():  # at most four marts times the report days
        by_mart.setdefault(row.mart, []).append(row.dt)
    for name, days in by_mart.items():
        write_marts(spark, tables, target, days, marts=(name,))


@job
def late_data_rebuild(spark, root, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, target=None):
    """Find mart days made stale by late facts, rebuild them, and list them."""
    target = target or scratch_path(spark, "marts")
    # The load has its parents as stored, so the facts' winning events are found without deriving these again.
    load, tables = _stored_detail(spark, root, target)
    stale = stale_days(load, first, last)
    stale_path = f"{target}/_stale"
    stale.write.mode("overwrite").parquet(stale_path)
    stale = spark.read.parquet(stale_path)
    rebuild_stale(spark, tables, target, stale)
    return stale

"""Exact active users from stored daily user sets, so that a new day needs no old facts.

Every user gets a number once. A day's active users are then bitmaps over these
numbers, a bit for each user, and the users of a week or month are the union of its
days' bitmaps. A folder holds two tables: ``numbers``, one row per user, and ``days``,
one partition per UTC day. One writer per folder is assumed.

Scale notes. Numbers are dense within each of ``SHARDS`` hash shards, so a day costs
about an eighth of a byte per user ever seen, and no single task numbers everyone. Old
days are read as bitmaps of 4 KB, each for 32,768 users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.times import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, as_date, report_days
from agora.operators.marts import activity, fill_days, in_days
from agora.operators.tables import read_partitioned, replace_days
from agora.session import read_stored

SHARDS = 64  # fixed for the life of a folder: a user's number counts within their shard
NUMBERS = "user_id string, shard int, number bigint"
DAYS = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("users", T.BinaryType()),
        T.StructField("dt", T.DateType()),
    ]
)


def number_users(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """Number those of ``users`` who have no number yet, and return all users' numbers.

    Numbers follow the largest one stored, so a run that stops halfway leaves none
    that a later run could give again.
    """
    stored = read_stored(spark, path, NUMBERS)
    known = spark.createDataFrame([], NUMBERS) if stored is None else stored
    largest = known.groupBy("shard").agg(F.max("number").alias("largest"))  # at most SHARDS rows
    fresh = users.select("user_id").distinct().join(known, "user_id", "left_anti")
    fresh = fresh.withColumn("shard", F.pmod(F.xxhash64("user_id"), F.lit(SHARDS)).cast("int"))
    place = F.row_number().over(Window.partitionBy("shard").orderBy("user_id"))
    number = F.coalesce("largest", F.lit(0)) + place
    rows = fresh.join(F.broadcast(largest), "shard", "left").select("user_id", "shard", number.alias("number"))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(NUMBERS).parquet(path)


def store_days(spark: SparkSession, tables: dict[str, DataFrame], folder: str, days) -> None:
    """Make each of ``days`` hold exactly the users active on it in ``tables``; other days stay as they are.

    ``tables`` needs no facts of other days. Late facts are taken in by storing their day again.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return
    active = activity(tables).filter(in_days(F.col("created_at"), days[0], days[-1]))
    active = active.select("user_id", F.to_date("created_at").alias("dt")).filter(F.col("dt").isin(*days)).distinct()
    active = active.persist()  # asked for its users first, then for its days
    numbered = active.join(number_users(spark, active, f"{folder}/numbers"), "user_id")
    sets = numbered.groupBy("shard", F.bitmap_bucket_number("number").alias("bucket"), "dt").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")
    )
    replace_days(spark, f"{folder}/days", sets.select(*DAYS.names), days)
    active.unpersist()


def count_active(spark: SparkSession, folder: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """DAU, WAU and MAU of each report day, from the stored sets of that day and the 29 before it."""
    first, last = as_date(first), as_date(last)
    stored = read_partitioned(spark, f"{folder}/days", DAYS)
    stored = stored.filter(F.col("dt").between(F.lit(first - dt.timedelta(days=29)), F.lit(last)))
    start, end = F.greatest("day", F.lit(first)), F.least(F.date_add("day", 29), F.lit(last))
    spread = stored.withColumnRenamed("dt", "day").withColumn("dt", F.explode(F.sequence(start, end)))
    age = F.datediff("dt", "day")
    spans = {"dau": 0, "wau": 6, "mau": 29}
    # Unions of the same 32,768 users first; their sizes then add up.
    unions = spread.groupBy("dt", "shard", "bucket").agg(
        *[F.bitmap_count(F.bitmap_or_agg(F.when(age <= oldest, F.col("users")))).alias(name) for name, oldest in spans.items()]
    )
    per_day = unions.groupBy("dt").agg(*[F.sum(name).alias(name) for name in spans])
    return fill_days(report_days(spark, first, last), per_day, dict.fromkeys(spans, 0))

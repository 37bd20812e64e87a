"""Mart table maintenance: day replacement, latest versions, compaction, schemas.

Mart tables are Parquet folders partitioned by ``dt``. Rewriting a report day
replaces that day's partition in one job commit (dynamic partition
overwrite); a day with no new rows is cleared by a static partition
overwrite from an empty input, so Spark, not this code, removes the old
files. Plain Parquet has no transactions: one writer per table is assumed,
and no job overwrites a path its own plan reads.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.times import as_date
from agora.session import read_stored

CENTRALITY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("degree", T.LongType()),
        T.StructField("degree_centrality", T.DoubleType()),
    ]
)


def _table_name(path: str) -> str:
    return "agora_table_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def register_table(spark: SparkSession, path: str, schema: T.StructType, partition: str = "dt") -> str:
    """Name the Parquet folder at ``path`` in the session catalog (if not yet) and return the name.

    An absent folder is first created as an empty table with ``schema``.
    """
    name = _table_name(path)
    if read_stored(spark, path, schema) is None:
        spark.createDataFrame([], schema).write.mode("error").partitionBy(partition).parquet(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition)
    part_type = schema[partition].dataType.simpleString()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{partition}` {part_type}) "
        f"USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def day_list(first, last) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days, partition: str = "dt") -> None:
    """Make each day in ``days`` of the table at ``path`` hold exactly its ``rows``.

    Days with new rows are replaced partition by partition; chosen days that
    had rows and get none are cleared; other days are untouched, so a rerun
    gives the same table. ``days`` is a list of dates (see :func:`day_list`).
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return
    schema = rows.schema
    chosen = F.col(partition).isin(*days)
    rows = rows.filter(chosen).hint("rebalance", partition)  # few files per day, however many tasks made the rows
    stored = read_stored(spark, path, schema)
    held = set() if stored is None else _days_of(stored.filter(chosen), partition)
    if held:
        rows = rows.persist()  # also asked for its days below
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    if not held:
        return
    emptied = sorted(held - _days_of(rows, partition))
    rows.unpersist()
    if emptied:
        name = register_table(spark, path, schema, partition)
        cols = [f for f in schema.fields if f.name != partition]
        spark.createDataFrame([], T.StructType(cols)).createOrReplaceTempView("_agora_no_rows")
        for d in emptied:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = DATE'{d.isoformat()}') "
                f"SELECT {', '.join(f'`{c.name}`' for c in cols)} FROM _agora_no_rows"
            )
        spark.sql(f"REFRESH TABLE {name}")


def _days_of(rows: DataFrame, partition: str) -> set[dt.date]:
    return {r[0] for r in rows.select(partition).distinct().collect()}  # at most one row per day


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, also when none of its days has rows."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def latest_by_key(df: DataFrame, keys, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, as a replacing table keeps.

    Rows sharing the greatest version are ordered by their other columns, so
    the choice is the same on every run. ``max`` over a struct is a partial
    aggregate, so hot keys are combined before the shuffle.
    """
    keys = list(keys)
    rest = [version] + [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_v"))
    ordered = [c for c in df.columns if c not in keys]
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in ordered])


def conform(df: DataFrame, schema: T.StructType, measures=None) -> DataFrame:
    """Cast ``df`` to ``schema``: fail on a missing column, drop extras, zero NULL measures.

    ``measures`` are the numeric columns set to zero when NULL (by default
    every numeric column of the schema). Raises before anything is written.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the mart schema: {missing}")
    numeric = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.DecimalType, T.ShortType)
    if measures is None:
        measures = [f.name for f in schema.fields if isinstance(f.dataType, numeric)]
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in measures:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def compact(df: DataFrame, path: str, sort_keys=("dt", "user_id"), rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to ``path`` as few files per month, each sorted by ``sort_keys``.

    Range partitioning on the sort keys gives every task one contiguous slice
    of months, so a month is split over several files only when it is
    larger than ``rows_per_file``; one large month never lands in one task.
    The number of slices comes from a row count, and the source is never the
    destination.
    """
    keys = list(sort_keys)
    total = df.count()
    slices = max(1, -(-total // rows_per_file))
    month = F.date_format(F.col(keys[0]), "yyyyMM")
    (
        df.withColumn("month", month)
        .repartitionByRange(slices, *keys)
        # The writer needs its rows by month; with the month first it keeps this order.
        .sortWithinPartitions("month", *keys)
        .write.mode("error")
        .partitionBy("month")
        .parquet(path)
    )


def create_tables(spark: SparkSession, root: str, schemas: dict[str, tuple[T.StructType, str | None]]) -> DataFrame:
    """Create each table folder with its schema when absent; existing ones are left as they are.

    A table exists when its folder can be read with its schema; an empty
    partitioned table is a folder holding only the commit marker. Returns one
    row per table: name, whether it was created, and its path.
    """
    made = []
    for name, (schema, partition) in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        exists = read_stored(spark, path, schema) is not None
        if not exists:
            writer = spark.createDataFrame([], schema).write.mode("error")
            if partition:
                writer = writer.partitionBy(partition)
            writer.parquet(path)
        made.append((name, not exists, path))
    return spark.createDataFrame(made, "table_name string, created boolean, path string")

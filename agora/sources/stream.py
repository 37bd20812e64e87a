"""Stream records: decoding, routing on the payload's type, and quarantine.

A record is ``(topic, kafka_partition, kafka_offset, kafka_ts, value)``, the
columns a Kafka source gives once renamed (see :func:`from_kafka`). Routing
ignores the topic: about one record in a hundred sits on another entity's
topic, and the payload's ``type`` decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.json import parse_strict, string_fields
from agora.functions.times import parse_event_time
from agora.specs import ALL_FIELDS, EVENT_TYPES, TIME_FIELDS

RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
POSITION = ("topic", "kafka_partition", "kafka_offset")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A stream export written as one large row group is read by one task, and
    decoding JSON is the costly step, so such a scan is redistributed before
    decoding. Inputs with enough splits are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_stream").select(*RECORD_COLUMNS)


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename a Kafka source's columns to record columns (value decoded as UTF-8)."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def arrival_seq() -> Column:
    """Arrival order of a stream record: time, then topic, partition and offset."""
    return F.struct(
        F.col("kafka_ts").alias("ts"),
        F.col("topic").alias("origin"),
        F.col("kafka_partition").cast("bigint").alias("part"),
        F.col("kafka_offset").alias("pos"),
    )


def _reason(obj: Column, value: Column, etype: Column) -> Column:
    """Why a record is not an event, or NULL when it is one.

    The generic decode that tells text from other JSON runs only for records
    that are not objects, which are rare.
    """
    not_object = F.when(parse_strict(value).isNull(), F.lit("not_json")).otherwise(F.lit("not_object"))
    return (
        F.when(obj.isNull(), not_object)
        .when(etype.isNull(), F.lit("no_type"))
        .when(~etype.isin(*EVENT_TYPES), F.lit("unknown_type"))
    )


def decode_records(records: DataFrame, *keep: str) -> DataFrame:
    """Decode every record once into typed columns.

    Adds ``entity`` (the payload's type for events, else NULL), ``reason``
    (NULL for events, else why the record cannot be landed), ``seq`` (arrival
    order) and one column per model field name: the JSON string when present
    as a string, times parsed to UTC, NULL for anything else. ``value`` is
    dropped, and of further columns all but those in ``keep``. Which fields an entity needs is decided later, per entity.
    """
    decoded = records.withColumn("_obj", string_fields(F.col("value")))
    etype = F.col("_obj.type")
    fields = []
    for f in ALL_FIELDS:
        v = F.col("_obj")[f]
        fields.append((parse_event_time(v) if f in TIME_FIELDS else v).alias(f))
    reason = _reason(F.col("_obj"), F.col("value"), etype)
    out = decoded.select(
        *POSITION,
        "kafka_ts",
        arrival_seq().alias("seq"),
        reason.alias("reason"),
        F.when(reason.isNull(), etype).alias("entity"),
        *fields,
        *keep,
    )
    return out


def stream_events(records: DataFrame) -> DataFrame:
    """Typed events only (records with a known type)."""
    return decode_records(records).filter(F.col("entity").isNotNull()).drop("reason")


def route_counts(decoded: DataFrame) -> DataFrame:
    """Events per (topic, entity): shows where the topic disagrees with the payload."""
    return (
        decoded.filter(F.col("entity").isNotNull())
        .groupBy("topic", "entity")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records that cannot enter the raw layer, with the reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*POSITION, "reason")

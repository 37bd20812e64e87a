"""Landing stream records in the append-only raw layer, exactly once per position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from agora.functions.json import string_fields
from agora.sources.stream import POSITION, _reason

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_SCHEMA = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, event_json string, loaded_at timestamp, entity string, batch_id long"
RAW_COLUMNS = ("entity", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "event_json", "loaded_at")


def record_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None, max_bytes: int = 1 << 30):
    """Stream records from Parquet files in ``folder`` (Kafka's columns, already renamed).

    With a real broker use ``spark.readStream.format("kafka")`` and
    :func:`agora.sources.stream.from_kafka` instead; the jobs below only see
    record columns. A micro-batch takes at most ``max_files`` files, or if that is
    not given, files of about ``max_bytes`` together.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(folder)


def kafka_records(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    max_offsets_per_trigger: int = 5_000_000,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream records from Kafka topics, from the earliest offset by default.

    ``max_offsets_per_trigger`` caps a micro-batch. Needs Spark's Kafka
    connector on the classpath.
    """
    from agora.sources.stream import from_kafka

    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    return from_kafka(reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load())


def classify(records: DataFrame) -> DataFrame:
    """Records with ``entity`` (known type) or ``reason`` (why not an event); only ``type`` is decoded."""
    obj, etype = F.col("_obj"), F.col("_obj.type")
    reason = _reason(obj, F.col("value"), etype)
    return records.withColumn("_obj", string_fields(F.col("value"), ("type",))).select(*POSITION, "kafka_ts", "value", reason.alias("reason"), F.when(reason.isNull(), etype).alias("entity"))


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def land_batch(batch: DataFrame, batch_id: int, raw_path: str, quarantine_path: str) -> None:
    """Write one micro-batch: events to the raw layer, the rest to quarantine.

    Both land in the batch's own partition, so replaying the batch replaces
    rather than duplicates. Redelivered values are separate records and stay.
    """
    decoded = classify(batch).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        events = decoded.filter(F.col("entity").isNotNull()).select(
            "entity", *POSITION, "kafka_ts", F.col("value").alias("event_json"),
            F.current_timestamp().alias("loaded_at"), "batch_id",
        )
        _overwrite_partitions(events, raw_path, "entity", "batch_id")
        bad = decoded.filter(F.col("reason").isNotNull()).select(*POSITION, "reason", "batch_id")
        _overwrite_partitions(bad, quarantine_path, "batch_id")
    finally:
        decoded.unpersist()


def start_landing(records: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing a record stream; offsets are checkpointed after each batch's writes."""
    writer = (
        records.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, raw_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)

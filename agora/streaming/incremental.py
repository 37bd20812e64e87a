"""Keeping the detail tables current from the stream, micro-batch by micro-batch.

Each batch is validated against the tables as committed by earlier batches.
Accepted rows are appended (a key taken once is never replaced), and running
per-day activity counts are advanced. An event whose parent is missing waits under
that parent's key. A parent that is accepted wakes the events that wait for it, and
no others are looked at; one that misses a second parent then waits for that. As a key
is accepted once, an event wakes once for each parent, and its old entry can stay.
Layout under ``root``::

    tables/<table>/bucket=B/batch_id=N   rows accepted in batch N, with the winning position
    waiting/bucket=B/batch_id=N          events that began to wait for a parent in batch N
    counts/batch_id=N                    running (entity, dt, events) after batch N
    commits/batch_id=N                   one row once batch N is complete

``bucket`` is a hash of the key that rows are looked up by, so a batch with few keys
reads few partitions of the history.

A batch reads only batches below its own id, so an interrupted batch replays
with identical inputs and overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from agora.operators.detail import BUCKET, DetailLoad, bucket_of
from agora.session import discard, read_stored, scratch_path, written
from agora.sources.stream import POSITION, decode_records
from agora.specs import BY_TABLE, PARENT_KEY, SPECS, EntitySpec

ACTIVITY_TABLES = {"posts": "post", "comments": "comment", "reactions": "reaction"}


class IncrementalDetail:
    """The detail tables under ``root``, or those of ``tables`` only, which must include their parents."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = [s for s in SPECS if tables is None or s.table in tables]

    def path(self, *parts: str) -> str:
        return "/".join((self.root,) + parts)

    def _read(self, *parts: str) -> DataFrame | None:
        return read_stored(self.spark, self.path(*parts))

    def stored(self, table: str) -> DataFrame:
        """Rows kept for ``table`` by every batch written so far, with provenance columns."""
        spec = BY_TABLE[table]
        extra = [
            T.StructField("topic", T.StringType()),
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("kafka_offset", T.LongType()),
            T.StructField("kafka_ts", T.TimestampType()),
            T.StructField(BUCKET, T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ]
        schema = T.StructType(spec.schema.fields + extra)
        rows = read_stored(self.spark, self.path("tables", table), schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def _write(self, df: DataFrame, *parts: str, by: tuple[str, ...] = ("batch_id",)) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(self.path(*parts))
        )

    def committed_before(self, batch_id: int) -> int | None:
        commits = self._read("commits")
        if commits is None:
            return None
        return commits.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def woken(self, spec: EntitySpec, batch_id: int) -> DataFrame | None:
        """Events of earlier batches that waited for a row which this batch has added."""
        waiting = self._read("waiting")
        if waiting is None or not spec.parents:
            return None
        arrived = [
            self.stored(table)
            .filter(F.col("batch_id") == batch_id)
            .select(F.lit(table).alias("missing_table"), F.col(PARENT_KEY[table]).alias("missing_id"), BUCKET)
            for table in dict.fromkeys(p.table for p in spec.parents)
        ]
        waiting = waiting.filter((F.col("entity") == spec.type) & (F.col("batch_id") < batch_id))
        return waiting.join(reduce(DataFrame.unionByName, arrived), ["missing_table", "missing_id", BUCKET], "left_semi")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of stream records."""
        previous = self.committed_before(batch_id)
        # Stored, the batch is decoded once, has a known size, and keeps the plans below short.
        folder = scratch_path(self.spark, "batch")
        decoded = decode_records(batch).drop("reason").withColumn("arrival_batch", F.lit(batch_id))
        events = written(decoded, folder, "entity").filter(F.col("entity").isin([s.type for s in self.specs]))
        found = {r["entity"] for r in events.select("entity").distinct().collect()}
        held, waiting = [], []
        existing = {s.table: self.stored(s.table).filter(F.col("batch_id") < batch_id) for s in self.specs}
        load = DetailLoad(events, existing, bounded_input=True)
        for spec in self.specs:
            woken = self.woken(spec, batch_id)
            own = events.filter(F.col("entity") == spec.type)
            if woken is not None:
                woken = woken.select(events.columns).persist()
                held.append(woken)
                if not woken.isEmpty():
                    own, found = own.unionByName(woken), found | {spec.type}
            if spec.type in found:
                load.use_events(spec.type, own)
                held.append(load.checked(spec.type).persist())  # for the winners and for those that wait
                added = load.added_events(spec.table).select(
                    *spec.fields, *POSITION, "kafka_ts", bucket_of(F.col(spec.key[0])).alias(BUCKET), F.lit(batch_id).cast("bigint").alias("batch_id")
                )
                self._write(added, "tables", spec.table, by=(BUCKET, "batch_id"))
            load.use_table(spec.table, self.stored(spec.table).filter(F.col("batch_id") <= batch_id))
            if spec.parents and spec.type in found:
                waiting.append(load.waiting(spec.type))
        if waiting:
            rows = reduce(DataFrame.unionByName, waiting).withColumn(BUCKET, bucket_of(F.col("missing_id")))
            # Rows of a bucket are brought together, else each of many tasks writes a small file to every bucket.
            rows = rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", BUCKET)
            self._write(rows, "waiting", by=(BUCKET, "batch_id"))
        if set(ACTIVITY_TABLES) <= set(existing):
            self._advance_counts(previous, batch_id)
        marker = batch.agg(
            F.min(F.to_date("kafka_ts")).alias("first_day"),
            F.max(F.to_date("kafka_ts")).alias("last_day"),
            F.count(F.lit(1)).alias("records"),
        ).withColumn("batch_id", F.lit(batch_id))
        self._write(marker, "commits")
        for df in held:
            df.unpersist()
        discard(self.spark, folder)

    def _advance_counts(self, previous: int | None, batch_id: int) -> None:
        """Running accepted posts, comments and reactions per creation day.

        A late event adds to the day it was created on, however late; nothing
        is dropped by a watermark. The state is one row per entity and day.
        """
        deltas = [
            self.stored(table)
            .filter(F.col("batch_id") == batch_id)
            .select(F.lit(entity).alias("entity"), F.to_date("created_at").alias("dt"))
            for table, entity in ACTIVITY_TABLES.items()
        ]
        delta = reduce(DataFrame.unionAll, deltas).groupBy("entity", "dt").agg(F.count(F.lit(1)).alias("events"))
        counts = self._read("counts")
        if counts is not None and previous is not None:
            delta = delta.unionByName(counts.filter(F.col("batch_id") == previous).drop("batch_id"))
        total = delta.groupBy("entity", "dt").agg(F.sum("events").alias("events"))
        self._write(total.withColumn("batch_id", F.lit(batch_id)), "counts")

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    # --- reading the state -------------------------------------------------

    def _last_commit(self) -> int:
        last = self.committed_before(1 << 62)
        if last is None:
            raise RuntimeError(f"no batch has been committed under {self.root}")
        return last

    def table(self, table: str) -> DataFrame:
        """A detail table as kept so far (committed batches only)."""
        last = self._last_commit()
        df = self.stored(table)
        return df.filter(F.col("batch_id") <= last).select(*BY_TABLE[table].fields)

    def activity_counts(self) -> DataFrame:
        last = self._last_commit()
        counts = read_stored(self.spark, self.path("counts"), "entity string, dt date, events long, batch_id long")
        return counts.filter(F.col("batch_id") == last).select("entity", "dt", F.col("events").cast("bigint"))

    def orphan_retries(self, entity: str = "comment") -> DataFrame:
        """Events of ``entity`` that waited at least one batch, with arrival and acceptance days.

        The days are those of the batches (their first record day), so with
        one batch per day they are the UTC days of arrival and acceptance.
        """
        spec = next(s for s in SPECS if s.type == entity)
        waiting = self._read("waiting")
        if waiting is None:  # no batch has had to hold anything back
            return self.spark.createDataFrame(
                [], f"{spec.key[0]} string, topic string, kafka_partition int, kafka_offset bigint, "
                "arrival_dt date, accepted_dt date"
            )
        commits = self._read("commits").select("batch_id", F.col("first_day").alias("day"))
        waited = (
            waiting.filter((F.col("entity") == entity) & (F.col("batch_id") == F.col("arrival_batch")))
            .select(spec.key[0], *POSITION, "arrival_batch")
            .distinct()
        )
        accepted = self.stored(spec.table).select(*POSITION, F.col("batch_id").alias("accepted_batch"))
        arrival = commits.select(F.col("batch_id").alias("arrival_batch"), F.col("day").alias("arrival_dt"))
        acceptance = commits.select(F.col("batch_id").alias("accepted_batch"), F.col("day").alias("accepted_dt"))
        return (
            waited.join(accepted, list(POSITION), "left")
            .join(F.broadcast(arrival), "arrival_batch", "left")
            .join(F.broadcast(acceptance), "accepted_batch", "left")
            .select(spec.key[0], *POSITION, "arrival_dt", "accepted_dt")
        )

"""What a bucket's events say that the stream does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.detail import first_error_of, local_reason
from agora.operators.history import row_key, row_map
from agora.specs import ALL_FIELDS, SPECS


def _by_entity(value) -> Column:
    """``value(spec)`` for the spec of the row's own entity."""
    return F.coalesce(*[F.when(F.col("entity") == s.type, value(s)) for s in SPECS])


def _contents(events: DataFrame) -> DataFrame:
    """``key`` (entity, key_1, key_2), the entity's own fields and ``kafka_ts``; ``key`` is NULL for events not valid in form."""
    checked = events.withColumn("first_error", _by_entity(first_error_of))
    valid = F.col("entity").isNotNull() & _by_entity(local_reason).isNull()
    key = F.struct("entity", _by_entity(lambda s: row_key(s)[0]).alias("key_1"), _by_entity(lambda s: row_key(s)[1]).alias("key_2"))
    fields = [F.when(F.col("entity").isin([s.type for s in SPECS if f in s.fields]), F.col(f)).alias(f) for f in ALL_FIELDS]
    return checked.select(F.when(valid, key).alias("key"), *fields, "kafka_ts")


def lost_events(stream: DataFrame, bucket: DataFrame) -> DataFrame:
    """Events of bucket objects that equal no stream event: ``entity, key_1, key_2, fields, status, first_modified``.

    Both are decoded records. Only events valid in form count. ``status`` is ``missing``
    where the stream has no event with the key, else ``different``; ``first_modified``
    is when the bucket first had the event. The stream is passed over once, and only
    its events with a key of the bucket go on; ``bucket`` is read twice and should be stored.
    """
    there = _contents(bucket).filter(F.col("key").isNotNull())
    keys = there.select(F.col("key").alias("wanted")).distinct()
    # Keys are unique, so this keeps events as a semi join does, which would decode the stream twice, as would a filter.
    streamed = _contents(stream).join(keys, F.col("key").eqNullSafe(F.col("wanted"))).drop("wanted")
    sides = streamed.withColumns({"streamed": F.lit(True), "kafka_ts": F.lit(None).cast("timestamp")}).unionByName(
        there.withColumn("streamed", F.lit(False))
    )
    contents = sides.groupBy("key", *ALL_FIELDS).agg(F.bool_or("streamed").alias("streamed"), F.min("kafka_ts").alias("first_modified"))
    known = F.bool_or("streamed").over(Window.partitionBy("key"))
    lost = contents.withColumn("known", known).filter("NOT streamed").withColumn("entity", F.col("key.entity"))
    status = F.when(F.col("known"), "different").otherwise("missing")
    return lost.select("key.*", _by_entity(row_map).alias("fields"), status.alias("status"), "first_modified")

"""Writing accepted rows back out: stream records and dated bucket objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.times import as_date, format_ts
from agora.specs import BY_TABLE, SPECS

# Entities that travel in bucket objects rather than on the stream.
OBJECT_TABLES = ("communities", "group_members", "media", "pinned_posts")


def event_json(table: str) -> F.Column:
    """The row as an event: ``type`` first, then every model field, times in UTC text."""
    spec = BY_TABLE[table]
    fields = [
        (format_ts(F.col(f)) if f == spec.time_field else F.col(f)).alias(f) for f in spec.fields
    ]
    return F.to_json(F.struct(F.lit(spec.type).alias("type"), *fields))


def publish_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One stream record per detail row: ``topic`` is the table name, ``value`` the event JSON.

    The result has the columns a Kafka sink expects (``topic``, ``value``).
    """
    parts = [
        tables[s.table].select(F.lit(s.table).alias("topic"), event_json(s.table).alias("value")) for s in SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def write_kafka(records: DataFrame, servers: str) -> None:
    """Send ``topic``/``value`` records to Kafka (needs Spark's Kafka connector)."""
    records.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def day_events(tables: dict[str, DataFrame], day) -> DataFrame:
    """Events of one day for the bucket: communities and media by creation,
    memberships by join time, pins whose post was created that day."""
    d = F.lit(as_date(day))
    parts = [
        tables["communities"].filter(F.to_date("created_at") == d).select(event_json("communities").alias("value")),
        tables["media"].filter(F.to_date("created_at") == d).select(event_json("media").alias("value")),
        tables["group_members"].filter(F.to_date("joined_at") == d).select(event_json("group_members").alias("value")),
        tables["pinned_posts"]
        .join(tables["posts"].filter(F.to_date("created_at") == d).select("post_id"), "post_id", "left_semi")
        .select(event_json("pinned_posts").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


def batch_objects(events: DataFrame, day, run_time: str, max_events: int = 10_000) -> DataFrame:
    """Assign events to objects of at most about ``max_events`` each.

    ``object_key`` is ``batch_<day>_<HHMMSS>.json``; a day with more events is
    split by a hash of the event into ``..._<k>.json`` objects, each still a
    whole JSON array, so no object grows with the data.
    """
    base = f"batch_{as_date(day).isoformat()}_{run_time}"
    total = events.count()
    parts = max(1, -(-total // max_events))
    if parts == 1:
        key = F.lit(f"{base}.json")
    else:
        key = F.format_string(f"{base}_%d.json", F.pmod(F.xxhash64("value"), F.lit(parts)))
    return events.select(key.alias("object_key"), "value")


def write_objects(objects: DataFrame, folder: str) -> None:
    """Write each object as one file in ``folder``, named by its key, that holds one JSON array.

    Spark names its files itself, so they are written to a folder beside and renamed.
    """
    arrays = objects.groupBy("object_key").agg(
        F.concat(F.lit("["), F.concat_ws(", ", F.collect_list("value")), F.lit("]")).alias("value")
    )
    spark, parts = objects.sparkSession, f"{folder.rstrip('/')}-parts"
    arrays.repartition("object_key").write.mode("error").partitionBy("object_key").text(parts)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(folder))
    for part in files.globStatus(path(f"{parts}/object_key=*/part-*")):
        key = part.getPath().getParent().getName().partition("=")[2]
        if not files.rename(part.getPath(), path(folder, key)):
            raise OSError(f"{folder} has an object {key} already")
    files.delete(path(parts), True)

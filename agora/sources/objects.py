"""Bucket objects: payload explosion, the ingest ledger and per-object reports.

An object's content is a JSON array of events, a single event object, or
JSON Lines (blank and broken lines skipped). The ledger records object names
already ingested; a name seen again is skipped even with new content. An
object that yields no element at all (``[]``, empty or junk text) is left
unmarked, so a later run retries it.

Objects are listed as rows ``(bucket, object_key, etag, size, last_modified,
content)``; :func:`read_bucket` builds that listing from files with Spark's
whole-file text reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.json import json_text, is_event, parse_strict, string_value, variant_type
from agora.sources.stream import decode_records

LEDGER_STORAGE = "minio"
LEDGER_COLUMNS = ("id", "storage", "object_key", "etag", "processed_at")


def read_bucket(spark: SparkSession, path: str, bucket: str, recursive: bool = True) -> DataFrame:
    """List a bucket folder as object rows, reading each file whole."""
    df = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
        .select(
            F.lit(bucket).alias("bucket"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("last_modified"),
            F.col("value").alias("content"),
        )
    )
    prefix = path.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^file:", "")
    key = F.when(key.startswith(prefix), F.substring(key, len(prefix) + 1, 1 << 30)).otherwise(key)
    return df.select(
        "bucket",
        key.alias("object_key"),
        F.md5(F.col("content")).alias("etag"),
        "size",
        "last_modified",
        "content",
    )


def read_store(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Object rows of all buckets in ``folder``, one subfolder each, whose key starts with ``prefix``."""
    pattern = f"{folder.rstrip('/')}/*/{prefix}*"
    found = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(pattern)
        .select("value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    )
    # Spark gives the whole path, with special characters escaped but for the plus sign.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    above = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    name = F.split(F.substring_index(path, above, -1), "/", 2)
    return found.select(
        name[0].alias("bucket"),
        name[1].alias("object_key"),
        F.md5("value").alias("etag"),
        F.col("file_size").alias("size"),
        F.col("file_modification_time").alias("last_modified"),
        F.col("value").alias("content"),
    )


def _element(value: Column, text: Column) -> Column:
    return F.struct(value.alias("element"), json_text(value, text).alias("element_json"))


def _lines(content: Column) -> Column:
    """Values and texts of the non-blank lines that are JSON, in line order."""
    parsed = F.transform(F.split(content, "\n"), lambda line: _element(parse_strict(F.trim(line)), F.trim(line)))
    return F.filter(parsed, lambda e: e["element"].isNotNull())


def _array(doc: Column, content: Column) -> Column:
    """Values and texts of an array's elements; keys keep their order, numbers are written anew."""
    values, texts = F.try_variant_get(doc, "$", "array<variant>"), F.from_json(content, "array<string>")
    return F.zip_with(values, texts, _element)


def explode_payloads(objects: DataFrame) -> DataFrame:
    """One row per element of every object: ``kind``, ``position``, ``element`` (VARIANT) and ``element_json``.

    ``kind`` is ``array`` when the whole content is a JSON array, ``object``
    when it is one JSON object, else ``lines``. Each object is one row, so the
    explosion is a narrow per-row step; no element list crosses a shuffle.
    """
    doc = parse_strict(F.col("content"))
    t = variant_type(doc)
    kind = F.when(t == "ARRAY", F.lit("array")).when(t == "OBJECT", F.lit("object")).otherwise(F.lit("lines"))
    elements = (
        F.when(t == "ARRAY", _array(doc, F.col("content")))
        .when(t == "OBJECT", F.array(_element(doc, F.trim("content"))))
        .otherwise(_lines(F.col("content")))
    )
    keep = [c for c in objects.columns if c != "content"]
    exploded = objects.select(*keep, kind.alias("kind"), F.posexplode(elements).alias("position", "_found"))
    return exploded.select(*keep, "kind", "position", "_found.*")


def payload_elements(objects: DataFrame) -> DataFrame:
    """Elements as text with their event flag: ``object_key, kind, position, element_json, is_event``."""
    return explode_payloads(objects).select(
        "object_key",
        "kind",
        F.col("position").cast("int").alias("position"),
        "element_json",
        is_event(F.col("element")).alias("is_event"),
    )


def element_records(objects: DataFrame, *keep: str) -> DataFrame:
    """Every element of every object, decoded like a stream record.

    ``topic`` is the bucket and object name joined by ``/``, ``kafka_offset`` the
    element's position, ``kafka_ts`` the time the object was last modified. ``seq``
    orders elements among those of a stream, which has ``source`` 0.
    """
    elements = explode_payloads(objects)
    records = elements.select(
        F.concat_ws("/", "bucket", "object_key").alias("topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.col("position").cast("bigint").alias("kafka_offset"),
        F.col("last_modified").alias("kafka_ts"),
        F.col("element_json").alias("value"),
        "bucket",
        "object_key",
    )
    seq = F.struct(
        F.col("kafka_ts").alias("ts"),
        F.lit(1).alias("source"),
        F.col("bucket").alias("origin"),
        F.col("object_key").alias("name"),
        F.lit(0).cast("bigint").alias("part"),
        F.col("kafka_offset").alias("pos"),
    )
    return decode_records(records, "bucket", "object_key", *keep).withColumn("seq", seq).drop("bucket", "object_key")


def unprocessed(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed objects whose name the ledger does not hold (etag not compared)."""
    seen = ledger.filter(F.col("storage") == LEDGER_STORAGE).select("object_key")
    return objects.join(seen, "object_key", "left_anti")


def element_counts(objects: DataFrame) -> DataFrame:
    """Per object: elements and events it yields (0 for junk or ``[]``)."""
    counts = (
        explode_payloads(objects)
        .groupBy("bucket", "object_key")
        .agg(
            F.count(F.lit(1)).alias("elements"),
            F.count_if(is_event(F.col("element"))).alias("events"),
        )
    )
    return (
        objects.select("bucket", "object_key")
        .join(counts, ["bucket", "object_key"], "left")
        .select(
            "object_key",
            F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        )
    )


def ingest_report(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per listed object: skipped (already in the ledger), processed (has elements) or empty."""
    seen = ledger.filter(F.col("storage") == LEDGER_STORAGE).select(
        "object_key", F.lit(True).alias("_seen")
    ).distinct()
    counts = element_counts(objects)
    status = (
        F.when(F.col("_seen"), F.lit("skipped"))
        .when(F.col("elements") > 0, F.lit("processed"))
        .otherwise(F.lit("empty"))
    )
    return counts.join(seen, "object_key", "left").select("object_key", status.alias("status"), "elements", "events")


def newly_ingested(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unprocessed objects that yield at least one element, of any kind."""
    counts = element_counts(unprocessed(objects, ledger))
    return counts.filter(F.col("elements") > 0).select("object_key")


def mark_processed(ledger: DataFrame, ingested: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The ledger after recording ``ingested`` object names.

    Old rows are unchanged. Each new name gets one row with a fresh id larger
    than every old id: the old maximum (one scalar) plus an id from
    ``monotonically_increasing_id`` over the names sorted by key, which is
    unique and increasing without moving the names into one task. Names
    already in the ledger are never added again.
    """
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_entries(ledger, ingested, run_time))


def new_entries(ledger: DataFrame, ingested: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The rows that :func:`mark_processed` adds."""
    run_time = run_time if run_time is not None else F.current_timestamp()
    names = unprocessed(ingested.select("object_key").distinct(), ledger).orderBy("object_key")
    top = ledger.agg(F.max("id")).first()[0] or 0
    return names.select(
        (F.lit(top) + 1 + F.monotonically_increasing_id()).alias("id"),
        F.lit(LEDGER_STORAGE).alias("storage"),
        "object_key",
        F.col("object_key").alias("etag"),
        run_time.alias("processed_at"),
    )


def events_of_objects(objects: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Raw rows for the events in objects: entity, object_key, position, event_json, loaded_at.

    Elements that are not objects of a known type are dropped; repeated events
    within an object stay.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    elements = explode_payloads(objects).filter(is_event(F.col("element")))
    return elements.select(
        string_value(F.try_variant_get("element", "$.type", "variant")).alias("entity"),
        "object_key",
        F.col("position").cast("int").alias("position"),
        F.col("element_json").alias("event_json"),
        loaded_at.alias("loaded_at"),
    )

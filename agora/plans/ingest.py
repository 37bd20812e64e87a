"""Bucket ingestion jobs: payload explosion, the ledger, and landing objects in the raw layer."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.session import job, read_stored, scratch_path
from agora.sources import objects as O
from agora.sources.stream import read_table

RAW_OBJECTS = "object_key string, position int, event_json string, loaded_at timestamp, run bigint, entity string"


def _listing(spark, root):
    return read_table(spark, root, "landing_objects")


def _ledger(spark, root):
    return read_table(spark, root, "object_ledger")


@job
def explode_payloads(spark, root):
    """Every element of every listed object, with its kind, position and event flag."""
    return O.payload_elements(_listing(spark, root))


@job
def unprocessed_objects(spark, root):
    """Listed objects whose name the ledger does not hold yet."""
    return O.unprocessed(_listing(spark, root), _ledger(spark, root)).select(
        "bucket", "object_key", "etag", "last_modified"
    )


@job
def mark_processed(spark, root):
    """The ledger after recording every new object that yields at least one element."""
    listing, ledger = _listing(spark, root), _ledger(spark, root)
    return O.mark_processed(ledger, O.newly_ingested(listing, ledger))


@job
def ingest_report(spark, root):
    """Per listed object: skipped, processed or empty, with element and event counts."""
    return O.ingest_report(_listing(spark, root), _ledger(spark, root))


def ingest_objects(spark, listing, ledger_path: str, raw_path: str, report_path: str) -> None:
    """Land the events of new objects in the raw layer, report on every object, then record the new ones.

    New objects are those the ledger at ``ledger_path`` does not name. A run writes to
    partitions named by the ledger's largest id and extends the ledger last. Stopped
    anywhere before that, it is repeated under the same name and replaces what it
    had written; after it, the next run has another name and finds nothing old.
    """
    ledger = spark.read.parquet(ledger_path)
    run = ledger.agg(F.max("id")).first()[0] or 0
    fresh = O.unprocessed(listing, ledger)
    O.events_of_objects(fresh).write.mode("overwrite").partitionBy("entity").parquet(f"{raw_path}/run={run}")
    O.ingest_report(listing, ledger).write.mode("overwrite").parquet(f"{report_path}/run={run}")
    O.new_entries(ledger, O.newly_ingested(fresh, ledger)).write.mode("append").parquet(ledger_path)


@job
def objects_to_raw(spark, root, work=None):
    """Events of objects not yet in the ledger, as raw rows; the ledger is extended after landing.

    Works under ``work``, by default a new folder, on a copy of the given ledger, so
    the input tables stay as they are. A second call with the same folder lands only
    what has come since. Returns all rows landed there.
    """
    work = work or scratch_path(spark, "objects")
    if read_stored(spark, f"{work}/ledger") is None:
        _ledger(spark, root).write.mode("overwrite").parquet(f"{work}/ledger")
    ingest_objects(spark, _listing(spark, root), f"{work}/ledger", f"{work}/raw_objects", f"{work}/report")
    landed = spark.read.schema(RAW_OBJECTS).parquet(f"{work}/raw_objects")
    return landed.select("entity", "object_key", "position", "event_json", "loaded_at")

"""One run of the whole warehouse: land new input, then bring detail tables, graph and marts up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.times import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from agora.operators import graph as G
from agora.plans.backfill import MARTS, backfill
from agora.plans.detail import load_detail, read_detail, stream_order
from agora.session import discard, job, read_stored, scratch_path, written
from agora.sources import objects as O
from agora.sources.stream import decode_records
from agora.specs import SPECS
from agora.streaming.landing import read_raw, start_landing

LEDGER = "id bigint, storage string, object_key string, etag string, processed_at timestamp"


def land_objects(spark: SparkSession, objects: DataFrame, raw: str) -> None:
    """Store the events of objects that the ledger does not name, report on every object, and extend the ledger.

    The ledger comes last: a run that stops before it is repeated under the same name.
    """
    # Buckets may share object names, so the ledger names both.
    named = objects.withColumn("object_key", F.concat_ws("/", "bucket", "object_key"))
    # Each object is a small file of its own. They are read once, into a few large files for all steps below.
    copies = scratch_path(spark, "objects")
    named = written(named.hint("rebalance"), copies)
    path = f"{raw}/processed_objects"
    stored = read_stored(spark, path, LEDGER)
    ledger = spark.createDataFrame([], LEDGER) if stored is None else stored
    run = ledger.agg(F.max("id")).first()[0] or 0
    fresh = O.unprocessed(named, ledger).withColumn("object_key", F.expr("substr(object_key, length(bucket) + 2)"))
    events = O.element_records(fresh, "value").filter(F.col("entity").isNotNull()).drop("reason")
    events.write.mode("overwrite").partitionBy("entity").parquet(f"{raw}/objects/run={run}")
    O.ingest_report(named, ledger).write.mode("overwrite").parquet(f"{raw}/report/run={run}")
    ingested = spark.read.parquet(f"{raw}/report/run={run}").filter("status = 'processed'")
    O.new_entries(ledger, ingested).write.mode("append").parquet(path)
    discard(spark, copies)


def _raw_events(spark: SparkSession, raw: str) -> DataFrame:
    """All landed events, decoded, with their place in one order of arrival."""
    landed = read_raw(spark, f"{raw}/stream").drop("entity").withColumnRenamed("event_json", "value")
    stream = stream_order(decode_records(landed)).drop("reason")
    objects = read_stored(spark, f"{raw}/objects")
    return stream if objects is None else stream.unionByName(objects.select(stream.columns))


def _counts(rows: DataFrame, layer: str, name: str) -> DataFrame:
    return rows.groupBy(F.col(name).alias("table_name")).agg(F.count(F.lit(1)).alias("rows")).withColumn("layer", F.lit(layer))


def table_sizes(spark: SparkSession, target: str) -> DataFrame:
    """``layer, table_name, rows`` of every table that :func:`refresh` stores, empty ones included."""
    details = [s.table for s in SPECS]
    relations = list(dict.fromkeys(e.rel for e in G.EDGES))
    names = {
        "raw": [*details, "processed_objects"],
        "dds": details,
        "graph": [*G.NODE_BY_LABEL, "PinnedPost", *relations],
        "data_mart": MARTS,
    }
    table = F.create_map(*[F.lit(x) for s in SPECS for x in (s.type, s.table)])[F.col("entity")]
    # Where each layer's rows are, and the table that a row belongs to.
    places = [
        ("raw", "raw/stream", table),
        ("raw", "raw/objects", table),
        ("raw", "raw/processed_objects", F.lit("processed_objects")),
        *[("dds", f"dds/{t}", F.lit(t)) for t in details],
        ("graph", "graph/nodes", F.col("label")),
        ("graph", "graph/edges", F.col("rel")),
        *[("data_mart", f"data_mart/{m}", F.lit(m)) for m in MARTS],
    ]
    every = [(layer, name) for layer, tables in names.items() for name in tables]
    sizes = [spark.createDataFrame(every, "layer string, table_name string").withColumn("rows", F.lit(0).cast("long"))]
    for layer, path, name in places:
        stored = read_stored(spark, f"{target}/{path}")
        if stored is not None:
            counts = stored.groupBy(name.alias("table_name")).agg(F.count(F.lit(1)).alias("rows"))
            sizes.append(counts.select(F.lit(layer).alias("layer"), "table_name", "rows"))
    return reduce(DataFrame.unionByName, sizes).groupBy("layer", "table_name").agg(F.sum("rows").alias("rows"))


@job
def refresh(spark, records, store, target, prefix="", first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY):
    """Run the warehouse once over what is new, and return the number of rows of each table.

    ``records`` is a stream of records, read until it is drained. ``store`` is a folder
    with one folder per bucket; of their objects, those whose key starts with ``prefix``
    are read. ``target`` holds the layers ``raw``, ``dds``, ``graph`` and ``data_mart``.
    Detail tables keep the keys they have; the graph is projected anew from them, and
    the report days from ``first`` to ``last`` are replaced in the marts. A run without
    new input changes nothing.
    """
    raw = f"{target}/raw"
    start_landing(records, f"{raw}/stream", f"{raw}/quarantine", f"{raw}/checkpoint").awaitTermination()
    land_objects(spark, O.read_store(spark, store, prefix), raw)

    decoded = scratch_path(spark, "decoded-records")
    load_detail(spark, written(_raw_events(spark, raw), decoded, "entity"), f"{target}/dds")
    discard(spark, decoded)

    tables = read_detail(spark, f"{target}/dds")
    nodes = G.vertices(tables).unionByName(G.pinned_post_vertices(tables))
    nodes.write.mode("overwrite").partitionBy("label").parquet(f"{target}/graph/nodes")
    G.edge_rows(tables).distinct().write.mode("overwrite").partitionBy("rel").parquet(f"{target}/graph/edges")
    backfill(spark, tables, f"{target}/data_mart", first, last)
    return table_sizes(spark, target)

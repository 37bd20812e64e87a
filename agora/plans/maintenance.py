"""Mart maintenance and user deletion jobs over a warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators import deletion as X
from agora.operators import marts as M
from agora.operators import tables as W
from agora.plans.detail import all_events, detail_load, load_detail, read_detail
from agora.session import discard, job, scratch_path, written
from agora.sources.stream import read_table

REPLACE_FIRST = dt.date(2024, 4, 1)
REPLACE_LAST = dt.date(2024, 4, 14)


def _history(spark, root):
    return read_table(spark, root, "centrality_history")


@job
def latest_by_key(spark, root):
    """The latest version of each centrality row by inserted_at."""
    return W.latest_by_key(_history(spark, root), ["dt", "user_id"], "inserted_at")


@job
def conform_mart(spark, root):
    """Centrality rows cast to the mart schema, NULL centrality as 0.0."""
    return W.conform(_history(spark, root), W.CENTRALITY_SCHEMA, measures=["degree", "degree_centrality"])


@job
def compact_table(spark, root):
    """The centrality history rewritten as few sorted files per month, read back."""
    target = scratch_path(spark, "compacted")
    W.compact(_history(spark, root), target)
    return spark.read.parquet(target).drop("month")


@job
def replace_days(spark, root, first=REPLACE_FIRST, last=REPLACE_LAST):
    """The centrality mart after replacing days first..last with freshly computed rows.

    The stored history (without versions) is copied to a mart folder under the
    checkpoint root, then the chosen days are rewritten in place.
    """
    path = scratch_path(spark, "centrality-mart")
    stored = _history(spark, root).select(*[f.name for f in W.CENTRALITY_SCHEMA.fields])
    stored.write.partitionBy("dt").parquet(path)
    pairs = M.friendships_as_of(detail_load(spark, root).table("friends"))
    fresh = M.social_user_centrality(M.degree_by_user(pairs, first, last))
    W.replace_days(spark, path, W.conform(fresh, W.CENTRALITY_SCHEMA), W.day_list(first, last))
    return W.read_partitioned(spark, path, W.CENTRALITY_SCHEMA)


def _deleted(spark, root, tables):
    return X.users_to_delete(read_table(spark, root, "deletion_requests"), tables["users"])


@job
def user_deletion_cascade(spark, root):
    """Delete requested users with every dependent row; write the ten tables and count rows.

    The tables after deletion are written as new folders under the checkpoint
    root; the counts returned are read from what was written.
    """
    tables = detail_load(spark, root).tables()
    after = X.cascade(tables, _deleted(spark, root, tables))
    target = scratch_path(spark, "after-deletion")
    for name, df in after.items():
        df.write.mode("error").parquet(f"{target}/{name}")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in after}
    return X.row_counts(tables, written)


@job
def deletion_impact(spark, root):
    """Per requested existing user, rows each table would lose in the cascade."""
    tables = detail_load(spark, root).tables()
    return X.impact(tables, _deleted(spark, root, tables))


@job
def erase_users(spark, root, target=None):
    """Erase requested users from raw, detail and graph layers, and list the erased events.

    The layers without them are written as new tables under ``target``, a new folder:
    ``raw``, ``dds``, ``graph_nodes`` and ``graph_edges``. Loading what is left in
    ``raw`` gives the tables in ``dds``. The list of erased events holds only their
    positions, and the copies that this job works on are deleted at its end.
    """
    target, work = target or scratch_path(spark, "erased"), scratch_path(spark, "erasure")
    events = all_events(spark, root, f"{work}/events", "value")
    load_detail(spark, events.drop("value"), f"{work}/dds")
    tables = read_detail(spark, f"{work}/dds")
    # Stored, the users have a known size: every join with them is planned without a shuffle while they are few.
    deleted = written(_deleted(spark, root, tables), f"{work}/deleted")
    for name, df in X.cascade(tables, deleted).items():
        df.write.parquet(f"{target}/dds/{name}")
    removed = written(X.removed_keys(tables, deleted), f"{work}/removed")

    position = ["entity", "topic", "kafka_partition", "kafka_offset"]
    source = F.when(F.col("seq.source") == 0, "stream").otherwise("bucket").alias("source")
    X.events_to_erase(events, deleted, removed).select(*position, source).write.parquet(f"{target}/erased")
    erased = spark.read.parquet(f"{target}/erased")
    raw = events.select(*position, source, "kafka_ts", F.col("value").alias("event_json"))
    same = [raw[c].eqNullSafe(erased[c]) for c in (*position, "source")]
    raw.join(erased, same, "left_anti").write.partitionBy("entity").parquet(f"{target}/raw")

    nodes, edges = X.graph_without(read_table(spark, root, "graph_nodes"), read_table(spark, root, "graph_edges"), removed)
    nodes.write.parquet(f"{target}/graph_nodes")
    edges.write.parquet(f"{target}/graph_edges")
    discard(spark, work)
    return erased.select(
        "entity", "source", F.col("topic").alias("container"), "kafka_partition", F.col("kafka_offset").alias("position")
    )


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` with the types above."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


WAREHOUSE_SCHEMAS = {
    "raw_events": (
        _schema(
            "entity string, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
            "event_json string, loaded_at timestamp"
        ),
        "entity",
    ),
    "raw_objects": (
        _schema(
            "entity string, object_key string, position int, event_json string, loaded_at timestamp"
        ),
        "entity",
    ),
    "object_ledger": (
        _schema(
            "id bigint, storage string, object_key string, etag string, processed_at timestamp"
        ),
        None,
    ),
    "daily_platform_stats": (
        _schema(
            "dt date, total_posts bigint, total_comments bigint, total_reactions bigint, "
            "interactions_per_post double, dau bigint, wau bigint, mau bigint, dau_wau_ratio double, "
            "wau_mau_ratio double"
        ),
        "dt",
    ),
    "community_daily_stats": (
        _schema(
            "dt date, community_id string, new_members bigint, posts bigint, comments bigint, reactions bigint"
        ),
        "dt",
    ),
    "social_graph_stats": (_schema("dt date, avg_friends double, total_friendships bigint"), "dt"),
    "social_user_centrality": (W.CENTRALITY_SCHEMA, "dt"),
}


def _dds_schemas():
    from agora.specs import SPECS

    return {f"dds_{s.table}": (s.schema, None) for s in SPECS}


@job
def create_warehouse_tables(spark, root, target=None):
    """Create the raw, ledger, detail and mart tables under ``target`` when absent.

    Existing tables are left unchanged; running twice creates nothing the
    second time. ``root`` is not read: the schemas are fixed.
    """
    target = target or scratch_path(spark, "warehouse")
    schemas = {**WAREHOUSE_SCHEMAS, **_dds_schemas()}
    first = W.create_tables(spark, target, schemas)
    second = W.create_tables(spark, target, schemas)
    return first.select("table_name", "created", "path").join(
        second.select("table_name", F.col("created").alias("created_again")), "table_name"
    )

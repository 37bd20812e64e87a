"""Detail-layer jobs over the event stream of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import detail as D
from agora.operators import history as H
from agora.operators.reconcile import lost_events
from agora.session import discard, job, read_stored, scratch_path, written
from agora.specs import SPECS
from agora.sources.objects import element_records
from agora.sources.stream import decode_records, quarantined, read_records, read_table, route_counts, spread


def decoded_records(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """Every stream record decoded, for jobs that pass over them once."""
    return decode_records(spread(read_records(spark, root)), *keep)


def staged_records(spark: SparkSession, root: str) -> DataFrame:
    """Every stream record decoded once and written under the checkpoint folder.

    Partitioned by entity (records that are not events land in the null
    partition with their reason), so each detail table scans only its own
    events and the JSON is parsed once however many tables a job builds.
    Nothing is filtered before the write, which keeps the decode after the
    spread of the scan, in parallel.
    """
    decoded = decoded_records(spark, root)
    return written(decoded, scratch_path(spark, "decoded-records"), "entity")


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    return staged_records(spark, root).filter(F.col("entity").isNotNull()).drop("reason")


def detail_load(spark: SparkSession, root: str) -> D.DetailLoad:
    """The detail tables defined over every event of the stream.

    A parent table is written once under the checkpoint folder the first time
    a child is checked against it, and every child uses it as written, so a
    plan that needs users for seven children computes users once.
    """
    return D.DetailLoad(staged_events(spark, root), keep=kept_in(scratch_path(spark, "parents")))


def kept_in(folder: str):
    """A function that stores a table under ``folder`` by its name and returns it as stored."""
    return lambda name, df: written(df, f"{folder}/{name}")


def dds_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return detail_load(spark, root).table(table)


@job
def dds_users(spark, root):
    """Users: first valid user event per user_id; later renames change nothing."""
    return dds_table(spark, root, "users")


@job
def dds_communities(spark, root):
    """Communities: first valid event per community_id."""
    return dds_table(spark, root, "communities")


@job
def dds_posts(spark, root):
    """Posts whose author is a known user; first valid event per post_id."""
    return dds_table(spark, root, "posts")


@job
def dds_comments(spark, root):
    """Comments whose post and author exist; first valid event per comment_id."""
    return dds_table(spark, root, "comments")


@job
def dds_media(spark, root):
    """Photos, videos and albums attached to an existing post; one row per media_id."""
    return dds_table(spark, root, "media")


@job
def dds_group_members(spark, root):
    """Memberships of known users in known communities; the first join time per pair."""
    return dds_table(spark, root, "group_members")


@job
def dds_pinned_posts(spark, root):
    """Pins of existing posts in existing communities; one row per pair."""
    return dds_table(spark, root, "pinned_posts")


@job
def dds_friends(spark, root):
    """Directed friendships between two different known users; one row per ordered pair."""
    return dds_table(spark, root, "friends")


@job
def dds_likes(spark, root):
    """Likes by known users on a post or comment; targets are not checked."""
    return dds_table(spark, root, "likes")


@job
def dds_reactions(spark, root):
    """Reactions by known users with allowed target type and reaction; dangling targets kept."""
    return dds_table(spark, root, "reactions")


def write_detail(spark, load: D.DetailLoad, target: str) -> dict[str, DataFrame]:
    """Append this load's new rows to the ten tables under ``target``, parents first.

    Each table is written before its children are checked, and the children
    are checked against the table as written, so a plan never holds more
    than one entity's lineage. Returns the tables as stored.
    """
    stored = {}
    for spec in SPECS:
        path = f"{target.rstrip('/')}/{spec.table}"
        load.added(spec.table).write.mode("append").parquet(path)
        stored[spec.table] = spark.read.parquet(path)
        load.use_table(spec.table, stored[spec.table])
    return stored


def read_detail(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Those of the ten tables that are stored under ``target``."""
    found = {s.table: read_stored(spark, f"{target.rstrip('/')}/{s.table}", s.schema) for s in SPECS}
    return {table: df for table, df in found.items() if df is not None}


def load_detail(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Validate, deduplicate and store the ten tables; quarantine rejects; return the summary.

    Keys already stored under ``target`` are kept, so a load may stop anywhere and
    be run again: what is stored stays, what is missing is added. Rejects and report
    follow from the stored tables, and each load replaces them: ``_rejected`` holds the
    events that are rejected by now, with entity and reason, ``_report`` the counts per
    entity. An event whose parent came with a later load is no longer among them, so
    ``events`` must hold those of earlier loads too.
    """
    target, work = target.rstrip("/"), scratch_path(spark, "load")
    load = D.DetailLoad(events, read_detail(spark, target), keep=kept_in(work))
    write_detail(spark, load, target)
    load.rejected().write.mode("overwrite").parquet(f"{target}/_rejected")
    report = D.load_report(load, spark.read.parquet(f"{target}/_rejected"))
    D.load_summary(report).write.mode("overwrite").parquet(f"{target}/_report")
    discard(spark, work)
    return spark.read.parquet(f"{target}/_report")


@job
def raw_to_dds(spark, root, target=None):
    """Load all ten detail tables from the stream into ``target`` and report ok and error counts.

    ``target`` defaults to a fresh folder under the checkpoint root.
    """
    target = target or scratch_path(spark, "dds")
    return load_detail(spark, staged_events(spark, root), target)


@job
def route_events(spark, root):
    """Events per (topic, entity); rows where the topic is not the entity's table are misrouted."""
    return route_counts(decoded_records(spark, root))


@job
def raw_quarantine(spark, root):
    """Records that are not events, with the reason: not_json, not_object, no_type, unknown_type."""
    return quarantined(decoded_records(spark, root))


@job
def parse_entity(spark, root):
    """Every event with whether its fields parse and the first field that does not."""
    return D.parse_report(decoded_records(spark, root).filter(F.col("entity").isNotNull()))


@job
def load_report(spark, root):
    """Events per entity and reason (ok, field, domain, self, parent)."""
    return D.load_report(detail_load(spark, root))


@job
def fk_orphans(spark, root):
    """Events valid in form whose parent row is missing, with the first missing parent."""
    return D.fk_orphans(detail_load(spark, root))


@job
def dds_rejects(spark, root):
    """Every event the detail load rejects: entity, position, reason and first missing parent."""
    return detail_load(spark, root).rejected()


def stream_order(decoded: DataFrame) -> DataFrame:
    """Decoded stream records whose ``seq`` also orders them among events from objects.

    At equal times the stream comes first.
    """
    order = {"ts": "seq.ts", "source": F.lit(0), "origin": "seq.origin", "name": F.lit(""), "part": "seq.part", "pos": "seq.pos"}
    order = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in order.items()]
    return decoded.withColumn("seq", F.struct(*order))


def object_records(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """Every element of all bucket objects, decoded."""
    listed = ("bucket", "object_key", "last_modified", "content")
    objects = read_table(spark, root, "landing_objects").select(*listed)
    objects = objects.unionByName(read_table(spark, root, "outage_objects").select(*listed))
    return element_records(spread(objects), *keep)


def all_events(spark: SparkSession, root: str, path: str, *keep: str) -> DataFrame:
    """Events of the stream and of all bucket objects, decoded once and stored at ``path``.

    A stream event arrived with its record, an object's events when the object was
    last modified; at equal times the stream comes first. ``keep`` may name ``value``,
    the event's own text.
    """
    stream = stream_order(decoded_records(spark, root, *keep))
    # Filtered only as stored: a filter on decoded columns moves below the spread, where one task would decode everything again.
    records = written(stream.unionByName(object_records(spark, root, *keep)), path, "entity")
    return records.filter(F.col("entity").isNotNull()).drop("reason")


@job
def objects_to_dds(spark, root, target=None):
    """Load the ten detail tables from stream and bucket events together and return all their rows.

    Tables, rejected events and the report are written under ``target``; what is stored there stays.
    """
    target = target or scratch_path(spark, "dds")
    load_detail(spark, all_events(spark, root, scratch_path(spark, "all-events")), target)
    return H.all_rows(read_detail(spark, target))


@job
def reconcile_sources(spark, root):
    """Events of bucket objects that the stream lost or contradicts, to be checked and sent again."""
    bucket = written(object_records(spark, root), scratch_path(spark, "object-events"))
    return lost_events(decoded_records(spark, root), bucket)


@job
def entity_history(spark, root, target=None):
    """Write every version of every detail row with the time it held to a new table, and return them."""
    path = f"{target or scratch_path(spark, 'history')}/entity_history"
    load = detail_load(spark, root)
    for spec in SPECS:
        H.versions(load, spec.type).drop("entity").write.parquet(f"{path}/entity={spec.type}")
    return spark.read.parquet(path).select("entity", "key_1", "key_2", "version", "fields", "valid_from", "valid_to")

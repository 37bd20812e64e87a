"""Detail rows of all entities in one shape, and every version a row has had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.times import format_ts
from agora.operators.detail import DetailLoad
from agora.specs import SPECS, EntitySpec


def row_map(spec: EntitySpec) -> Column:
    """All columns of a detail row by name, as text; times as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC."""
    entries = []
    for f in spec.fields:
        entries += [F.lit(f), format_ts(F.col(f)) if f == spec.time_field else F.col(f)]
    return F.create_map(*entries)


def row_key(spec: EntitySpec) -> list[Column]:
    """``key_1, key_2`` of a detail row; ``key_2`` is empty where the key has one column."""
    second = F.col(spec.key[1]) if len(spec.key) > 1 else F.lit("")
    return [F.col(spec.key[0]).alias("key_1"), second.alias("key_2")]


def keyed(spec: EntitySpec) -> list[Column]:
    """``entity, key_1, key_2, fields`` of a detail row."""
    return [F.lit(spec.type).alias("entity"), *row_key(spec), row_map(spec).alias("fields")]


def all_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all ten tables as ``entity, key_1, key_2, fields``."""
    return reduce(DataFrame.unionByName, [tables[s.table].select(*keyed(s)) for s in SPECS])


def _changes(events: DataFrame, keys: list[str], content: Column) -> DataFrame:
    """Events whose content differs from that of the event just before them with the same keys."""
    before = F.lag(F.struct(content.alias("c"))).over(Window.partitionBy(*keys).orderBy("seq"))
    marked = events.withColumn("_same", F.coalesce(before["c"] == content, F.lit(False)))
    return marked.filter(~F.col("_same")).drop("_same")


def versions(load: DetailLoad, entity: str) -> DataFrame:
    """Versions of one entity's rows: ``entity, key_1, key_2, version, fields, valid_from, valid_to``.

    Every event that passes all checks counts. One that repeats the version just
    before it changes nothing. Repeats are first dropped within each hour of a key,
    so a key that is redelivered very often is spread over many tasks, and only its
    changes are brought together.
    """
    spec = next(s for s in SPECS if s.type == entity)
    accepted = load.checked(entity).filter(F.col("reason") == "ok")
    content = F.struct(*spec.fields)
    key = list(spec.key)
    hourly = _changes(accepted.withColumn("_hour", F.date_trunc("hour", "kafka_ts")), [*key, "_hour"], content)
    changes = _changes(hourly, key, content)
    by_key = Window.partitionBy(*key).orderBy("seq")
    return changes.select(
        *keyed(spec),
        F.row_number().over(by_key).alias("version"),
        F.col("kafka_ts").alias("valid_from"),
        F.lead("kafka_ts").over(by_key).alias("valid_to"),
    ).select("entity", "key_1", "key_2", "version", "fields", "valid_from", "valid_to")

"""Validated, deduplicated, referentially consistent detail (DDS) tables.

The load of one entity is: typed parse of each event (field checks), the
entity's enumerations and self-reference check, foreign keys against the
parent tables, and finally "first valid event in arrival order wins" per key.
Checks come before deduplication, so a bad event never hides a later good
one with the same key.

Every rejected event gets one reason, the first failing check in the order
``field``, ``domain``, ``self``, ``parent``.

Physical plan: one pass decodes the payload (a narrow projection); each
foreign key is a left outer join against the parent's key set, which adaptive
execution broadcasts when the parent is small and splits when a child key is
skewed (one user carries about a tenth of all rows); the key election is a
``min_by`` aggregate, which combines map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.specs import ALL_FIELDS, BY_TABLE, BY_TYPE, PARENT_KEY, SPECS, EntitySpec

POSITION_COLS = ("topic", "kafka_partition", "kafka_offset")


# Tables that micro-batches look keys up in are partitioned by a hash of the first key column.
BUCKET = "bucket"
BUCKETS = 16


def bucket_of(key: Column) -> Column:
    """The partition in which a stored table holds rows with this (first) key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _with_bucket(df: DataFrame, *columns: str) -> list[str]:
    return [*columns, BUCKET] if BUCKET in df.columns else list(columns)


def first_error_of(spec: EntitySpec) -> Column:
    """First model field, in model order, whose typed value is NULL."""
    return F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in spec.fields])


def parse_entity(typed: DataFrame, spec: EntitySpec) -> DataFrame:
    """One entity's events: positions, ``seq``, typed model fields and ``first_error``.

    ``first_error`` is the first model field that is missing, not a JSON
    string, or, for the time field, not an accepted time. Extra fields are
    ignored; enumerations, self-reference and parents are not looked at here.
    """
    base = [c for c in typed.columns if c not in ALL_FIELDS]
    return (
        typed.filter(F.col("entity") == spec.type)
        .select(*base, *spec.fields)
        .withColumn("first_error", first_error_of(spec))
    )


def local_reason(spec: EntitySpec) -> Column:
    """Reason from the row alone: field, domain or self; NULL if none fails."""
    reason = F.when(F.col("first_error").isNotNull(), F.lit("field"))
    if spec.domains:
        ok = reduce(lambda a, b: a & b, [F.col(f).isin(*vals) for f, vals in spec.domains.items()])
        reason = reason.when(~ok, F.lit("domain"))
    if spec.distinct_pair:
        a, b = spec.distinct_pair
        reason = reason.when(F.col(a) == F.col(b), F.lit("self"))
    return reason


class _Tables(Mapping):
    def __init__(self, load: DetailLoad):
        self.load = load

    def __getitem__(self, table: str) -> DataFrame:
        return self.load.table(BY_TABLE[table].table)

    def __iter__(self):
        return iter(BY_TABLE)

    def __len__(self) -> int:
        return len(BY_TABLE)


class DetailLoad:
    """The ten detail tables defined over one set of decoded events.

    ``typed`` holds decoded events (see
    :func:`agora.sources.stream.decode_records`): ``entity``, the position
    columns, ``seq`` (arrival order, comparable) and the typed model fields. Parents are taken from the
    whole input before children are checked, so the order in which a parent
    and its child arrive does not matter. Results are memoised so that a plan
    that needs the users table three times builds one subtree, which Spark
    then reuses.
    """

    def __init__(
        self,
        typed: DataFrame,
        existing: dict[str, DataFrame] | None = None,
        bounded_input: bool = False,
        keep=None,
    ):
        self.typed = typed
        self.existing = existing or {}
        self.bounded_input = bounded_input
        self.keep = keep  # (name, df) -> df as stored; for parent tables and failed events, which are read many times
        self._kept: set[str] = set()
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _touching(self, stored: DataFrame, values: DataFrame, cols: list[str]) -> DataFrame:
        """Stored rows whose ``cols`` occur in ``values``.

        With a bounded input (one micro-batch, capped by its trigger) the
        history is cut down to those rows first; Spark broadcasts the values if
        they measure small and shuffles otherwise. Where the table is partitioned
        by key hash, broadcast values also prune it to their partitions. Without a
        bounded input the stored table is used as it is.
        """
        if not self.bounded_input:
            return stored
        wanted = values.select(*cols)
        if BUCKET in stored.columns:
            wanted = wanted.withColumn(BUCKET, bucket_of(F.col(cols[0])))
        return stored.join(wanted.distinct(), wanted.columns, "left_semi").drop(BUCKET)

    def use_table(self, table: str, df: DataFrame) -> None:
        """Replace a table by ``df`` (e.g. the same table as written), for every later step."""
        self._kept.add(table)
        self._memo[("table", table)] = df

    def _cached(self, kind: str, name: str, build) -> DataFrame:
        key = (kind, name)
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def use_events(self, entity: str, df: DataFrame) -> None:
        """Load ``df`` as the events of one entity instead of those given at the start."""
        self._memo[("parsed", entity)] = parse_entity(df, BY_TYPE[entity])

    def parsed(self, entity: str) -> DataFrame:
        spec = BY_TYPE[entity]
        return self._cached("parsed", entity, lambda: parse_entity(self.typed, spec))

    def parent_keys(self, table: str) -> DataFrame:
        """Keys of a parent table; the table is stored first when a ``keep`` is set."""
        if self.keep is not None and table not in self._kept:
            self.use_table(table, self.keep(table, self.table(table)))
        stored = self.table(table)
        return stored.select(_with_bucket(stored, PARENT_KEY[table]))

    def checked(self, entity: str) -> DataFrame:
        """Every event of the entity with ``reason`` (ok, field, domain, self, parent).

        ``missing_table`` and ``missing_id`` name the first absent parent of an
        event that passed the row checks.
        """
        return self._cached("checked", entity, lambda: self._check(self.parsed(entity), BY_TYPE[entity]))

    def _check(self, df: DataFrame, spec: EntitySpec) -> DataFrame:
        df = df.withColumn("_local", local_reason(spec))
        found_cols = []
        for i, parent in enumerate(spec.parents):
            flag = f"_found_{i}"
            keys = self._touching(
                self.parent_keys(parent.table).withColumnRenamed(PARENT_KEY[parent.table], parent.column),
                df.filter(F.col(parent.column).isNotNull()),
                [parent.column],
            ).select(parent.column, F.lit(True).alias(flag))
            df = df.join(keys, on=parent.column, how="left")
            found_cols.append((parent, flag))
        missing_table = F.lit(None).cast("string")
        missing_id = F.lit(None).cast("string")
        for parent, flag in reversed(found_cols):
            gone = F.col(flag).isNull()
            missing_table = F.when(gone, F.lit(parent.table)).otherwise(missing_table)
            missing_id = F.when(gone, F.col(parent.column)).otherwise(missing_id)
        passes = F.col("_local").isNull()
        reason = F.coalesce(
            F.col("_local"),
            F.when(missing_table.isNotNull(), F.lit("parent")),
            F.lit("ok"),
        )
        return df.select(
            *[c for c in df.columns if not c.startswith("_found_") and c != "_local"],
            reason.alias("reason"),
            F.when(passes, missing_table).alias("missing_table"),
            F.when(passes, missing_id).alias("missing_id"),
        )

    def winners(self, entity: str) -> DataFrame:
        """Per key, the first accepted event in arrival order, with its ``seq``."""
        spec = BY_TYPE[entity]

        def build() -> DataFrame:
            ok = self.checked(entity).filter(F.col("reason") == "ok")
            rest = [f for f in spec.fields if f not in spec.key]
            won = ok.groupBy(*spec.key).agg(
                F.min_by(F.struct(*rest, "seq", *POSITION_COLS, "kafka_ts"), F.col("seq")).alias("_w")
            )
            return won.select(*spec.key, "_w.*")

        return self._cached("winners", entity, build)

    def added_events(self, table: str) -> DataFrame:
        """Winning events whose key the existing table does not hold, with their positions."""
        spec = BY_TABLE[table]

        def build() -> DataFrame:
            won = self.winners(spec.type)
            if table in self.existing:
                stored = self.existing[table]
                stored = self._touching(stored.select(_with_bucket(stored, *spec.key)), won, list(spec.key))
                won = won.join(stored, list(spec.key), "left_anti")
            return won

        return self._cached("added_events", table, build)

    def added(self, table: str) -> DataFrame:
        """Rows this load inserts. A key taken once is never replaced, so
        loading the same events again adds nothing."""
        return self.added_events(table).select(*BY_TABLE[table].fields)

    def waiting(self, entity: str) -> DataFrame:
        """Events valid in form whose only fault is a missing parent and whose key is still free.

        They may be accepted by a later load once the parent arrives, which
        ``missing_table`` and ``missing_id`` name.
        """
        spec = BY_TYPE[entity]
        orphans = self.checked(entity).filter(F.col("reason") == "parent")
        stored = self.table(spec.table)
        taken = self._touching(stored.select(_with_bucket(stored, *spec.key)), orphans, list(spec.key))
        kept = orphans.join(taken, list(spec.key), "left_anti")
        return kept.select(
            *[
                F.col(f.name) if f.name in kept.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.typed.schema.fields
            ],
            "missing_table",
            "missing_id",
        )

    def table(self, table: str) -> DataFrame:
        """The detail table after this load, columns in model order."""
        spec = BY_TABLE[table]

        def build() -> DataFrame:
            if table in self.existing:
                return self.existing[table].select(*spec.fields).unionByName(self.added(table))
            return self.added(table)

        return self._cached("table", table, build)

    def _failed(self, entity: str) -> DataFrame:
        """Events that fail a check, orphans included whose key an earlier event holds."""
        columns = ["entity", *BY_TYPE[entity].key, *POSITION_COLS, "seq", "reason", "missing_table", "missing_id"]
        return self._cached("failed", entity, lambda: self.checked(entity).filter(F.col("reason") != "ok").select(*columns))

    def _store_failed(self) -> None:
        """Store the failed events of all entities together, the first time they are asked for."""
        if self.keep is not None and "failed" not in self._kept:
            self._kept.add("failed")
            parts = [self._failed(s.type) for s in SPECS]
            failed = self.keep("failed", reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
            for s in SPECS:
                self._memo[("failed", s.type)] = failed.filter(F.col("entity") == s.type)

    def _rejected(self, entity: str) -> DataFrame:
        """Failed events but for orphans whose key an earlier event already holds: no insert would happen."""
        spec, failed = BY_TYPE[entity], self._failed(entity)
        if not spec.parents:
            return failed
        key = list(spec.key)
        orphans = failed.filter(F.col("reason") == "parent")
        # Only an event with an orphan's key can have taken it, so no others are checked again.
        rivals = self._check(self.parsed(entity).join(orphans.select(*key).distinct(), key, "left_semi"), spec)
        taken = rivals.filter(F.col("reason") == "ok").groupBy(*key).agg(F.min("seq").alias("_won_seq"))
        late = (F.col("reason") == "parent") & F.coalesce(F.col("_won_seq") < F.col("seq"), F.lit(False))
        return failed.join(taken, key, "left").filter(~late).select(*failed.columns)

    def rejected(self) -> DataFrame:
        """Every event that the load rejects, with its entity, position and reason."""
        self._store_failed()
        parts = [self._rejected(s.type).select("entity", *POSITION_COLS, "reason", "missing_table", "missing_id") for s in SPECS]
        return reduce(DataFrame.unionByName, parts)

    def tables(self) -> Mapping[str, DataFrame]:
        """The ten tables by name; each is planned when it is asked for."""
        return _Tables(self)


def load_report(load: DetailLoad, rejected: DataFrame | None = None) -> DataFrame:
    """Events per (entity, reason) over all ten entities; zero counts omitted.

    Events that are not rejected are ok, so they are only counted. ``rejected`` may
    give the load's rejected events as stored.
    """
    rejected = load.rejected() if rejected is None else rejected
    counts = rejected.groupBy("entity", "reason").agg(F.count(F.lit(1)).alias("events"))
    # Each count is also taken off the entity's events, which leaves those that are ok.
    moved = F.inline(F.array(F.struct("reason", "events"), F.struct(F.lit("ok").alias("reason"), (-F.col("events")).alias("events"))))
    every = load.typed.groupBy("entity").agg(F.count(F.lit(1)).alias("events")).select("entity", F.lit("ok").alias("reason"), "events")
    counts = every.unionByName(counts.select("entity", moved.alias("reason", "events")))
    return counts.groupBy("entity", "reason").agg(F.sum("events").alias("events")).filter(F.col("events") > 0)


def load_summary(report: DataFrame) -> DataFrame:
    """One row per entity (all ten, zeros included) with ok and error counts."""
    spark = report.sparkSession
    entities = spark.createDataFrame([(s.type,) for s in SPECS], "entity string")
    counts = report.groupBy("entity").agg(
        F.sum(F.when(F.col("reason") == "ok", F.col("events")).otherwise(0)).alias("ok"),
        F.sum(F.when(F.col("reason") != "ok", F.col("events")).otherwise(0)).alias("errors"),
    )
    return (
        entities.join(F.broadcast(counts), "entity", "left")
        .select(
            "entity",
            F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
            F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        )
    )


def parse_report(typed: DataFrame) -> DataFrame:
    """Every event with whether it parses as its entity and the first failing field.

    One projection over all events: the entity picks which model applies.
    """
    error = F.lit(None).cast("string")
    for s in SPECS:
        error = F.when(F.col("entity") == s.type, first_error_of(s)).otherwise(error)
    return typed.select(
        "entity", *POSITION_COLS, error.isNull().alias("parsed"), error.alias("first_error")
    )


def fk_orphans(load: DetailLoad) -> DataFrame:
    """Events rejected only because the detail tables lack a parent they name."""
    return (
        load.rejected()
        .filter(F.col("reason") == "parent")
        .select("entity", *POSITION_COLS, F.col("missing_table").alias("parent_table"), F.col("missing_id").alias("parent_id"))
    )

"""What a sequence of micro-batches accepts, computed in one declarative pass.

When the stream is cut into ordered batches and each batch loads against
the tables as left by earlier batches (parents first within a batch,
orphans retried every batch), an event becomes eligible in the first batch
at or after its own arrival in which every parent key has been accepted.
Per key, the eligible event with the smallest (eligible batch, arrival
order) wins, and that batch is when the key is taken. This gives the
incremental job's outcome with a few joins per entity instead of one job
per batch, which is how the orphan report scales to long histories; the
streaming job (:mod:`agora.streaming.incremental`) does the same work
batch by batch and is checked against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.detail import POSITION_COLS, DetailLoad, local_reason
from agora.specs import BY_TYPE, PARENT_KEY, SPECS


def acceptance(typed: DataFrame, batch: Column) -> dict[str, DataFrame]:
    """Per entity: every event valid in form with ``arrival`` and ``eligible`` batch, and the winners.

    Returns ``{entity: events}`` where events carry ``arrival``, ``eligible``
    (NULL when a parent never arrives), ``accepted`` (the batch the key was
    taken, NULL if never) and ``won`` (this event took the key).
    """
    load = DetailLoad(typed.withColumn("arrival", batch))
    taken: dict[str, DataFrame] = {}
    out: dict[str, DataFrame] = {}
    for spec in SPECS:
        df = load.parsed(spec.type)
        df = df.withColumn("_local", local_reason(spec)).filter(F.col("_local").isNull())
        ready = [F.col("arrival")]
        for i, parent in enumerate(spec.parents):
            col = f"_ready_{i}"
            keys = taken[parent.table].select(
                F.col(PARENT_KEY[parent.table]).alias(parent.column), F.col("accepted").alias(col)
            )
            df = df.join(keys, parent.column, "left")
            ready.append(F.col(col))
        any_missing = F.lit(False)
        for i in range(len(spec.parents)):
            any_missing = any_missing | F.col(f"_ready_{i}").isNull()
        latest = F.greatest(*ready) if len(ready) > 1 else ready[0]
        eligible = F.when(~any_missing, latest)
        df = df.withColumn("eligible", eligible)
        order = F.struct(F.col("eligible"), F.col("seq"))
        winners = (
            df.filter(F.col("eligible").isNotNull())
            .groupBy(*spec.key)
            .agg(F.min_by(F.struct("eligible", "seq"), order).alias("_w"))
            .select(*spec.key, F.col("_w.eligible").alias("accepted"), F.col("_w.seq").alias("_won_seq"))
        )
        events = df.join(winners, list(spec.key), "left").withColumn(
            "won", F.coalesce(F.col("_won_seq") == F.col("seq"), F.lit(False))
        )
        taken[spec.table] = winners.select(*spec.key, "accepted")
        out[spec.type] = events.drop("_won_seq", "_local", *[f"_ready_{i}" for i in range(len(spec.parents))])
    return out


def orphan_retries(typed: DataFrame, entity: str = "comment") -> DataFrame:
    """Events that waited at least one daily batch for a parent, with arrival and acceptance days.

    Batches are the UTC days of ``kafka_ts``. An event waited when a parent
    was not yet accepted by the end of its arrival day while its key was still
    free; ``accepted_dt`` is the day it was accepted, NULL if never or if
    another event took the key.
    """
    spec = BY_TYPE[entity]
    events = acceptance(typed, F.to_date("kafka_ts"))[entity]
    key_free = F.col("accepted").isNull() | (F.col("accepted") > F.col("arrival"))
    waited = events.filter((F.col("eligible").isNull() | (F.col("eligible") > F.col("arrival"))) & key_free)
    return waited.select(
        *spec.key,
        *POSITION_COLS,
        F.col("arrival").alias("arrival_dt"),
        F.when(F.col("won"), F.col("accepted")).alias("accepted_dt"),
    )

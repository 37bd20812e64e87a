"""Small table helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agora.session import checkpoint_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def settled(frame: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder and cut off from how they were made.

    A later stage that loses an executor rereads the stored rows. Joins over
    stored rows start with plain shuffles, which adaptive execution can split
    where a key is hot. Spark's cleaner removes the files once nothing refers to
    them, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    spark = frame.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def appended(rows: DataFrame, field: str, compute, drop: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with one more column, computed from each Arrow batch in a Python task.

    ``field`` is the new column as DDL text, ``name type``; ``compute`` takes the
    batch and returns the column. Columns in ``drop`` are read but not returned.
    """
    kept = [f for f in rows.schema if f.name not in drop]
    schema = StructType([*kept, *StructType.fromDDL(field)])
    names, columns = schema.names, [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), compute(batch)], names=names)

    return rows.mapInArrow(run, schema)


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it in any spelling."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Rows of a side that is sent to every task, a few dozen bytes each.
SMALL_ROWS = 200_000


def joined(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a table of few short rows to ``rows``, which then stay where they are.

    If ``small`` turns out to have more than ``SMALL_ROWS`` rows, both sides are shuffled.
    """
    if small.count() <= SMALL_ROWS:
        small = F.broadcast(small)
    return rows.join(small, on, how)

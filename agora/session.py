"""Session settings the warehouse relies on, and where jobs keep their files."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for day boundaries, adaptive
# execution for skewed foreign keys (one user carries a tenth of all rows) and
# small-side conversion to broadcast joins, decided on measured sizes.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # An aggregation right after a join gets a shuffle of its own, so that the join can split a hot key.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    # Tables partitioned by entity are written without sorting their rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tasks take small pieces of files and shuffles, so that what they sort or aggregate in memory doesn't grow with the tables.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def job(fn):
    """Mark a job taking ``(spark, root, ...)``: the warehouse settings are applied first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)

    return run


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, extra: dict[str, str] | None = None
) -> SparkSession:
    """A single-machine session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("agora")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write under this folder, so
    that every executor sees the same files. The setting belongs to the
    cluster; this function only reads it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared folder to name; its own disk is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agora-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def read_stored(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None if nothing has been stored there yet.

    Any other failure to read is raised: it must not pass for an empty history.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def written(df, path: str, *partitions: str):
    """Write ``df`` as a new Parquet table and return it as stored.

    It is read by the schema of ``df``: a partitioned table without rows has no
    file that could name its columns. Times are stored as 64-bit numbers, which are
    faster to write and read than the 96-bit form; the session's choice of form stays.
    """
    conf, form = df.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    chosen = conf.get(form)
    conf.set(form, "TIMESTAMP_MICROS")
    try:
        df.write.partitionBy(*partitions).parquet(path)
    finally:
        conf.set(form, chosen)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/agora-{name}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`scratch_path` has named for the current run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""How jobs store tables in between, and how much one task reads."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from agora.session import configure, written


def test_times_are_stored_as_64_bit_numbers_and_the_session_keeps_its_form(spark, tmp_path):
    form = spark.conf.get("spark.sql.parquet.outputTimestampType")
    times = spark.range(3).select(F.timestamp_micros(F.col("id") * 1000001).alias("at"))
    stored = written(times.coalesce(1), str(tmp_path / "times"))
    assert sorted(stored.collect()) == sorted(times.collect())
    (file,) = (tmp_path / "times").glob("*.parquet")
    assert pq.ParquetFile(file).schema.column(0).physical_type == "INT64"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == form


def test_a_task_reads_a_small_piece_of_a_large_file(spark, tmp_path):
    configure(spark)
    spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("x")).write.parquet(str(tmp_path / "large"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # else pieces get smaller with the number of cores
    try:
        assert spark.read.parquet(str(tmp_path / "large")).rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")

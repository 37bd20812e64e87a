import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def table(spark, data_dir):
    """Reads a table of the small set (``sf0.01``) by name."""
    return lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")


@pytest.fixture(scope="session")
def odd_docs(spark, table):
    """Documents with odd rows added: null, empty, blank, very long, repeated text, and extra columns."""
    docs = table("documents")
    some = docs.orderBy("doc_id").select("text").limit(40)
    long_text = some.agg(F.array_join(F.collect_list("text"), "\n")).first()[0]
    made = [
        (-1, None), (-2, ""), (-3, " \t\n"), (-4, "one"), (-5, "one two"), (-6, long_text), (-7, long_text * 4), (-8, "1234 !!"), (-9, "a b " * 50),
    ]
    extra = spark.createDataFrame(made, "doc_id long, text string").selectExpr("doc_id", "text", "NULL lang", "NULL source", "0L n_chars")
    return docs.unionByName(extra).withColumn("Found", F.lit(1)).withColumn("size", F.lit("x")).cache()

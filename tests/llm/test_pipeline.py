"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F

from agora.llm import personal
from tests.llm import brute


def test_stages_keep_clean_documents(spark, odd_docs, data_dir):
    docs, kept = odd_docs, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, f"{data_dir}/sf0.01").cache()
        kept[name] = {r[0]: r[1] for r in docs.select("doc_id", "text").collect()}
        if name != "mix":
            assert docs.columns == before.columns
    texts = dict(odd_docs.select("doc_id", "text").collect())
    assert {-1, -2, -3, -8} == texts.keys() - kept["language"].keys()
    groups = brute.simhash_groups(list(kept["language"].items()))
    assert kept["near copies"].keys() == {i for i, (_, first) in groups.items() if i == first}
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    hits = brute.benchmark_hits(list(kept["near copies"].items()), items)
    assert kept["benchmarks"].keys() == {i for i, h in hits.items() if not h[4]}
    assert kept["personal data"].keys() == kept["benchmarks"].keys()
    assert not any(personal.certain_spans(t) for t in kept["personal data"].values())
    assert docs.where((F.col("taken") > 0) & (F.col("taken") <= 2 * F.col("size_"))).count() == len(kept["mix"])


def test_run_returns_the_mix(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert rows.count() > 100 and rows.columns[-2:] == ["size", "taken"]

"""Archives, vectors and components against plain versions."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agora.llm import archives, queries, vectors
from agora.llm.components import connected_components
from agora.session import scratch_path
from tests.llm import brute


def test_archives_round_trip(spark, table):
    pages = table("pages").selectExpr("page_id record_id", "url", "'2024-01-01T00:00:00Z' captured_at", "html payload")
    same = "x" * 100
    made = [
        (-1, None, None, None), (-2, "http://a.example/\r\nX: y", "2023-01-01T00:00:00Z", same), (-3, "http://a.example/", "2024-01-01T00:00:00Z", same),
        (-4, "", "2024-01-01T00:00:00Z", "WARC/1.1\r\n\r\n"), (-5, "http://[", "2024-01-01T00:00:00Z", "é" * 49), (-6, "http://[", "2024-01-01T00:00:00Z", "é" * 49), (-7, "u", "x", ""),
    ]
    captures = pages.union(spark.createDataFrame(made, "record_id long, url string, captured_at string, payload string"))
    folder = scratch_path(spark, "test-archives")
    archives.write_archives(captures.repartition(5), folder)
    index = archives.merge_index(archives.capture_runs(spark, folder))
    rows = index.withColumn("part", F.spark_partition_id()).collect()
    keys = [(r["url_key"], r["captured_at"], r["record_id"]) for r in sorted(rows, key=lambda r: r["part"])]
    assert keys == sorted(keys)
    payload = {r["record_id"]: (r["payload"] or "").encode() for r in captures.collect()}
    got = {r["record_id"]: r for r in archives.with_revisits(index).collect()}
    assert got.keys() == payload.keys()
    first = {}
    for i in sorted(payload):
        first.setdefault(payload[i], i)
    for i, data in payload.items():
        again = len(data) >= 100 and first[data] != i
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", first[data]) if again else ("response", None))


@pytest.mark.parametrize("k", [1, 2, 3, 7, 16])
def test_loser_tree_merges_runs(k):
    draw = random.Random(k)
    runs = [sorted((draw.randrange(20),) for _ in range(draw.randrange(12))) for _ in range(k)]
    merged = list(archives.merge_runs(runs))
    assert merged == sorted(((r, i) for r in range(k) for i in range(len(runs[r]))), key=lambda p: (runs[p[0]][p[1]], p))


def _odd_vectors(spark, table):
    rows = table("embeddings").select("vec_id", "embedding", "label")
    made = [
        (-1, None, 1), (-2, [0.0] * 64, 1), (-3, [1.0, None] + [0.0] * 62, 1), (-4, [float("nan")] * 64, 1), (-5, [float("inf")] + [1.0] * 63, 1),
        (-6, [1.0] * 64, None), (-7, [1.0] * 64, 1), (-8, [2.0] * 64, 1), (-9, [2.0] * 64, 1), (-10, [], 2),
    ]
    return rows.union(spark.createDataFrame(made, rows.schema))


def test_near_vectors(spark, table, monkeypatch):
    rows = _odd_vectors(spark, table)
    want = brute.vector_groups([tuple(r) for r in rows.collect()])
    got = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(rows).collect()}
    assert got == want
    monkeypatch.setattr(vectors, "TILE", 2)
    assert {r[0]: tuple(r)[1:] for r in vectors.near_vectors(rows).collect()} == want
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def test_near_vectors_that_share_a_direction(spark):
    # Made-up vectors with a mean cosine of 0.8, in pairs that only just pass the threshold.
    random_rows = np.random.default_rng(3)
    middle = np.eye(64)[0]

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    base = unit(np.sqrt(0.8) * middle + np.sqrt(0.2) * unit(random_rows.standard_normal((20_000, 64))))
    step = random_rows.standard_normal((1000, 64))
    step -= (step * base[:1000]).sum(axis=1, keepdims=True) * base[:1000]
    near = 0.935 * base[:1000] + np.sqrt(1 - 0.935**2) * unit(step)
    every = np.concatenate([base, near])
    close = np.concatenate([every[i : i + 1000] @ every.T >= 0.93 for i in range(0, len(every), 1000)])
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(every)), "embedding": list(every), "label": np.ones(len(every), np.int64)}))
    got = dict(vectors.near_vectors(rows).select("vec_id", "n_links").collect())
    want = close.sum(axis=1) - 1
    assert sum(got.values()) >= 0.999 * want.sum() >= 1990


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    other = [(5000, 5000), (None, 7), (6001, 6000), (6000, 6001)]
    links = chain + star + other
    random.Random(1).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = brute.components({x for link in real for x in link}, real)
    assert got == {i: c for i, c in want.items() if i != c}


def test_capture_history_is_in_global_order(spark, table, tmp_path):
    pages = table("pages")
    pages.union(pages.where("page_id % 5 = 0").selectExpr("page_id + 100000", "url", "html")).write.parquet(f"{tmp_path}/pages.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = queries.capture_history(spark, str(tmp_path)).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = [(r["url_key"], r["page_id"]) for r in rows]
    assert keys == sorted(keys)
    assert {r["record_type"] for r in rows} == {"response", "revisit"}

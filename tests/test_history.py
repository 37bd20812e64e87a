"""History, drift, engagement, influence and the load from two sources."""

import datetime as dt
import json

import numpy as np
import pytest

from agora.operators.engagement import influence, responses
from agora.operators.history import versions
from agora.plans import detail, graph, graph_sql, marts, marts_sql
from tests.oracle import assert_same, duck
from tests.test_golden import load, post, records, user

SQL_CASES = [
    (marts.posts_engagement_daily, marts_sql.POSTS_ENGAGEMENT_DAILY_SQL),
    (marts.retention_cohorts, marts_sql.RETENTION_COHORTS_SQL),
    (graph.graph_drift, graph_sql.GRAPH_DRIFT_SQL),
    (detail.entity_history, graph_sql.ENTITY_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), duck(sf0001), sql, job.__name__)


def test_redelivery_starts_no_version_and_a_return_does(spark):
    names = ["X", "X", "Y", "Y", "X"]
    ld = load(spark, [user("a", n) for n in names], step=dt.timedelta(minutes=40))
    rows = sorted((r.version, r.fields["name"], r.valid_to is None) for r in versions(ld, "user").collect())
    assert rows == [(1, "X", False), (2, "Y", False), (3, "X", True)]


def test_influence_is_close_to_the_exact_solution(spark):
    # a and b respond to each other's posts, everyone else responds to a's; d never responds.
    made_up = [user(u) for u in "abcde"] + [post(f"p{u}", u) for u in "abde"]
    pairs = ["ab", "ba", "ba", "ca", "ea", "ed", "aa"]
    made_up += [
        {"type": "reaction", "reaction_id": f"r{i}", "user_id": x, "target_type": "post", "target_id": f"p{y}",
         "reaction": "love", "created_at": "2024-01-03 00:00:00"}
        for i, (x, y) in enumerate(pairs)
    ]
    tables = load(spark, made_up).tables()
    found = {r.user_id: r.influence for r in influence(spark, tables["users"], responses(tables)).collect()}
    links = np.zeros((5, 5))
    for x, y in pairs:
        links["abcde".index(y), "abcde".index(x)] += x != y
    out = links.sum(axis=0)
    flow = np.where(out > 0, links / np.maximum(out, 1), 1 / 5)
    exact = np.linalg.solve(np.eye(5) - 0.85 * flow, np.full(5, 0.15 / 5))
    assert np.allclose([found[u] for u in "abcde"], exact, rtol=0.01)


def test_first_event_of_either_source_takes_the_key(spark, tmp_path):
    root, start = str(tmp_path / "in"), dt.datetime(2024, 1, 1)
    records(spark, [user("a", "stream"), user("b", "late"), post("p", "c"), post("q", "nobody")]).write.parquet(f"{root}/event_stream.parquet")
    objects = [
        ("one", start, json.dumps([user("a", "same time"), user("c", "bucket")])),
        ("two", start - dt.timedelta(days=1), json.dumps(user("b", "early"))),
        ("three", start, json.dumps(post("r", "nobody"))),
    ]
    columns = "bucket string, object_key string, last_modified timestamp, content string"
    listing = spark.createDataFrame([("made-up", *o) for o in objects], columns)
    listing.write.parquet(f"{root}/landing_objects.parquet")
    listing.limit(0).write.parquet(f"{root}/outage_objects.parquet")
    target = str(tmp_path / "out")
    for _ in range(2):  # the second run changes nothing
        rows = detail.objects_to_dds(spark, root, target).collect()
        assert sorted((r.key_1, r.fields.get("name")) for r in rows) == [("a", "stream"), ("b", "early"), ("c", "bucket"), ("p", None)]
        assert spark.read.parquet(f"{target}/_rejected").count() == 2

"""Golden cases for the loading rules and the daily marts, on small made-up events."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from agora.operators import batches, deletion, graph, marts
from agora.operators.detail import DetailLoad, load_report, load_summary
from agora.sources import objects as O
from agora.sources.stream import decode_records, quarantined
from agora.specs import SPECS

BASE = dt.datetime(2024, 1, 1)
TABLE_OF = {s.type: s.table for s in SPECS}


def records(spark, values, start=BASE, step=dt.timedelta(seconds=1)):
    """Stream records in the given arrival order; dicts are encoded as JSON, strings kept as text."""
    rows = []
    for i, v in enumerate(values):
        text = v if isinstance(v, str) else json.dumps(v)
        topic = TABLE_OF.get(v.get("type"), "users") if isinstance(v, dict) else "users"
        rows.append((topic, 0, i, start + i * step, text))
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def load(spark, values, **kw):
    events = decode_records(records(spark, values, **kw)).filter("entity IS NOT NULL").drop("reason")
    return DetailLoad(events)


def counts(ld, entity):
    rows = load_summary(load_report(ld)).filter(F.col("entity") == entity).first()
    return rows.ok, rows.errors


def user(uid, name="N", at="2024-01-01 00:00:00"):
    return {"type": "user", "user_id": uid, "name": name, "created_at": at}


def post(pid, uid, at="2024-01-02 00:00:00"):
    return {"type": "post", "post_id": pid, "user_id": uid, "text": "t", "created_at": at}


def test_first_valid_user_event_wins(spark):
    ld = load(spark, [user("a", "X"), user("a", "Y")])
    assert [r.name for r in ld.table("users").collect()] == ["X"]
    assert counts(ld, "user") == (2, 0)


def test_orphan_does_not_take_the_key(spark):
    ld = load(spark, [user("a"), post("p1", "ghost"), post("p1", "a", "2024-01-03 00:00:00")])
    assert [(r.post_id, r.user_id) for r in ld.table("posts").collect()] == [("p1", "a")]
    assert counts(ld, "post") == (1, 1)


def test_orphan_after_the_key_is_taken_counts_ok(spark):
    ld = load(spark, [user("a"), post("p1", "a"), post("p1", "ghost")])
    assert [(r.post_id, r.user_id) for r in ld.table("posts").collect()] == [("p1", "a")]
    assert counts(ld, "post") == (2, 0)


def test_each_bad_row_is_rejected(spark):
    values = [
        user("a"),
        post("p1", "a"),
        {"type": "friend", "user_id": "a", "friend_id": "a", "created_at": "2024-01-02 00:00:00"},
        {"type": "media", "media_id": "m1", "media_type": "gif", "url": "u", "attached_to_post": "p1",
         "created_at": "2024-01-02 00:00:00"},
        {"type": "reaction", "reaction_id": "r1", "user_id": "a", "target_type": "post", "target_id": "p1",
         "reaction": "LOVE", "created_at": "2024-01-02 00:00:00"},
        {"type": "media", "media_id": "m2", "media_type": "photo", "url": "u", "attached_to_post": None,
         "created_at": "2024-01-02 00:00:00"},
        {"type": "post", "post_id": "p2", "user_id": 7, "text": "t", "created_at": "2024-01-02 00:00:00"},
        {"type": "post", "post_id": "p3", "user_id": "a", "text": "t", "created_at": "05/03/2024 10:11"},
    ]
    ld = load(spark, values)
    for table in ("friends", "media", "reactions"):
        assert ld.table(table).count() == 0, table
    assert {r.post_id for r in ld.table("posts").collect()} == {"p1"}
    reasons = {(r.entity, r.reason) for r in ld.rejected().collect()}
    assert ("friend", "self") in reasons and ("media", "domain") in reasons
    assert ("reaction", "domain") in reasons and ("media", "field") in reasons and ("post", "field") in reasons


def test_extra_fields_and_time_forms_are_accepted(spark):
    values = [
        {**user("a"), "client": "ios"},
        user("b", at="2024-03-05T10:11:12+03:00"),
        user("c", at="2024-03-05T10:11:12Z"),
        user("d", at="2024-03-05 10:11:12.5"),
    ]
    got = {r.user_id: r.created_at for r in load(spark, values).table("users").collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert got["b"] == dt.datetime(2024, 3, 5, 7, 11, 12)
    assert got["d"] == dt.datetime(2024, 3, 5, 10, 11, 12, 500000)


def test_records_without_a_known_type_never_land(spark):
    values = [
        {"user_id": "a", "name": "N", "created_at": "2024-01-01 00:00:00"},
        {**user("b"), "type": "Post"},
        {**user("c"), "type": "story"},
        '{"type": "user", "user_id": "d"',  # truncated on purpose for the test
        "42",
        "",
        user("e"),
    ]
    decoded = decode_records(records(spark, values))
    reasons = sorted(r.reason for r in quarantined(decoded).collect())
    assert reasons == ["no_type", "not_json", "not_json", "not_object", "unknown_type", "unknown_type"]
    assert [r.entity for r in decoded.filter("entity IS NOT NULL").collect()] == ["user"]


def test_json_lines_skip_blank_and_broken_lines(spark):
    content = json.dumps(user("a")) + "\n\n" + '{"type": "user", "us' + "\n" + json.dumps(user("b"))
    objects = spark.createDataFrame(
        [("bkt", "k1", "e", 1, BASE, content), ("bkt", "k2", "e", 1, BASE, "[]")],
        "bucket string, object_key string, etag string, size bigint, last_modified timestamp, content string",
    )
    events = O.events_of_objects(objects).collect()
    assert sorted((r.object_key, r.position) for r in events) == [("k1", 0), ("k1", 1)]
    ledger = spark.createDataFrame([], "id bigint, storage string, object_key string, etag string, processed_at timestamp")
    marked = O.mark_processed(ledger, O.newly_ingested(objects, ledger))
    assert [r.object_key for r in marked.collect()] == ["k1"]


def test_processed_name_with_new_content_is_skipped(spark):
    objects = spark.createDataFrame(
        [("bkt", "k1", "new-etag", 1, BASE, json.dumps([user("a")]))],
        "bucket string, object_key string, etag string, size bigint, last_modified timestamp, content string",
    )
    ledger = spark.createDataFrame([(1, "minio", "k1", "k1", BASE)], "id bigint, storage string, object_key string, etag string, processed_at timestamp")
    assert O.unprocessed(objects, ledger).count() == 0
    assert [r.status for r in O.ingest_report(objects, ledger).collect()] == ["skipped"]


def test_comment_waits_for_its_post(spark):
    comment = {"type": "comment", "comment_id": "c1", "post_id": "p1", "user_id": "a", "text": "t",
               "created_at": "2024-01-02 00:00:00"}
    day = dt.timedelta(days=1)
    recs = records(spark, [user("a"), comment, post("p1", "a")], step=day)
    events = decode_records(recs).filter("entity IS NOT NULL").drop("reason")
    rows = batches.orphan_retries(events, "comment").collect()
    assert [(r.comment_id, r.arrival_dt, r.accepted_dt) for r in rows] == [
        ("c1", dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    ]


def test_deleting_a_user_takes_their_posts_and_dependants(spark):
    values = [
        user("a"), user("b"), post("p1", "a"), post("p2", "b"),
        {"type": "comment", "comment_id": "c1", "post_id": "p1", "user_id": "b", "text": "t",
         "created_at": "2024-01-03 00:00:00"},
        {"type": "community", "community_id": "g1", "title": "G", "created_at": "2024-01-01 00:00:00"},
        {"type": "pinned_post", "community_id": "g1", "post_id": "p1"},
        {"type": "media", "media_id": "m1", "media_type": "photo", "url": "u", "attached_to_post": "p1",
         "created_at": "2024-01-03 00:00:00"},
        {"type": "reaction", "reaction_id": "r1", "user_id": "b", "target_type": "post", "target_id": "p1",
         "reaction": "like", "created_at": "2024-01-03 00:00:00"},
    ]
    tables = load(spark, values).tables()
    requests = spark.createDataFrame([("a",), (" A",), ("a",)], "user_id string")
    after = deletion.cascade(tables, deletion.users_to_delete(requests, tables["users"]))
    assert {r.post_id for r in after["posts"].collect()} == {"p2"}
    assert after["comments"].count() == 0 and after["media"].count() == 0 and after["pinned_posts"].count() == 0
    assert after["reactions"].count() == 1 and after["users"].count() == 1


@pytest.fixture(scope="module")
def mart_tables(spark):
    day = "2024-01-30"
    values = [user(u) for u in "abcdef"] + [
        {"type": "community", "community_id": "g1", "title": "G", "created_at": "2023-12-01 00:00:00"},
        post("p1", "a", f"{day} 00:00:00"),
        post("p2", "b", "2024-01-24 00:00:00"),
        post("p3", "c", "2024-01-01 00:00:00"),
        post("p4", "d", "2023-12-31 23:59:59"),
        post("p5", "e", "2024-01-31 00:00:00"),
        {"type": "comment", "comment_id": "c1", "post_id": "p1", "user_id": "a", "text": "t",
         "created_at": f"{day} 10:00:00"},
        {"type": "reaction", "reaction_id": "r1", "user_id": "f", "target_type": "post", "target_id": "missing",
         "reaction": "like", "created_at": f"{day} 11:00:00"},
        {"type": "like", "like_id": "l1", "user_id": "e", "target_type": "post", "target_id": "p1",
         "created_at": f"{day} 12:00:00"},
        {"type": "group_member", "community_id": "g1", "user_id": "a", "joined_at": f"{day} 08:00:00"},
        {"type": "friend", "user_id": "a", "friend_id": "b", "created_at": "2024-01-10 00:00:00"},
        {"type": "friend", "user_id": "b", "friend_id": "a", "created_at": "2024-01-11 00:00:00"},
        {"type": "friend", "user_id": "a", "friend_id": "c", "created_at": f"{day} 23:59:59"},
        {"type": "friend", "user_id": "c", "friend_id": "d", "created_at": f"{day} 23:59:59.5"},
    ]
    return load(spark, values).tables()


def test_platform_mart_golden_day(spark, mart_tables):
    r = marts.daily_platform_stats(mart_tables, spark, "2024-01-30", "2024-01-30").first()
    assert (r.total_posts, r.total_comments, r.total_reactions) == (1, 1, 1)
    assert r.interactions_per_post == 2.0
    assert (r.dau, r.wau, r.mau) == (2, 3, 4)
    assert r.dau_wau_ratio == pytest.approx(2 / 3) and r.wau_mau_ratio == 0.75


def test_community_and_graph_marts_golden_day(spark, mart_tables):
    c = marts.community_daily_stats(mart_tables, spark, "2024-01-30", "2024-01-30").first()
    assert (c.community_id, c.new_members, c.posts, c.comments, c.reactions) == ("__all__", 1, 1, 1, 1)
    pairs = marts.friendships_as_of(mart_tables["friends"])
    g = marts.social_graph_stats(pairs, spark, "2024-01-30", "2024-01-30").first()
    assert g.avg_friends == pytest.approx(4 / 3) and g.total_friendships == 2
    cent = marts.social_user_centrality(marts.degree_by_user(pairs, "2024-01-30", "2024-01-30"))
    assert sorted((r.user_id, r.degree, r.degree_centrality) for r in cent.collect()) == [
        ("a", 2, 1.0), ("b", 1, 0.5), ("c", 1, 0.5)
    ]


def test_empty_day_gives_zero_rows_but_no_centrality(spark, mart_tables):
    day = "2023-06-01"
    p = marts.daily_platform_stats(mart_tables, spark, day, day).first()
    assert (p.total_posts, p.dau, p.wau, p.mau, p.interactions_per_post, p.dau_wau_ratio) == (0, 0, 0, 0, 0.0, 0.0)
    c = marts.community_daily_stats(mart_tables, spark, day, day).first()
    assert (c.new_members, c.posts) == (0, 0)
    pairs = marts.friendships_as_of(mart_tables["friends"])
    g = marts.social_graph_stats(pairs, spark, day, day).first()
    assert (g.avg_friends, g.total_friendships) == (0.0, 0)
    assert marts.social_user_centrality(marts.degree_by_user(pairs, day, day)).count() == 0


def test_two_reactions_differing_only_in_id(spark):
    values = [user("a"), post("p1", "a")] + [
        {"type": "reaction", "reaction_id": rid, "user_id": "a", "target_type": "post", "target_id": "p1",
         "reaction": "wow", "created_at": "2024-01-03 00:00:00"}
        for rid in ("r1", "r2")
    ]
    tables = load(spark, values).tables()
    assert tables["reactions"].count() == 2
    assert graph.nodes(tables, "Reaction").count() == 2
    assert graph.edges(tables, "reacted_post").count() == 1

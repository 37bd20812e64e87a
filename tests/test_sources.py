"""Sources and sinks: bucket folders, exported objects and event-time parsing."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from agora.functions.times import format_ts, parse_event_time
from agora.plans.refresh import land_objects
from agora.sources import objects as O
from agora.sources import sinks as K


def test_read_bucket_lists_files_recursively(spark, tmp_path):
    root = tmp_path / "bucket"
    (root / "events" / "retry" / "2024-03-01").mkdir(parents=True)
    (root / "events" / "batch_a.json").write_text(json.dumps([{"type": "user"}]))
    (root / "events" / "retry" / "2024-03-01" / "batch_b.json").write_text('{"type": "post"}')
    rows = {r.object_key: r for r in O.read_bucket(spark, str(root), "social").collect()}
    assert set(rows) == {"events/batch_a.json", "events/retry/2024-03-01/batch_b.json"}
    assert rows["events/batch_a.json"].bucket == "social"
    assert json.loads(rows["events/retry/2024-03-01/batch_b.json"].content) == {"type": "post"}


def test_written_objects_are_json_arrays(spark, tmp_path):
    values = [json.dumps({"type": "community", "community_id": f"c{i}"}) for i in range(25)]
    events = spark.createDataFrame([(v,) for v in values], "value string")
    objects = K.batch_objects(events, "2024-03-05", "101112", max_events=10)
    keys = {r.object_key for r in objects.select("object_key").distinct().collect()}
    assert all(re.fullmatch(r"batch_2024-03-05_101112(_\d+)?\.json", k) for k in keys)
    folder = str(tmp_path / "out")
    K.write_objects(objects, folder)
    assert {name for name in os.listdir(folder) if not name.startswith(".")} == keys
    seen = []
    for key in keys:
        with open(os.path.join(folder, key)) as file:
            seen += json.load(file)
    assert sorted(e["community_id"] for e in seen) == sorted(f"c{i}" for i in range(25))


_TIME = re.compile(
    r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
)


def _python_time(text):
    """Plain-Python reading of the accepted event-time forms, in UTC."""
    if text is None or not _TIME.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_event_times_parse_like_plain_python(spark):
    samples = [
        "2024-03-05 10:11:12",
        "2024-03-05T10:11:12",
        "2024-03-05 10:11:12.5",
        "2024-03-05 10:11:12.123456",
        "2024-03-05 10:11:12.1234567",
        "2024-03-05T10:11:12Z",
        "2024-03-05T10:11:12+03:00",
        "2024-03-05T01:11:12-05:30",
        "05/03/2024 10:11",
        "2024-02-30 00:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:61:00",
        "2024-03-05",
        "",
        " 2024-03-05 10:11:12",
        "2024-03-05 10:11:12 ",
        "2024",
        None,
    ]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time(F.col("s")).alias("t")).collect()}
    for s in samples:
        assert got[s] == _python_time(s), s


def test_time_text_has_fraction_only_when_needed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 5, 10, 11, 12),), (dt.datetime(2024, 3, 5, 10, 11, 12, 500),)], "t timestamp"
    )
    assert [r.x for r in df.select(format_ts(F.col("t")).alias("x")).collect()] == [
        "2024-03-05 10:11:12",
        "2024-03-05 10:11:12.000500",
    ]


def test_objects_of_a_store_are_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(content):
        reads.add(1)
        return content

    contents = ['[{"type": "user", "user_id": "u1"}, 7]', "[]", '{"type": "post"}']
    rows = [("b", f"o{i}", "", 1, dt.datetime(2024, 3, 1), c) for i, c in enumerate(contents)]
    table = spark.createDataFrame(rows, "bucket string, object_key string, etag string, size long, last_modified timestamp, content string")
    raw = str(tmp_path / "raw")
    land_objects(spark, table.withColumn("content", F.udf(read)("content")), raw)
    assert reads.value == len(contents)
    assert {r.object_key for r in spark.read.parquet(f"{raw}/processed_objects").collect()} == {"b/o0", "b/o2"}
    assert spark.read.parquet(f"{raw}/objects").count() == 2

"""Reference SQL (DuckDB dialect) for the detail-layer jobs.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the matching job in :mod:`agora.plans.detail`
returns. The tests run both and compare. The SQL is written for clarity, not
speed: it re-derives the detail tables with window functions instead of the
aggregates and joins the Spark jobs use.
"""

from __future__ import annotations

from agora.specs import SPECS, EntitySpec

# Accepted event time: date, space or T, time (hours 00-23), fraction of up to
# six digits, optional Z or +-HH:MM.
_TIME_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _field(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j->>'$.{f}' END"


def _typed(spec: EntitySpec, f: str) -> str:
    raw = _field(f)
    if f == spec.time_field:
        zoned = f"CASE WHEN regexp_matches({raw}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {raw} ELSE {raw} || '+00:00' END"
        return f"CASE WHEN regexp_full_match({raw}, '{_TIME_RE}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"
    return raw


_EVENTS = """
rec AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM event_stream
),
ev AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, j, j->>'$.type' AS entity
  FROM rec
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
    AND j->>'$.type' IN ('user','friend','post','comment','like','reaction',
                         'community','group_member','media','pinned_post')
)"""


def _entity_ctes(spec: EntitySpec) -> str:
    t = spec.table
    cols = ", ".join(f"{_typed(spec, f)} AS {f}" for f in spec.fields)
    first_error = "COALESCE(" + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in spec.fields) + ")"
    local = [f"WHEN {first_error} IS NOT NULL THEN 'field'"]
    for f, vals in spec.domains.items():
        lst = ", ".join(f"'{v}'" for v in vals)
        local.append(f"WHEN {f} NOT IN ({lst}) THEN 'domain'")
    if spec.distinct_pair:
        a, b = spec.distinct_pair
        local.append(f"WHEN {a} = {b} THEN 'self'")
    missing, missing_ids = [], []
    for p in spec.parents:
        pkey = {"users": "user_id", "posts": "post_id", "communities": "community_id"}[p.table]
        absent = f"NOT EXISTS (SELECT 1 FROM dds_{p.table} q WHERE q.{pkey} = x.{p.column})"
        missing.append(f"WHEN {absent} THEN '{p.table}'")
        missing_ids.append(f"WHEN {absent} THEN x.{p.column}")
    missing_sql = ("CASE " + " ".join(missing) + " END") if missing else "CAST(NULL AS VARCHAR)"
    missing_id = ("CASE " + " ".join(missing_ids) + " END") if missing else "CAST(NULL AS VARCHAR)"
    key = ", ".join(spec.key)
    fields = ", ".join(spec.fields)
    return f"""
p_{t} AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, {cols}
  FROM ev WHERE entity = '{spec.type}'
),
e_{t} AS (
  SELECT *, {first_error} AS first_error,
         CASE {' '.join(local)} ELSE NULL END AS local_reason
  FROM p_{t}
),
c_{t} AS (
  SELECT x.*,
         CASE WHEN x.local_reason IS NULL THEN {missing_sql} END AS missing_table,
         CASE WHEN x.local_reason IS NULL THEN {missing_id} END AS missing_id
  FROM e_{t} x
),
r_{t} AS (
  SELECT *, COALESCE(local_reason, CASE WHEN missing_table IS NOT NULL THEN 'parent' END, 'ok') AS reason
  FROM c_{t}
),
w_{t} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
                                 ORDER BY kafka_ts, topic, kafka_partition, kafka_offset) AS rn
    FROM r_{t} WHERE reason = 'ok'
  ) WHERE rn = 1
),
dds_{t} AS (SELECT {fields} FROM w_{t})"""


def detail_ctes() -> str:
    """``WITH`` clause defining ``ev``, and per table ``r_<table>`` (every event
    with its reason), ``w_<table>`` (winning events) and ``dds_<table>``."""
    return "WITH " + _EVENTS + "," + ",".join(_entity_ctes(s) for s in SPECS)


def dds_sql(table: str) -> str:
    return detail_ctes() + f"\nSELECT * FROM dds_{table}"


DDS_USERS_SQL = dds_sql("users")
DDS_COMMUNITIES_SQL = dds_sql("communities")
DDS_POSTS_SQL = dds_sql("posts")
DDS_COMMENTS_SQL = dds_sql("comments")
DDS_MEDIA_SQL = dds_sql("media")
DDS_GROUP_MEMBERS_SQL = dds_sql("group_members")
DDS_PINNED_POSTS_SQL = dds_sql("pinned_posts")
DDS_FRIENDS_SQL = dds_sql("friends")
DDS_LIKES_SQL = dds_sql("likes")
DDS_REACTIONS_SQL = dds_sql("reactions")


def _all_reasons() -> str:
    """Every event with its final reason: an orphan whose key an earlier event holds is ok."""
    parts = []
    for s in SPECS:
        key_eq = " AND ".join(f"w.{k} = r.{k}" for k in s.key)
        earlier = (
            "(w.kafka_ts, w.topic, w.kafka_partition, w.kafka_offset) < "
            "(r.kafka_ts, r.topic, r.kafka_partition, r.kafka_offset)"
        )
        parts.append(
            f"""SELECT '{s.type}' AS entity, topic, kafka_partition, kafka_offset, missing_table, missing_id,
       CASE WHEN r.reason = 'parent'
             AND EXISTS (SELECT 1 FROM w_{s.table} w WHERE {key_eq} AND {earlier})
            THEN 'ok' ELSE r.reason END AS reason
FROM r_{s.table} r"""
        )
    return "\nUNION ALL\n".join(parts)


LOAD_REPORT_SQL = (
    detail_ctes()
    + ",\nreasons AS (\n"
    + _all_reasons()
    + "\n)\nSELECT entity, reason, count(*) AS events FROM reasons GROUP BY entity, reason"
)

RAW_TO_DDS_SQL = (
    detail_ctes()
    + ",\nreasons AS (\n"
    + _all_reasons()
    + """
),
entities(entity) AS (VALUES ('user'),('friend'),('post'),('comment'),('like'),('reaction'),
                            ('community'),('group_member'),('media'),('pinned_post'))
SELECT e.entity,
       CAST(count(r.reason) FILTER (WHERE r.reason = 'ok') AS BIGINT) AS ok,
       CAST(count(r.reason) FILTER (WHERE r.reason <> 'ok') AS BIGINT) AS errors
FROM entities e LEFT JOIN reasons r ON r.entity = e.entity
GROUP BY e.entity"""
)

PARSE_ENTITY_SQL = (
    detail_ctes()
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{s.type}' AS entity, topic, kafka_partition, kafka_offset, "
        f"first_error IS NULL AS parsed, first_error FROM e_{s.table}"
        for s in SPECS
    )
)

DDS_REJECTS_SQL = (
    detail_ctes()
    + ",\nreasons AS (\n"
    + _all_reasons()
    + "\n)\nSELECT entity, topic, kafka_partition, kafka_offset, reason, missing_table, missing_id FROM reasons WHERE reason <> 'ok'"
)

FK_ORPHANS_SQL = (
    detail_ctes()
    + ",\nreasons AS (\n"
    + _all_reasons()
    + """
)
SELECT entity, topic, kafka_partition, kafka_offset, missing_table AS parent_table, missing_id AS parent_id
FROM reasons WHERE reason = 'parent'"""
)

ROUTE_EVENTS_SQL = "WITH " + _EVENTS + "\nSELECT topic, entity, count(*) AS records FROM ev GROUP BY topic, entity"

RAW_QUARANTINE_SQL = """
WITH rec AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM event_stream
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(j, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
            ELSE 'unknown_type' END AS reason
FROM rec
WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR json_type(j, '$.type') IS DISTINCT FROM 'VARCHAR'
   OR j->>'$.type' NOT IN ('user','friend','post','comment','like','reaction',
                           'community','group_member','media','pinned_post')
"""

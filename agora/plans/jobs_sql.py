"""Reference SQL (DuckDB dialect) for the ingestion, maintenance, deletion, backfill and stream jobs.

Only jobs whose whole output SQL can state are here; jobs that emit load
times, generated ids or re-encoded JSON text are tested against plain Python
instead.
"""

from __future__ import annotations

from agora.plans.detail_sql import detail_ctes
from agora.plans.marts_sql import _with as _marts_with

_EVENT_TYPES = "('user','friend','post','comment','like','reaction','community','group_member','media','pinned_post')"

_ELEMENTS = f"""
WITH o AS (
  SELECT object_key, content,
         CASE WHEN json_valid(content) THEN json_type(CAST(content AS JSON)) END AS t
  FROM landing_objects
),
arr AS (SELECT object_key, unnest(json_extract(CAST(content AS JSON), '$[*]')) AS e FROM o WHERE t = 'ARRAY'),
obj AS (SELECT object_key, CAST(content AS JSON) AS e FROM o WHERE t = 'OBJECT'),
lines AS (
  SELECT object_key, trim(unnest(string_split(content, chr(10)))) AS line
  FROM o WHERE t IS NULL OR t NOT IN ('ARRAY', 'OBJECT')
),
lin AS (SELECT object_key, CAST(line AS JSON) AS e FROM lines WHERE line <> '' AND json_valid(line)),
els AS (SELECT * FROM arr UNION ALL SELECT * FROM obj UNION ALL SELECT * FROM lin),
counts AS (
  SELECT object_key, count(*) AS elements,
         count(*) FILTER (WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.type') = 'VARCHAR'
                            AND e->>'$.type' IN {_EVENT_TYPES}) AS events
  FROM els GROUP BY object_key
),
seen AS (SELECT DISTINCT object_key FROM object_ledger WHERE storage = 'minio')"""

UNPROCESSED_OBJECTS_SQL = """
SELECT bucket, object_key, etag, last_modified FROM landing_objects l
WHERE NOT EXISTS (SELECT 1 FROM object_ledger g WHERE g.storage = 'minio' AND g.object_key = l.object_key)
"""

INGEST_REPORT_SQL = (
    _ELEMENTS
    + """
SELECT l.object_key,
       CASE WHEN l.object_key IN (SELECT object_key FROM seen) THEN 'skipped'
            WHEN COALESCE(c.elements, 0) > 0 THEN 'processed' ELSE 'empty' END AS status,
       CAST(COALESCE(c.elements, 0) AS BIGINT) AS elements,
       CAST(COALESCE(c.events, 0) AS BIGINT) AS events
FROM landing_objects l LEFT JOIN counts c USING (object_key)"""
)

LATEST_BY_KEY_SQL = """
SELECT dt, user_id, degree, degree_centrality, inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, user_id
                               ORDER BY inserted_at DESC, degree DESC, degree_centrality DESC NULLS LAST) AS rn
  FROM centrality_history
) WHERE rn = 1
"""

CONFORM_MART_SQL = """
SELECT CAST(dt AS DATE) AS dt, CAST(user_id AS VARCHAR) AS user_id, CAST(degree AS BIGINT) AS degree,
       COALESCE(CAST(degree_centrality AS DOUBLE), 0.0) AS degree_centrality
FROM centrality_history
"""

COMPACT_TABLE_SQL = "SELECT dt, user_id, degree, degree_centrality, inserted_at FROM centrality_history"

REPLACE_DAYS_SQL = _marts_with(
    """SELECT dt, user_id, degree, degree_centrality FROM centrality_history
WHERE dt NOT BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'
UNION ALL
SELECT dt, user_id, degree, CAST(degree AS DOUBLE) / max(degree) OVER (PARTITION BY dt) AS degree_centrality
FROM degrees WHERE dt BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'"""
)

_DELETED = """,
del AS (SELECT DISTINCT r.user_id FROM deletion_requests r WHERE r.user_id IN (SELECT user_id FROM dds_users)),
gone_posts AS (SELECT post_id FROM dds_posts WHERE user_id IN (SELECT user_id FROM del))
"""

USER_DELETION_CASCADE_SQL = (
    detail_ctes()
    + _DELETED
    + """
SELECT 'users' AS table_name, (SELECT count(*) FROM dds_users) AS rows_before,
       (SELECT count(*) FROM dds_users WHERE user_id NOT IN (SELECT user_id FROM del)) AS rows_after
UNION ALL SELECT 'communities', (SELECT count(*) FROM dds_communities), (SELECT count(*) FROM dds_communities)
UNION ALL SELECT 'posts', (SELECT count(*) FROM dds_posts),
       (SELECT count(*) FROM dds_posts WHERE user_id NOT IN (SELECT user_id FROM del))
UNION ALL SELECT 'comments', (SELECT count(*) FROM dds_comments),
       (SELECT count(*) FROM dds_comments WHERE user_id NOT IN (SELECT user_id FROM del)
                                          AND post_id NOT IN (SELECT post_id FROM gone_posts))
UNION ALL SELECT 'media', (SELECT count(*) FROM dds_media),
       (SELECT count(*) FROM dds_media WHERE attached_to_post NOT IN (SELECT post_id FROM gone_posts))
UNION ALL SELECT 'group_members', (SELECT count(*) FROM dds_group_members),
       (SELECT count(*) FROM dds_group_members WHERE user_id NOT IN (SELECT user_id FROM del))
UNION ALL SELECT 'pinned_posts', (SELECT count(*) FROM dds_pinned_posts),
       (SELECT count(*) FROM dds_pinned_posts WHERE post_id NOT IN (SELECT post_id FROM gone_posts))
UNION ALL SELECT 'friends', (SELECT count(*) FROM dds_friends),
       (SELECT count(*) FROM dds_friends WHERE user_id NOT IN (SELECT user_id FROM del)
                                         AND friend_id NOT IN (SELECT user_id FROM del))
UNION ALL SELECT 'likes', (SELECT count(*) FROM dds_likes),
       (SELECT count(*) FROM dds_likes WHERE user_id NOT IN (SELECT user_id FROM del))
UNION ALL SELECT 'reactions', (SELECT count(*) FROM dds_reactions),
       (SELECT count(*) FROM dds_reactions WHERE user_id NOT IN (SELECT user_id FROM del))"""
)

DELETION_IMPACT_SQL = (
    detail_ctes()
    + _DELETED
    + """
SELECT d.user_id,
  (SELECT count(*) FROM dds_posts p WHERE p.user_id = d.user_id) AS posts,
  (SELECT count(*) FROM dds_comments c
    WHERE c.user_id = d.user_id
       OR c.post_id IN (SELECT post_id FROM dds_posts p WHERE p.user_id = d.user_id)) AS comments,
  (SELECT count(*) FROM dds_media m
    WHERE m.attached_to_post IN (SELECT post_id FROM dds_posts p WHERE p.user_id = d.user_id)) AS media,
  (SELECT count(*) FROM dds_pinned_posts q
    WHERE q.post_id IN (SELECT post_id FROM dds_posts p WHERE p.user_id = d.user_id)) AS pinned_posts,
  (SELECT count(*) FROM dds_friends f WHERE f.user_id = d.user_id OR f.friend_id = d.user_id) AS friends,
  (SELECT count(*) FROM dds_likes l WHERE l.user_id = d.user_id) AS likes,
  (SELECT count(*) FROM dds_reactions r WHERE r.user_id = d.user_id) AS reactions,
  (SELECT count(*) FROM dds_group_members g WHERE g.user_id = d.user_id) AS group_members
FROM del d"""
)

STREAMING_ACTIVITY_COUNTS_SQL = (
    detail_ctes()
    + """
SELECT 'post' AS entity, CAST(timezone('UTC', created_at) AS DATE) AS dt, count(*) AS events FROM dds_posts GROUP BY 2
UNION ALL
SELECT 'comment', CAST(timezone('UTC', created_at) AS DATE), count(*) FROM dds_comments GROUP BY 2
UNION ALL
SELECT 'reaction', CAST(timezone('UTC', created_at) AS DATE), count(*) FROM dds_reactions GROUP BY 2"""
)

LATE_DATA_REBUILD_SQL = _marts_with(
    """,
facts AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, kafka_ts, 'act' AS kind FROM w_posts
  UNION ALL SELECT CAST(timezone('UTC', created_at) AS DATE), kafka_ts, 'act' FROM w_comments
  UNION ALL SELECT CAST(timezone('UTC', created_at) AS DATE), kafka_ts, 'act' FROM w_reactions
  UNION ALL SELECT CAST(timezone('UTC', joined_at) AS DATE), kafka_ts, 'member' FROM w_group_members
  UNION ALL SELECT CAST(timezone('UTC', created_at) + INTERVAL 999999 MICROSECONDS AS DATE), kafka_ts, 'friend'
            FROM w_friends
)
SELECT DISTINCT 'daily_platform_stats' AS mart, y.dt FROM days y JOIN facts f
  ON f.kind = 'act' AND y.dt BETWEEN f.d AND f.d + 29 AND y.dt + INTERVAL 1 DAY < f.kafka_ts
UNION
SELECT DISTINCT 'community_daily_stats', y.dt FROM days y JOIN facts f
  ON f.kind IN ('act', 'member') AND y.dt = f.d AND y.dt + INTERVAL 1 DAY < f.kafka_ts
UNION
SELECT DISTINCT 'social_graph_stats', y.dt FROM days y JOIN facts f
  ON f.kind = 'friend' AND y.dt >= f.d AND y.dt + INTERVAL 1 DAY < f.kafka_ts
UNION
SELECT DISTINCT 'social_user_centrality', y.dt FROM days y JOIN facts f
  ON f.kind = 'friend' AND y.dt >= f.d AND y.dt + INTERVAL 1 DAY < f.kafka_ts"""
)

"""Reference SQL (DuckDB dialect) for the mart jobs over the default report range.

Written independently of the Spark plans: rolling windows are range joins
against the report days, degrees are counted from the pairs directly.
"""

from __future__ import annotations

from agora.plans.detail_sql import detail_ctes

_DAYS = """
days AS (
  SELECT CAST(d AS DATE) AS dt
  FROM generate_series(DATE '2024-03-01', DATE '2024-04-14', INTERVAL 1 DAY) t(d)
),
act AS (
  SELECT user_id, created_at, 'post' AS kind FROM dds_posts
  UNION ALL SELECT user_id, created_at, 'comment' FROM dds_comments
  UNION ALL SELECT user_id, created_at, 'reaction' FROM dds_reactions
),
act_day AS (
  SELECT user_id, CAST(timezone('UTC', created_at) AS DATE) AS day, kind FROM act
),
counts AS (
  SELECT d.dt,
         count(a.kind) FILTER (WHERE a.kind = 'post') AS posts,
         count(a.kind) FILTER (WHERE a.kind = 'comment') AS comments,
         count(a.kind) FILTER (WHERE a.kind = 'reaction') AS reactions
  FROM days d LEFT JOIN act_day a ON a.day = d.dt
  GROUP BY d.dt
),
actives AS (
  SELECT d.dt,
         count(DISTINCT a.user_id) FILTER (WHERE a.day = d.dt) AS dau,
         count(DISTINCT a.user_id) FILTER (WHERE a.day >= d.dt - 6) AS wau,
         count(DISTINCT a.user_id) AS mau
  FROM days d LEFT JOIN act_day a ON a.day BETWEEN d.dt - 29 AND d.dt
  GROUP BY d.dt
),
pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         min(CAST(timezone('UTC', created_at) + INTERVAL 999999 MICROSECONDS AS DATE)) AS first_dt
  FROM dds_friends GROUP BY 1, 2
),
ends AS (
  SELECT user_a AS user_id, first_dt FROM pairs UNION ALL SELECT user_b, first_dt FROM pairs
),
degrees AS (
  SELECT d.dt, e.user_id, count(*) AS degree
  FROM days d JOIN ends e ON e.first_dt <= d.dt
  GROUP BY d.dt, e.user_id
)"""


def _with(select: str) -> str:
    """The detail and mart CTEs followed by ``select`` (which may add CTEs after a leading comma)."""
    return detail_ctes() + "," + _DAYS + ("" if select.startswith(",") else "\n") + select


DAILY_COUNTS_SQL = _with("SELECT dt, posts, comments, reactions FROM counts")

USER_DAILY_ACTIVITY_SQL = _with(
    """SELECT day AS dt, user_id,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'reaction') AS reactions
FROM act_day GROUP BY day, user_id"""
)

DAU_SQL = _with("SELECT dt, dau FROM actives")
WAU_SQL = _with("SELECT dt, wau FROM actives")
MAU_SQL = _with("SELECT dt, mau FROM actives")
STORED_ACTIVE_USERS_SQL = _with("SELECT dt, dau, wau, mau FROM actives")

INTERACTIONS_PER_POST_SQL = _with(
    """SELECT dt, CASE WHEN posts = 0 THEN 0.0
                   ELSE CAST(comments + reactions AS DOUBLE) / posts END AS interactions_per_post
FROM counts"""
)

STICKINESS_SQL = _with(
    """SELECT dt, CASE WHEN wau = 0 THEN 0.0 ELSE CAST(dau AS DOUBLE) / wau END AS dau_wau_ratio,
       CASE WHEN mau = 0 THEN 0.0 ELSE CAST(wau AS DOUBLE) / mau END AS wau_mau_ratio
FROM actives"""
)

DAILY_PLATFORM_STATS_SQL = _with(
    """SELECT c.dt, c.posts AS total_posts, c.comments AS total_comments, c.reactions AS total_reactions,
       CASE WHEN c.posts = 0 THEN 0.0 ELSE CAST(c.comments + c.reactions AS DOUBLE) / c.posts END
         AS interactions_per_post,
       a.dau, a.wau, a.mau,
       CASE WHEN a.wau = 0 THEN 0.0 ELSE CAST(a.dau AS DOUBLE) / a.wau END AS dau_wau_ratio,
       CASE WHEN a.mau = 0 THEN 0.0 ELSE CAST(a.wau AS DOUBLE) / a.mau END AS wau_mau_ratio
FROM counts c JOIN actives a USING (dt)"""
)

COMMUNITY_DAILY_STATS_SQL = _with(
    """SELECT c.dt, '__all__' AS community_id,
       (SELECT count(*) FROM dds_group_members g
         WHERE CAST(timezone('UTC', g.joined_at) AS DATE) = c.dt) AS new_members,
       c.posts, c.comments, c.reactions
FROM counts c"""
)

FRIENDSHIPS_AS_OF_SQL = _with("SELECT user_a, user_b, first_dt FROM pairs")

DEGREE_BY_USER_SQL = _with("SELECT dt, user_id, degree FROM degrees")

SOCIAL_GRAPH_STATS_SQL = _with(
    """SELECT d.dt, COALESCE(avg(g.degree), 0.0) AS avg_friends,
       CAST(COALESCE(sum(g.degree), 0) / 2 AS BIGINT) AS total_friendships
FROM days d LEFT JOIN degrees g USING (dt) GROUP BY d.dt"""
)

SOCIAL_USER_CENTRALITY_SQL = _with(
    """SELECT dt, user_id, degree,
       CAST(degree AS DOUBLE) / max(degree) OVER (PARTITION BY dt) AS degree_centrality
FROM degrees"""
)

COMMUNITY_MEMBERS_DAILY_SQL = _with(
    """, member_days AS (
  SELECT community_id, CAST(timezone('UTC', joined_at) AS DATE) AS day FROM dds_group_members
)
SELECT d.dt, c.community_id,
       (SELECT count(*) FROM member_days m WHERE m.community_id = c.community_id AND m.day = d.dt) AS new_members,
       (SELECT count(*) FROM member_days m WHERE m.community_id = c.community_id AND m.day <= d.dt) AS members
FROM days d JOIN (SELECT community_id, min(day) AS first_day FROM member_days GROUP BY 1) c
  ON c.first_day <= d.dt"""
)

POSTS_ENGAGEMENT_DAILY_SQL = (
    detail_ctes()
    + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS dt, post_id,
       CAST(sum(comment) AS BIGINT) AS comments, CAST(sum(1 - comment) AS BIGINT) AS reactions
FROM (
  SELECT created_at, post_id, 1 AS comment FROM dds_comments
  UNION ALL
  SELECT r.created_at, p.post_id, 0 FROM dds_reactions r JOIN dds_posts p ON p.post_id = r.target_id
  WHERE r.target_type = 'post'
)
GROUP BY 1, 2"""
)

RETENTION_COHORTS_SQL = _with(
    """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week FROM act),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_number, s.cohort_size,
       count(*) AS active_users, count(*) / s.cohort_size AS retention
FROM weeks w JOIN cohorts c ON c.user_id = w.user_id JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3"""
)

USER_ACTIVATION_SQL = _with(
    """, steps AS (
  SELECT user_id, created_at AS at, 'posted' AS step FROM dds_posts
  UNION ALL SELECT user_id, created_at, 'responded' FROM dds_comments
  UNION ALL SELECT user_id, created_at, 'responded' FROM dds_reactions
  UNION ALL SELECT user_id, created_at, 'befriended' FROM dds_friends
  UNION ALL SELECT friend_id, created_at, 'befriended' FROM dds_friends
  UNION ALL SELECT user_id, joined_at, 'joined' FROM dds_group_members
)
SELECT CAST(date_trunc('week', timezone('UTC', u.created_at)) AS DATE) AS cohort_week,
       count(DISTINCT u.user_id) AS users,
       count(DISTINCT s.user_id) FILTER (WHERE s.step = 'posted') AS posted,
       count(DISTINCT s.user_id) FILTER (WHERE s.step = 'responded') AS responded,
       count(DISTINCT s.user_id) FILTER (WHERE s.step = 'befriended') AS befriended,
       count(DISTINCT s.user_id) FILTER (WHERE s.step = 'joined') AS joined,
       count(DISTINCT s.user_id) AS activated
FROM dds_users u LEFT JOIN steps s
  ON s.user_id = u.user_id AND s.at >= u.created_at AND s.at < u.created_at + INTERVAL 168 HOUR
GROUP BY 1"""
)

FRIEND_RECOMMENDATIONS_SQL = _with(
    """, friend_of AS (
  SELECT user_a AS u, user_b AS f FROM pairs UNION ALL SELECT user_b, user_a FROM pairs
),
shared AS (
  SELECT a.u AS user_id, b.f AS candidate_id, count(*) AS common_friends
  FROM friend_of a JOIN friend_of b ON b.u = a.f
  WHERE a.u <> b.f AND NOT EXISTS (SELECT 1 FROM friend_of x WHERE x.u = a.u AND x.f = b.f)
  GROUP BY 1, 2
)
SELECT user_id, candidate_id, common_friends,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id) AS INTEGER) AS rank
FROM shared
QUALIFY rank <= 10"""
)

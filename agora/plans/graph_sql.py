"""Reference SQL (DuckDB dialect) for the graph jobs.

Edges check both end nodes explicitly with EXISTS, as a graph MATCH would,
rather than relying on the detail tables' foreign keys.
"""

from __future__ import annotations

from agora.plans.detail_sql import detail_ctes
from agora.specs import SPECS, EntitySpec

_NODES = """
n_user AS (SELECT 'User' AS label, user_id AS node_id, name, created_at FROM dds_users),
n_post AS (SELECT 'Post' AS label, post_id AS node_id, user_id, text, created_at FROM dds_posts),
n_comment AS (SELECT 'Comment' AS label, comment_id AS node_id, post_id, user_id, text, created_at
              FROM dds_comments),
n_community AS (SELECT 'Community' AS label, community_id AS node_id, title, created_at FROM dds_communities),
n_media AS (SELECT 'Media' AS label, media_id AS node_id, media_type, url, attached_to_post, created_at
            FROM dds_media),
n_reaction AS (SELECT 'Reaction' AS label, reaction_id AS node_id, user_id, target_type, target_id,
                      reaction, created_at FROM dds_reactions),
e_friends_with AS (
  SELECT DISTINCT f.user_id AS src, f.friend_id AS dst, f.created_at FROM dds_friends f
  WHERE EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = f.user_id)
    AND EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = f.friend_id)),
e_posted AS (
  SELECT DISTINCT p.user_id AS src, p.post_id AS dst, p.created_at FROM dds_posts p
  WHERE EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = p.user_id)),
e_member_of AS (
  SELECT DISTINCT g.user_id AS src, g.community_id AS dst, g.joined_at FROM dds_group_members g
  WHERE EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = g.user_id)
    AND EXISTS (SELECT 1 FROM n_community c WHERE c.node_id = g.community_id)),
e_commented AS (
  SELECT DISTINCT c.user_id AS src, c.comment_id AS dst, c.created_at FROM dds_comments c
  WHERE EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = c.user_id)
    AND EXISTS (SELECT 1 FROM n_post p WHERE p.node_id = c.post_id)),
e_on AS (
  SELECT DISTINCT c.comment_id AS src, c.post_id AS dst FROM dds_comments c
  WHERE EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = c.user_id)
    AND EXISTS (SELECT 1 FROM n_post p WHERE p.node_id = c.post_id)),
e_reacted_post AS (
  SELECT DISTINCT r.user_id AS src, r.target_id AS dst, r.reaction, r.created_at FROM dds_reactions r
  WHERE r.target_type = 'post'
    AND EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = r.user_id)
    AND EXISTS (SELECT 1 FROM n_post p WHERE p.node_id = r.target_id)),
e_reacted_comment AS (
  SELECT DISTINCT r.user_id AS src, r.target_id AS dst, r.reaction, r.created_at FROM dds_reactions r
  WHERE r.target_type = 'comment'
    AND EXISTS (SELECT 1 FROM n_user u WHERE u.node_id = r.user_id)
    AND EXISTS (SELECT 1 FROM n_comment c WHERE c.node_id = r.target_id)),
e_pinned AS (
  SELECT DISTINCT p.community_id AS src, p.post_id AS dst FROM dds_pinned_posts p
  WHERE EXISTS (SELECT 1 FROM n_community c WHERE c.node_id = p.community_id)
    AND EXISTS (SELECT 1 FROM n_post q WHERE q.node_id = p.post_id)),
e_attached_to AS (
  SELECT DISTINCT m.media_id AS src, m.attached_to_post AS dst FROM dds_media m
  WHERE EXISTS (SELECT 1 FROM n_post q WHERE q.node_id = m.attached_to_post)),
new_edges AS (
  SELECT 'FRIENDS_WITH' AS rel, 'User' AS src_label, src, 'User' AS dst_label, dst,
         CAST(NULL AS VARCHAR) AS reaction, created_at AS ts FROM e_friends_with
  UNION ALL SELECT 'POSTED', 'User', src, 'Post', dst, NULL, created_at FROM e_posted
  UNION ALL SELECT 'MEMBER_OF', 'User', src, 'Community', dst, NULL, joined_at FROM e_member_of
  UNION ALL SELECT 'COMMENTED', 'User', src, 'Comment', dst, NULL, created_at FROM e_commented
  UNION ALL SELECT 'ON', 'Comment', src, 'Post', dst, NULL, NULL FROM e_on
  UNION ALL SELECT 'REACTED', 'User', src, 'Post', dst, reaction, created_at FROM e_reacted_post
  UNION ALL SELECT 'REACTED', 'User', src, 'Comment', dst, reaction, created_at FROM e_reacted_comment
  UNION ALL SELECT 'PINNED', 'Community', src, 'Post', dst, NULL, NULL FROM e_pinned
  UNION ALL SELECT 'ATTACHED_TO', 'Media', src, 'Post', dst, NULL, NULL FROM e_attached_to
)"""


def _with(select: str) -> str:
    return detail_ctes() + "," + _NODES + "\n" + select


NODES_USER_SQL = _with("SELECT * FROM n_user")
NODES_POST_SQL = _with("SELECT * FROM n_post")
NODES_COMMENT_SQL = _with("SELECT * FROM n_comment")
NODES_COMMUNITY_SQL = _with("SELECT * FROM n_community")
NODES_MEDIA_SQL = _with("SELECT * FROM n_media")
NODES_REACTION_SQL = _with("SELECT * FROM n_reaction")
NODES_PINNED_POST_SQL = _with("SELECT 'PinnedPost' AS label, community_id, post_id FROM dds_pinned_posts")

EDGES_FRIENDS_WITH_SQL = _with("SELECT * FROM e_friends_with")
EDGES_POSTED_SQL = _with("SELECT * FROM e_posted")
EDGES_MEMBER_OF_SQL = _with("SELECT * FROM e_member_of")
EDGES_COMMENTED_SQL = _with("SELECT * FROM e_commented")
EDGES_ON_SQL = _with("SELECT * FROM e_on")
EDGES_REACTED_POST_SQL = _with("SELECT * FROM e_reacted_post")
EDGES_REACTED_COMMENT_SQL = _with("SELECT * FROM e_reacted_comment")
EDGES_PINNED_SQL = _with("SELECT * FROM e_pinned")
EDGES_ATTACHED_TO_SQL = _with("SELECT * FROM e_attached_to")

MERGE_EDGES_SQL = _with(
    """SELECT rel, src_label, src, dst_label, dst, reaction, ts FROM graph_edges
UNION ALL
(SELECT * FROM new_edges
 EXCEPT
 SELECT rel, src_label, src, dst_label, dst, reaction, ts FROM graph_edges)"""
)

_TS = (
    "CASE WHEN microsecond({c}) % 1000000 = 0 THEN strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S') "
    "ELSE strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S.%f') END"
)


def _props(pairs: list[tuple[str, str]]) -> str:
    keys = ", ".join(f"'{k}'" for k, _ in pairs)
    vals = ", ".join(v for _, v in pairs)
    return f"map([{keys}], [{vals}])"


def _new_vertex(label: str, table: str, key: str, fields: list[str]) -> str:
    pairs = [(f, _TS.format(c=f) if f in ("created_at",) else f) for f in fields]
    return f"SELECT '{label}' AS label, {key} AS node_id, {_props(pairs)} AS props, created_at FROM dds_{table}"


_NEW_NODES = (
    ", new_nodes AS (\n"
    + "\nUNION ALL\n".join(
        [
            _new_vertex("User", "users", "user_id", ["user_id", "name", "created_at"]),
            _new_vertex("Post", "posts", "post_id", ["post_id", "user_id", "text", "created_at"]),
            _new_vertex("Comment", "comments", "comment_id", ["comment_id", "post_id", "user_id", "text", "created_at"]),
            _new_vertex("Community", "communities", "community_id", ["community_id", "title", "created_at"]),
            _new_vertex(
                "Media", "media", "media_id", ["media_id", "media_type", "url", "attached_to_post", "created_at"]
            ),
            _new_vertex(
                "Reaction",
                "reactions",
                "reaction_id",
                ["reaction_id", "user_id", "target_type", "target_id", "reaction", "created_at"],
            ),
        ]
    )
    + "\n)"
)

MERGE_VERTICES_SQL = _with(
    _NEW_NODES
    + """,
entries AS (
  SELECT o.label, o.node_id, e.key AS k, e.value AS v
  FROM graph_nodes o, unnest(map_entries(o.props)) t(e)
  WHERE NOT EXISTS (SELECT 1 FROM new_nodes n WHERE n.label = o.label AND n.node_id = o.node_id
                    AND list_contains(map_keys(n.props), e.key))
  UNION ALL
  SELECT n.label, n.node_id, e.key, e.value FROM new_nodes n, unnest(map_entries(n.props)) t(e)
),
ids AS (SELECT label, node_id FROM graph_nodes UNION SELECT label, node_id FROM new_nodes)
SELECT i.label, i.node_id,
       (SELECT map_from_entries(list(struct_pack(k := x.k, v := x.v))) FROM entries x
        WHERE x.label = i.label AND x.node_id = i.node_id) AS props,
       COALESCE((SELECT n.created_at FROM new_nodes n WHERE n.label = i.label AND n.node_id = i.node_id),
                (SELECT o.created_at FROM graph_nodes o WHERE o.label = i.label AND o.node_id = i.node_id))
         AS created_at
FROM ids i"""
)

GRAPH_DRIFT_SQL = _with(
    _NEW_NODES
    + """,
old_nodes AS (SELECT * FROM graph_nodes WHERE label <> 'PinnedPost'),
old_edges AS (SELECT rel, src_label, src, dst_label, dst, reaction, ts FROM graph_edges),
node_changes AS (
  SELECT 'missing' AS change, label, node_id FROM new_nodes n
  WHERE NOT EXISTS (SELECT 1 FROM old_nodes o WHERE o.label = n.label AND o.node_id = n.node_id)
  UNION
  SELECT 'extra', label, node_id FROM old_nodes o
  WHERE NOT EXISTS (SELECT 1 FROM new_nodes n WHERE o.label = n.label AND o.node_id = n.node_id)
  UNION
  SELECT 'stale', n.label, n.node_id FROM new_nodes n JOIN old_nodes o ON o.label = n.label AND o.node_id = n.node_id,
       unnest(map_entries(n.props)) t(e)
  WHERE o.props[e.key] IS DISTINCT FROM e.value
)
SELECT 'edge' AS kind, 'missing' AS change, * FROM (SELECT * FROM new_edges EXCEPT SELECT * FROM old_edges)
UNION ALL SELECT 'edge', 'extra', * FROM (SELECT * FROM old_edges EXCEPT SELECT * FROM new_edges)
UNION ALL SELECT 'node', change, NULL, label, node_id, NULL, NULL, NULL, NULL FROM node_changes"""
)


def _versions(spec: EntitySpec) -> str:
    key, order = ", ".join(spec.key), "kafka_ts, topic, kafka_partition, kafka_offset"
    pairs = [(f, _TS.format(c=f) if f == spec.time_field else f) for f in spec.fields]
    return f"""SELECT '{spec.type}' AS entity, {spec.key[0]} AS key_1, {spec.key[1] if len(spec.key) > 1 else "''"} AS key_2,
       CAST(row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS INTEGER) AS version, fields, kafka_ts AS valid_from,
       lead(kafka_ts) OVER (PARTITION BY {key} ORDER BY {order}) AS valid_to
FROM (SELECT *, {_props(pairs)} AS fields,
             lag({_props(pairs)}) OVER (PARTITION BY {key} ORDER BY {order}) AS before
      FROM r_{spec.table} WHERE reason = 'ok')
WHERE before IS DISTINCT FROM fields"""


ENTITY_HISTORY_SQL = detail_ctes() + "\n" + "\nUNION ALL\n".join(_versions(s) for s in SPECS)

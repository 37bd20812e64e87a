"""Removing users and everything that depends on them through foreign keys.

Deleting a user removes their posts, friendships on either side, likes,
reactions and memberships; comments by them or on their removed posts; and
media and pins of removed posts. Reactions and likes by others on removed
targets stay, since those targets were never foreign keys.

Every step is an anti join against a key set (deleted users, removed posts),
which adaptive execution broadcasts when small and shuffles when not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.graph import NODE_BY_LABEL
from agora.operators.history import row_key
from agora.specs import BY_TABLE, SPECS, TABLES


# The columns by which a row of each table goes with a removed user or post.
REMOVED_WITH = {
    "users": ("user_id",),
    "communities": (),
    "posts": ("user_id",),
    "comments": ("user_id", "post_id"),
    "media": ("attached_to_post",),
    "group_members": ("user_id",),
    "pinned_posts": ("post_id",),
    "friends": ("user_id", "friend_id"),
    "likes": ("user_id",),
    "reactions": ("user_id",),
}
POST_COLUMNS = ("post_id", "attached_to_post")


def users_to_delete(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requested ids that name an existing user exactly; repeats collapse."""
    return requests.select("user_id").distinct().join(users.select("user_id"), "user_id", "left_semi")


def _without(df: DataFrame, keys: DataFrame, column: str, key: str) -> DataFrame:
    return df.join(keys.select(F.col(key).alias(column)), column, "left_anti").select(*df.columns)


def cascade(tables: dict[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """The ten detail tables after deleting ``deleted`` users and their dependants."""
    removed_posts = tables["posts"].join(deleted, "user_id", "left_semi").select("post_id")
    out = dict(tables)
    for name, columns in REMOVED_WITH.items():
        for column in columns:
            keys = removed_posts if column in POST_COLUMNS else deleted
            out[name] = _without(out[name], keys, column, keys.columns[0])
    return out


def _counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    tagged = [tables[name].select(F.lit(name).alias("table_name")) for name in TABLES]
    return reduce(DataFrame.unionAll, tagged).groupBy("table_name").agg(F.count(F.lit(1)).alias(column))


def row_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """rows_before and rows_after for each of the ten tables (zeros included)."""
    spark = before["users"].sparkSession
    names = spark.createDataFrame([(n,) for n in TABLES], "table_name string")
    return (
        names.join(_counts(before, "rows_before"), "table_name", "left")
        .join(_counts(after, "rows_after"), "table_name", "left")
        .select(
            "table_name",
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        )
    )


IMPACT_COLUMNS = ("posts", "comments", "media", "pinned_posts", "friends", "likes", "reactions", "group_members")


def impact(tables: dict[str, DataFrame], deleted: DataFrame) -> DataFrame:
    """Per deleted user, how many rows of each table deleting that user alone removes.

    Tables are first cut down to rows touching a deleted user (semi joins),
    then counted per user; a comment by a user on their own post counts once.
    """
    posts = tables["posts"].join(deleted, "user_id", "left_semi").select("user_id", "post_id")
    comment_owner = tables["comments"].select("comment_id", "user_id", "post_id")
    by_author = comment_owner.join(deleted, "user_id", "left_semi").select("user_id", "comment_id")
    on_posts = comment_owner.select("comment_id", "post_id").join(posts, "post_id").select("user_id", "comment_id")
    comments = by_author.unionByName(on_posts).distinct()
    media = tables["media"].select(F.col("attached_to_post").alias("post_id"), "media_id").join(posts, "post_id")
    pins = tables["pinned_posts"].select("post_id").join(posts, "post_id")
    friends = (
        tables["friends"]
        .select("user_id")
        .unionAll(tables["friends"].select(F.col("friend_id").alias("user_id")))
        .join(deleted, "user_id", "left_semi")
    )

    def per_user(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    counts = {
        "posts": per_user(posts, "posts"),
        "comments": per_user(comments, "comments"),
        "media": per_user(media, "media"),
        "pinned_posts": per_user(pins, "pinned_posts"),
        "friends": per_user(friends, "friends"),
    }
    for name in ("likes", "reactions", "group_members"):
        counts[name] = per_user(tables[name].select("user_id").join(deleted, "user_id", "left_semi"), name)
    out = deleted
    for name in IMPACT_COLUMNS:
        out = out.join(counts[name], "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in IMPACT_COLUMNS])


def removed_keys(tables: dict[str, DataFrame], deleted: DataFrame) -> DataFrame:
    """``entity, key_1, key_2`` of the detail rows in ``tables`` that :func:`cascade` removes, each once.

    Rows are found by the removed users and posts that they name, so no table is compared with what is left of it.
    """
    removed_posts = tables["posts"].join(deleted, "user_id", "left_semi").select("post_id")
    parts = []
    for spec in (s for s in SPECS if REMOVED_WITH[s.table]):
        gone, marks = tables[spec.table], []
        for column in REMOVED_WITH[spec.table]:
            keys = removed_posts if column in POST_COLUMNS else deleted
            marks.append(f"_{column}")
            gone = gone.join(keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias(marks[-1])), column, "left")
        parts.append(gone.filter(F.coalesce(*marks)).select(F.lit(spec.type).alias("entity"), *row_key(spec)))
    return reduce(DataFrame.unionByName, parts)


def events_to_erase(events: DataFrame, deleted: DataFrame, removed: DataFrame) -> DataFrame:
    """Events, valid or not, that would bring a removed row back or still name a deleted user.

    An event goes if its ``user_id`` or ``friend_id`` is a deleted user, or if it has
    the type and key of a removed detail row, whatever its other content.
    """
    key_1 = F.coalesce(*[F.when(F.col("entity") == s.type, row_key(s)[0]) for s in SPECS])
    key_2 = F.coalesce(*[F.when(F.col("entity") == s.type, row_key(s)[1]) for s in SPECS])
    marked = events.withColumns({"key_1": key_1, "key_2": key_2})
    for column in ("user_id", "friend_id"):
        named = deleted.select(F.col("user_id").alias(column), F.lit(True).alias(f"_{column}"))
        marked = marked.join(named, column, "left")
    marked = marked.join(removed.withColumn("_key", F.lit(True)), ["entity", "key_1", "key_2"], "left")
    return marked.filter(F.coalesce("_user_id", "_friend_id", "_key")).select(*events.columns)


def graph_without(nodes: DataFrame, edges: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored graph without the nodes of removed detail rows and without all edges at these nodes.

    A PinnedPost node is known by its two properties, since its id is only a label for them.
    """
    labels = {BY_TABLE[n.table].type: label for label, n in NODE_BY_LABEL.items()}
    label = F.coalesce(*[F.when(F.col("entity") == entity, F.lit(name)) for entity, name in labels.items()])
    gone = removed.select(label.alias("label"), F.col("key_1").alias("node_id")).filter("label IS NOT NULL")
    pins = removed.filter(F.col("entity") == "pinned_post").select("key_1", "key_2")
    same_pin = (
        (F.col("label") == "PinnedPost")
        & (F.col("props")["community_id"] == F.col("key_1"))
        & (F.col("props")["post_id"] == F.col("key_2"))
    )
    left = nodes.join(gone, ["label", "node_id"], "left_anti").join(pins, same_pin, "left_anti").select(*nodes.columns)
    for end in ("src", "dst"):
        edges_of = gone.select(F.col("label").alias(f"{end}_label"), F.col("node_id").alias(end))
        edges = edges.join(edges_of, [f"{end}_label", end], "left_anti").select(*edges.columns)
    return left, edges

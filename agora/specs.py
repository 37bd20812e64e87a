"""Declarative description of the ten event types and their detail tables.

Each spec names the fields an event must carry (all JSON strings), the field
holding its time, the table key, the enumerations it must respect, the
self-reference it must avoid and the parent tables its foreign keys point at.
Every validation, load, report and graph step is driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Parent:
    """A foreign key: ``column`` must be a key of the ``table`` entity."""

    column: str
    table: str


@dataclass(frozen=True)
class EntitySpec:
    type: str  # the event's ``type`` value
    table: str  # detail table and stream topic name
    fields: tuple[str, ...]  # model fields, in model order
    key: tuple[str, ...]
    time_field: str | None = None
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    distinct_pair: tuple[str, str] | None = None  # the two may not be equal
    parents: tuple[Parent, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    name,
                    T.TimestampType() if name == self.time_field else T.StringType(),
                    False,
                )
                for name in self.fields
            ]
        )


# Allowed values of the enumerated fields (case-sensitive).
TARGET_TYPES = ("post", "comment")
REACTIONS = ("like", "love", "wow", "angry", "sad")
MEDIA_TYPES = ("photo", "video", "album")

# Parents come before children, so loading in this order never reads a table
# that is not final yet.
SPECS: tuple[EntitySpec, ...] = (
    EntitySpec("user", "users", ("user_id", "name", "created_at"), ("user_id",), "created_at"),
    EntitySpec(
        "community", "communities", ("community_id", "title", "created_at"), ("community_id",), "created_at"
    ),
    EntitySpec(
        "post",
        "posts",
        ("post_id", "user_id", "text", "created_at"),
        ("post_id",),
        "created_at",
        parents=(Parent("user_id", "users"),),
    ),
    EntitySpec(
        "comment",
        "comments",
        ("comment_id", "post_id", "user_id", "text", "created_at"),
        ("comment_id",),
        "created_at",
        parents=(Parent("post_id", "posts"), Parent("user_id", "users")),
    ),
    EntitySpec(
        "media",
        "media",
        ("media_id", "media_type", "url", "attached_to_post", "created_at"),
        ("media_id",),
        "created_at",
        domains={"media_type": MEDIA_TYPES},
        parents=(Parent("attached_to_post", "posts"),),
    ),
    EntitySpec(
        "group_member",
        "group_members",
        ("community_id", "user_id", "joined_at"),
        ("community_id", "user_id"),
        "joined_at",
        parents=(Parent("community_id", "communities"), Parent("user_id", "users")),
    ),
    EntitySpec(
        "pinned_post",
        "pinned_posts",
        ("community_id", "post_id"),
        ("community_id", "post_id"),
        None,
        parents=(Parent("community_id", "communities"), Parent("post_id", "posts")),
    ),
    EntitySpec(
        "friend",
        "friends",
        ("user_id", "friend_id", "created_at"),
        ("user_id", "friend_id"),
        "created_at",
        distinct_pair=("user_id", "friend_id"),
        parents=(Parent("user_id", "users"), Parent("friend_id", "users")),
    ),
    EntitySpec(
        "like",
        "likes",
        ("like_id", "user_id", "target_type", "target_id", "created_at"),
        ("like_id",),
        "created_at",
        domains={"target_type": TARGET_TYPES},
        parents=(Parent("user_id", "users"),),
    ),
    EntitySpec(
        "reaction",
        "reactions",
        ("reaction_id", "user_id", "target_type", "target_id", "reaction", "created_at"),
        ("reaction_id",),
        "created_at",
        domains={"target_type": TARGET_TYPES, "reaction": REACTIONS},
        parents=(Parent("user_id", "users"),),
    ),
)

BY_TYPE = {s.type: s for s in SPECS}
BY_TABLE = {s.table: s for s in SPECS}
EVENT_TYPES = tuple(s.type for s in SPECS)
TABLES = tuple(s.table for s in SPECS)

# Every model field name over all entities, and those holding event times.
ALL_FIELDS = tuple(dict.fromkeys(f for spec in SPECS for f in spec.fields))
TIME_FIELDS = tuple(dict.fromkeys(spec.time_field for spec in SPECS if spec.time_field))

# The key of each parent table, by table name.
PARENT_KEY = {s.table: s.key[0] for s in SPECS if len(s.key) == 1}

# Position of a record on the stream; its arrival order is this tuple.
POSITION = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_ts", "topic", "kafka_partition", "kafka_offset")

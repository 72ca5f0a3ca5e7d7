"""Fixed positional schemas of the four event logs.

The raw daily files carry no header; these field orders are the file layout.
The loaded feed tables use the same columns plus ``day``, the number of the
daily file a row arrived in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of each kind of daily log line.
POST_FIELDS = ["ts", "post_id", "user_id", "post", "user_name"]
COMMENT_FIELDS = [
    "ts",
    "comment_id",
    "user_id",
    "comment",
    "user_name",
    "comment_replied",
    "post_commented",
]
LIKE_FIELDS = ["ts", "user_id", "comment_id"]
FRIENDSHIP_FIELDS = ["ts", "user_id_1", "user_id_2"]

KIND_FIELDS = {
    "posts": POST_FIELDS,
    "comments": COMMENT_FIELDS,
    "likes": LIKE_FIELDS,
    "friendships": FRIENDSHIP_FIELDS,
}

# Columns that hold ids (parsed as base-10 integers) and free text.
ID_FIELDS = {
    "posts": ["post_id", "user_id"],
    "comments": ["comment_id", "user_id"],
    "likes": ["user_id", "comment_id"],
    "friendships": ["user_id_1", "user_id_2"],
}
TEXT_FIELDS = {
    "posts": ["post", "user_name"],
    "comments": ["comment", "user_name"],
    "likes": [],
    "friendships": [],
}
PARENT_FIELDS = ["comment_replied", "post_commented"]

# Names of the loaded feed tables, by kind.
FEED_TABLES = {
    "posts": "feed_posts",
    "comments": "feed_comments",
    "likes": "comment_likes",
    "friendships": "friend_links",
}

# Entity key of each kind, used for deduplication and merges.
ENTITY_KEYS = {
    "posts": ["post_id"],
    "comments": ["comment_id"],
    "likes": ["user_id", "comment_id"],
    "friendships": ["pair_lo", "pair_hi"],
}


def _type(name: str) -> T.DataType:
    if name == "ts":
        return T.TimestampType()
    if name in ("post", "user_name", "comment"):
        return T.StringType()
    return T.LongType()


def feed_schema(kind: str, with_day: bool = True) -> T.StructType:
    """Schema of a feed table of ``kind``, optionally with the ``day`` column."""
    fields = [T.StructField(n, _type(n), True) for n in KIND_FIELDS[kind]]
    if with_day:
        fields.append(T.StructField("day", T.LongType(), True))
    return T.StructType(fields)


LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

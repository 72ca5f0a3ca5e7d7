"""One row per entity out of logs with repeated deliveries.

Repeats are collapsed with ``min`` over a struct of ordering keys and values
rather than with a ranking window: ``min`` aggregates partially on the map
side, so an entity delivered many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage


def _nulls_last(cols: list[str]) -> list[Column]:
    """Ordering keys for ``cols`` ascending with NULL after every value."""
    keys: list[Column] = []
    for c in cols:
        keys.append(F.col(c).isNull())
        keys.append(F.col(c))
    return keys


def earliest_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row that is smallest by ``order`` (NULLs last).

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic whatever the row order.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    parts = [k.alias(f"_o{i}") for i, k in enumerate(_nulls_last(order + rest))]
    values = [F.col(c) for c in df.columns if c not in key]
    best = F.min(F.struct(*parts, F.struct(*values).alias("_row"))).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best._row.*").select(*df.columns)


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per post: smallest day, then ts, then the other fields."""
    return earliest_rows(posts, ["post_id"], ["day", "ts", "user_id", "post", "user_name"])


def clean_comments(comments: DataFrame) -> DataFrame:
    """One row per comment: smallest day, then ts, then the other fields."""
    order = [
        "day",
        "ts",
        "user_id",
        "comment",
        "user_name",
        "comment_replied",
        "post_commented",
    ]
    return earliest_rows(comments, ["comment_id"], order)


def earliest_posts_by_time(posts: DataFrame) -> DataFrame:
    """One row per post, the earliest by ``ts`` (the day column breaks ties)."""
    return earliest_rows(posts, ["post_id"], ["ts", "day", "user_id", "post", "user_name"])


def earliest_comments_by_time(comments: DataFrame) -> DataFrame:
    """One row per comment, the earliest by ``ts`` (the day column breaks ties)."""
    order = [
        "ts",
        "day",
        "user_id",
        "comment",
        "user_name",
        "comment_replied",
        "post_commented",
    ]
    return earliest_rows(comments, ["comment_id"], order)


def comment_heads(comments: DataFrame, order: list[str]) -> DataFrame:
    """Per comment, the earliest row by ``order`` without its text columns.

    Where rows tie on ``order`` but name different parents, ``tied`` is true:
    only the text tells which of them counts.
    """
    parents = ["comment_replied", "post_commented"]
    backwards = [k for c in parents for k in (F.col(c).isNotNull(), F.bitwise_not(F.col(c)))]
    row = F.struct(*[F.col(c) for c in [*order, *parents]]).alias("row")

    def least(keys: list[Column]) -> Column:
        named = [k.alias(f"_o{i}") for i, k in enumerate(_nulls_last(order) + keys)]
        return F.min(F.struct(*named, row))

    ends = comments.groupBy("comment_id").agg(
        least(_nulls_last(parents)).alias("_first"), least(backwards).alias("_last")
    )
    return ends.select(
        "comment_id", "_first.row.*", (~F.col("_first.row").eqNullSafe(F.col("_last.row"))).alias("tied")
    )


def comments_without_text(comments: DataFrame, clock: str = "daily") -> DataFrame:
    """The rows of :func:`clean_comments` (or, on the event clock,
    :func:`earliest_comments_by_time`) without ``comment`` and ``user_name``.

    Texts are read only if some comment's rows tie on everything before them.
    """
    daily = clock == "daily"
    heads = cut_lineage(comment_heads(comments, ["day", "ts", "user_id"] if daily else ["ts", "day", "user_id"]))
    tied = heads.where("tied").select("comment_id")
    if tied.isEmpty():
        return heads.drop("tied")
    rows = comments.join(tied, "comment_id", "left_semi")
    rows = clean_comments(rows) if daily else earliest_comments_by_time(rows)
    heads = heads.where("not tied").drop("tied")
    return heads.unionByName(rows.select(*heads.columns))


def posts_without_text(posts: DataFrame, clock: str = "daily") -> DataFrame:
    """``post_id, ts, day`` of each post's earliest row on the given clock."""
    first, second = ("day", "ts") if clock == "daily" else ("ts", "day")
    best = F.min(F.struct(first, second)).alias("_best")
    return posts.groupBy("post_id").agg(best).select("post_id", "_best.ts", "_best.day")


def clean_likes(likes: DataFrame) -> DataFrame:
    """One row per (user_id, comment_id) with its first like and delivery count."""
    return likes.groupBy("user_id", "comment_id").agg(
        F.min("ts").alias("first_ts"),
        F.min("day").alias("first_day"),
        F.count(F.lit(1)).alias("rows"),
    )


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """Friendship rows as unordered pairs ``src < dst``; self-pairs dropped."""
    return friendships.where(F.col("user_id_1") != F.col("user_id_2")).select(
        F.least("user_id_1", "user_id_2").alias("src"),
        F.greatest("user_id_1", "user_id_2").alias("dst"),
        "ts",
        "day",
    )


def undirected_edges(friendships: DataFrame) -> DataFrame:
    """One row per undirected friendship with when it first appeared."""
    return (
        friend_pairs(friendships)
        .groupBy("src", "dst")
        .agg(F.min("ts").alias("first_ts"), F.min("day").alias("first_day"))
    )

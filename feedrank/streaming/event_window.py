"""What the windowed community ranking carries from one close to the next.

- ``comments``: ids and times of comments until ``wait_days`` after they left
  the window, so that a repeated delivery does not bring one back;
- ``likes``: likes of comments that are still in the window. Those of unknown
  comments wait ``wait_days`` daily files for them; all others are dropped;
- ``friendships``: the graph. It only grows, so each step adds its new links.

A like or friendship counts from the first close by which it was both created
and delivered, and keeps only that close in place of its times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.instants import DEFAULT_ORIGIN, MICROS_PER_DAY, duration_micros, to_micros
from feedrank.functions.scores import first_close
from feedrank.operators import dedup

#: Daily files for which a like waits for its comment.
WAIT_DAYS = 14

SCHEMAS = {
    "comments": "comment_id long, ts timestamp, arrived long",
    "likes": "comment_id long, user_id long, since long",
    "friendships": "src long, dst long, since long",
}


@dataclass
class WindowRows:
    comments: DataFrame
    likes: DataFrame
    friendships: DataFrame


def load_window(spark: SparkSession, folder: str, day: int) -> WindowRows:
    """The rows saved at the close of ``day`` (none before day 1)."""
    if day < 1:
        return WindowRows(*(spark.createDataFrame([], schema) for schema in SCHEMAS.values()))
    comments, likes = (
        spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}/closed={day}") for name in ("comments", "likes")
    )
    graph = spark.read.schema(f"{SCHEMAS['friendships']}, closed long").parquet(f"{folder}/friendships")
    return WindowRows(comments, likes, graph.where(F.col("closed") <= day).drop("closed"))


def save_window(kept: WindowRows, folder: str, day: int) -> None:
    """Save the ``kept`` rows, of which ``friendships`` are those of this step."""
    for name in SCHEMAS:
        getattr(kept, name).write.mode("overwrite").parquet(f"{folder}/{name}/closed={day}")


def window_rows(comments: DataFrame, likes: DataFrame, friendships: DataFrame, origin: str = DEFAULT_ORIGIN) -> WindowRows:
    """Feed rows in the form in which they are saved."""
    since = F.min(F.greatest(first_close(F.unix_micros("ts"), to_micros(origin)), F.col("day"))).alias("since")
    return WindowRows(
        comments.select("comment_id", "ts", F.col("day").alias("arrived")).distinct(),
        likes.groupBy("comment_id", "user_id").agg(since),
        dedup.friend_pairs(friendships).groupBy("src", "dst").agg(since),
    )


def with_last_close(comments: DataFrame, window: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Add ``upper``, the last close whose window holds the row's time."""
    end = F.unix_micros("ts") + F.lit(duration_micros(window) - to_micros(origin))
    return comments.withColumn("upper", F.floor(end / F.lit(MICROS_PER_DAY)).cast("long"))


def left_window(rows: DataFrame) -> DataFrame:
    """``comment_id, dead_from``: the close from which a comment is out for good.

    Once one of its known rows is too old it never returns, as its time can
    only get earlier. ``rows`` come from :func:`with_last_close`.
    """
    return rows.groupBy("comment_id").agg(F.min(F.greatest("arrived", F.col("upper") + 1)).alias("dead_from"))


def keep_for_next(known: WindowRows, day: int, window: str, wait_days: int = WAIT_DAYS) -> WindowRows:
    """The rows of ``known`` that a close after ``day`` can still need."""
    rows = with_last_close(known.comments, window)
    recent = rows.where(F.col("upper") > day - wait_days)
    likes = known.likes.join(left_window(rows), "comment_id", "left").where(
        F.when(F.col("dead_from").isNull(), F.col("since") > day - wait_days).otherwise(F.col("dead_from") > day + 1)
    )
    return WindowRows(recent.drop("upper"), likes.drop("dead_from"), known.friendships)

"""Every instant at which the event-time top-k comments by range change.

A comment takes part from its creation until it is older than the window. In
between its range only grows, at the steps found by
:mod:`feedrank.operators.range_steps`. The steps of all comments are then
ranked like those of posts (:mod:`feedrank.plans.change_feed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.instants import duration_micros
from feedrank.operators import range_steps
from feedrank.operators.dedup import undirected_edges
from feedrank.plans.change_feed import ranking_changes
from feedrank.plans.communities_event import DEFAULT_WINDOW
from feedrank.sources.feed import Feed, load_feed


def range_intervals(feed: Feed, window: str = DEFAULT_WINDOW) -> DataFrame:
    """``comment_id, start, end, range_size``: a comment's range from ``start``
    to before ``end`` (micros), for all the time that it is in the window."""
    comments = feed.comments.groupBy("comment_id").agg(F.unix_micros(F.min("ts")).alias("start"))
    comments = comments.withColumn("end", F.col("start") + F.lit(duration_micros(window) + 1))
    likes = feed.likes.select("comment_id", "user_id", F.unix_micros("ts").alias("at"))
    friends = undirected_edges(feed.friendships).select("src", "dst", F.unix_micros("first_ts").alias("since"))
    return range_steps.range_intervals(comments, likes, friends)


def top_communities_change_feed(
    spark: SparkSession, folder: str, k: int = 5, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Every instant at which the windowed top-``k`` comments by range change."""
    intervals = range_intervals(load_feed(spark, folder), window)
    # Comments without likes rank too, so all values are moved above 0.
    steps = intervals.select(
        F.col("comment_id").alias("post_id"), "start", "end", (F.col("range_size") + 1).alias("value")
    )
    return ranking_changes(steps, k).select(
        "at", F.col("post_ids").alias("comment_ids"), F.transform("scores", lambda x: x - 1).alias("range_sizes")
    )

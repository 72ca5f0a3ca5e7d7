"""Daily entry points: rank one day from the previous day's saved state.

``run_day_top_posts`` and ``run_day_top_communities`` read only the rows of
day ``t`` plus the state saved by the run of day ``t - 1``, publish day
``t``'s ranking and report (replacing any earlier output for that day) and
save the state of day ``t``. Without a day they replay every day in order
from an empty state. ``backfill_rankings`` recomputes a range of days from
the whole history and republishes only those days.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.plans.communities_daily import DailyCommunities, winner_details
from feedrank.plans.ingest import output_root
from feedrank.plans.posts_daily import daily_scores, rank_posts
from feedrank.plans.reports import _join_lines, community_report_lines, post_reports, write_reports
from feedrank.session import cut_lineage
from feedrank.sources.feed import Feed, load_feed
from feedrank.streaming import daystate


def _publish(ranking: DataFrame, reports: DataFrame, target: str) -> None:
    (
        ranking.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{target}/rankings")
    )
    write_reports(reports, f"{target}/reports")


def _last_day(*tables: DataFrame) -> int:
    days = reduce(DataFrame.unionByName, [t.select("day") for t in tables])
    value = days.agg(F.max("day")).first()[0]
    return int(value) if value is not None else 0


def advance_post_days(
    spark: SparkSession, feed: Feed, first: int, last: int, state_dir: str, target: str, k: int = 3
) -> None:
    """Rank days ``first..last`` from the state of ``first - 1``; save the
    state of ``last`` and publish the rankings and reports of those days."""
    prev = daystate.load_post_state(spark, state_dir, first - 1)
    in_range = (F.col("day") >= first) & (F.col("day") <= last)
    result = daystate.advance_posts(prev, feed.posts.where(in_range), feed.comments.where(in_range), first, last, k)
    _publish(result.ranking, _join_lines(result.report_lines), f"{target}/posts")
    daystate.save_post_state(spark, result, state_dir, last)


def seed_post_state(spark: SparkSession, folder: str, day: int, state_dir: str, target: str, k: int = 3) -> None:
    """Build the saved state of ``day`` from the whole history up to it."""
    advance_post_days(spark, load_feed(spark, folder), 1, day, state_dir, target, k)


def run_day_top_posts(
    spark: SparkSession,
    folder: str,
    day: int | None = None,
    state_dir: str | None = None,
    target: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Daily top-``k`` posts of ``day`` from the state saved for ``day - 1``.

    Without ``state_dir`` a fresh one is seeded from the history before
    ``day``; without ``day`` the last day of the logs is run.
    """
    feed = load_feed(spark, folder)
    day = day or _last_day(feed.posts, feed.comments)
    run = f"{output_root(spark)}/daily_runs/{uuid.uuid4().hex}"
    target = target or f"{run}/published"
    if state_dir is None:
        state_dir = f"{run}/post_state"
        if day > 1:
            advance_post_days(spark, feed, 1, day - 1, state_dir, target, k)
    advance_post_days(spark, feed, day, day, state_dir, target, k)
    published = spark.read.parquet(f"{target}/posts/rankings").where(F.col("day") == day)
    return published.select(F.col("day").cast("long"), "rank", "post_id", "score")


def advance_community_days(
    spark: SparkSession, feed: Feed, first: int, last: int, state_dir: str, target: str, k: int = 5
) -> None:
    """Rank days ``first..last`` on the graph saved for ``first - 1``."""
    prev = daystate.load_community_state(spark, state_dir, first - 1)
    in_range = (F.col("day") >= first) & (F.col("day") <= last)
    result = daystate.advance_communities(
        prev,
        feed.comments.where(in_range),
        feed.likes.where(in_range),
        feed.friendships.where(in_range),
        first,
        last,
        k,
    )
    _publish(result.ranking, _join_lines(community_report_lines(result.details)), f"{target}/communities")
    daystate.save_community_state(spark, result, state_dir, last)


def run_day_top_communities(
    spark: SparkSession,
    folder: str,
    day: int | None = None,
    state_dir: str | None = None,
    target: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Daily top-``k`` comments by range of ``day`` from the saved graph.

    Without ``state_dir`` a fresh graph is seeded from the history before
    ``day``; without ``day`` the last day of the logs is run.
    """
    feed = load_feed(spark, folder)
    day = day or _last_day(feed.comments, feed.likes, feed.friendships)
    run = f"{output_root(spark)}/daily_runs/{uuid.uuid4().hex}"
    target = target or f"{run}/published"
    if state_dir is None:
        state_dir = f"{run}/community_state"
        if day > 1:
            advance_community_days(spark, feed, 1, day - 1, state_dir, target, k)
    advance_community_days(spark, feed, day, day, state_dir, target, k)
    published = spark.read.parquet(f"{target}/communities/rankings").where(F.col("day") == day)
    return published.select(F.col("day").cast("long"), "rank", "comment_id", "range_size")


def backfill_rankings(
    spark: SparkSession,
    folder: str,
    first: int = 50,
    last: int = 60,
    target: str | None = None,
) -> DataFrame:
    """Recompute both rankings for days ``first..last`` and republish them.

    The whole history up to ``last`` is used; published days outside the
    range are left as they are.
    """
    feed = load_feed(spark, folder)
    upto = Feed(*(feed.table(kind).where(F.col("day") <= last) for kind in ("posts", "comments", "likes", "friendships")))
    target = target or f"{output_root(spark)}/backfill/{uuid.uuid4().hex}"
    in_range = (F.col("day") >= first) & (F.col("day") <= last)
    posts = rank_posts(daily_scores(upto).scores()).where(in_range)
    graphs = DailyCommunities(upto)
    communities = cut_lineage(graphs.top(5).where(in_range))
    reports = _join_lines(community_report_lines(winner_details(graphs, communities)))
    _publish(posts, post_reports(spark, folder, feed=upto).where(in_range), f"{target}/posts")
    _publish(communities, reports, f"{target}/communities")
    p = spark.read.parquet(f"{target}/posts/rankings").where(in_range).select(
        F.lit("posts").alias("ranking"), F.col("day").cast("long"), "rank",
        F.col("post_id").alias("id"), F.col("score"),
    )
    c = spark.read.parquet(f"{target}/communities/rankings").where(in_range).select(
        F.lit("communities").alias("ranking"), F.col("day").cast("long"), "rank",
        F.col("comment_id").alias("id"), F.col("range_size").alias("score"),
    )
    return p.unionByName(c)

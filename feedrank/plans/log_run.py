"""The whole daily operation in one run: load new log files, rank, report.

The lines of the new files become typed tables under the run's target, next to
a quarantine of rejected lines. Both rankings then continue from the stored
logs and all files loaded under that target, and their results and daily
reports are published there. Every part is written by day and replaced as a
whole, so a rerun over the same files leaves the same tables and reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.lines import comment_line
from feedrank.functions.scores import INITIAL_SCORE
from feedrank.plans.communities_daily import DailyCommunities, winner_details
from feedrank.plans.ingest import output_root, parsed_lines, write_typed_tables
from feedrank.plans.posts_daily import daily_scores, rank_posts
from feedrank.plans.reports import _join_lines, community_report_lines, post_report_lines, write_reports
from feedrank.schemas import FEED_TABLES, feed_schema
from feedrank.session import cut_lineage
from feedrank.sources.feed import Feed, load_feed
from feedrank.sources.loglines import KINDS


def feed_with_loaded_files(spark: SparkSession, folder: str, tables: str) -> Feed:
    """The feed tables of ``folder`` and the rows loaded under ``tables``."""
    stored = load_feed(spark, folder)

    def both(kind: str) -> DataFrame:
        loaded = spark.read.schema(feed_schema(kind)).parquet(f"{tables}/{FEED_TABLES[kind]}")
        return stored.table(kind).unionByName(loaded)

    return Feed(**{kind: both(kind) for kind in KINDS})


def rank_new_log_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    last_day: int = 179,
    zone: str = "+09:00",
) -> DataFrame:
    """Load the raw log files of ``folder`` and rank every day from the first
    of them to ``last_day``.

    ``target`` receives ``tables``, ``rankings`` and ``reports``; without one, a
    new folder under the warehouse does. Posts are ranked as long as any is
    live, communities on days with new comments. Returns ``ranking, day, rank,
    id, score, line``: the winner's own report line, its time in ``zone``.
    Without new files nothing is ranked.
    """
    target = target or f"{output_root(spark)}/log_runs/{uuid.uuid4().hex}"
    checked = cut_lineage(parsed_lines(spark, folder))
    write_typed_tables(checked, f"{target}/tables")
    first = checked.agg(F.min("day")).first()[0]
    new_days = F.col("day").between(last_day + 1 if first is None else first, last_day)
    feed = feed_with_loaded_files(spark, folder, f"{target}/tables")

    scores = daily_scores(feed, last_day)
    posts = cut_lineage(rank_posts(scores.scores().where(new_days)))
    post_lines = cut_lineage(post_report_lines(scores, posts, zone))
    own_lines = post_lines.where("seq = 1").select("day", "rank", "line")
    posts = posts.join(own_lines, ["day", "rank"]).withColumnRenamed("post_id", "id")

    communities = DailyCommunities(feed)
    details = cut_lineage(winner_details(communities, communities.top().where(new_days)))
    comments = details.select(
        "day", "rank", F.col("comment_id").alias("id"), F.col("range_size").alias("score"),
        comment_line(F.lit(INITIAL_SCORE), zone).alias("line"),
    )

    columns = ["ranking", "day", "rank", "id", "score", "line"]
    for name, ranking, lines in (
        ("posts", posts, post_lines),
        ("communities", comments, community_report_lines(details, zone)),
    ):
        write_reports(_join_lines(lines), f"{target}/reports/{name}")
        (
            ranking.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{target}/rankings/ranking={name}")
        )
    schema = "id long, score long, line string, rank int, ranking string, day long"
    published = spark.read.schema(schema).parquet(f"{target}/rankings")
    return published.where(new_days).select(*columns)

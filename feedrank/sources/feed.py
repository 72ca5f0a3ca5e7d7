"""Loading the four feed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedrank.schemas import FEED_TABLES, feed_schema


@dataclass(frozen=True)
class Feed:
    """The four append-only logs, as DataFrames with the feed schemas."""

    posts: DataFrame
    comments: DataFrame
    likes: DataFrame
    friendships: DataFrame

    def table(self, kind: str) -> DataFrame:
        return getattr(self, kind)


def read_feed_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read one feed table of ``kind`` from ``folder``, projected to its schema.

    Projecting to the named columns lets the Parquet scan prune the rest.
    """
    path = f"{folder.rstrip('/')}/{FEED_TABLES[kind]}.parquet"
    columns = feed_schema(kind).fieldNames()
    return spark.read.parquet(path).select(*columns)


def load_feed(spark: SparkSession, folder: str) -> Feed:
    """Load all four feed tables from ``folder``."""
    return Feed(
        posts=read_feed_table(spark, folder, "posts"),
        comments=read_feed_table(spark, folder, "comments"),
        likes=read_feed_table(spark, folder, "likes"),
        friendships=read_feed_table(spark, folder, "friendships"),
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw daily log lines table (path, line_no, line)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/log_lines.parquet").select(
        "path", "line_no", "line"
    )

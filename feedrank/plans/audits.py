"""Data-quality jobs over the feed tables: repeats, late rows, broken links.

Each job is a handful of aggregates with partial (map-side) combining, so it
costs one pass over the tables it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.instants import DEFAULT_ORIGIN, MICROS_PER_DAY, day_of, day_start_micros
from feedrank.plans.posts_daily import day_numbers
from feedrank.schemas import FEED_TABLES
from feedrank.sources.feed import load_feed

KINDS = ["posts", "comments", "likes", "friendships"]


def _keyed(df: DataFrame, kind: str, drop_self: bool = False) -> DataFrame:
    """Add the entity key columns ``k1, k2`` of ``kind``."""
    if kind == "posts":
        return df.select("*", F.col("post_id").alias("k1"), F.lit(None).cast("long").alias("k2"))
    if kind == "comments":
        return df.select("*", F.col("comment_id").alias("k1"), F.lit(None).cast("long").alias("k2"))
    if kind == "likes":
        return df.select("*", F.col("user_id").alias("k1"), F.col("comment_id").alias("k2"))
    if drop_self:
        df = df.where(F.col("user_id_1") != F.col("user_id_2"))
    return df.select(
        "*",
        F.least("user_id_1", "user_id_2").alias("k1"),
        F.greatest("user_id_1", "user_id_2").alias("k2"),
    )


def late_arrivals(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Rows per table and lateness (day column minus the day of ``ts``)."""
    feed = load_feed(spark, folder)
    parts = [
        feed.table(kind)
        .select(F.lit(FEED_TABLES[kind]).alias("table_name"), (F.col("day") - day_of("ts", origin)).alias("lateness"))
        for kind in KINDS
    ]
    rows = reduce(DataFrame.unionByName, parts)
    return (
        rows.where(F.col("lateness") != 0)
        .groupBy("table_name", "lateness")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: all rows, distinct rows and distinct entity keys."""
    feed = load_feed(spark, folder)
    parts = []
    for kind in KINDS:
        df = feed.table(kind)
        name = F.lit(FEED_TABLES[kind]).alias("table_name")
        rows = df.agg(F.count(F.lit(1)).alias("v")).select(name, F.lit("rows").alias("m"), "v")
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("v")).select(
            name, F.lit("distinct_rows").alias("m"), "v"
        )
        keys = _keyed(df, kind).select("k1", "k2").distinct()
        distinct_keys = keys.agg(F.count(F.lit(1)).alias("v")).select(name, F.lit("distinct_keys").alias("m"), "v")
        parts += [rows, distinct_rows, distinct_keys]
    long = reduce(DataFrame.unionByName, parts)
    return long.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("m") == m, F.col("v"))).cast("long").alias(m) for m in ("rows", "distinct_rows", "distinct_keys")]
    )


def daily_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the entities of each kind first seen in that day's file."""
    feed = load_feed(spark, folder)
    firsts = []
    for kind in KINDS:
        keyed = _keyed(feed.table(kind), kind, drop_self=True)
        first = keyed.groupBy("k1", "k2").agg(F.min("day").alias("day"))
        firsts.append(first.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", F.lit(kind).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, firsts)
    last = reduce(
        DataFrame.unionByName, [feed.table(k).select("day") for k in KINDS]
    ).agg(F.max("day")).first()[0] or 0
    per_day = counts.groupBy("day").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in KINDS]
    )
    return day_numbers(spark, 1, int(last)).join(per_day, "day", "left").select(
        "day", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in KINDS]
    )


def likes_to_unknown_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Likes of comment ids missing from the comment log, per missing id."""
    feed = load_feed(spark, folder)
    known = feed.comments.select("comment_id").distinct()
    return (
        feed.likes.join(known, "comment_id", "left_anti")
        .groupBy("comment_id")
        .agg(F.count(F.lit(1)).alias("like_rows"), F.count_distinct("user_id").alias("likers"))
    )


def likes_before_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Likes stamped before the comment they like was created."""
    feed = load_feed(spark, folder)
    created = feed.comments.groupBy("comment_id").agg(F.min("ts").alias("comment_ts"))
    return (
        feed.likes.select("user_id", "comment_id", F.col("ts").alias("like_ts"))
        .distinct()
        .join(created, "comment_id")
        .where(F.col("like_ts") < F.col("comment_ts"))
        .select("user_id", "comment_id", "like_ts", "comment_ts")
    )


def day_calendar(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """One row per day of the data, quiet days included, with its UTC bounds."""
    feed = load_feed(spark, folder)
    days = reduce(DataFrame.unionByName, [feed.table(k).select("day") for k in KINDS])
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    bounds = per_day.agg(F.min("day"), F.max("day")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "day long, day_start timestamp, day_end timestamp, rows long")
    start = day_start_micros(F.col("day"), origin)
    return (
        day_numbers(spark, int(bounds[0]), int(bounds[1]))
        .join(per_day, "day", "left")
        .select(
            "day",
            F.timestamp_micros(start).alias("day_start"),
            F.timestamp_micros(start + F.lit(MICROS_PER_DAY)).alias("day_end"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )


def approx_likers_per_comment(spark: SparkSession, folder: str, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of each comment's distinct likers.

    A sketch holds single values while they are few and at most
    ``2**log2_size`` registers, so rarely liked comments cost some bytes and
    the hot comment a few kilobytes a task.
    """
    likes = load_feed(spark, folder).likes
    return likes.groupBy("comment_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)).cast("double").alias("likers_est")
    )


# The results of these jobs stated in SQL (DuckDB), over the feed tables as
# views under their names.

LATE_ARRIVALS_SQL = """
SELECT table_name, lateness, count(*) AS rows FROM (
  SELECT 'feed_posts' AS table_name, day - (CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00')) / 86400000000.0) AS BIGINT) + 1) AS lateness FROM feed_posts
  UNION ALL SELECT 'feed_comments', day - (CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00')) / 86400000000.0) AS BIGINT) + 1) FROM feed_comments
  UNION ALL SELECT 'comment_likes', day - (CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00')) / 86400000000.0) AS BIGINT) + 1) FROM comment_likes
  UNION ALL SELECT 'friend_links', day - (CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00')) / 86400000000.0) AS BIGINT) + 1) FROM friend_links
) WHERE lateness <> 0 GROUP BY table_name, lateness
"""

DUPLICATE_ROW_COUNTS_SQL = """
SELECT 'feed_posts' AS table_name, (SELECT count(*) FROM feed_posts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_posts)) AS distinct_rows,
       (SELECT count(DISTINCT post_id) FROM feed_posts) AS distinct_keys
UNION ALL SELECT 'feed_comments', (SELECT count(*) FROM feed_comments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_comments)),
       (SELECT count(DISTINCT comment_id) FROM feed_comments)
UNION ALL SELECT 'comment_likes', (SELECT count(*) FROM comment_likes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM comment_likes)),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, comment_id FROM comment_likes))
UNION ALL SELECT 'friend_links', (SELECT count(*) FROM friend_links),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM friend_links)),
       (SELECT count(*) FROM (SELECT DISTINCT least(user_id_1, user_id_2), greatest(user_id_1, user_id_2) FROM friend_links))
"""

DAILY_ACTIVITY_COUNTS_SQL = """
WITH firsts AS (
  SELECT 'posts' AS kind, min(day) AS day FROM feed_posts GROUP BY post_id
  UNION ALL SELECT 'comments', min(day) FROM feed_comments GROUP BY comment_id
  UNION ALL SELECT 'likes', min(day) FROM comment_likes GROUP BY user_id, comment_id
  UNION ALL SELECT 'friendships', min(day) FROM friend_links WHERE user_id_1 <> user_id_2
            GROUP BY least(user_id_1, user_id_2), greatest(user_id_1, user_id_2)
),
last AS (
  SELECT max(day) AS d FROM (SELECT day FROM feed_posts UNION ALL SELECT day FROM feed_comments
                             UNION ALL SELECT day FROM comment_likes UNION ALL SELECT day FROM friend_links)
),
days AS (SELECT range AS day FROM range(1, (SELECT d FROM last) + 1))
SELECT days.day,
       count(*) FILTER (WHERE kind = 'posts') AS posts,
       count(*) FILTER (WHERE kind = 'comments') AS comments,
       count(*) FILTER (WHERE kind = 'likes') AS likes,
       count(*) FILTER (WHERE kind = 'friendships') AS friendships
FROM days LEFT JOIN firsts ON firsts.day = days.day GROUP BY days.day
"""

LIKES_TO_UNKNOWN_COMMENTS_SQL = """
SELECT comment_id, count(*) AS like_rows, count(DISTINCT user_id) AS likers
FROM comment_likes WHERE comment_id NOT IN (SELECT comment_id FROM feed_comments)
GROUP BY comment_id
"""

LIKES_BEFORE_COMMENT_SQL = """
WITH created AS (SELECT comment_id, min(ts) AS comment_ts FROM feed_comments GROUP BY comment_id)
SELECT DISTINCT l.user_id, l.comment_id, l.ts AS like_ts, c.comment_ts
FROM comment_likes l JOIN created c USING (comment_id) WHERE l.ts < c.comment_ts
"""

DAY_CALENDAR_SQL = """
WITH d AS (SELECT day FROM feed_posts UNION ALL SELECT day FROM feed_comments
           UNION ALL SELECT day FROM comment_likes UNION ALL SELECT day FROM friend_links),
per AS (SELECT day, count(*) AS rows FROM d GROUP BY day),
days AS (SELECT range AS day FROM range((SELECT min(day) FROM d), (SELECT max(day) FROM d) + 1))
SELECT days.day,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' + (days.day - 1) * INTERVAL 1 DAY AS day_start,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' + days.day * INTERVAL 1 DAY AS day_end,
       coalesce(per.rows, 0) AS rows
FROM days LEFT JOIN per USING (day)
"""

"""Post rankings on the daily clock.

An item (a post or a comment in its reply tree) scores 10 in the daily file
it arrives in and one point less in each later file, with no floor. A post's
total is its own score plus that of its counted comments; once the total
for the next day is not positive the post is gone for good. Every day from
1 to the last day of the logs is ranked at once, with the day as a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.scores import daily_item_score
from feedrank.operators.ranking import list_changes, ranked_lists, top_k_per_group
from feedrank.plans.model import DailyScores, Threads
from feedrank.sources.feed import Feed, load_feed


def daily_scores(feed: Feed, last_day: int | None = None) -> DailyScores:
    """Scores up to ``last_day``, by default the last day of the logs."""
    return DailyScores(Threads(feed, "daily"), until=last_day)


def rank_posts(scores: DataFrame, k: int = 3) -> DataFrame:
    """``day, rank, post_id, score``: the top ``k`` posts of every day."""
    order = [F.col("score").desc(), F.col("post_id").asc()]
    return top_k_per_group(scores, ["day"], order, k).select(
        "day", "rank", "post_id", "score"
    )


def day_numbers(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per day ``first..last``."""
    return spark.range(first, last + 1).select(F.col("id").alias("day"))


def top_posts_daily(spark: SparkSession, folder: str, k: int = 3, last_day: int | None = None) -> DataFrame:
    """For every day, the ``k`` live posts with the highest total score."""
    return rank_posts(daily_scores(load_feed(spark, folder), last_day).scores(), k)


def post_scores_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Total score of every live post on every day."""
    return daily_scores(load_feed(spark, folder)).scores()


def post_lifetimes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, its birth day and the first day it is no longer live."""
    return daily_scores(load_feed(spark, folder)).lifetimes


def item_scores_daily(spark: SparkSession, folder: str, day: int = 60) -> DataFrame:
    """Own score on ``day`` of every item counted for a post live that day."""
    ds = daily_scores(load_feed(spark, folder))
    return (
        ds.counted.where((F.col("birth_day") <= day) & (F.col("expiry_day") > day))
        .where(F.col("day") <= day)
        .select(
            "post_id",
            "comment_id",
            F.col("day").alias("birth_day"),
            daily_item_score("day", day).alias("score"),
        )
    )


def live_post_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, live posts and those carrying an item with a negative score.

    A post's oldest item is the post itself, so a live post carries a
    negative item exactly when it is more than 10 days old.
    """
    ds = daily_scores(load_feed(spark, folder))
    live = ds.scores().join(ds.lifetimes.select("post_id", "birth_day"), "post_id")
    per_day = live.groupBy("day").agg(
        F.count(F.lit(1)).alias("live_posts"),
        F.count(F.when(F.col("day") - F.col("birth_day") > ds.initial, True)).alias(
            "with_negative_item"
        ),
    )
    return (
        day_numbers(spark, 1, ds.last_day)
        .join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("live_posts", F.lit(0)).cast("long").alias("live_posts"),
            F.coalesce("with_negative_item", F.lit(0)).cast("long").alias("with_negative_item"),
        )
    )


def live_thread_roots(spark: SparkSession, folder: str, day: int = 60) -> DataFrame:
    """Comment-to-post map of threads still live on ``day``."""
    ds = daily_scores(load_feed(spark, folder))
    return ds.counted.where(
        F.col("comment_id").isNotNull()
        & (F.col("day") <= day)
        & (F.col("expiry_day") > day)
    ).select("comment_id", "post_id")


def post_ranking_changes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The days on which the daily top-``k`` post list changes."""
    ds = daily_scores(load_feed(spark, folder))
    ranked = rank_posts(ds.scores(), k)
    lists = ranked_lists(ranked, day_numbers(spark, 1, ds.last_day), "day", "post_id")
    return list_changes(lists, "day").select("day", F.col("ids").alias("post_ids"))


# The results of these jobs stated in SQL (DuckDB), over the feed tables as
# views under their names: representative rows, a recursive walk up each
# reply chain, then the closed-form expiry over each post's activity days.

_DAILY_SCORES_SQL = """
WITH RECURSIVE
c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY day, ts, user_id NULLS LAST,
         comment NULLS LAST, user_name NULLS LAST, comment_replied NULLS LAST,
         post_commented NULLS LAST) AS rn
  FROM feed_comments) WHERE rn = 1),
pr AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY day, ts, user_id NULLS LAST,
         post NULLS LAST, user_name NULLS LAST) AS rn
  FROM feed_posts) WHERE rn = 1),
walk(start_id, cur) AS (
  SELECT comment_id, comment_id FROM c
  UNION
  SELECT w.start_id, c.comment_replied FROM walk w JOIN c ON c.comment_id = w.cur
  WHERE c.comment_replied IS NOT NULL),
ends AS (SELECT w.start_id, w.cur FROM walk w LEFT JOIN c ON c.comment_id = w.cur
         WHERE c.comment_id IS NULL OR c.comment_replied IS NULL),
rooted AS (SELECT e.start_id AS comment_id, c.post_commented AS post_id
           FROM ends e JOIN c ON c.comment_id = e.cur
           WHERE c.post_commented IN (SELECT post_id FROM pr)),
items AS (
  SELECT post_id, day FROM pr
  UNION ALL
  SELECT r.post_id, c.day FROM rooted r JOIN c USING (comment_id) JOIN pr ON pr.post_id = r.post_id
  WHERE c.day >= pr.day),
act AS (SELECT post_id, day AS b, count(*) AS cnt FROM items GROUP BY post_id, day),
run AS (
  SELECT post_id, b,
         sum(cnt) OVER (PARTITION BY post_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
         sum(cnt * b) OVER (PARTITION BY post_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         lead(b) OVER (PARTITION BY post_id ORDER BY b) AS next_b,
         min(b) OVER (PARTITION BY post_id) AS birth
  FROM act),
fails AS (SELECT *, 10 + CAST(ceil(s / n) AS BIGINT) AS z FROM run),
life AS (SELECT post_id, min(birth) AS birth_day,
                min(z) FILTER (WHERE next_b IS NULL OR z <= next_b) AS expiry_day
         FROM fails GROUP BY post_id),
last_day AS (SELECT max(day) AS d FROM (SELECT day FROM feed_posts UNION ALL SELECT day FROM feed_comments)),
segs AS (SELECT f.post_id, f.b, least(coalesce(f.next_b, l.expiry_day), l.expiry_day) - 1 AS e, f.n, f.s
         FROM fails f JOIN life l USING (post_id) WHERE f.b < l.expiry_day),
days AS (SELECT post_id, n, s, unnest(range(b, least(e, (SELECT d FROM last_day)) + 1)) AS day FROM segs),
scores AS (SELECT day, post_id, n * (10 - day) + s AS score FROM days)
"""

POST_LIFETIMES_DAILY_SQL = _DAILY_SCORES_SQL + "SELECT post_id, birth_day, expiry_day FROM life"

POST_SCORES_DAILY_SQL = _DAILY_SCORES_SQL + "SELECT day, post_id, score FROM scores"

TOP_POSTS_DAILY_SQL = _DAILY_SCORES_SQL + """
SELECT day, rank, post_id, score FROM (
  SELECT day, post_id, score,
         row_number() OVER (PARTITION BY day ORDER BY score DESC, post_id) AS rank
  FROM scores) WHERE rank <= 3
"""

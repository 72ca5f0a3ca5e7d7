"""Jobs on reply threads: parents, roots, depths, orphans and thread shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import dedup
from feedrank.operators import threads as thr
from feedrank.plans.model import Threads
from feedrank.sources.feed import load_feed


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post, keeping its earliest delivery."""
    return dedup.clean_posts(load_feed(spark, folder).posts)


def clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment, keeping its earliest delivery."""
    return dedup.clean_comments(load_feed(spark, folder).comments)


def comment_parent_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each comment replies to a comment, to a post, or to nothing."""
    return thr.comment_parents(Threads(load_feed(spark, folder)).comments)


def comment_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """The root post of every comment's reply chain, NULL when there is none."""
    return Threads(load_feed(spark, folder)).roots.select("comment_id", "post_id")


def thread_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of each rooted comment: 1 for a direct comment on a post."""
    return Threads(load_feed(spark, folder)).rooted.select("comment_id", "post_id", "depth")


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments whose chain does not reach a known post, with the cause."""
    roots = Threads(load_feed(spark, folder)).roots
    return roots.where(F.col("status") != thr.ROOTED).select(
        "comment_id", F.col("status").alias("reason")
    )


def comments_with_post(spark: SparkSession, folder: str) -> DataFrame:
    """Comment rows with the id of their root post; rootless comments dropped."""
    t = Threads(load_feed(spark, folder))
    return t.comment_rows(t.rooted).join(t.rooted, "comment_id").select(
        "comment_id", "post_id", "ts", "user_id", "comment", "day"
    )


def thread_items(spark: SparkSession, folder: str) -> DataFrame:
    """One item per post and per rooted comment not born before its post."""
    return Threads(load_feed(spark, folder)).items


def posts_with_comment_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with the sorted ids of all comments in its reply tree."""
    t = Threads(load_feed(spark, folder))
    lists = t.rooted.groupBy("post_id").agg(F.array_sort(F.collect_list("comment_id")).alias("ids"))
    empty = F.array().cast("array<long>")
    return (
        t.posts.select("post_id")
        .join(lists, "post_id", "left")
        .select("post_id", F.coalesce("ids", empty).alias("comment_ids"))
    )


def thread_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, how many comments and commenters its tree has, and its depth."""
    t = Threads(load_feed(spark, folder))
    per = (
        t.rooted.join(t.comments.select("comment_id", "user_id"), "comment_id")
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct("user_id").alias("commenters"),
            F.max("depth").alias("max_depth"),
        )
    )
    return (
        t.posts.select("post_id")
        .join(per, "post_id", "left")
        .select(
            "post_id",
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            F.coalesce("commenters", F.lit(0)).cast("long").alias("commenters"),
            F.coalesce("max_depth", F.lit(0)).cast("long").alias("max_depth"),
        )
    )


# The results of these jobs stated in SQL (DuckDB), over the feed tables as
# views under their names.

_REPRESENTATIVE_COMMENTS_SQL = """
c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY day, ts, user_id NULLS LAST,
         comment NULLS LAST, user_name NULLS LAST, comment_replied NULLS LAST,
         post_commented NULLS LAST) AS rn
  FROM feed_comments) WHERE rn = 1)
"""

CLEAN_COMMENTS_SQL = "WITH " + _REPRESENTATIVE_COMMENTS_SQL + """
SELECT ts, comment_id, user_id, comment, user_name, comment_replied, post_commented, day FROM c
"""

CLEAN_POSTS_SQL = """
SELECT ts, post_id, user_id, post, user_name, day FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY day, ts, user_id NULLS LAST,
         post NULLS LAST, user_name NULLS LAST) AS rn
  FROM feed_posts) WHERE rn = 1
"""

COMMENT_PARENT_KINDS_SQL = "WITH " + _REPRESENTATIVE_COMMENTS_SQL + """
SELECT comment_id,
       CASE WHEN comment_replied IS NOT NULL THEN 'comment'
            WHEN post_commented IS NOT NULL THEN 'post' ELSE 'none' END AS parent_kind,
       coalesce(comment_replied, post_commented) AS parent_id
FROM c
"""

# Walk every chain with a set-semantics recursive union, which stops at
# cycles; a chain's end is the first id that is not a reply to a comment.
_ROOT_WALK_SQL = "WITH RECURSIVE " + _REPRESENTATIVE_COMMENTS_SQL + """,
p AS (SELECT DISTINCT post_id FROM feed_posts),
walk(start_id, cur) AS (
  SELECT comment_id, comment_id FROM c
  UNION
  SELECT w.start_id, c.comment_replied FROM walk w JOIN c ON c.comment_id = w.cur
  WHERE c.comment_replied IS NOT NULL),
ends AS (SELECT w.start_id, w.cur FROM walk w LEFT JOIN c ON c.comment_id = w.cur
         WHERE c.comment_id IS NULL OR c.comment_replied IS NULL),
rooted AS (SELECT e.start_id AS comment_id, c.post_commented AS post_id
           FROM ends e JOIN c ON c.comment_id = e.cur
           WHERE c.post_commented IN (SELECT post_id FROM p)),
depths AS (SELECT start_id AS comment_id, count(*) AS depth FROM walk GROUP BY start_id)
"""

COMMENT_THREAD_ROOTS_SQL = _ROOT_WALK_SQL + """
SELECT c.comment_id, r.post_id FROM c LEFT JOIN rooted r USING (comment_id)
"""

THREAD_DEPTHS_SQL = _ROOT_WALK_SQL + """
SELECT r.comment_id, r.post_id, d.depth FROM rooted r JOIN depths d USING (comment_id)
"""

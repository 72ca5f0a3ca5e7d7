"""How influential users are: attention counts for more from influential users.

Users give attention to those whose comments they like and whose posts and
comments they answer. Everyone's influence is dealt to the users they attend
to, in proportion; a small even share keeps every value positive, and users
who attend to nobody deal theirs evenly to all.

The influence solves a linear system. Each round applies it once: a join of the
links with the values so far and a sum per user. Let ``x`` be the values before
a round and ``b`` the even share. As all weights are positive, a round that
changes no value by more than ``tolerance * b`` proves that every value is
within ``tolerance`` of its solution, relative to it; the rounds stop there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import dedup
from feedrank.operators import threads as thr
from feedrank.session import cut_lineage
from feedrank.sources.feed import Feed, load_feed

#: Part of a user's influence that is dealt to the users they attend to.
DEALT = 0.85


def attention(feed: Feed) -> DataFrame:
    """``src, dst, weight``: likes and direct answers by ``src`` to what ``dst`` wrote.

    Repeated likes count once; what people do with their own rows does not count.
    """
    comments = cut_lineage(dedup.comments_without_text(feed.comments))
    authors = comments.select("comment_id", F.col("user_id").alias("dst"))
    first_row = F.min(F.struct("day", "ts", "user_id")).alias("first")
    post_authors = feed.posts.groupBy("post_id").agg(first_row).select("post_id", F.col("first.user_id").alias("dst"))

    likes = feed.likes.select(F.col("user_id").alias("src"), "comment_id").distinct().join(authors, "comment_id")
    answers = thr.comment_parents(comments).join(comments.select("comment_id", F.col("user_id").alias("src")), "comment_id")
    replies = answers.where("parent_kind = 'comment'").select("src", F.col("parent_id").alias("comment_id"))
    direct = answers.where("parent_kind = 'post'").select("src", F.col("parent_id").alias("post_id"))
    acts = likes.select("src", "dst").unionByName(replies.join(authors, "comment_id").select("src", "dst"))
    acts = acts.unionByName(direct.join(post_authors, "post_id").select("src", "dst"))
    return acts.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def link_influence(
    users: DataFrame, links: DataFrame, dealt: float = DEALT, tolerance: float = 5e-4, max_rounds: int = 500
) -> DataFrame:
    """``user_id, influence`` of all ``users`` (distinct ``user_id``); the values sum to 1.

    ``links`` has ``src, dst, weight``, one row per pair with a positive weight.
    """
    given = links.groupBy("src").agg(F.sum("weight").alias("_all"))
    shares = cut_lineage(links.join(given, "src").select("src", "dst", (F.col("weight") / F.col("_all")).alias("share")))
    idle = ~F.col("attends")
    attending = given.select(F.col("src").alias("user_id"), F.lit(True).alias("attends"))
    known = users.join(attending, "user_id", "left").select("user_id", F.coalesce("attends", F.lit(False)).alias("attends"))
    known = cut_lineage(known)
    count, left = known.agg(F.count(F.lit(1)), F.count(F.when(idle, 1))).first()
    if not count:
        return known.select("user_id", F.lit(0.0).alias("influence"))
    even = (1 - dealt) / count
    values, undealt = known.withColumn("influence", F.lit(1 / count)), left / count
    for _ in range(max_rounds):
        received = (
            shares.join(values.select(F.col("user_id").alias("src"), "influence"), "src")
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum(F.col("share") * F.col("influence")).alias("received"))
        )
        base = even + dealt * undealt / count
        new = F.lit(base) + F.lit(dealt) * F.coalesce("received", F.lit(0.0))
        values = cut_lineage(
            values.join(received, "user_id", "left").select(
                "user_id", "attends", new.alias("influence"), F.abs(new - F.col("influence")).alias("change")
            )
        )
        change, undealt = values.agg(F.max("change"), F.coalesce(F.sum(F.when(idle, F.col("influence"))), F.lit(0.0))).first()
        if change <= tolerance * even:
            return values.select("user_id", "influence")
    raise RuntimeError(f"influence has not settled after {max_rounds} rounds")


def user_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How influential every user is, from who likes and answers whom."""
    feed = load_feed(spark, folder)
    users = feed.posts.select("user_id").union(feed.comments.select("user_id")).union(feed.likes.select("user_id"))
    return link_influence(users.distinct(), attention(feed))

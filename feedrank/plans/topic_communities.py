"""The largest group of friends that discusses each of a day's top posts.

The people discussing a post are its author and those who wrote the comments
counted for it so far. Friendships made by that day link them; a link through
somebody outside the discussion does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import communities as com
from feedrank.operators import dedup
from feedrank.plans.posts_daily import daily_scores, rank_posts
from feedrank.session import cut_lineage
from feedrank.sources.feed import Feed, load_feed

TOPIC = ["day", "rank"]


def discussions(feed: Feed, k: int = 3) -> DataFrame:
    """``day, rank, post_id, user_id, messages`` of all who discuss a top post."""
    scores = daily_scores(feed)
    topics = rank_posts(scores.scores(), k).select("day", "rank", "post_id")
    first_row = F.min(F.struct("day", "ts", "user_id")).alias("first")
    post_authors = feed.posts.groupBy("post_id").agg(first_row)
    post_authors = post_authors.select("post_id", "first.user_id", F.col("first.day").alias("written"))
    comment_authors = scores.threads.comments.select("comment_id", "user_id")
    comments = scores.counted.where(F.col("comment_id").isNotNull())
    written = comments.select("post_id", "comment_id", F.col("day").alias("written"))
    # Only the few posts that were ever on top keep their messages, counted by
    # author and day before they meet the days on which the post is on top.
    top = cut_lineage(topics)
    ever = top.select("post_id").distinct()
    messages = written.join(ever, "post_id", "left_semi").join(comment_authors, "comment_id").drop("comment_id")
    messages = messages.unionByName(post_authors.join(ever, "post_id", "left_semi"))
    daily = messages.groupBy("post_id", "user_id", "written").agg(F.count(F.lit(1)).alias("messages"))
    known = top.join(daily, "post_id").where(F.col("written") <= F.col("day"))
    return known.groupBy(*TOPIC, "post_id", "user_id").agg(F.sum("messages").alias("messages"))


def hot_topic_communities(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The members of the largest group of friends behind each day's top posts."""
    feed = load_feed(spark, folder)
    people = cut_lineage(discussions(feed, k))
    links = dedup.friend_pairs(feed.friendships).groupBy("src", "dst").agg(F.min("day").alias("since"))
    writers = people.select(*TOPIC, "user_id", F.col("day").alias("limit"))
    edges = cut_lineage(com.liker_edges(writers, links, TOPIC, limit="limit", since="since"))
    groups = cut_lineage(com.liker_components(people, edges, TOPIC))
    largest = groups.join(com.largest_groups(groups, TOPIC), [*TOPIC, "component"], "left_semi")
    return people.join(largest.select(*TOPIC, "user_id"), [*TOPIC, "user_id"], "left_semi").select(
        "day", "rank", "post_id", "user_id", "messages"
    )

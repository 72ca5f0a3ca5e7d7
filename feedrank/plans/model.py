"""Shared building blocks of the post jobs, computed once per job.

:class:`Threads` holds one representative row per post and comment and the
reply roots between them. Batch jobs on the daily clock keep the earliest
delivery (smallest day, then ts); event-time jobs keep the earliest creation
instant (smallest ts).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.operators import dedup, lifetimes, threads
from feedrank.sources.feed import Feed


class Threads:
    """Posts, comments and reply roots of a feed, under one clock."""

    def __init__(self, feed: Feed, clock: str = "daily") -> None:
        if clock not in ("daily", "event"):
            raise ValueError(f"unknown clock {clock!r}")
        self.feed = feed
        self.clock = clock

    @cached_property
    def posts(self) -> DataFrame:
        """``post_id, ts, day`` of every post."""
        return dedup.posts_without_text(self.feed.posts, self.clock)

    @cached_property
    def comments(self) -> DataFrame:
        """Every comment without its text and user name."""
        return dedup.comments_without_text(self.feed.comments, self.clock)

    def post_rows(self, ids: DataFrame) -> DataFrame:
        """Whole rows of the posts in ``ids`` (``post_id``)."""
        rows = self.feed.posts.join(ids, "post_id", "left_semi")
        return dedup.clean_posts(rows) if self.clock == "daily" else dedup.earliest_posts_by_time(rows)

    def comment_rows(self, ids: DataFrame) -> DataFrame:
        """Whole rows of the comments in ``ids`` (``comment_id``)."""
        rows = self.feed.comments.join(ids, "comment_id", "left_semi")
        if self.clock == "daily":
            return dedup.clean_comments(rows)
        return dedup.earliest_comments_by_time(rows)

    @cached_property
    def roots(self) -> DataFrame:
        """``comment_id, post_id, depth, status`` for every comment."""
        return threads.thread_roots(self.comments, self.posts)

    @cached_property
    def rooted(self) -> DataFrame:
        """Comments that reach a known post, with that post's id."""
        return self.roots.where(F.col("status") == threads.ROOTED).select("comment_id", "post_id", "depth")

    @cached_property
    def items(self) -> DataFrame:
        """One row per post (``comment_id`` NULL) and per comment on it.

        Comments born before their post (an earlier day on the daily clock,
        an earlier instant on the event clock) are left out.
        """
        key = "day" if self.clock == "daily" else "ts"
        post_rows = self.posts.select(
            "post_id", F.lit(None).cast("long").alias("comment_id"), "ts", "day"
        )
        born = self.posts.select("post_id", F.col(key).alias("_post_key"))
        comment_rows = (
            self.comments.select("comment_id", "ts", "day")
            .join(self.rooted.select("comment_id", "post_id"), "comment_id")
            .join(born, "post_id")
            .where(F.col(key) >= F.col("_post_key"))
            .select("post_id", "comment_id", "ts", "day")
        )
        return post_rows.unionByName(comment_rows)


class DailyScores:
    """Lifetimes and totals of posts on the daily clock."""

    def __init__(self, threads_: Threads, initial: int = 10, until: int | None = None) -> None:
        self.threads = threads_
        self.initial = initial
        self.until = until

    @cached_property
    def last_day(self) -> int:
        """The day ``until``, or else the largest of the post and comment logs."""
        if self.until is not None:
            return self.until
        feed = self.threads.feed
        row = feed.posts.select("day").unionByName(feed.comments.select("day")).agg(F.max("day")).first()
        return int(row[0]) if row and row[0] is not None else 0

    @cached_property
    def segments(self) -> DataFrame:
        return lifetimes.daily_segments(self.threads.items, self.initial)

    @cached_property
    def lifetimes(self) -> DataFrame:
        return lifetimes.daily_lifetimes(self.segments)

    @cached_property
    def counted(self) -> DataFrame:
        """Items counted for their post: ``post_id, comment_id, ts, day,
        birth_day, expiry_day``."""
        return lifetimes.counted_items_daily(self.threads.items, self.lifetimes)

    def scores(self) -> DataFrame:
        return lifetimes.daily_post_scores(self.segments, self.last_day, self.initial)


class EventScores:
    """Expiry instants of posts on the event clock."""

    def __init__(self, threads_: Threads, initial: int = 10) -> None:
        self.threads = threads_
        self.initial = initial

    @cached_property
    def expiry(self) -> DataFrame:
        return lifetimes.event_expiry(self.threads.items)

    @cached_property
    def counted(self) -> DataFrame:
        """Items born before their post expires: ``post_id, comment_id, ts,
        born, expires``."""
        posts = self.threads.posts.select("post_id", F.col("ts").alias("born"))
        return (
            self.threads.items.join(self.expiry, "post_id")
            .join(posts, "post_id")
            .where(F.col("ts") < F.col("expires"))
            .select("post_id", "comment_id", "ts", "born", "expires")
        )

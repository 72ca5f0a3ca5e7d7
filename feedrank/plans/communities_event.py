"""Community rankings on the event clock, over a sliding window.

At an instant ``A`` the candidates are the comments created within ``d``
before it (both ends included). Their likers are all users who liked them
by ``A``, and the graph holds every friendship made by ``A``. A series of
instants is computed at once, keyed by instant and comment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.instants import DEFAULT_ORIGIN, MICROS_PER_DAY, duration_micros, to_micros
from feedrank.functions.scores import ceil_div
from feedrank.llm.storage import written
from feedrank.operators import communities as com
from feedrank.operators import dedup
from feedrank.operators.range_steps import range_intervals
from feedrank.operators.ranking import top_k_per_group
from feedrank.sources.feed import Feed, load_feed

DEFAULT_AS_OF = "2025-04-02 00:00:00"
DEFAULT_WINDOW = "7 days"
KEYS = ["t", "comment_id"]


class WindowCommunities:
    """Ranges of the comments in the window at each close ``t`` of a series.

    Instant ``t`` is ``origin + t * step``; ``first..last`` bound ``t``.
    """

    def __init__(
        self,
        feed: Feed,
        first: int,
        last: int,
        window: str = DEFAULT_WINDOW,
        origin: str = DEFAULT_ORIGIN,
        step_micros: int = MICROS_PER_DAY,
    ) -> None:
        self.feed = feed
        self.first = first
        self.last = last
        self.window_us = duration_micros(window)
        self.origin_us = to_micros(origin)
        self.step_us = step_micros

    def _at(self, t: F.Column) -> F.Column:
        return F.timestamp_micros(F.lit(self.origin_us) + t * F.lit(self.step_us))

    @cached_property
    def comment_times(self) -> DataFrame:
        """``comment_id, ts``: each comment's earliest creation instant."""
        return self.feed.comments.groupBy("comment_id").agg(F.min("ts").alias("ts"))

    @cached_property
    def candidates(self) -> DataFrame:
        """``t, comment_id, at``: comments inside the window at instant ``t``."""
        ts_us = F.unix_micros("ts")
        origin, step = F.lit(self.origin_us), F.lit(self.step_us)
        lo = F.greatest(ceil_div(ts_us - origin, step), F.lit(self.first))
        hi_num = ts_us + F.lit(self.window_us) - origin
        hi = F.least(-ceil_div(-hi_num, step), F.lit(self.last))
        return (
            self.comment_times.select("comment_id", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi"))
            .select("comment_id", F.explode(F.sequence("lo", "hi")).alias("t"))
            .select("t", "comment_id", self._at(F.col("t")).alias("at"))
        )

    def _so_far(self, rows: DataFrame) -> DataFrame:
        """``rows`` by the last instant; later ones leave before any is moved."""
        return rows.where(F.col("ts") <= self._at(F.lit(self.last)))

    @cached_property
    def likes(self) -> DataFrame:
        """``comment_id, user_id, at``: first likes (micros) of the candidates."""
        likes = self._so_far(self.feed.likes).join(self.candidates.select("comment_id").distinct(), "comment_id", "left_semi")
        return likes.groupBy("comment_id", "user_id").agg(F.unix_micros(F.min("ts")).alias("at"))

    @cached_property
    def friends(self) -> DataFrame:
        edges = dedup.undirected_edges(self._so_far(self.feed.friendships))
        return edges.select("src", "dst", F.unix_micros("first_ts").alias("since"))

    @cached_property
    def sub_edges(self) -> DataFrame:
        """``comment_id, src, dst, valid_from``: friendships among likers."""
        return com.timed_liker_edges(self.likes.withColumnRenamed("at", "liked_at"), self.friends)

    @cached_property
    def ranges(self) -> DataFrame:
        """``t, comment_id, likers, range_size`` of every candidate.

        A comment's graphs at growing instants are nested, so its range is
        followed once through time and read at each instant.
        """
        at = F.unix_micros("at")
        candidates = written(self.candidates.withColumn("at", at), "candidates")
        counted = candidates.groupBy("comment_id").agg(F.min("at").alias("start"), (F.max("at") + 1).alias("end"))
        likes = written(self.likes, "likes")
        steps = range_intervals(counted, likes, self.friends)
        sizes = candidates.join(steps, "comment_id").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("end")))
        # Likes are counted by the first instant that sees them, then added up.
        first_seen = F.greatest(ceil_div(F.col("at") - F.lit(self.origin_us), F.lit(self.step_us)), F.lit(self.first))
        new = likes.groupBy("comment_id", first_seen.alias("seen")).agg(F.count(F.lit(1)).alias("n"))
        counts = candidates.join(new, "comment_id").where(F.col("seen") <= F.col("t")).groupBy(*KEYS).agg(F.sum("n").alias("_n"))
        return sizes.select(*KEYS, "range_size").join(counts, KEYS, "left").select(
            *KEYS, F.coalesce("_n", F.lit(0)).cast("long").alias("likers"), "range_size"
        )

    def top(self, k: int = 5) -> DataFrame:
        return top_k_per_group(self.ranges, ["t"], com.community_order(), k)


def _single(feed: Feed, as_of: str, window: str) -> WindowCommunities:
    """A one-instant series: ``t = 0`` at ``as_of``."""
    return WindowCommunities(feed, 0, 0, window, origin=as_of)


def recent_comments(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Comments created within ``window`` before ``as_of``, both ends included."""
    wc = _single(load_feed(spark, folder), as_of, window)
    at = to_micros(as_of)
    ts_us = F.unix_micros("ts")
    return wc.comment_times.where((ts_us >= at - wc.window_us) & (ts_us <= at))


def comment_ranges_as_of(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Likers and range of every comment in the window at ``as_of``."""
    return _single(load_feed(spark, folder), as_of, window).ranges.drop("t")


def top_communities_as_of(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    window: str = DEFAULT_WINDOW,
    k: int = 5,
) -> DataFrame:
    """The ``k`` comments in the window at ``as_of`` with the largest range."""
    top = _single(load_feed(spark, folder), as_of, window).top(k)
    return top.select("rank", "comment_id", "range_size")


def top_communities_event_daily(
    spark: SparkSession, folder: str, days: int = 60, window: str = DEFAULT_WINDOW, k: int = 5
) -> DataFrame:
    """The windowed top-``k`` comments read at the close of every day."""
    top = WindowCommunities(load_feed(spark, folder), 1, days, window).top(k)
    return top.select(F.col("t").alias("day"), "rank", "comment_id", "range_size")


# The results of these jobs stated in SQL (DuckDB), over the feed tables as
# views under their names.

RECENT_COMMENTS_SQL = """
SELECT comment_id, min(ts) AS ts FROM feed_comments GROUP BY comment_id
HAVING min(ts) BETWEEN TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 7 DAY
                   AND TIMESTAMPTZ '2025-04-02 00:00:00+00'
"""

"""Community rankings on the daily clock.

The candidates of day ``t`` are the comments first delivered in file ``t``.
Their likers are the users with a like of that comment in the same file, and
the friendship graph holds every friendship delivered up to file ``t``. A
comment's range is the size of the largest connected group of friends among
its likers; every day is computed at once, keyed by day and comment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.storage import written
from feedrank.operators import communities as com
from feedrank.operators import dedup
from feedrank.operators.components import linked_components, with_lone_nodes
from feedrank.operators.ranking import list_changes, ranked_lists, top_k_per_group
from feedrank.plans.posts_daily import day_numbers
from feedrank.session import cut_lineage
from feedrank.sources.feed import Feed, load_feed

KEYS = ["day", "comment_id"]


class DailyCommunities:
    """Candidates, liker graphs, groups and ranges of every day.

    Likers, their friendships and the groups that these form are stored once,
    since each of them is read by several later steps. Likers without friends in
    a graph are most of them and are not stored again.
    """

    def __init__(self, feed: Feed) -> None:
        self.feed = feed

    @cached_property
    def candidates(self) -> DataFrame:
        """``day, comment_id``: each comment on the day of its first delivery."""
        return self.feed.comments.groupBy("comment_id").agg(F.min("day").alias("day")).select(*KEYS)

    @cached_property
    def likers(self) -> DataFrame:
        """``day, comment_id, user_id``: that day's distinct likers of candidates."""
        likes = self.feed.likes.select("day", "comment_id", "user_id").join(self.candidates, KEYS, "left_semi")
        return written(likes.distinct(), "likers")

    @cached_property
    def edges(self) -> DataFrame:
        return dedup.undirected_edges(self.feed.friendships)

    @cached_property
    def sub_edges(self) -> DataFrame:
        """``day, comment_id, src, dst``: friendships among a comment's likers."""
        edges = com.liker_edges(self.likers, self.edges, KEYS, limit="day", since="first_day")
        return written(edges, "liker-edges")

    @cached_property
    def linked(self) -> DataFrame:
        """``day, comment_id, user_id, component`` of likers with friends there."""
        return written(linked_components(self.sub_edges, KEYS), "liker-groups")

    @cached_property
    def components(self) -> DataFrame:
        """``day, comment_id, user_id, component`` of every liker."""
        return with_lone_nodes(self.likers, self.linked, KEYS)

    def components_of(self, graphs: DataFrame) -> DataFrame:
        """The rows of ``components`` in ``graphs`` (``day, comment_id``) only."""
        likers, linked = (df.join(graphs.select(*KEYS), KEYS, "left_semi") for df in (self.likers, self.linked))
        return with_lone_nodes(likers, linked, KEYS)

    @cached_property
    def ranges(self) -> DataFrame:
        return com.ranges(self.candidates, self.likers, self.linked, KEYS)

    def top(self, k: int = 5) -> DataFrame:
        return top_k_per_group(self.ranges, ["day"], com.community_order(), k).select(
            "day", "rank", "comment_id", "range_size"
        )

    def groups(self, keys_filter: DataFrame | None = None) -> DataFrame:
        """``day, comment_id, grp, members, size`` of every liker group.

        With ``keys_filter`` (``day, comment_id`` rows), only those graphs.
        """
        comps = self.components if keys_filter is None else self.components_of(keys_filter)
        per = comps.groupBy(*KEYS, "component").agg(
            F.array_sort(F.collect_list("user_id")).alias("members")
        )
        w = Window.partitionBy(*KEYS).orderBy("component")
        return per.select(
            *KEYS,
            F.row_number().over(w).alias("grp"),
            "members",
            F.size("members").cast("long").alias("size"),
        )


def top_communities_daily(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every day, the ``k`` new comments with the largest range."""
    return DailyCommunities(load_feed(spark, folder)).top(k)


def comment_liker_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per day's new comment, the friendships among that day's likers."""
    return DailyCommunities(load_feed(spark, folder)).sub_edges


def comment_liker_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each liker of a day's new comment with the smallest id of its group."""
    return DailyCommunities(load_feed(spark, folder)).components


def numbered_liker_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Liker groups of every day's new comment, numbered from 1."""
    return DailyCommunities(load_feed(spark, folder)).groups()


def comment_ranges_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Range of every comment on the day it first appears."""
    return DailyCommunities(load_feed(spark, folder)).ranges


def daily_comment_likers(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's new comments with their number of likers that day."""
    dc = DailyCommunities(load_feed(spark, folder))
    counts = dc.likers.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    return dc.candidates.join(counts, KEYS, "left").select(
        *KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("likers")
    )


def community_details(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each daily winner with its comment row, liker groups and friendships."""
    dc = DailyCommunities(load_feed(spark, folder))
    return winner_details(dc, dc.top(k))


def winner_details(dc: DailyCommunities, top: DataFrame) -> DataFrame:
    """Join comment rows, groups and edges to ranked winners."""
    top = cut_lineage(top)
    winners = top.select(*KEYS)
    # Texts are read for the few winners only.
    rows = dedup.clean_comments(dc.feed.comments.join(top.select("comment_id"), "comment_id", "left_semi")).drop("day")
    groups = dc.groups(winners).groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("grp", "members"))).alias("_g")
    )
    edges = (
        dc.sub_edges.join(winners, KEYS, "left_semi")
        .groupBy(*KEYS)
        .agg(F.array_sort(F.collect_list(F.array("src", "dst"))).alias("_e"))
    )
    empty_groups = F.array().cast("array<array<long>>")
    return (
        top.join(rows, "comment_id", "left")
        .join(groups, KEYS, "left")
        .join(edges, KEYS, "left")
        .select(
            "day",
            "rank",
            "comment_id",
            "range_size",
            "ts",
            "user_id",
            "comment",
            "user_name",
            "comment_replied",
            "post_commented",
            F.coalesce(F.col("_g.members"), empty_groups).alias("groups"),
            F.coalesce(F.col("_e"), empty_groups).alias("edges"),
        )
    )


def community_members(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Members of the largest friend group behind each daily winner."""
    dc = DailyCommunities(load_feed(spark, folder))
    top = cut_lineage(dc.top(k).where(F.col("range_size") > 0))
    comps = cut_lineage(dc.components_of(top))
    largest = com.largest_groups(comps, KEYS)
    return (
        comps.join(largest, KEYS + ["component"], "left_semi")
        .join(top, KEYS)
        .select("day", "rank", "comment_id", "user_id")
    )


def community_ranking_changes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The days on which the daily top-``k`` comment list changes."""
    feed = load_feed(spark, folder)
    dc = DailyCommunities(feed)
    last = feed.comments.agg(F.max("day")).first()[0] or 0
    lists = ranked_lists(dc.top(k), day_numbers(spark, 1, int(last)), "day", "comment_id", "range_size")
    return list_changes(lists, "day").select(
        "day", F.col("ids").alias("comment_ids"), F.col("values").alias("range_sizes")
    )


def undirected_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The friendship log as one row per pair of distinct users."""
    return dedup.undirected_edges(load_feed(spark, folder).friendships)


def friend_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, new edges, total edges and users of the accumulated graph."""
    feed = load_feed(spark, folder)
    edges = dedup.undirected_edges(feed.friendships)
    last = feed.friendships.agg(F.max("day")).first()[0] or 0
    new_edges = edges.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_edges"))
    ends = edges.select(F.col("src").alias("u"), "first_day").unionByName(
        edges.select(F.col("dst").alias("u"), "first_day")
    )
    new_users = (
        ends.groupBy("u")
        .agg(F.min("first_day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    w = Window.partitionBy(F.lit(1)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        day_numbers(spark, 1, int(last))
        .join(new_edges, "day", "left")
        .join(new_users, "day", "left")
        .select(
            "day",
            F.coalesce("new_edges", F.lit(0)).cast("long").alias("new_edges"),
            F.sum(F.coalesce("new_edges", F.lit(0))).over(w).cast("long").alias("total_edges"),
            F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("long").alias("users"),
        )
    )


def friend_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct friends of every user in the friendship graph."""
    edges = dedup.undirected_edges(load_feed(spark, folder).friendships)
    ends = edges.select(F.col("src").alias("user_id")).unionByName(edges.select(F.col("dst").alias("user_id")))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))


def clean_likes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and liked comment, with the first like and its count."""
    return dedup.clean_likes(load_feed(spark, folder).likes)


def comment_likers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted distinct likers of each comment in each daily file."""
    likes = load_feed(spark, folder).likes
    return likes.groupBy("day", "comment_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("likers")
    )


def daily_liker_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users with a like in each daily file."""
    return load_feed(spark, folder).likes.select("day", "user_id").distinct()


def liker_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, accumulated friendships whose two ends both liked something."""
    feed = load_feed(spark, folder)
    users = feed.likes.select("day", "user_id").distinct()
    edges = dedup.undirected_edges(feed.friendships)
    return com.liker_edges(users, edges, ["day"], limit="day", since="first_day")


# The results of these jobs stated in SQL (DuckDB), over the feed tables as
# views under their names.

UNDIRECTED_FRIEND_EDGES_SQL = """
SELECT least(user_id_1, user_id_2) AS src, greatest(user_id_1, user_id_2) AS dst,
       min(ts) AS first_ts, min(day) AS first_day
FROM friend_links WHERE user_id_1 <> user_id_2 GROUP BY 1, 2
"""

FRIEND_DEGREES_SQL = """
WITH pairs AS (SELECT DISTINCT least(user_id_1, user_id_2) AS src, greatest(user_id_1, user_id_2) AS dst
               FROM friend_links WHERE user_id_1 <> user_id_2),
ends AS (SELECT src AS user_id FROM pairs UNION ALL SELECT dst FROM pairs)
SELECT user_id, count(*) AS friends FROM ends GROUP BY user_id
"""

FRIEND_GRAPH_GROWTH_SQL = """
WITH e AS (SELECT least(user_id_1, user_id_2) AS src, greatest(user_id_1, user_id_2) AS dst, min(day) AS fd
           FROM friend_links WHERE user_id_1 <> user_id_2 GROUP BY 1, 2),
u AS (SELECT id, min(fd) AS fd FROM (SELECT src AS id, fd FROM e UNION ALL SELECT dst, fd FROM e) GROUP BY id),
days AS (SELECT range AS day FROM range(1, (SELECT max(day) FROM friend_links) + 1))
SELECT day,
       (SELECT count(*) FROM e WHERE fd = day) AS new_edges,
       (SELECT count(*) FROM e WHERE fd <= day) AS total_edges,
       (SELECT count(*) FROM u WHERE fd <= day) AS users
FROM days
"""

CLEAN_LIKES_SQL = """
SELECT user_id, comment_id, min(ts) AS first_ts, min(day) AS first_day, count(*) AS rows
FROM comment_likes GROUP BY user_id, comment_id
"""

COMMENT_LIKERS_DAILY_SQL = """
SELECT day, comment_id, list_sort(list(DISTINCT user_id)) AS likers
FROM comment_likes GROUP BY day, comment_id
"""

DAILY_LIKER_USERS_SQL = "SELECT DISTINCT day, user_id FROM comment_likes"

DAILY_COMMENT_LIKERS_SQL = """
WITH cand AS (SELECT comment_id, min(day) AS day FROM feed_comments GROUP BY comment_id)
SELECT c.day, c.comment_id, count(DISTINCT l.user_id) AS likers
FROM cand c LEFT JOIN comment_likes l ON l.comment_id = c.comment_id AND l.day = c.day
GROUP BY c.day, c.comment_id
"""

LIKER_FRIEND_EDGES_SQL = """
WITH e AS (SELECT least(user_id_1, user_id_2) AS src, greatest(user_id_1, user_id_2) AS dst, min(day) AS fd
           FROM friend_links WHERE user_id_1 <> user_id_2 GROUP BY 1, 2),
u AS (SELECT DISTINCT day, user_id FROM comment_likes)
SELECT a.day, e.src, e.dst FROM e JOIN u a ON a.user_id = e.src AND e.fd <= a.day
JOIN u b ON b.day = a.day AND b.user_id = e.dst
"""

_DAILY_GROUPS_SQL = """
WITH RECURSIVE cand AS (SELECT comment_id, min(day) AS day FROM feed_comments GROUP BY comment_id),
likers AS (SELECT DISTINCT l.day, l.comment_id, l.user_id FROM comment_likes l
           JOIN cand c ON c.comment_id = l.comment_id AND c.day = l.day),
edges AS (SELECT least(user_id_1, user_id_2) AS a, greatest(user_id_1, user_id_2) AS b, min(day) AS fd
          FROM friend_links WHERE user_id_1 <> user_id_2 GROUP BY 1, 2),
sub AS (SELECT x.day, x.comment_id, e.a, e.b FROM likers x
        JOIN edges e ON e.a = x.user_id AND e.fd <= x.day
        JOIN likers y ON y.day = x.day AND y.comment_id = x.comment_id AND y.user_id = e.b),
und AS (SELECT day, comment_id, a AS u, b AS v FROM sub UNION ALL SELECT day, comment_id, b, a FROM sub),
reach(day, comment_id, u, v) AS (
  SELECT day, comment_id, user_id, user_id FROM likers
  UNION
  SELECT r.day, r.comment_id, r.u, e.v FROM reach r
  JOIN und e ON e.day = r.day AND e.comment_id = r.comment_id AND e.u = r.v),
comp AS (SELECT day, comment_id, u AS user_id, min(v) AS component FROM reach GROUP BY ALL),
sizes AS (SELECT day, comment_id, component, count(*) AS n FROM comp GROUP BY ALL),
ranges AS (SELECT c.day, c.comment_id, coalesce(max(s.n), 0) AS range_size
           FROM cand c LEFT JOIN sizes s USING (day, comment_id) GROUP BY c.day, c.comment_id)
"""

COMMENT_LIKER_EDGES_SQL = _DAILY_GROUPS_SQL + "SELECT day, comment_id, a AS src, b AS dst FROM sub"

COMMENT_LIKER_COMPONENTS_SQL = _DAILY_GROUPS_SQL + "SELECT day, comment_id, user_id, component FROM comp"

COMMENT_RANGES_DAILY_SQL = _DAILY_GROUPS_SQL + "SELECT day, comment_id, range_size FROM ranges"

TOP_COMMUNITIES_DAILY_SQL = _DAILY_GROUPS_SQL + """
SELECT day, rank, comment_id, range_size FROM (
  SELECT day, comment_id, range_size,
         row_number() OVER (PARTITION BY day ORDER BY range_size DESC, comment_id) AS rank
  FROM ranges) WHERE rank <= 5
"""

"""Liker graphs of comments and the size of their largest friend group.

The *range* of a comment is the size of the largest connected group of
friends among the users who liked it. Two likers linked only through a user
who did not like the comment are not connected, so the graph of each
comment is induced on its own likers.

The induced friendships are found by joining likes to friendships on one
end and keeping the pairs whose other end liked the same comment. Each
friendship is looked up from the end with fewer likes: users with very many
friends and likes would otherwise bring the product of both. A comment's
likers are never paired up with each other, which would be quadratic for a
viral comment.

Most friends of a liker did not like the comment. Each comment therefore has 64
marks, one of them set by each liker, and a friend whose mark is not set is left
out at once. Only the others are looked up among the likers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.operators.components import connected_components


def from_quieter_end(edges: DataFrame, likers: DataFrame) -> DataFrame:
    """``edges`` with their ends as ``near`` and ``far``; ``near`` likes less.

    Friendships with an end that is no liker at all are left out.
    """
    likes = likers.groupBy("user_id").agg(F.count(F.lit(1)).alias("_likes"))
    for end in ("src", "dst"):
        edges = edges.join(likes.select(F.col("user_id").alias(end), F.col("_likes").alias(f"_{end}")), end)
    quiet = F.col("_src") <= F.col("_dst")
    near, far = F.when(quiet, F.col("src")).otherwise(F.col("dst")), F.when(quiet, F.col("dst")).otherwise(F.col("src"))
    return edges.select("*", near.alias("near"), far.alias("far")).drop("_src", "_dst")


def _mark(user: Column | str) -> Column:
    """The one of 64 marks that a user sets on the comments they like."""
    return F.pmod(F.xxhash64(user), F.lit(64)).cast("int")


def with_marks(likers: DataFrame, keys: list[str]) -> DataFrame:
    """``likers`` with the ``marks`` of all likers of the same graph.

    A lone liker has no friends in the graph and is left out.
    """
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), _mark("user_id"))
    marks = likers.groupBy(*keys).agg(F.bit_or(mark).alias("marks"), F.count(F.lit(1)).alias("_likers"))
    return likers.join(marks.where(F.col("_likers") > 1).drop("_likers"), keys)


def likely_pairs(likers: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Each liker, as ``near``, with the friends ``far`` that may like the same.

    Has all columns of ``likers`` and ``edges``; friends whose mark nobody set
    on the comment are left out.
    """
    edges = from_quieter_end(edges, likers)
    marked = with_marks(likers, keys)
    return marked.join(edges, marked.user_id == edges.near).where(F.getbit("marks", _mark("far")) == 1)


def liker_edges(
    likers: DataFrame,
    edges: DataFrame,
    keys: list[str],
    limit: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Friendships whose two ends both liked the comment of the same graph.

    ``likers`` has ``keys`` and ``user_id`` (one row per liker and graph)
    and optionally a ``limit`` column; ``edges`` has ``src < dst`` (one row per
    friendship) and, optionally, ``since``. With both, a friendship belongs to
    a graph only when ``since <= limit``. Returns ``keys, src, dst``.
    """
    one_end = likely_pairs(likers, edges, keys)
    if limit and since:
        one_end = one_end.where(F.col(since) <= F.col(limit))
    one_end = one_end.select(*keys, "near", "far")
    other_end = likers.select(*keys, F.col("user_id").alias("far"))
    both_ends = one_end.join(other_end, keys + ["far"], "left_semi")
    return both_ends.select(*keys, F.least("near", "far").alias("src"), F.greatest("near", "far").alias("dst"))


def timed_liker_edges(likers: DataFrame, edges: DataFrame) -> DataFrame:
    """Friendships among a comment's likers with the instant they all hold.

    ``likers`` has ``comment_id, user_id, liked_at`` and optionally ``end``,
    the instant from which the comment no longer counts; ``edges`` has ``src,
    dst, since``. Returns ``comment_id, src, dst, valid_from``: the latest
    of the two likes and the friendship. Friendships since ``end`` or later are
    left out. Graphs of one comment at growing instants are nested, so this
    join runs once per comment rather than once per instant.
    """
    one_end = likely_pairs(likers, edges, ["comment_id"])
    if "end" in likers.columns:
        one_end = one_end.where(F.col("since") < F.col("end"))
    one_end = one_end.select("comment_id", "near", "far", F.greatest("liked_at", "since").alias("_a"))
    other = likers.select("comment_id", F.col("user_id").alias("far"), F.col("liked_at").alias("_b"))
    return one_end.join(other, ["comment_id", "far"]).select(
        "comment_id",
        F.least("near", "far").alias("src"),
        F.greatest("near", "far").alias("dst"),
        F.greatest("_a", "_b").alias("valid_from"),
    )


def liker_components(likers: DataFrame, sub_edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, user_id, component``: each liker with its group's smallest id."""
    return connected_components(likers.select(*keys, "user_id"), sub_edges, keys)


def group_sizes(components: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, component, size`` of every liker group."""
    return components.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("size"))


def ranges(candidates: DataFrame, likers: DataFrame, linked: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, range_size`` per candidate; 0 for a candidate without likers.

    ``linked`` has the groups of those likers who have friends among them. The
    others count 1 each, so only their graphs are read, not who they are.
    """
    sizes = group_sizes(linked, keys).select(*keys, F.col("size").alias("range_size"))
    for rows, least in ((likers, 1), (candidates, 0)):
        sizes = sizes.unionByName(rows.select(*keys, F.lit(least).cast("long").alias("range_size")))
    return sizes.groupBy(*keys).agg(F.max("range_size").alias("range_size"))


def largest_groups(components: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, component`` of each graph's largest group (smallest id on ties)."""
    sizes = group_sizes(components, keys)
    best = sizes.groupBy(*keys).agg(
        F.min(F.struct((-F.col("size")).alias("neg"), F.col("component"))).alias("_b")
    )
    return best.select(*keys, F.col("_b.component").alias("component"))


def community_order() -> list[Column]:
    return [F.col("range_size").desc(), F.col("comment_id").asc()]

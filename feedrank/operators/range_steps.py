"""How the range of comments grows over time, as steps.

A comment's range never shrinks while likes and friendships are added, so it is
a list of instants with a larger range each. Friendships between likers are
replayed in the order in which they take effect, joining groups as they come:
one pass per comment, with one entry per liker in memory.

A comment with very many such friendships is cut into slices of time. Each
slice starts from the groups that all earlier friendships form, which the
distributed component search finds for all slices at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.storage import written
from feedrank.operators.communities import group_sizes, timed_liker_edges
from feedrank.operators.components import connected_components
from feedrank.session import cut_lineage

#: Friendships that one slice of a comment replays, give or take a minute's.
SLICE_EDGES = 1_000_000
MINUTE = 60_000_000
KEYS = ["comment_id", "slice"]


def time_slices(edges: DataFrame, most: int) -> DataFrame:
    """``edges`` with a ``slice`` each; slices follow one another in time."""
    crowded = edges.groupBy("comment_id").count().where(F.col("count") > most).select("comment_id")
    minute = F.floor(F.col("at") / F.lit(MINUTE)).alias("minute")
    counts = edges.join(crowded, "comment_id", "left_semi").groupBy("comment_id", minute).count()
    earlier = Window.partitionBy("comment_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("count").over(earlier), F.lit(0)) / F.lit(most))
    slices = counts.select("comment_id", "minute", number.alias("slice"))
    dated = edges.withColumn("minute", minute)
    return dated.join(slices, ["comment_id", "minute"], "left").select(
        *edges.columns, F.coalesce("slice", F.lit(0)).alias("slice")
    )


def groups_before(sliced: DataFrame) -> DataFrame:
    """``comment_id, slice, user_id, component, size`` from all earlier slices."""
    last = sliced.groupBy("comment_id").agg(F.max("slice").alias("last")).where(F.col("last") > 0)
    later = F.explode(F.sequence(F.col("slice") + 1, F.col("last")))
    known = sliced.join(last, "comment_id").where(F.col("slice") < F.col("last"))
    known = cut_lineage(known.select("comment_id", "src", "dst", later.alias("slice")))
    users = known.select(*KEYS, F.col("src").alias("user_id")).union(known.select(*KEYS, "dst"))
    components = cut_lineage(connected_components(users, known, KEYS))
    return components.join(group_sizes(components, KEYS), [*KEYS, "component"])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the groups of each slice's friendships, which arrive in time order."""
    current, largest = None, 0
    above: dict[int, int] = {}
    sizes: dict[int, int] = {}

    def group(node: int, size: int) -> int:
        if node not in above:
            above[node], sizes[node] = node, size
            return node
        while above[node] != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    names = ("comment_id", "slice", "at", "a", "b", "a_size", "b_size", "before")
    for batch in batches:
        found: list[tuple[int, int, int]] = []
        columns = [batch.column(name).to_pylist() for name in names]
        for comment, part, at, a, b, a_size, b_size, before in zip(*columns, strict=True):
            if (comment, part) != current:
                current, largest = (comment, part), before
                above.clear()
                sizes.clear()
            a, b = group(a, a_size), group(b, b_size)
            if a == b:
                continue
            if sizes[a] < sizes[b]:
                a, b = b, a
            above[b] = a
            sizes[a] += sizes[b]
            if sizes[a] > largest:
                largest = sizes[a]
                found.append((comment, at, largest))
        steps = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in steps], ["comment_id", "at", "range_size"])


def range_steps(comments: DataFrame, likers: DataFrame, edges: DataFrame, most: int = SLICE_EDGES) -> DataFrame:
    """``comment_id, at, range_size`` whenever a comment's range grows.

    ``comments`` has ``comment_id`` and the instant ``at`` from which the
    comment counts, ``likers`` has ``comment_id, user_id, at``, and ``edges``
    has ``comment_id, src, dst, at`` for the friendships between its likers,
    each from the instant at which both likes and the friendship exist. Every
    comment starts with a row, of range 0 if nobody likes it by then.
    """
    sliced = written(time_slices(edges, most), "slices")
    size = F.lit(1).cast("long")
    replayed = sliced.select(*KEYS, "at", F.col("src").alias("a"), F.col("dst").alias("b"))
    if sliced.where("slice > 0").isEmpty():
        replayed = replayed.withColumns({"a_size": size, "b_size": size, "before": size})
    else:
        groups = cut_lineage(groups_before(sliced))
        for end in ("a", "b"):
            known = groups.select(*KEYS, F.col("user_id").alias(end), "component", F.col("size").alias(f"{end}_size"))
            replayed = replayed.join(known, [*KEYS, end], "left").withColumns(
                {end: F.coalesce("component", end), f"{end}_size": F.coalesce(f"{end}_size", size)}
            )
            replayed = replayed.drop("component")
        largest = groups.groupBy(*KEYS).agg(F.max("size").alias("before"))
        replayed = replayed.join(largest, KEYS, "left").withColumn("before", F.coalesce("before", size))
    replayed = replayed.repartition(*KEYS).sortWithinPartitions(*KEYS, "at")
    grown = replayed.mapInArrow(_replay, "comment_id long, at long, range_size long")
    first_likes = likers.groupBy("comment_id").agg(F.min("at").alias("at"))
    steps = comments.select("comment_id", "at", F.lit(0).cast("long").alias("range_size"))
    steps = steps.unionByName(first_likes.select("comment_id", "at", size.alias("range_size"))).unionByName(grown)
    return steps.groupBy("comment_id", "at").agg(F.max("range_size").alias("range_size"))


def range_intervals(comments: DataFrame, likes: DataFrame, friends: DataFrame) -> DataFrame:
    """``comment_id, start, end, range_size``: a comment's range from ``start``
    to before ``end``, for all the time that it counts.

    ``comments`` has ``comment_id, start, end``, ``likes`` has ``comment_id,
    user_id, at`` and ``friends`` has ``src, dst, since``, all in micros.
    """
    comments = cut_lineage(comments)
    # Likes that come after a comment's end never count, so they leave first.
    likers = likes.join(comments, "comment_id").where(F.col("at") < F.col("end")).groupBy("comment_id", "user_id").agg(
        F.min(F.greatest("at", "start")).alias("liked_at"), F.max("end").alias("end")
    )
    likers = written(likers, "likers")
    # Stored, as its slices are counted before they are read.
    edges = written(timed_liker_edges(likers, friends).withColumnRenamed("valid_from", "at"), "liker-edges")
    steps = range_steps(
        comments.select("comment_id", F.col("start").alias("at")),
        likers.select("comment_id", "user_id", F.col("liked_at").alias("at")),
        edges,
    )
    following = F.lead("at").over(Window.partitionBy("comment_id").orderBy("at"))
    return (
        steps.withColumn("next", following)
        .join(comments.select("comment_id", "end"), "comment_id")
        .select("comment_id", F.col("at").alias("start"), F.coalesce("next", "end").alias("end"), "range_size")
    )

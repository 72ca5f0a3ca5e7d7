"""Near-duplicate vectors found by counting collisions of projections.

All vectors of a label are projected onto many random directions. Two vectors
collide on a direction if one lies in a window centred on the other. Similar
vectors collide on most directions; the count a pair must reach is set so that
a pair right at the similarity limit misses it once in ``MISSED``. Pairs that
reach it are compared exactly.

Equal vectors are compared once. A task returns a row per vector with its
number of links and the smallest vector it reaches there, not the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.storage import written
from feedrank.llm.vectors import is_finite, matrix, one_row_per_id
from feedrank.operators.components import connected_components

DIRECTIONS = 64
#: One pair at the limit in so many may stay unfound.
MISSED = 1e-6
#: Vectors of one side of a task.
ROWS = 2048


def needed_collisions(directions: int = DIRECTIONS, missed: float = MISSED) -> int:
    """The largest count that a pair at the limit reaches but for ``missed``.

    The window reaches one standard deviation of such a pair's difference to
    either side, so the pair collides on a direction with this chance.
    """
    chance, below = math.erf(1 / math.sqrt(2)), 0.0
    for count in range(directions + 1):
        below += math.comb(directions, count) * chance**count * (1 - chance) ** (directions - count)
        if below > missed:
            return count
    return directions


def colliding_pairs(left: np.ndarray, right: np.ndarray, reach: float, needed: int) -> np.ndarray:
    """Which rows of both sides collide on at least ``needed`` directions.

    ``left`` and ``right`` hold a column of projections per direction.
    """
    counts = np.zeros((len(left), len(right)), np.uint8)
    for own, other in zip(left.T, right.T, strict=True):
        order = np.argsort(other)
        place = np.empty(len(other), np.uint16)
        place[order] = np.arange(len(other))
        first = np.searchsorted(other[order], own - reach, side="left").astype(np.uint16)
        last = np.searchsorted(other[order], own + reach, side="right").astype(np.uint16)
        # Places before the window wrap around to large numbers.
        counts += (place[None, :] - first[:, None]) < (last - first)[:, None]
    return counts >= needed


def smallest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``count`` nodes reaches over the links."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _links(vectors: DataFrame, limit: float) -> DataFrame:
    """``vec_id, links, reached`` per task in which a vector has links."""
    reach, needed = math.sqrt(2 - 2 * limit), needed_collisions()
    group = ["label", "dims"]
    sizes = vectors.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("blocks"))
    dealt = vectors.join(sizes, group).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    )
    columns = ["vec_id", "vector", "copies"]
    left = dealt.select(
        *group, F.col("block").alias("a"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("b"), *columns
    )
    right = dealt.select(
        *group, F.explode(F.expr("sequence(0, block)")).alias("a"), F.col("block").alias("b"), *columns
    )

    def compare(one: pa.Table, two: pa.Table) -> pa.Table:
        if not one.num_rows or not two.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("vec_id", "links", "reached")})
        same = one["a"][0] == one["b"][0]
        sides = []
        for table in (one, two):
            order = np.argsort(table["vec_id"].to_numpy())
            rows = matrix(table["vector"])[order]
            ids, copies = (table[name].to_numpy()[order] for name in ("vec_id", "copies"))
            sides.append((ids, copies, rows / np.sqrt((rows**2).sum(1, keepdims=True))))
        (ids, copies, rows), (other_ids, other_copies, others) = sides
        directions = np.random.default_rng(0).standard_normal((rows.shape[1], DIRECTIONS))
        passed = colliding_pairs(rows @ directions, others @ directions, reach, needed)
        if same:
            passed = np.triu(passed, 1)
        a, b = np.nonzero(passed)
        close = [np.zeros(0, bool)]
        for first in range(0, len(a), 65536):
            part = slice(first, first + 65536)
            close.append(np.einsum("ij,ij->i", rows[a[part]], others[b[part]]) >= limit)
        close = np.concatenate(close)
        a, b = a[close], b[close]
        every = np.union1d(ids, other_ids)
        a, b, own, other = (
            np.searchsorted(every, ids[a]),
            np.searchsorted(every, other_ids[b]),
            other_copies[b],
            copies[a],
        )
        links = np.bincount(a, own, len(every)) + np.bincount(b, other, len(every))
        reached = smallest_reached(len(every), a, b)
        linked = links > 0
        return pa.table(
            {
                "vec_id": every[linked],
                "links": links[linked].astype(np.int64),
                "reached": every[reached[linked]],
            }
        )

    keys = [*group, "a", "b"]
    # New columns for the right side: both come from one table.
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "vec_id long, links long, reached long"
    )


def near_duplicates(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of ``limit`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns per id
    ``n_links``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (true for that one). Vectors without a label, and those that are
    null, zero or hold null or non-finite components, link with nothing. Of
    rows that share an id one counts; null ids are left out.
    """
    rows = one_row_per_id(vectors, "label", "embedding")
    sound = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    sound = sound & F.col("label").isNotNull()
    usable = rows.where(sound).withColumn("dims", F.size("embedding"))
    distinct = written(
        usable.groupBy("label", "dims", F.col("embedding").alias("vector")).agg(
            F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")
        ),
        "distinct-vectors",
    )
    links = written(_links(distinct, limit), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.select("vec_id"), links, [], node="vec_id", src="vec_id", dst="reached"
    )
    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "label",
            F.col("vector").alias("embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "vec_id").alias("_component"),
        )
    )
    return (
        rows.join(classes, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("_component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings within their label."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))

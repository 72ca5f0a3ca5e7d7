"""Connected components of many small graphs at once.

Each graph is named by its key columns (for example a day and a comment),
so the components of every comment's liker graph come out of one job. Most
graphs are small: their edges meet in one task, which joins groups as it reads.

Graphs with more than ``GRAPH_EDGES`` edges are never gathered. They go through
the alternating large-star / small-star contraction of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014). Every round is a
pair of grouped minimums and joins keyed by graph and node, so a graph with
millions of nodes spreads over all tasks. It converges in O(log^2 n) rounds
even on long paths, when every graph has become a set of stars centred on
their smallest node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedrank.session import cut_lineage

#: Edges of the largest graph that one task joins.
GRAPH_EDGES = 250_000


def _normalise(edges: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Edges as ``u > v`` pairs, self-loops and repeats removed."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(*keys, F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(*keys, F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(*keys, F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = both.groupBy(*keys, "x").agg(F.min("y").alias("my"))
    return (
        both.where(F.col("y") > F.col("x"))
        .join(smallest, keys + ["x"])
        .select(*keys, F.col("y").alias("u"), F.least("x", "my").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(*keys, "u").agg(F.min("v").alias("mv"))
    spokes = (
        edges.join(smallest, keys + ["u"])
        .where(F.col("v") != F.col("mv"))
        .select(*keys, F.col("v").alias("u"), F.col("mv").alias("v"))
    )
    centre = smallest.select(*keys, "u", F.col("mv").alias("v"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """True when every node links to at most one smaller node, which itself
    has no smaller neighbour. One job: count the offending rows."""
    per_node = edges.groupBy(*keys, "u").agg(F.count(F.lit(1)).alias("c"))
    many_parents = per_node.where(F.col("c") > 1).select(*keys, F.col("u").alias("x"))
    parents_with_parent = edges.join(
        per_node.select(*keys, F.col("u").alias("v")), keys + ["v"], "left_semi"
    ).select(*keys, F.col("v").alias("x"))
    return many_parents.unionByName(parents_with_parent).limit(1).count() == 0


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the nodes of whole graphs, whose edges arrive one graph after another.

    The last two columns are the ends of an edge, those before them name its
    graph. In their place come each node and the smallest node of its group.
    """
    current: tuple | None = None
    above: dict[int, int] = {}

    def smallest(node: int) -> int:
        above.setdefault(node, node)
        while above[node] != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    def labels() -> list[tuple]:
        return [(*current, node, smallest(node)) for node in above]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        schema, found = batch.schema, []
        for *graph, u, v in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if tuple(graph) != current:
                found += labels()
                current = tuple(graph)
                above.clear()
            u, v = smallest(u), smallest(v)
            above[max(u, v)] = min(u, v)
        yield as_batch(found)
    if above:
        yield as_batch(labels())


def _star_labels(edges: DataFrame, keys: list[str], max_rounds: int) -> DataFrame:
    """``keys, u, v``: every node but the smallest of its component, and that one."""
    current = edges
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current, keys), keys))
        if _is_star_forest(current, keys):
            return current
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def _labels_by_size(edges: DataFrame, keys: list[str], most: int, max_rounds: int) -> DataFrame:
    """``keys, u, v``: every node with the smallest of its component.

    Only crowded graphs take rounds.
    """
    crowded = cut_lineage(edges.groupBy(*keys).count().where(F.col("count") > most).select(*keys))
    some = not crowded.isEmpty()
    small = edges.join(crowded, keys, "left_anti") if some else edges
    small = small.repartition(*keys).sortWithinPartitions(*keys)
    labels = small.mapInArrow(_join_groups, StructType([edges.schema[c] for c in [*keys, "u", "v"]]))
    if not some:
        return labels
    large = cut_lineage(_normalise(edges.join(crowded, keys, "left_semi"), keys, "u", "v"))
    stars = _star_labels(large, keys, max_rounds)
    centres = stars.select(*keys, F.col("v").alias("u"), "v").distinct()
    return labels.unionByName(stars).unionByName(centres)


def linked_components(
    edges: DataFrame,
    keys: list[str],
    node: str = "user_id",
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 200,
    most: int = GRAPH_EDGES,
) -> DataFrame:
    """``keys, node, component`` of the nodes that have an edge to another node.

    ``edges`` has ``keys``, ``src`` and ``dst``; repeats add nothing. It is read
    twice, so edges that take long to find should be stored. Graphs of more than
    ``most`` edges are spread over all tasks.
    """
    links = edges.where(F.col(src) != F.col(dst)).select(*keys, F.col(src).alias("u"), F.col(dst).alias("v"))
    labels = _labels_by_size(links, keys, most, max_rounds)
    return labels.select(*keys, F.col("u").alias(node), F.col("v").alias("component"))


def with_lone_nodes(vertices: DataFrame, linked: DataFrame, keys: list[str], node: str = "user_id") -> DataFrame:
    """``linked`` components and the ``vertices`` outside them, each on its own."""
    labels = linked.withColumnRenamed("component", "_label")
    return (
        vertices.select(*keys, node)
        .distinct()
        .join(labels, keys + [node], "left")
        .select(*keys, node, F.coalesce("_label", F.col(node)).alias("component"))
    )


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    keys: list[str],
    node: str = "user_id",
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 200,
    most: int = GRAPH_EDGES,
) -> DataFrame:
    """Label every vertex with the smallest node of its component.

    ``vertices`` has ``keys`` and ``node``; ``edges``, as described at
    :func:`linked_components`, has both ends among the vertices of the same
    graph. A vertex without edges is a component of its own. The one graph that
    has no ``keys`` is spread over all tasks. Returns ``keys, node, component``.
    """
    if keys:
        linked = linked_components(edges, keys, node, src, dst, max_rounds, most)
    else:
        labels = _star_labels(cut_lineage(_normalise(edges, keys, src, dst)), keys, max_rounds)
        linked = labels.select(F.col("u").alias(node), F.col("v").alias("component"))
    return with_lone_nodes(vertices, linked, keys, node)

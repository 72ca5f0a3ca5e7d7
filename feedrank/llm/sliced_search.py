"""Exact top-k inner products with a bit-sliced index.

A block of rows is stored by slices: bitmap ``j`` of a component holds digit
``j`` of its quantised value for every row. A query adds the slices of all
components, each as often as its own weight says, with carry-save bitmap
arithmetic. The sums stay sliced; scanning them from the most significant
slice downward selects the leading rows. Quantising bounds the error of a sum,
and the rows within that bound of the boundary are scored exactly.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.vectors import is_finite, matrix, one_row_per_id

#: Binary digits kept of a component, and of a query's weight.
DIGITS = 5
#: Rows of an index block, and queries that meet it in one task.
ROWS, QUERIES = 16384, 1024


def add_slices(columns: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Add bitmaps of weight ``2**place``; returns the sum's slices, lowest first.

    ``columns[place]`` has one bitmap per row. Three bitmaps of one weight
    become their parity and, one place up, their carry.
    """
    total, place = [], 0
    while columns:
        column = columns.pop(place, None)
        carries = [columns[place + 1]] if place + 1 in columns else []
        while column is not None and len(column) > 1:
            triples = len(column) // 3 or 1
            a, b = column[:triples], column[triples : 2 * triples]
            c = column[2 * triples : 3 * triples] if len(column) > 2 else np.zeros_like(a)
            parity = a ^ b
            carries.append(a & b | parity & c)
            column = np.concatenate([parity ^ c, column[3 * triples :]])
        if carries:
            columns[place + 1] = np.concatenate(carries)
        total.append(None if column is None else column[0])
        place += 1
    blank = np.zeros_like(next(x for x in total if x is not None))
    return [blank if x is None else x for x in total]


def count_bits(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def leading_sum(slices: list[np.ndarray], everything: np.ndarray, k: int) -> int:
    """The ``k``-th largest sum, found from the top slice downward."""
    sure, open_rows, value = 0, everything, 0
    for place in reversed(range(len(slices))):
        high = open_rows & slices[place]
        found = count_bits(high)
        if sure + found >= k:
            open_rows, value = high, value | 1 << place
        else:
            sure, open_rows = sure + found, open_rows & ~slices[place]
    return value


def at_least(slices: list[np.ndarray], everything: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the rows whose sum is ``value`` or more."""
    if value <= 0:
        return everything
    above, equal = np.zeros_like(everything), everything
    for place in reversed(range(max(len(slices), value.bit_length()))):
        own = slices[place] if place < len(slices) else np.zeros_like(everything)
        if value >> place & 1:
            equal = equal & own
        else:
            above, equal = above | equal & own, equal & ~own
    return above | equal


class SlicedIndex:
    """Bitmaps of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.low = self.rows.min(0)
        span = int((self.rows.max(0) - self.low).max())
        self.shift = max(0, span.bit_length() - DIGITS)
        digits = (self.rows - self.low) >> self.shift
        padded = np.zeros((-(-len(ids) // 64) * 64, rows.shape[1]), np.int64)
        padded[: len(ids)] = digits
        bits = padded.T[:, None, :] >> np.arange(DIGITS)[:, None] & 1
        self.slices = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")
        alive = np.arange(len(padded)) < len(ids)
        self.alive = np.packbits(alive, bitorder="little").view("<u8")
        #: What quantising took from each row, as a length.
        lost = (self.rows - self.low) - (digits << self.shift) - ((1 << self.shift) - 1) / 2
        self.lost = float(np.sqrt((lost**2).sum(1)).max())

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own."""
        size = np.abs(query)
        scale = max(1.0, size.max() / ((1 << DIGITS) - 1))
        weights = np.rint(size / scale).astype(np.int64)
        # Slices of a negative weight count inverted, which only shifts all sums.
        signed = np.where((query < 0)[:, None, None], ~self.slices & self.alive, self.slices)
        columns: dict[int, list[np.ndarray]] = {}
        for digit in range(DIGITS):
            chosen = signed[weights >> digit & 1 == 1]
            for place in range(DIGITS if len(chosen) else 0):
                columns.setdefault(digit + place, []).append(chosen[:, place])
        if columns:
            sums = add_slices({at: np.concatenate(parts) for at, parts in columns.items()})
            # A component's digits lie within half their range of its middle.
            middle = ((1 << DIGITS) - 1) / 2
            unit = 1 << self.shift
            error = np.sqrt((query**2).sum()) * self.lost
            error += np.abs(size - weights * scale).sum() * middle * unit
            wanted = leading_sum(sums, self.alive, min(k + 1, len(self.ids)))
            reach = wanted - int(np.ceil(2 * error / (scale * unit))) - 1
            near = at_least(sums, self.alive, reach)
        else:
            near = self.alive
        found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        found = found[self.ids[found] != query_id]
        scores = self.rows[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def top_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows with the largest integer inner product.

    Both tables have ``vec_id`` and ``vector array<long>``; vectors of equal
    length meet, in blocks. Ties go to the smaller id; a query never
    meets the row with its own id. Returns ``query_id, rank, vec_id, score``.
    """
    spark = rows.sparkSession
    row_blocks = max(1, -(-rows.count() // ROWS))
    query_blocks = max(1, -(-queries.count() // QUERIES))

    def blocks(df: DataFrame, own: int, other: int, first: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        theirs = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        names = ("row_block", "query_block") if first else ("query_block", "row_block")
        dims = F.size("vector").alias("dims")
        return df.select("vec_id", "vector", dims, mine.alias(names[0]), theirs.alias(names[1]))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {name: [] for name in ("query_id", "vec_id", "score")}
        if asked.num_rows and held.num_rows:
            index = SlicedIndex(
                held["vec_id"].to_numpy(), matrix(held["vector"]).astype(np.int64)
            )
            questions = matrix(asked["vector"]).astype(np.int64)
            for query_id, query in zip(asked["vec_id"].to_pylist(), questions, strict=True):
                ids, scores = index.search(query_id, query, k)
                found["query_id"].append(np.full(len(ids), query_id))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        empty = [np.zeros(0, np.int64)]
        return pa.table({name: np.concatenate(x or empty) for name, x in found.items()})

    keys = ["dims", "query_block", "row_block"]
    asked = blocks(queries, query_blocks, row_blocks, False)
    # New columns for the queries: both sides may come from one table.
    asked = asked.toDF(*asked.columns).groupBy(*keys)
    held = blocks(rows, row_blocks, query_blocks, True).groupBy(*keys)
    best = asked.cogroup(held).applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(
    spark: SparkSession, folder: str, every: int = 50, k: int = 5, scale: int = 256
) -> DataFrame:
    """The best matches of every ``every``-th vector among all vectors.

    Components count as ``floor(scale * x)``. Vectors that are null or hold
    null or non-finite components take no part; of rows that share an id one
    does.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = one_row_per_id(vectors.select("vec_id", whole.alias("vector")), "vector")
    return top_products(rows.where(F.col("vec_id") % every == 0), rows, k)

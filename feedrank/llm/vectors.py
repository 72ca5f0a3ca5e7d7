"""Rows of number arrays as clean, distinct vectors and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a non-empty array whose components are all finite numbers."""
    bad = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def one_row_per_id(vectors: DataFrame, *values: str) -> DataFrame:
    """One row per non-null ``vec_id``; of differing repeats the least remains."""
    least = F.min(F.struct(*values)).alias("_v")
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long")).agg(least)
    return rows.select("vec_id", *[F.col(f"_v.{value}").alias(value) for value in values])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array of doubles."""
    flat = pc.list_flatten(column).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)

"""Top-k rankings and the instants at which a ranking changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order``.

    ``row_number`` filtered by ``rank <= k`` is planned with a partial
    ``WindowGroupLimit`` before the shuffle, so each map task ships at most
    ``k`` rows per group however large the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered from 1.

    The limit runs first (a ``TakeOrderedAndProject``), so numbering touches
    only ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    one = F.lit(1)
    w = Window.partitionBy(one).orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def ranked_lists(
    ranked: DataFrame,
    instants: DataFrame,
    at: str,
    id_col: str,
    value_col: str | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Per instant of ``instants``, the ids (and values) in rank order.

    Instants without ranked rows get empty lists. Returns ``at, ids[,
    values]``.
    """
    fields = [F.col(rank_col).alias("r"), F.col(id_col).alias("i")]
    if value_col:
        fields.append(F.col(value_col).alias("v"))
    lists = ranked.groupBy(at).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_l"))
    out = instants.join(lists, at, "left")
    empty = F.array().cast("array<long>")
    cols = [F.col(at), F.coalesce(F.col("_l.i"), empty).alias("ids")]
    if value_col:
        cols.append(F.coalesce(F.col("_l.v"), empty).alias("values"))
    return out.select(*cols)


def list_changes(lists: DataFrame, at: str, compare: str = "ids") -> DataFrame:
    """Rows of ``lists`` whose ``compare`` list differs from the previous one.

    The first row is compared with an empty list. ``lists`` has one row per
    instant; the window spans the instants, not the ranked rows.
    """
    w = Window.partitionBy(F.lit(1)).orderBy(at)
    prev = F.lag(F.col(compare)).over(w)
    empty = F.array().cast(lists.schema[compare].dataType)
    changed = ~F.coalesce(prev, empty).eqNullSafe(F.col(compare))
    return lists.withColumn("_changed", changed).where("_changed").drop("_changed")

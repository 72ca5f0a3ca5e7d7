"""Reading raw daily log files ``<kind>/<kind><day>.dat`` from storage.

One multi-file text scan reads every requested file; the file path comes
from the scan's ``_metadata`` column, and the lines go through the same
strict checks as the raw line table (:mod:`feedrank.sources.loglines`).
Lines are split on ``\\n`` only, so a trailing carriage return stays in the
line and is rejected where the layout does not allow it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.schemas import feed_schema
from feedrank.sources import loglines
from feedrank.streaming.daystate import path_exists


@dataclass
class LoadedFiles:
    """Typed rows of each kind, and the rejected lines."""

    tables: dict[str, DataFrame]
    rejected: DataFrame


def day_file_paths(spark: SparkSession, root: str, kind: str, first: int | None, last: int | None) -> list[str]:
    """The files of ``kind`` for days ``first..last`` that exist, or a glob."""
    base = root.rstrip("/")
    if first is None or last is None:
        return [f"{base}/{kind}/{kind}*.dat"]
    paths = [f"{base}/{kind}/{kind}{day}.dat" for day in range(first, last + 1)]
    return [p for p in paths if path_exists(spark, p)]


def read_log_files(
    spark: SparkSession,
    root: str,
    kinds: list[str] | None = None,
    first: int | None = None,
    last: int | None = None,
    on_error: str = "fail",
) -> LoadedFiles:
    """Load daily files of ``kinds`` (all four by default) under ``root``.

    ``on_error="fail"`` raises when a line is malformed; ``"drop"`` keeps
    the rejected lines aside in :attr:`LoadedFiles.rejected`.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    kinds = kinds or loglines.KINDS
    paths = [p for kind in kinds for p in day_file_paths(spark, root, kind, first, last)]
    if not paths:
        empty = {k: spark.createDataFrame([], feed_schema(k)) for k in kinds}
        return LoadedFiles(empty, spark.createDataFrame([], "path string, line_no long, line string, reason string"))
    raw = spark.read.option("lineSep", "\n").text(paths)
    relative = F.regexp_extract(F.col("_metadata.file_path"), r"([a-z]+/[a-z]+[0-9]+\.dat)$", 1)
    lines = raw.select(
        relative.alias("path"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    checked = loglines.check_lines(loglines.tag_files(lines))
    rejected = loglines.rejected_lines(checked).withColumn("line_no", F.lit(None).cast("long"))
    if on_error == "fail":
        first_bad = rejected.limit(1).collect()
        if first_bad:
            bad = first_bad[0]
            raise ValueError(f"malformed line in {bad.path} ({bad.reason}): {bad.line!r}")
    tables = {
        kind: loglines.typed_rows(checked, kind).select(*feed_schema(kind).fieldNames()) for kind in kinds
    }
    return LoadedFiles(tables, rejected)


def read_days(
    spark: SparkSession, root: str, kind: str, first: int | None = None, last: int | None = None, on_error: str = "fail"
) -> DataFrame:
    """Typed rows of one ``kind`` from its daily files, days ``first..last``."""
    return read_log_files(spark, root, [kind], first, last, on_error).tables[kind]


def read_posts(spark: SparkSession, root: str, on_error: str = "fail") -> DataFrame:
    """Posts from ``root/posts/posts<day>.dat``."""
    return read_days(spark, root, "posts", on_error=on_error)


def read_comments(spark: SparkSession, root: str, on_error: str = "fail") -> DataFrame:
    """Comments from ``root/comments/comments<day>.dat``."""
    return read_days(spark, root, "comments", on_error=on_error)


def read_likes(spark: SparkSession, root: str, on_error: str = "fail") -> DataFrame:
    """Likes from ``root/likes/likes<day>.dat``."""
    return read_days(spark, root, "likes", on_error=on_error)


def read_friendships(spark: SparkSession, root: str, on_error: str = "fail") -> DataFrame:
    """Friendships from ``root/friendships/friendships<day>.dat``."""
    return read_days(spark, root, "friendships", on_error=on_error)

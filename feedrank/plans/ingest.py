"""Ingest jobs: raw daily log lines into typed feed tables.

``ingest_daily_logs`` writes one typed table per kind, partitioned by day,
plus a quarantine of rejected lines; rewriting a day replaces only that
day's partition, so a rerun over the same files leaves the tables as they
were. ``merge_logs_into_feed`` inserts parsed rows whose entity is not yet
in the feed tables, which makes a second run over the same files a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators.dedup import earliest_rows
from feedrank.schemas import FEED_TABLES, feed_schema
from feedrank.session import cut_lineage
from feedrank.sources import loglines
from feedrank.sources.feed import load_feed, read_log_lines


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write when no target is named: the
    session's warehouse, which a cluster keeps on shared storage."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/feedrank"


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return loglines.parse_log_lines(read_log_lines(spark, folder))


def parse_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw post lines as typed rows tagged with day and line number."""
    return loglines.typed_rows(parsed_lines(spark, folder), "posts")


def parse_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw comment lines as typed rows tagged with day and line number."""
    return loglines.typed_rows(parsed_lines(spark, folder), "comments")


def parse_like_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw like lines as typed rows tagged with day and line number."""
    return loglines.typed_rows(parsed_lines(spark, folder), "likes")


def parse_friendship_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw friendship lines as typed rows tagged with day and line number."""
    return loglines.typed_rows(parsed_lines(spark, folder), "friendships")


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines with the first check they fail."""
    return loglines.rejected_lines(parsed_lines(spark, folder))


def write_typed_tables(checked: DataFrame, target: str) -> None:
    """Write the four typed tables and the quarantine under ``target``.

    Partitions are overwritten per day, those of the quarantine per kind and
    day, so only the files present in ``checked`` are replaced.
    """
    for kind in loglines.KINDS:
        rows = loglines.typed_rows(checked, kind).select(*feed_schema(kind).fieldNames())
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{target}/{FEED_TABLES[kind]}")
        )
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "path",
        "line_no",
        "line",
        "reason",
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
        F.coalesce("day", F.lit(-1)).alias("day"),
    )
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "day")
        .parquet(f"{target}/rejected_lines")
    )


def ingest_daily_logs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load raw lines into typed day-partitioned tables; report per file."""
    target = target or f"{output_root(spark)}/ingest"
    # Parsed once for the four tables, the quarantine and the report.
    checked = cut_lineage(parsed_lines(spark, folder))
    write_typed_tables(checked, target)
    return loglines.file_report(checked)


def _entity_key(df: DataFrame, kind: str) -> DataFrame:
    if kind == "friendships":
        return df.withColumn("pair_lo", F.least("user_id_1", "user_id_2")).withColumn(
            "pair_hi", F.greatest("user_id_1", "user_id_2")
        )
    return df


KEY_COLUMNS = {
    "posts": ["post_id"],
    "comments": ["comment_id"],
    "likes": ["user_id", "comment_id"],
    "friendships": ["pair_lo", "pair_hi"],
}


def merge_kind(feed_rows: DataFrame, parsed: DataFrame, kind: str) -> DataFrame:
    """Parsed rows to insert: the earliest per entity absent from the feed."""
    keys = KEY_COLUMNS[kind]
    columns = feed_schema(kind).fieldNames()
    fresh = _entity_key(parsed, kind).select(*dict.fromkeys(keys + columns + ["line_no"]))
    fresh = earliest_rows(fresh, keys, ["day", "ts", "line_no"])
    present = _entity_key(feed_rows, kind).select(*keys).distinct()
    return fresh.join(present, keys, "left_anti").select(*columns)


def merge_logs_into_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Insert parsed daily lines whose entity is new into the feed tables.

    ``target`` holds the feed tables to grow, one Parquet folder per table.
    Without one, a new folder under the warehouse is seeded with the feed
    tables of ``folder``. Returns per kind: before, inserted and after.
    """
    if target is None:
        target = f"{output_root(spark)}/merge/{uuid.uuid4().hex}"
        feed = load_feed(spark, folder)
        for kind in loglines.KINDS:
            feed.table(kind).write.mode("errorifexists").parquet(f"{target}/{FEED_TABLES[kind]}")
    checked = parsed_lines(spark, folder)
    report = []
    for kind in loglines.KINDS:
        path = f"{target}/{FEED_TABLES[kind]}"
        current = spark.read.parquet(path).select(*feed_schema(kind).fieldNames())
        before = current.count()
        inserts = merge_kind(current, loglines.typed_rows(checked, kind), kind)
        inserts.write.mode("append").parquet(path)
        after = spark.read.parquet(path).count()
        report.append((kind, before, after - before, after))
    return spark.createDataFrame(report, "kind string, before long, inserted long, after long")

"""Streaming ingest of raw daily log lines, exactly once across restarts.

Lines arrive as a file stream of the raw line table (``path, line_no,
line``). Each micro-batch keeps only the (path, line number) pairs not seen
in earlier batches, parses them with the batch rules and writes, under its
own ``batch=<id>`` folder, the typed rows of each kind (partitioned by day),
the rejected lines and the checked line keys. A replayed batch overwrites
its own folders, and the stream checkpoint skips consumed files after a
restart, so the written tables hold every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.schemas import FEED_TABLES, LOG_LINE_SCHEMA, feed_schema
from feedrank.sources import loglines
from feedrank.streaming.daystate import path_exists


def _handler(work: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys_path = f"{work}/checked"
        lines = batch.groupBy("path", "line_no").agg(F.min("line").alias("line"))
        if path_exists(spark, keys_path):
            earlier = spark.read.parquet(keys_path).where(F.col("batch") < batch_id).select("path", "line_no")
            lines = lines.join(earlier, ["path", "line_no"], "left_anti")
        checked = loglines.parse_log_lines(lines)
        checked.select(
            "path", "line_no", "kind", "day", F.col("reason").isNotNull().alias("rejected")
        ).write.mode("overwrite").parquet(f"{keys_path}/batch={batch_id}")
        for kind in loglines.KINDS:
            rows = loglines.typed_rows(checked, kind).select(*feed_schema(kind).fieldNames(), "line_no")
            rows.write.mode("overwrite").partitionBy("day").parquet(
                f"{work}/tables/{FEED_TABLES[kind]}/batch={batch_id}"
            )
        loglines.rejected_lines(checked).write.mode("overwrite").parquet(
            f"{work}/tables/rejected_lines/batch={batch_id}"
        )

    return handle


def ingest_report(spark: SparkSession, work: str) -> DataFrame:
    """Per file: kind, day, lines, loaded and rejected, from the written keys."""
    checked = spark.read.parquet(f"{work}/checked")
    return checked.groupBy("path").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("day", ignorenulls=True).cast("long").alias("day"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("rejected"), True)).alias("loaded"),
        F.count(F.when(F.col("rejected"), True)).alias("rejected"),
    )


def stream_ingest_job(
    spark: SparkSession, lines_dir: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Ingest the raw line files available now; returns the per-file report."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(lines_dir)
        .writeStream.foreachBatch(_handler(f"{work}/out"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest_report(spark, f"{work}/out")

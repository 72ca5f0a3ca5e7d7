"""Audit jobs that SQL does not state exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedrank.plans import audits


def test_approx_likers_within_bounds(spark, small):
    est = audits.approx_likers_per_comment(spark, small)
    likes = spark.read.parquet(f"{small}/comment_likes.parquet")
    exact = likes.groupBy("comment_id").agg(F.count_distinct("user_id").alias("n"))
    joined = est.join(exact, "comment_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("likers_est").isNull()).count() == 0
    off = joined.where(
        ((F.col("n") >= 40) & (F.abs(F.col("likers_est") - F.col("n")) > 0.05 * F.col("n")))
        | ((F.col("n") < 40) & (F.abs(F.col("likers_est") - F.col("n")) > 2))
    )
    assert off.count() == 0

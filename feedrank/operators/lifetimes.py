"""When a post stops being active, under either clock.

Daily clock. A post and every counted comment start at ``initial`` points
and lose one per daily file, with no floor. After each day the thread's
total for the next day is checked; once it is not positive the post is gone
for good, and later comments cannot revive it. No day loop is needed: group
a post's items by birth day and keep running counts ``n`` and birth-day sums
``s``. Until the next activity day the total on day ``t`` is
``n * (initial - t) + s``, which first fails to be positive on day
``z = initial + ceil(s / n)``. The expiry day is the first ``z`` that comes
no later than the next activity day.

Event clock. Scores floor at zero, so a thread's total is zero exactly when
its newest item is ``lifetime`` old. A post expires ``lifetime`` after the
first of its items that is followed by a gap of at least ``lifetime``, or by
nothing. The gap search first reduces each post's items to the earliest and
latest instant per ``lifetime``-wide time bucket: a gap that long can only
separate two neighbouring non-empty buckets. A post with millions of
comments thus needs a window over a handful of bucket rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.instants import MICROS_PER_DAY
from feedrank.functions.scores import INITIAL_SCORE, ceil_div

EVENT_LIFETIME_MICROS = 10 * MICROS_PER_DAY


def daily_segments(items: DataFrame, initial: int = INITIAL_SCORE) -> DataFrame:
    """Per post and activity day, the running item counts and the expiry.

    ``items`` has ``post_id`` and ``day`` (birth day) per post and per rooted
    comment not born before its post. Returns ``post_id, birth_day,
    expiry_day, seg_start, seg_end, n, s``: one row per activity day before
    expiry, valid for days ``seg_start..seg_end``, where the post's total on
    day ``t`` is ``n * (initial - t) + s``.

    With a column ``since``, an item counts from that day on rather than from
    its birth day; its score still falls from its birth day.
    """
    since = "since" if "since" in items.columns else "day"
    act = items.groupBy("post_id", F.col(since).alias("seg_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("day").alias("births")
    )
    order = Window.partitionBy("post_id").orderBy("seg_start")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    act = act.select(
        "post_id",
        "seg_start",
        F.sum("cnt").over(running).alias("n"),
        F.sum("births").over(running).alias("s"),
        F.lead("seg_start").over(order).alias("next_start"),
        F.min("seg_start").over(Window.partitionBy("post_id")).alias("birth_day"),
    )
    # A post that is live when old items join it stays so for that day.
    z = F.greatest(F.lit(initial).cast("long") + ceil_div(F.col("s"), F.col("n")), F.col("seg_start") + 1)
    act = act.withColumn(
        "fails_on",
        F.when(F.col("next_start").isNull() | (z <= F.col("next_start")), z),
    )
    act = act.withColumn(
        "expiry_day", F.min("fails_on").over(Window.partitionBy("post_id"))
    )
    return act.where(F.col("seg_start") < F.col("expiry_day")).select(
        "post_id",
        "birth_day",
        "expiry_day",
        "seg_start",
        (F.least(F.coalesce("next_start", "expiry_day"), F.col("expiry_day")) - 1).alias("seg_end"),
        "n",
        "s",
    )


def daily_lifetimes(segments: DataFrame) -> DataFrame:
    """``post_id, birth_day, expiry_day`` from :func:`daily_segments`."""
    return segments.select("post_id", "birth_day", "expiry_day").distinct()


def daily_post_scores(segments: DataFrame, last_day: int, initial: int = INITIAL_SCORE) -> DataFrame:
    """Total score of every live post on every day up to ``last_day``.

    Each segment expands to the days it covers; a post's rows number its live
    days, so the output grows with the data, not with its square.
    """
    days = F.sequence(F.col("seg_start"), F.least(F.col("seg_end"), F.lit(last_day)))
    return (
        segments.where(F.col("seg_start") <= last_day)
        .select("post_id", "n", "s", F.explode(days).alias("day"))
        .select(
            "day",
            "post_id",
            (F.col("n") * (F.lit(initial) - F.col("day")) + F.col("s")).cast("long").alias("score"),
        )
    )


def counted_items_daily(items: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Items that count for their post: born before the post expires."""
    return items.join(lifetimes, "post_id").where(F.col("day") < F.col("expiry_day"))


def event_expiry(items: DataFrame, lifetime_micros: int = EVENT_LIFETIME_MICROS) -> DataFrame:
    """Per post, the instant its event-time total reaches zero for good.

    ``items`` has ``post_id`` and ``ts`` for the post and each rooted comment
    not older than it. Returns ``post_id, expires``.
    """
    us = F.unix_micros("ts")
    per_bucket = items.groupBy(
        "post_id", F.floor(us / F.lit(lifetime_micros)).alias("bucket")
    ).agg(F.min(us).alias("lo"), F.max(us).alias("hi"))
    order = Window.partitionBy("post_id").orderBy("bucket")
    per_bucket = per_bucket.select(
        "post_id", "lo", "hi", F.lead("lo").over(order).alias("next_lo")
    )
    ends = per_bucket.where(
        F.col("next_lo").isNull() | (F.col("next_lo") - F.col("hi") >= F.lit(lifetime_micros))
    )
    return ends.groupBy("post_id").agg(
        F.timestamp_micros(F.min("hi") + F.lit(lifetime_micros)).alias("expires")
    )

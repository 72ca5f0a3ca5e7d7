"""Instants, durations, exact integer ceilings and score expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedrank.functions.instants import day_of, duration_micros, to_micros
from feedrank.functions.scores import ceil_div, daily_item_score, event_item_score


def test_instants_and_durations():
    assert to_micros("1970-01-01 00:00:01") == 1_000_000
    assert to_micros("2025-02-01T00:00:00Z") == to_micros(dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    assert to_micros("2025-02-01 00:00:00 UTC") == to_micros(dt.date(2025, 2, 1))
    assert duration_micros("7 days") == 7 * 86_400_000_000
    assert duration_micros("6 hours") == 6 * 3_600_000_000
    assert duration_micros(dt.timedelta(seconds=2)) == 2_000_000


def test_ceil_div_and_scores(spark):
    rows = [(n, d) for n in (-7, -6, -1, 0, 1, 5, 6, 7, 10**15 + 1) for d in (1, 3, 6)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = {(r.n, r.d): r.c for r in df.select("n", "d", ceil_div(F.col("n"), F.col("d")).alias("c")).collect()}
    assert got == {(n, d): -((-n) // d) for n, d in rows}
    t = spark.createDataFrame([(dt.datetime(2025, 2, 3, 23, 59, 59),)], "ts timestamp")
    assert t.select(day_of("ts")).first()[0] == 3
    scores = spark.createDataFrame([(3,)], "b long").select(daily_item_score("b", 20)).first()[0]
    assert scores == -7
    at = to_micros("2025-02-13 23:59:59")
    assert t.select(event_item_score("ts", at)).first()[0] == 0
    assert t.select(event_item_score("ts", at - 1_000_000)).first()[0] == 1

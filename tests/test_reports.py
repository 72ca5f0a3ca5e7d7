"""Report lines and files."""

from __future__ import annotations

import datetime as dt

from feedrank.functions.instants import format_instant


def test_instant_text(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 8, 0, 0, 120000),),
        (dt.datetime(2024, 1, 1, 9, 0, 0),),
        (dt.datetime(2024, 1, 1, 10, 0, 0, 8000),),
        (dt.datetime(2024, 12, 31, 23, 59, 59, 999000),),
    ]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(format_instant("ts")).collect()]
    assert got == [
        "2024-01-01 08:00:00.12",
        "2024-01-01 09:00:00.0",
        "2024-01-01 10:00:00.008",
        "2024-12-31 23:59:59.999",
    ]

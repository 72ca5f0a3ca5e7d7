"""Instants, day numbers and their text form, independent of the session zone.

All arithmetic runs on ``unix_micros``, so day boundaries and printed times
do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Start of day 1 of the feed's daily files.
DEFAULT_ORIGIN = "2025-02-01 00:00:00"


def to_micros(value: str | dt.datetime | dt.date) -> int:
    """Microseconds since the epoch of an instant; naive values are UTC."""
    if isinstance(value, str):
        text = value.strip()
        if text.endswith("UTC"):
            text = text[:-3].strip()
        elif text.endswith("Z"):
            text = text[:-1]
        if len(text) > 10 and text[10] == "T":
            text = text[:10] + " " + text[11:]
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def duration_micros(value: str | dt.timedelta | int | float) -> int:
    """Microseconds of a duration: a timedelta, seconds, or text like '7 days'."""
    if isinstance(value, dt.timedelta):
        return int(value.total_seconds() * 1_000_000)
    if isinstance(value, (int, float)):
        return int(value * 1_000_000)
    amount, unit = value.split()
    unit = unit.lower().rstrip("s")
    seconds = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}[unit]
    return int(float(amount) * seconds * 1_000_000)


def instant(micros: int) -> Column:
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def day_start_micros(day: int | Column, origin: str = DEFAULT_ORIGIN) -> Column:
    """Epoch microseconds of the start of day number ``day`` (day 1 = origin)."""
    day_col = day if isinstance(day, Column) else F.lit(day)
    return F.lit(to_micros(origin)) + (day_col - 1) * F.lit(MICROS_PER_DAY)


def day_end(day: int | Column, origin: str = DEFAULT_ORIGIN) -> Column:
    """The instant that closes day ``day``: ``origin + day * 24 h``."""
    return F.timestamp_micros(day_start_micros(day, origin) + F.lit(MICROS_PER_DAY))


def day_of(ts: Column | str, origin: str = DEFAULT_ORIGIN) -> Column:
    """Whole UTC days of ``ts`` since ``origin``, plus 1."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor((us - F.lit(to_micros(origin))) / F.lit(MICROS_PER_DAY)).cast("long") + 1


def format_instant(ts: Column | str, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in ``zone``, milliseconds without trailing zeros.

    At least one fractional digit is kept: ``.0``, ``.12``, ``.008``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(F.from_utc_timestamp(col, zone))
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    in_day = us - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000)).cast("long")
    millis = F.floor((in_day % F.lit(1_000_000)) / F.lit(1000)).cast("long")
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(secs % 3600 / 60)), two(secs % 60))
    frac = F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0{1,2}$", "")
    return F.when(col.isNull(), F.lit(None)).otherwise(F.concat(date, F.lit(" "), clock, F.lit("."), frac))

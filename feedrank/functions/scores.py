"""Score of a post or comment as it ages.

Two clocks are supported. ``daily`` counts daily files: an item born in file
``b`` scores ``initial - (t - b)`` in file ``t``, with no floor. ``event``
counts elapsed time: an item loses one point per full ``step`` since its
creation and never drops below zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrank.functions.instants import MICROS_PER_DAY

INITIAL_SCORE = 10


def daily_item_score(birth_day: Column | str, day: Column | int, initial: int = INITIAL_SCORE) -> Column:
    """``initial - (day - birth_day)``; may be negative."""
    birth = F.col(birth_day) if isinstance(birth_day, str) else birth_day
    t = day if isinstance(day, Column) else F.lit(day)
    return (F.lit(initial) - (t - birth)).cast("long")


def event_item_score(
    ts: Column | str,
    as_of_micros: Column | int,
    initial: int = INITIAL_SCORE,
    step_micros: int = MICROS_PER_DAY,
) -> Column:
    """``max(0, initial - floor((as_of - ts) / step))`` for an item born at ``ts``."""
    born = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    at = as_of_micros if isinstance(as_of_micros, Column) else F.lit(as_of_micros)
    steps = F.floor((at - born) / F.lit(step_micros))
    return F.greatest(F.lit(0), F.lit(initial) - steps).cast("long")


def ceil_div(num: Column, den: Column) -> Column:
    """Exact integer ceiling of ``num / den`` for long ``num`` and ``den > 0``.

    The double quotient is corrected by one step either way, so the result is
    exact even where the double rounds.
    """
    q = F.ceil(num / den).cast("long")
    return (
        F.when((q - 1) * den >= num, q - 1)
        .when(q * den < num, q + 1)
        .otherwise(q)
        .cast("long")
    )


def first_close(us: Column, origin_us: int) -> Column:
    """The first day ``t`` that closes (``origin + t * 24 h``) at or after ``us``."""
    return ceil_div(us - F.lit(origin_us), F.lit(MICROS_PER_DAY))

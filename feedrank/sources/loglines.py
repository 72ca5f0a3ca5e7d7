"""Parsing raw daily log lines into typed, day-tagged rows.

A daily file ``<kind>/<kind><day>.dat`` holds pipe-delimited lines without
header, quoting or escaping. Each line is checked strictly: the field count
of its kind, a timestamp of the form ``yyyy-MM-ddTHH:mm:ss.SSS+HHMM`` that
names a real instant, and base-10 integer ids with nothing around them.
Comment parents may be empty or ``0`` (no parent); a 6-field comment has no
``post_commented``. Text fields are kept verbatim. Lines that fail are kept
aside with the first failed check as the reason, so every line of the input
lands in exactly one of the typed tables or the quarantine.

Everything is a column expression over the line table, so parsing runs in
whole-stage generated code, in parallel over all files at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.schemas import ID_FIELDS, KIND_FIELDS, PARENT_FIELDS

KINDS = ["posts", "comments", "likes", "friendships"]

# Accepted field counts per kind of line.
FIELD_COUNTS = {"posts": [5], "comments": [6, 7], "likes": [3], "friendships": [3]}

PATH_PATTERN = r"^(?:.*/)?(posts|comments|likes|friendships)/([a-z]+)([0-9]+)\.dat$"
TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}\z"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"
# "\z" rather than "$", which also matches before a final carriage return.
ID_SHAPE = r"^[0-9]+\z"


def tag_files(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and ``day`` from each line's path; unknown paths get NULLs.

    Rows repeated with the same path and line number count once.
    """
    kind = F.regexp_extract("path", PATH_PATTERN, 1)
    stem = F.regexp_extract("path", PATH_PATTERN, 2)
    day = F.regexp_extract("path", PATH_PATTERN, 3)
    valid = (kind != "") & (kind == stem)
    once = lines.groupBy("path", "line_no").agg(F.min("line").alias("line"))
    return once.select(
        "path",
        "line_no",
        "line",
        F.when(valid, kind).alias("kind"),
        F.when(valid, day.cast("long")).alias("day"),
    )


def _as_id(text: Column) -> Column:
    return F.when(text.rlike(ID_SHAPE), text.try_cast("long"))


def _parse_ts(text: Column) -> Column:
    return F.when(text.rlike(TS_SHAPE), F.try_to_timestamp(text, F.lit(TS_FORMAT)))


def split_fields(tagged: DataFrame) -> DataFrame:
    """Split every line on each ``|``, keeping empty trailing fields."""
    return tagged.withColumn("_f", F.split(F.col("line"), r"\|", -1))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _reason(kind: str) -> Column:
    """First failed check of a line of ``kind``, NULL when the line passes."""
    names = KIND_FIELDS[kind]
    n = F.size("_f")
    count_ok = n.isin(FIELD_COUNTS[kind])
    checks: list[tuple[Column, str]] = [
        (~count_ok, "field_count"),
        (_parse_ts(_field(0)).isNull(), "bad_timestamp"),
    ]
    for name in ID_FIELDS[kind]:
        checks.append((_as_id(_field(names.index(name))).isNull(), f"bad_{name}"))
    if kind == "comments":
        for name in PARENT_FIELDS:
            raw = _field(names.index(name))
            bad = raw.isNotNull() & (raw != "") & _as_id(raw).isNull()
            checks.append((bad, f"bad_{name}"))
    expr = None
    for cond, label in reversed(checks):
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def check_lines(tagged: DataFrame) -> DataFrame:
    """Add ``reason``: why the line is rejected, or NULL when it parses."""
    split = split_fields(tagged)
    reason = F.when(F.col("kind").isNull(), F.lit("unknown_file"))
    for kind in KINDS:
        reason = reason.when(F.col("kind") == kind, _reason(kind))
    return split.withColumn("reason", reason)


def typed_rows(checked: DataFrame, kind: str) -> DataFrame:
    """Valid lines of ``kind`` as typed rows with ``day`` and ``line_no``."""
    names = KIND_FIELDS[kind]
    cols: list[Column] = []
    for i, name in enumerate(names):
        raw = _field(i)
        if name == "ts":
            cols.append(_parse_ts(raw).alias("ts"))
        elif name in PARENT_FIELDS:
            value = _as_id(raw)
            cols.append(F.when(value != 0, value).alias(name))
        elif name in ID_FIELDS[kind]:
            cols.append(_as_id(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    valid = checked.where((F.col("kind") == kind) & F.col("reason").isNull())
    return valid.select(*cols, "day", "line_no")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """``path, line_no, line, reason`` of every rejected line."""
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def file_report(checked: DataFrame) -> DataFrame:
    """Per file: kind, day, distinct lines, loaded and rejected counts."""
    return checked.groupBy("path").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("day", ignorenulls=True).alias("day"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("loaded"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Tag and check raw lines: ``path, line_no, line, kind, day, _f, reason``."""
    return check_lines(tag_files(lines))

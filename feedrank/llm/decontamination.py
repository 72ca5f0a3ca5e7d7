"""Benchmark passages in documents, found by windows of words, and their removal.

All runs of ``WINDOW`` words of the benchmark items form a table that every
executor holds, keyed by their hash. Documents are scanned word by word; where
the hash of the next words is in the table, the words themselves are compared.
Everything is a Spark SQL expression, and texts do not move between machines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.storage import written

#: Words that a passage must share with an item; shorter items count as a whole.
WINDOW = 10
#: Bytes of windows sent to every executor; more are searched in several passes.
SENT_BYTES = 64 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What parts words: ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none if it is null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, GAP + "+"), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``words, length, mark, items``: each distinct window with the items that hold it."""
    split = items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("all"))
    length = F.least(F.size("all"), F.lit(window)).alias("length")
    starts = F.explode(F.expr("sequence(1, size(all) - length + 1)"))
    cut = split.where(F.size("all") > 0).select("*", length).withColumn("start", starts)
    cut = cut.select("item_id", "length", F.expr("slice(all, start, length)").alias("words"))
    held = cut.groupBy("words", "length").agg(F.collect_set("item_id").alias("items"))
    return held.withColumn("mark", F.xxhash64("words"))


def _scan(documents: DataFrame, windows: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """``row, doc_id, n_words, start, length, items`` of every hit.

    One more line per document, with null ``items``, tells its words if no hit
    at its start does.
    """

    split = documents.select("row", "doc_id", words_of(F.col("text")).alias("all"))
    split = split.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    # Windows are cut after they became rows: inside an array function each
    # would be evaluated without generated code.
    starts = F.when(F.size("all") >= F.col("length"), F.expr("sequence(0, size(all) - length)"))
    placed = split.select("row", "doc_id", "all", "length", F.explode_outer(starts).alias("start"))
    placed = placed.withColumn("mark", F.xxhash64(F.slice("all", F.col("start") + 1, F.col("length"))))
    held = F.broadcast(windows.select("mark", "words", "items", F.col("length").alias("_length")))
    same = (placed["mark"] == held["mark"]) & (placed["length"] == held["_length"])
    same &= F.slice(placed["all"], placed["start"] + 1, placed["length"]) == held["words"]
    opening = (F.col("length") == window) & (F.coalesce("start", F.lit(0)) == 0)
    found = placed.join(held, same, "left").where(F.col("items").isNotNull() | opening)
    return found.select("row", "doc_id", F.size("all").alias("n_words"), "start", "length", "items")


def scanned_documents(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All hits of :func:`_scan`, stored; ``documents`` has ``row, doc_id, text``."""
    windows = written(item_windows(items, window), "item-windows")
    size = F.sum(F.octet_length(F.array_join("words", " ")) + 8 * F.size("items") + 100)
    blocks = max(1, -(-(windows.agg(size).first()[0] or 0) // SENT_BYTES))
    # At most ``window`` different lengths.
    lengths = sorted({window, *(row.length for row in windows.select("length").distinct().collect())})
    if blocks > 1:
        documents = written(documents, "numbered-documents")
    parts = []
    for block in range(blocks):
        chosen = windows.where(F.pmod("mark", F.lit(blocks)) == block)
        found = _scan(documents, chosen, lengths, window)
        parts.append(found if block == 0 else found.where("items is not null"))
    return written(reduce(DataFrame.union, parts), "window-hits")


def hit_spans(scanned: DataFrame) -> DataFrame:
    """``row, first, last``: words ``first`` to before ``last`` lie in hits.

    Hits that overlap or touch form one span.
    """
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    until_now = before.rowsBetween(Window.unboundedPreceding, 0)
    hits = scanned.where("items is not null").select("row", "start", "length", (F.col("start") + F.col("length")).alias("end"))
    opens = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    spans = hits.withColumn("_opens", opens.cast("int")).withColumn("_span", F.sum("_opens").over(until_now))
    return spans.groupBy("row", "_span").agg(F.min("start").alias("first"), F.max("end").alias("last")).drop("_span")


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items.

    ``documents`` has ``doc_id, text``, ``items`` has ``item_id, text``; other
    columns are ignored. Returns ``doc_id, n_words, n_hit, item_ids``, the last
    sorted as text. Every row counts as a document, also when its id is null
    or repeats. Null and empty texts have no words; without items, or in an
    empty table, nothing is hit.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scanned = scanned_documents(numbered, items, window)
    every = scanned.where((F.col("length") == window) & (F.coalesce("start", F.lit(0)) == 0))
    hit = hit_spans(scanned).groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("n_hit"))
    found = scanned.select("row", F.explode(F.col("items").cast("array<string>")).alias("item_id")).distinct()
    found = found.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return (
        every.select("row", "doc_id", F.col("n_words").cast("long"))
        .join(hit, "row", "left")
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def without_benchmark_text(
    documents: DataFrame, items: DataFrame, whole: bool = True, window: int = WINDOW
) -> DataFrame:
    """``documents`` without those that hold a passage of an item.

    If ``whole`` is false they stay, without the words of the passages and
    what stands between these and the next word. Other columns are kept.
    """
    names = [name for name in documents.columns if name not in ("row", "_gone")]
    numbered = written(documents.select(F.monotonically_increasing_id().alias("row"), *names), "numbered-documents")
    spans = hit_spans(scanned_documents(numbered.select("row", "doc_id", "text"), items, window))
    if whole:
        return numbered.join(spans, "row", "left_anti").select(*names)
    kept = F.col("first") - F.coalesce(F.lag("last").over(Window.partitionBy("row").orderBy("first")), F.lit(0))
    runs = spans.select("row", F.struct("first", kept.alias("kept"), (F.col("last") - F.col("first")).alias("hit")).alias("_r"))
    runs = runs.groupBy("row").agg(F.array_sort(F.collect_list("_r")).alias("_gone"))
    stays = F.flatten(F.transform("_gone", lambda r: F.concat(F.array_repeat(F.lit(True), r.kept), F.array_repeat(F.lit(False), r.hit))))
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD}+{GAP}*)"), 1)
    left = F.zip_with(pieces, stays, lambda piece, stay: F.when(F.coalesce(stay, F.lit(True)), piece).otherwise(""))
    text = F.concat(F.regexp_extract("text", f"^{GAP}*", 0), F.array_join(left, ""))
    cut = numbered.join(runs, "row", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
    return cut.select(*names)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words and items they share with the benchmark."""
    found = contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

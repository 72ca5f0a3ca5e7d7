"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a label that are searched for the sample on their own.
PARTS = 64
#: Passages taken of a text that is too long to take part as a whole.
PASSAGES = 4


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, the same in every run: CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def passages(text: Column, key: Column, longest: int) -> Column:
    """At most about ``longest`` characters of a text, as lines from all over it.

    A longer text is cut into ``PASSAGES`` equal stretches. Each gives one
    passage, whose place in it follows from ``key``, so that over many texts
    every place takes part.
    """
    size = longest // PASSAGES
    stretch = F.length(text) / F.lit(PASSAGES)

    def passage(number: Column) -> Column:
        shift = F.pmod(F.xxhash64(key, number), F.lit(1 << 20)) / F.lit(1 << 20)
        begin = F.floor(number * stretch + shift * (stretch - size + 1)).cast("int")
        return F.substring(text, begin + 1, F.lit(size))

    drawn = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), passage), "\n")
    return F.when(F.length(text) <= longest, text).otherwise(drawn)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int, longest: int
) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label``. Ids are chosen by their hash, so
    the sample does not follow the order of the tables. Texts longer than
    ``longest`` characters take part with passages from all over them; both
    bounds hold for fitting alone.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where(F.col("label").isNotNull()).select("doc_id", "label")
    # First within parts of a label, so that no task sees all ids of a frequent one.
    chosen = chosen.withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)))
    for group in (["label", "_part"], ["label"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.withColumn("_n", place).where(F.col("_n") <= per_label)
    # At most ``per_label`` ids of a label: small enough for every executor.
    chosen = F.broadcast(chosen.drop("_n", "_part").dropDuplicates(["doc_id"]))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    return texts.withColumn("text", passages(F.col("text"), F.col("doc_id"), longest))

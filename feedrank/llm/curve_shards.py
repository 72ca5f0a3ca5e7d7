"""Shards of a table cut along a Hilbert curve over several of its columns.

Each dimension is quantised to ``BITS`` binary digits. The curve visits the
cells of that cube so that neighbours on it are neighbours in the cube; equal
runs of rows in curve order therefore cover a narrow range of every dimension
at once, and a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.storage import written

BITS = 10
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Order of the documents along the curve.
ORDER = ["curve", "text_crc32", "doc_id"]


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve; ``cells`` hold ``bits`` digits each.

    Every step handles one binary digit of all dimensions, from the highest:
    a set digit flips the lower digits of the first dimension, an unset one
    swaps them with those of its own. The turned digits, Gray-decoded, are the
    index.
    """
    count = len(cells)

    def turn(cube: Column, mask: Column) -> Column:
        low = mask - 1

        def one(state: Column, axis: Column) -> Column:
            first, own = F.element_at(state, 1), F.element_at(state, axis)
            swap = F.when(own.bitwiseAND(mask) != 0, F.lit(0).cast("long")).otherwise(
                first.bitwiseXOR(own).bitwiseAND(low)
            )
            flip = F.when(own.bitwiseAND(mask) != 0, low).otherwise(swap)
            return F.transform(
                state,
                lambda x, i: F.when(i == 0, x.bitwiseXOR(flip))
                .when(i == axis - 1, x.bitwiseXOR(swap))
                .otherwise(x),
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(count)), cube, one)

    masks = F.array(*[F.lit(1 << bit).cast("long") for bit in reversed(range(1, bits))])
    cube = F.aggregate(masks, F.array(*[c.cast("long") for c in cells]), turn)
    digits = F.flatten(
        F.transform(
            F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)),
            lambda bit: F.transform(
                cube, lambda x: F.call_function("shiftright", x, bit).bitwiseAND(F.lit(1))
            ),
        )
    )
    # Gray decoding: a digit of the index is the parity of all digits so far.
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).cast("long").alias("parity"))

    def decode(state: Column, digit: Column) -> Column:
        parity = state["parity"].bitwiseXOR(digit)
        return F.struct((state["index"] * 2 + parity).alias("index"), parity.alias("parity"))

    return F.aggregate(digits, start, decode, lambda state: state["index"])


def numeric_cell(value: Column, low: Column, high: Column, bits: int = BITS) -> Column:
    """A number's cell between the column's bounds; null lies in the first."""
    span = F.when(high > low, (value - low) / (high - low)).otherwise(F.lit(0.0))
    top = (1 << bits) - 1
    return F.coalesce(F.least(F.floor(span * (top + 1)), F.lit(top)), F.lit(0)).cast("long")


def label_cell(value: Column, bits: int = BITS) -> Column:
    """A label's cell: equal labels share one; null counts as a label."""
    return F.pmod(F.xxhash64(F.coalesce(value.cast("string"), F.lit(""))), F.lit(1 << bits))


def cut_in_order(df: DataFrame, order: list[str], shards: int, name: str) -> DataFrame:
    """Add ``shard`` and ``slot`` for equal runs of rows in the given order.

    Shard sizes differ by one row at most. The rows are sorted over all tasks
    and numbered from the sizes of the sorted parts, so no task sees them all,
    whatever values repeat.
    """
    part = F.shiftright("_row", 33)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the part in its upper bits and the place inside it below.
    ordered = written(ordered.withColumn("_row", F.monotonically_increasing_id()), name)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_before", F.sum("_size").over(everything) - F.col("_size"))
        .withColumn("_all", F.sum("_size").over(Window.partitionBy()))
    )
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"_place * {shards} div _all")
    return (
        ordered.withColumn("_part", part)
        .join(parts, "_part")
        .withColumn("_place", place)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_place") - F.expr(f"(shard * _all + {shards - 1}) div {shards}"))
        .drop("_row", "_part", "_size", "_before", "_all", "_place")
    )


def curve_columns(documents: DataFrame) -> list[Column]:
    """``doc_id``, ``size``, ``text_crc32`` and ``curve`` of ``documents``."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    bounds = documents.agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high"))
    size = F.octet_length(text)
    # One row of bounds; lengths count by their order of magnitude.
    low, high = bounds.first()
    cells = [
        label_cell(F.col("source")),
        label_cell(F.col("lang")),
        numeric_cell(F.log2(size + 1.0), F.lit(0.0), F.lit(31.0)),
        numeric_cell(F.col("doc_id"), F.lit(low or 0), F.lit(high or 0)),
    ]
    return [
        F.col("doc_id").cast("long"),
        (size + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        hilbert_index(cells).alias("curve"),
    ]


def shard_documents(documents: DataFrame, shards: int = 40, name: str = "curve-shards") -> DataFrame:
    """Deal documents into shards along a curve over source, language, length and id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, the dimensions' ``curve`` index, ``shard`` and ``slot``.
    Null texts count as none, null labels as a label of their own. Repeated
    rows take a slot each, and an empty table gives none.
    """
    return cut_in_order(documents.select(*curve_columns(documents)), ORDER, shards, name)


def write_shards(documents: DataFrame, target: str, shards: int = 40) -> None:
    """Write whole documents to one folder per shard for pruning by any dimension.

    Documents go along the curve with all their columns, so every row is
    written once, also when ids repeat or are null.
    """
    rows = documents.select(*curve_columns(documents), F.struct("*").alias("document"))
    (
        cut_in_order(rows, ORDER, shards, "whole-documents")
        .select("document.*", "shard", "slot")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(target)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )

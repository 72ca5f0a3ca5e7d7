"""Ranked lexical search that scores documents with equal bags of terms once.

The searched items use few terms. A document is cut down to those: how often
it holds each of them, and a number that stands for its length. Documents that
agree in both form a class and have the same score for every item, so a class
is scored once. Only the classes that lead for some item are opened again, in
ascending order of their documents' ids.

Items are searched in blocks of bounded size, each in a pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.line_quality import text_bytes
from feedrank.llm.storage import written
from feedrank.llm.words import text_batches

#: Bytes of item texts whose terms the tasks of one pass know.
ITEM_BYTES = 4 << 20
#: Weights of terms, and the scores they add up to, are whole numbers of these.
UNIT, PRECISION = 1000, 1_000_000_000
#: Per cent by which the length of a document counts in its score.
LENGTH_PERCENT = 25
#: Scores of classes and items, or their parts, that a task holds at once.
CELLS = 4_000_000

_TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
_TERM_BYTES[0x41:0x5B] += 32


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order and the number of the text that each is from.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only
    A-Z turn to lower case.
    """
    data, starts = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(starts), pa.py_buffer(_TERM_BYTES[data])
    )
    parts = pc.split_pattern(plain, " ")
    counts = np.diff(parts.offsets.to_numpy())
    terms, owners = parts.flatten(), np.repeat(np.arange(len(texts)), counts)
    filled = pc.greater(pc.binary_length(terms), 0)
    return terms.filter(filled), owners[filled.to_numpy(zero_copy_only=False)]


def pack_bags(owners: np.ndarray, pairs: np.ndarray, rows: int) -> pa.Array:
    """One binary value per row with its ``pairs`` of 32-bit numbers."""
    ends = np.r_[0, np.cumsum(np.bincount(owners, minlength=rows))] * 8
    data = np.ascontiguousarray(pairs, "<i4")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all bags and the number of the row that each is from."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
    return pairs, np.repeat(np.arange(len(bags)), sizes)


def bags_of_terms(documents: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id, n_terms, bag`` of every document.

    ``n_terms`` counts all terms of the text, the bag only those in ``terms``:
    ascending pairs of a term's place there and how often the text holds it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found, owners = split_terms(batch.column("text"))
            codes = pc.fill_null(pc.index_in(found, value_set=terms), -1).to_numpy(zero_copy_only=False)
            cells = owners[codes >= 0] * len(terms) + codes[codes >= 0]
            cells, times = np.unique(cells, return_counts=True)
            pairs = np.stack([cells % max(1, len(terms)), times], axis=1)
            bags = pack_bags(cells // max(1, len(terms)), pairs, batch.num_rows)
            counts = np.bincount(owners, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), bags], ["doc_id", "n_terms", "bag"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, n_terms long, bag binary"
    )


def documents_with_terms(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of ``terms`` terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(unpack_bags(batch.column("bag"))[0][:, 0], minlength=terms)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "held"])

    found = bags.select("bag").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held"))
    held = np.zeros(terms, np.int64)
    for term, documents in found.collect():  # one row per term of a bounded block of items
        held[term] = documents
    return held


class ItemScorer:
    """Scores of bags for a block of items."""

    def __init__(self, texts: list[str], terms: pa.Array, weights: np.ndarray):
        found, owners = split_terms(pa.array(texts, pa.string()))
        codes = pc.index_in(found, value_set=terms).to_numpy().astype(np.int64)
        cells, times = np.unique(codes * len(texts) + owners, return_counts=True)
        self.items, self.times, self.size = cells % len(texts), times, len(texts)
        self.starts = np.searchsorted(cells // len(texts), np.arange(len(terms) + 1))
        self.weights = weights

    def scores(self, bags: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """One row per bag, one column per item; exact, as all sums are below 2**53."""
        pairs, owners = unpack_bags(bags)
        term, times = pairs[:, 0], pairs[:, 1]
        parts = self.weights[term] * (PRECISION * times // (UNIT * times + 12 * lengths[owners]))
        found = np.zeros(len(bags) * self.size)
        uses = np.diff(self.starts)[term]
        ends = np.cumsum(uses)
        first = 0
        while first < len(term):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + CELLS, side="right")))
            use = uses[first:last]
            at = np.arange(use.sum()) + np.repeat(self.starts[term[first:last]] - np.cumsum(use) + use, use)
            cells = np.repeat(owners[first:last], use) * self.size + self.items[at]
            found += np.bincount(cells, np.repeat(parts[first:last], use) * self.times[at], len(found))
            first = last
        return found.reshape(len(bags), self.size)


def leading_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores above 0 of each column.

    Equal scores rank by ascending id.
    """
    least = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else np.zeros(scores.shape[1])
    row, column = np.nonzero((scores >= least) & (scores > 0))
    order = np.lexsort((ids[row], -scores[row, column], column))
    row, column = row[order], column[order]
    place = np.arange(len(column)) - np.searchsorted(column, column)
    return row[place < k], column[place < k]


def _search_block(documents: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    texts = [text for _, text in items]
    terms = pc.unique(split_terms(pa.array(texts, pa.string()))[0])
    bags = written(bags_of_terms(documents, terms), "bags")
    filled, length = bags.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
    total = max(1, length or 0)
    held = documents_with_terms(bags, len(terms))
    weights = np.array([math.floor(UNIT * math.log((2 * filled + 2) / (2 * x + 1))) for x in held.tolist()])
    scorer = ItemScorer(texts, terms, weights.astype(np.int64))
    item_ids = pa.array([item_id for item_id, _ in items])

    longer = F.expr(f"{LENGTH_PERCENT} * n_terms * {filled}L div {total}L")
    bags = bags.where("doc_id is not null and octet_length(bag) > 0").select(
        "doc_id", "bag", (F.lit(100 - LENGTH_PERCENT) + longer).alias("m")
    )
    # Equal hashes are only a hint: what makes a class is the bag and m.
    kind = ["mark", "m", "bag"]
    bags = bags.withColumn("mark", F.xxhash64("m", "bag"))
    classes = bags.groupBy(*kind).agg(F.min("doc_id").alias("doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // scorer.size)
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                found = scorer.scores(part.column("bag"), part.column("m").to_numpy())
                row, item = leading_rows(found, part.column("doc_id").to_numpy(), k)
                values = [item_ids.take(pa.array(item)), pa.array(found[row, item].astype(np.int64))]
                values += [part.column(name).take(pa.array(row)) for name in ("mark", "doc_id")]
                yield pa.RecordBatch.from_arrays(values, ["item_id", "score", "mark", "first_id"])

    scored = classes.mapInArrow(score, f"item_id {id_type}, score long, mark long, first_id long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id")
    leading = written(scored.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k).drop("_n"), "bag-classes")
    # At most k hashes for each item of the block: small enough for every executor.
    wanted = F.broadcast(leading.select("mark").distinct())
    members = Window.partitionBy(*kind).orderBy("doc_id")
    opened = bags.join(wanted, "mark", "left_semi").withColumn("_n", F.row_number().over(members)).where(F.col("_n") <= k)
    opened = opened.withColumn("first_id", F.min("doc_id").over(Window.partitionBy(*kind)))
    ranked = opened.select("mark", "first_id", "doc_id").join(leading, ["mark", "first_id"])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    ``documents`` has ``doc_id, text``, ``items`` has ``item_id, text``; other
    columns are ignored. Returns ``item_id, rank, doc_id, score``, equal scores
    by ascending ``doc_id``. Null and empty texts have no terms: such documents
    are never found and such items find nothing, as in an empty table.
    Documents without an id count in the statistics but are not returned; rows
    that share an id rank one by one. Of items that share an id, the one with
    the least text is searched; items without an id are not.
    """
    searched = items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    searched = written(searched, "searched-items")
    size = searched.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    found, id_type = [], items.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        chosen = searched.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id")
        texts = [tuple(row) for row in chosen.collect()]  # about ITEM_BYTES of text
        if any(len(split_terms(pa.array([text]))[0]) for _, text in texts):
            found.append(_search_block(documents, texts, id_type, k))
    if not found:
        schema = f"item_id {id_type}, rank int, doc_id long, score long"
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )

"""Documents whose sets of word shingles are similar, without comparing all.

The universe of shingles is cut into segments by hash. Two sets that are
similar enough differ in at most ``H`` shingles, so with more than ``H``
segments some segment holds the same shingles in both. Documents therefore
meet under the shingles of one segment, within bands of similar set sizes:

- with ``S`` segments to spare each document leaves out its ``S`` emptiest
  ones, which say little; a pair still shares one that both keep;
- a segment may also be indexed with every neighbour that lacks one shingle;
  it then stands for two segments, and segments get larger. How many are
  follows from the size of the band and the number of documents.

Documents that meet are compared exactly, first with the smallest id under
their key. Documents that met the same one and are not connected by then meet
each other, once for all keys, where counts of their shingles allow a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.line_quality import text_bytes
from feedrank.llm.storage import written
from feedrank.llm.words import text_batches
from feedrank.operators.components import connected_components

#: Ratio between the bounds of a band of set sizes.
BAND = 1.4
#: Documents compared with one copy of their common partner.
GROUP = 500
#: Counts of a set's shingles by hash; sets differ at least as much as these.
SKETCH = 256
#: Documents under one key that one side of a comparison holds.
BLOCK = 1024
#: Bytes of text whose shingles a task holds at once; each byte takes about a
#: hundred bytes on the way.
TEXT_BYTES = 1 << 20
#: Rows that are sent to every executor rather than moving all texts.
SMALL = 500_000
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_LETTERS, _WORDS = np.random.default_rng(7).integers(1, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct shingles of each text, ascending, and their offsets.

    Words are runs without white space, A-Z in lower case. A text of fewer
    than ``words`` words is one shingle, one without words has none.
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    white = WHITE[data]
    first = np.flatnonzero(~white & np.r_[True, white[:-1]])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    last = np.flatnonzero(white & np.r_[False, ~white[:-1]])
    # Each byte counts with a factor for its place in the word.
    place = np.arange(len(data), dtype=np.int64)
    place[first[0] :] -= np.repeat(first, np.diff(np.r_[first, len(data)]))
    longest = int((last - first).max())
    factors = mix(np.arange(1, longest + 2, dtype=np.uint64)) | np.uint64(1)
    letters = _LETTERS[LOWER[data]] * factors[np.minimum(place, longest)]
    letters[white] = 0
    hashes = mix(np.add.reduceat(letters, first) + (last - first).astype(np.uint64))
    bounds = np.searchsorted(first, starts)
    counts = np.diff(bounds)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for turn in range(words):
        joined += hashes[turn : turn + len(joined)] * _WORDS[turn]
    joined = mix(joined)
    sets = []
    for begin, count in zip(bounds[:-1].tolist(), counts.tolist(), strict=True):
        if count >= words:
            found = np.sort(joined[begin : begin + count - words + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            short = (hashes[begin : begin + count] * _WORDS[:count]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(count)] * (count > 0), np.uint64)))
    sizes = np.array([len(one) for one in sets], np.int64)
    return np.concatenate(sets), np.r_[0, np.cumsum(sizes)]


class Scheme:
    """How the sets of one size band are cut and indexed."""

    def __init__(self, band: int, low: int, high: int, percent: int, documents: int):
        self.band, self.low = band, low
        #: The largest set that can be similar to one in the band.
        self.reach = high * 100 // percent
        self.differing = (100 - percent) * (high + self.reach) // (100 + percent)
        best = math.inf
        for loose in range((self.differing + 1) // 2 + 1):
            exact = self.differing + 1 - 2 * loose
            spare = exact // 8 + 1 if exact else 0
            segments = loose + exact + spare
            mean = low / segments
            # Sets that meet by chance: their segments are all but empty.
            blank = math.exp(-mean) * (1 + mean)
            chance = documents / 8 * blank ** (spare + 2) if exact else documents / 8 * blank**2
            cost = exact + loose * (1 + mean) + exact * chance
            if cost < best:
                best, self.loose, self.exact, self.spare = cost, loose, exact, spare
        self.segments = self.loose + self.exact + self.spare


@lru_cache
def schemes(largest: int, percent: int, documents: int) -> tuple[Scheme, ...]:
    """Schemes of all bands up to sets of size ``largest``."""
    found, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND))
        found.append(Scheme(len(found), low, high, percent, documents))
        low = high + 1
    return tuple(found)


def segment_keys(
    items: np.ndarray, offsets: np.ndarray, percent: int, documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which sets meet, and the number of the set of each key."""
    sizes = np.diff(offsets)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for scheme in schemes(int(sizes.max(initial=0)), percent, documents):
        chosen = np.flatnonzero((sizes >= scheme.low) & (sizes <= scheme.reach))
        # Sets that may not differ at all are found as equal sets.
        if not len(chosen) or not scheme.differing:
            continue
        own = np.repeat(np.arange(len(chosen)), sizes[chosen])
        ends = np.cumsum(sizes[chosen])
        at = np.arange(ends[-1]) + np.repeat(offsets[chosen] - ends + sizes[chosen], sizes[chosen])
        values, count = items[at], np.uint64(scheme.segments)
        segment = ((values & np.uint64(0xFFFFFFFF)) * count >> np.uint64(32)).astype(np.int64)
        place = own * scheme.segments + segment
        sums = np.zeros(len(chosen) * scheme.segments, np.uint64)
        np.add.at(sums, place, values)
        filled = np.bincount(place, minlength=len(sums))
        salts = mix(np.arange(scheme.segments, dtype=np.uint64) + np.uint64((scheme.band + 1) << 32))
        table = sums.reshape(len(chosen), -1)
        if scheme.loose:
            near = segment < scheme.loose
            lacking = sums[place[near]] - values[near]
            keys += [mix(table[:, : scheme.loose] + salts[: scheme.loose]).ravel()]
            owners += [np.repeat(chosen, scheme.loose)]
            keys += [mix(lacking + salts[segment[near]])]
            owners += [chosen[own[near]]]
        if scheme.exact:
            # The order rests on what a segment holds, so that both sides of a
            # pair leave out the same ones of those they share.
            full = filled.reshape(len(chosen), -1)[:, scheme.loose :]
            named = mix(table[:, scheme.loose :] + salts[scheme.loose :])
            rank = np.minimum(full, 255).astype(np.uint64) << np.uint64(56) | named >> np.uint64(8)
            kept = np.argpartition(rank, scheme.spare, axis=1)[:, scheme.spare :]
            keys += [np.take_along_axis(named, kept, axis=1).ravel()]
            owners += [np.repeat(chosen, scheme.exact)]
    return np.concatenate(keys), np.concatenate(owners)


def described_sets(documents: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, two hashes of the set, and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=TEXT_BYTES):
            items, offsets = shingle_sets(batch.column("text"), words)
            # One zero more, so that a last empty set has a place to start.
            marks = [np.append(x, np.uint64(0)) for x in (mix(items), mix(items ^ _WORDS[9]))]
            filled = np.diff(offsets) > 0
            marks = [np.where(filled, np.add.reduceat(x, offsets[:-1]), 0).view(np.int64) for x in marks]
            place = np.repeat(np.arange(batch.num_rows), np.diff(offsets)) * SKETCH
            place += (items >> np.uint64(65 - SKETCH.bit_length())).astype(np.int64)
            counts = np.minimum(np.bincount(place, minlength=batch.num_rows * SKETCH), 255)
            sketches = [x.tobytes() for x in counts.astype(np.uint8).reshape(-1, SKETCH)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, marks), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "mark", "mark_2", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, mark long, mark_2 long, sketch binary"
    )


def set_keys(documents: DataFrame, words: int, percent: int, total: int) -> DataFrame:
    """``doc_id, key`` for every key of each document's set.

    Keys take several times the room of a text, so they go straight to the
    tasks where they meet and are stored nowhere; ``total`` is the number of
    documents in all.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=TEXT_BYTES):
            keys, owners = segment_keys(*shingle_sets(batch.column("text"), words), percent, total)
            ids = batch.column("doc_id").take(pa.array(owners))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys.view(np.int64))], ["doc_id", "key"])

    return documents.mapInArrow(index, "doc_id long, key long")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """A written table, marked to be sent to every executor if it has few rows."""
    return F.broadcast(df) if df.count() <= SMALL else df


def similar_pairs(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar, compared in full.

    Each ``a`` meets its partners in groups of bounded size, each with a copy
    of its text, so a document with many partners spreads over tasks.
    """
    pairs = written(pairs.distinct(), "shingle-pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
    partners = pairs.join(groups, "a").select(
        F.col("b").alias("doc_id"),
        "a",
        F.pmod(F.xxhash64("b"), F.col("groups")).cast("int").alias("part"),
        F.lit(1).alias("role"),
    )
    own = groups.select(
        F.col("a").alias("doc_id"),
        "a",
        F.explode(F.expr("sequence(0, groups - 1)")).alias("part"),
        F.lit(0).alias("role"),
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    wanted = written(own.unionByName(partners), "shingle-partners")
    meeting = (
        texts.join(broadcast_if_small(wanted), "doc_id")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "role")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, opened = None, []
        for batch in text_batches(batches, limit=TEXT_BYTES):
            items, offsets = shingle_sets(batch.column("text"), words)
            columns = [batch.column(name).to_pylist() for name in ("a", "part", "role", "doc_id")]
            found: tuple[list[int], list[int]] = ([], [])
            for row, (a, part, role, b) in enumerate(zip(*columns, strict=True)):
                own_set = items[offsets[row] : offsets[row + 1]]
                if (a, part) != group:
                    group, opened = (a, part), []
                if role == 0:
                    opened.append(own_set)
                    continue
                for other in opened:
                    both = np.sort(np.concatenate([own_set, other]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= percent * (len(both) - shared):
                        found[0].append(a)
                        found[1].append(b)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return meeting.select("a", "part", "role", "doc_id", "text").mapInArrow(compare, "a long, b long")


def unconnected_pairs(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs in one group but different components whose sketches allow a link.

    ``meetings`` has ``key, doc_id, component, n_shingles, sketch``; ``key``
    names the group. Its documents meet in pairs of blocks, so a large group
    spreads over tasks; only pairs that may be similar leave them.
    """
    sizes = meetings.groupBy("key").agg(
        F.min("component").alias("_low"),
        F.max("component").alias("_high"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
    )
    sizes = sizes.where(F.col("_low") != F.col("_high")).select("key", "blocks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        meetings.join(sizes, "key")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
    )
    columns = ["key", "i", "j", "block", "doc_id", "component", "n_shingles"]

    def pairs_of(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        left, right = (np.flatnonzero(rows["block"] == rows[side][0]) for side in "ij")
        found = [(np.zeros(0, np.int64),) * 2]
        for first in range(0, len(left), 64):
            part = left[first : first + 64]
            a, b = np.nonzero(rows["component"][part][:, None] != rows["component"][right])
            a, b = part[a], right[b]
            total = rows["n_shingles"][a] + rows["n_shingles"][b]
            apart = np.abs(rows["sketch"][a] - rows["sketch"][b]).sum(1, dtype=np.int64)
            near = apart * (100 + percent) <= total * (100 - percent)
            ids = rows["doc_id"][a[near]], rows["doc_id"][b[near]]
            found.append((np.minimum(*ids), np.maximum(*ids)))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return a, b

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = {name: batch.column(name).to_numpy() for name in columns}
            sketches = b"".join(batch.column("sketch").to_pylist())
            rows["sketch"] = np.frombuffer(sketches, np.uint8).reshape(-1, SKETCH).astype(np.int16)
            if held:
                rows = {name: np.concatenate([held[name], x]) for name, x in rows.items()}
            changes = np.zeros(len(rows["key"]), bool)
            for name in ("key", "i", "j"):
                changes[1:] |= rows[name][1:] != rows[name][:-1]
            bounds = [0, *np.flatnonzero(changes).tolist()]
            found = [(np.zeros(0, np.int64),) * 2]
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                found.append(pairs_of({name: x[first:last] for name, x in rows.items()}))
            # The last group may go on in the next batch.
            held = {name: x[bounds[-1] :] for name, x in rows.items()}
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs_of(held)], ["a", "b"])

    return dealt.select(*columns, "sketch").mapInArrow(meet, "a long, b long").distinct()


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("a").alias("doc_id")).union(links.select("b"))
    return connected_components(ends, links, [], node="doc_id", src="a", dst="b")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``.

    Two documents link when the intersection of their shingle sets has at
    least ``percent`` per cent of their union's size; ``component_id`` is the
    smallest ``doc_id`` reachable by links, itself included. Documents without
    words link with nothing. Repeated rows each get a row; rows that share an
    id share its links, and those without an id are compared with none.
    """
    sets = written(described_sets(documents, words), "shingle-sets")
    kinds = ["n_shingles", "mark", "mark_2"]
    usable = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # One document stands for all with the same set, before any of them meet.
    distinct = written(usable.groupBy(*kinds).agg(F.min("doc_id").alias("doc_id")), "shingle-classes")
    copies = usable.select("doc_id").join(distinct, "doc_id", "left_anti").distinct()
    copies = broadcast_if_small(written(copies, "shingle-copies"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    under_key = Window.partitionBy("key").orderBy("doc_id")
    met = (
        set_keys(texts.join(copies, "doc_id", "left_anti"), words, percent, sets.count())
        .withColumn("a", F.first("doc_id").over(under_key))
        .where(F.col("doc_id") != F.col("a"))
        .select("key", "a", F.col("doc_id").alias("b"))
        .distinct()
    )
    met = written(met, "shingle-meetings")
    links = written(similar_pairs(documents, met.select("a", "b"), words, percent), "shingle-links")
    components = written(_components(links), "shingle-components")
    # Documents that no link connects so far. The first of each key has met the
    # others; those that met the same first one now meet each other.
    described = usable.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    described = described.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    met = met.select(F.col("a").alias("key"), F.col("b").alias("doc_id")).distinct()
    rest = written(met.join(described, "doc_id"), "shingle-unconnected")
    more = unconnected_pairs(rest, percent)
    more = written(similar_pairs(documents, more, words, percent), "shingle-links")
    if not more.isEmpty():
        components = written(_components(links.union(more)), "shingle-components")
    classes = distinct.select(*kinds, "doc_id").join(components, "doc_id", "left")
    classes = classes.select(*kinds, F.coalesce("component", "doc_id").alias("component_id"))
    return (
        sets.select("doc_id", *kinds)
        .join(classes, kinds, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)

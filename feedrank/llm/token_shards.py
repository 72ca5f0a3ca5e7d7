"""Token ids of a corpus in compressed shard files that answer queries.

A shard holds the ids of neighbouring documents as a wavelet matrix: one
bit-plane per binary digit of an id, each plane ordered by the digits above.
With a count of set bits before every block, a shard gives the id at any
place, counts an id in any range and finds its occurrences without being
unpacked. Every shard is one row and one Parquet file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.storage import shared_folder
from feedrank.llm.words import text_batches, word_encoder

#: Tokens after which a shard ends, at the end of a document.
SHARD_TOKENS = 4 << 20
#: Bits between two stored counts of set bits.
BLOCK = 512

SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "bits int, planes binary, ranks binary"
)


class WaveletMatrix:
    """A sequence of small integers as succinct bit-planes.

    ``planes`` has one row of 64-bit words per binary digit, the highest
    first; ``ranks`` counts the set bits before each block of a plane.
    """

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray):
        self.size, self.planes, self.ranks = size, planes, ranks
        self.bits = len(planes)
        self.zeros = size - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        blocks = -(-len(values) // BLOCK)
        planes = np.zeros((bits, blocks * BLOCK // 8), np.uint8)
        for level in range(bits):
            ones = (values >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            values = np.concatenate([values[~ones], values[ones]])
        words = planes.view("<u8")
        counts = np.bitwise_count(words).reshape(bits, blocks, BLOCK // 64).sum(2)
        ranks = np.zeros((bits, blocks + 1), np.uint32)
        np.cumsum(counts, axis=1, out=ranks[:, 1:])
        return cls(int(words.shape[1] and len(values)), words, ranks)

    @classmethod
    def load(cls, size: int, bits: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        return cls(
            size,
            np.frombuffer(planes, "<u8").reshape(bits, -1),
            np.frombuffer(ranks, "<u4").reshape(bits, -1),
        )

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place."""
        block, inside = places // BLOCK, places % BLOCK
        words = np.arange(BLOCK // 64)
        index = np.minimum(block[:, None] * len(words) + words, self.planes.shape[1] - 1)
        wanted = np.clip(inside[:, None] - 64 * words, 0, 64)
        low = (np.uint64(1) << (wanted % 64).astype(np.uint64)) - np.uint64(1)
        mask = np.where(wanted == 64, ~np.uint64(0), low)
        found = np.bitwise_count(self.planes[level][index] & mask).sum(1, dtype=np.int64)
        return self.ranks[level][block].astype(np.int64) + found

    def access(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        places, values = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level in range(self.bits):
            word = self.planes[level][places // 64]
            one = (word >> (places % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones_before(level, places)
            places = np.where(one, self.zeros[level] + ones, places - ones)
            values = values << 1 | one
        return values

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie in the last order."""
        bounds = np.array([0, end])
        if value >> self.bits:
            return 0, 0
        for level in range(self.bits):
            ones = self._ones_before(level, bounds)
            one = value >> (self.bits - 1 - level) & 1
            bounds = self.zeros[level] + ones if one else bounds - ones
        return int(bounds[0]), int(bounds[1])

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in ``[begin, end)``."""
        if not self.size:
            return 0
        until = [self._range(value, x) for x in (begin, self.size if end is None else end)]
        return (until[1][1] - until[1][0]) - (until[0][1] - until[0][0])

    def _select(self, level: int, one: int, order: np.ndarray) -> np.ndarray:
        """The places of a plane's set (or unset) bits with these numbers."""
        ranks = self.ranks[level].astype(np.int64)
        ranks = ranks if one else np.arange(len(ranks)) * BLOCK - ranks
        block = np.searchsorted(ranks, order, side="right") - 1
        data = self.planes[level].view(np.uint8).reshape(-1, BLOCK // 8)
        places = []
        for first in range(0, len(order), 4096):
            part = slice(first, first + 4096)
            bits = np.unpackbits(data[block[part]], axis=1, bitorder="little") == one
            rest = order[part] - ranks[block[part]]
            places.append(np.argmax(np.cumsum(bits, axis=1) > rest[:, None], axis=1))
        return block * BLOCK + np.concatenate(places) if places else order

    def locate(self, value: int) -> np.ndarray:
        """All places of ``value``, ascending."""
        if not self.size:
            return np.zeros(0, np.int64)
        places = np.arange(*self._range(value, self.size))
        for level in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - level) & 1
            places = self._select(level, one, places - self.zeros[level] * one)
        return np.sort(places)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        current = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            packed = self.planes[level].view(np.uint8)
            ones = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            before, zeros = np.empty_like(current), self.zeros[level]
            before[~ones] = current[:zeros]
            before[ones] = current[zeros:] | current.dtype.type(1 << (self.bits - 1 - level))
            current = before
        return current


def write_token_shards(
    documents: DataFrame, tokenizer: str, folder: str, end_id: int = 0, keeps_spaces: bool = True
) -> None:
    """Write the token ids of all documents to ``folder`` in order of ``doc_id``.

    ``end_id`` follows the ids of every document; null and empty texts consist
    of it alone. Repeated ids lie side by side, null ids first.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = word_encoder(tokenizer, keeps_spaces), TaskContext.get().partitionId(), 0
        for batch in text_batches(batches):
            ids, offsets = encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            first = 0
            while first < batch.num_rows:
                reach = np.searchsorted(offsets, offsets[first] + SHARD_TOKENS, side="right") - 1
                last = max(first + 1, int(reach))
                matrix = WaveletMatrix.build(ids[offsets[first] : offsets[last]])
                row = {
                    "part": part,
                    "shard": shard,
                    "n_tokens": matrix.size,
                    "doc_ids": batch.column("doc_id").slice(first, last - first).to_pylist(),
                    "doc_tokens": np.diff(offsets[first : last + 1]),
                    "bits": matrix.bits,
                    "planes": matrix.planes.tobytes(),
                    "ranks": matrix.ranks.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)
                first, shard = last, shard + 1

    arrow_schema = pa.schema(
        [
            ("part", pa.int32()),
            ("shard", pa.int32()),
            ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())),
            ("bits", pa.int32()),
            ("planes", pa.binary()),
            ("ranks", pa.binary()),
        ]
    )
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .parquet(folder)
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the shard files: where its ids start, their number, CRC-32.

    ``start`` counts the ids of all documents before it over all shards;
    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                matrix = WaveletMatrix.load(
                    *(row[name].as_py() for name in ("n_tokens", "bits")),
                    *(row[name].as_buffer() for name in ("planes", "ranks")),
                )
                ids = matrix.values().astype("<u4")
                lengths = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(checks, pa.int64()),
                        pa.repeat(row["part"], len(ends)),
                        pa.repeat(row["shard"], len(ends)),
                    ],
                    ["doc_id", "inside", "n_tokens", "ids_crc32", "part", "shard"],
                )

    documents = shards.mapInArrow(
        unpack, "doc_id long, inside long, n_tokens long, ids_crc32 long, part int, shard int"
    )
    # One row a part meets in the window over all parts, however many ids it has.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("_part_start")
    )
    inside = Window.partitionBy("part").orderBy("shard")
    starts = (
        shards.select("part", "shard", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("_start"))
        .join(parts, "part")
        .select("part", "shard", (F.col("_start") + F.col("_part_start")).alias("_start"))
    )
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level token shards and read them back."""
    target = shared_folder(spark, "token-shards")
    write_token_shards(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        target,
    )
    return read_token_shards(spark, target)

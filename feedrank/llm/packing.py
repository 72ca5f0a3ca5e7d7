"""Packing of token sequences into training windows without padding.

Every document is cut into full windows and a rest. The rests, in steps of
``STEP`` tokens, form a histogram. Combinations of up to three steps that fill
a window exactly are repeated as often as a non-negative least-squares fit to
the histogram says; what the rounded counts leave over, and the few tokens
below a step, follow one another greedily and are cut where a window ends.

Tasks pack a batch of documents at a time, so neither ids nor lengths move
between machines.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.words import BATCH_BYTES, KNOWN_WORDS, text_batches, word_encoder

WINDOW = 4096
#: Tokens in a step of the histogram; combinations are sums of whole steps.
STEP = 64
#: Most documents in a combination.
DEPTH = 3

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` with the least ``|matrix @ x - target|``.

    Lawson and Hanson's active-set method: columns enter while they lower the
    error and leave when their share would turn negative.
    """
    chosen = np.zeros(matrix.shape[1], bool)
    x = np.zeros(matrix.shape[1])
    gram, aim = matrix.T @ matrix, matrix.T @ target
    limit = 1e-9 * max(1.0, np.abs(aim).max())
    for _ in range(3 * matrix.shape[1]):
        slope = np.where(chosen, -np.inf, aim - gram @ x)
        best = int(np.argmax(slope))
        if slope[best] <= limit:
            break
        chosen[best] = True
        while True:
            used = np.flatnonzero(chosen)
            fit = np.linalg.lstsq(gram[np.ix_(used, used)], aim[used], rcond=None)[0]
            falls = fit <= 0
            if not falls.any():
                x[:] = 0
                x[used] = fit
                break
            step = np.min(x[used][falls] / np.maximum(x[used][falls] - fit[falls], 1e-300))
            x[used] += step * (fit - x[used])
            chosen[used[falls & (x[used] <= 1e-12)]] = False
            x[~chosen] = 0
            if not falls[x[used] <= 1e-12].any():
                chosen[used[falls]] = False
                x[~chosen] = 0
    return x


@lru_cache
def combinations(steps: int, depth: int) -> tuple[tuple[int, ...], ...]:
    """Ascending tuples of at most ``depth`` positive steps that add up to ``steps``."""

    def extend(rest: int, least: int, left: int) -> Iterator[tuple[int, ...]]:
        if left == 1:
            yield (rest,)
            return
        for first in range(least, rest // 2 + 1):
            for more in extend(rest - first, first, left - 1):
                if more[0] >= first:
                    yield (first, *more)

    found = (c for parts in range(2, depth + 1) for c in extend(steps, 1, parts))
    return tuple(dict.fromkeys(found))


def pack(lengths: np.ndarray, window: int = WINDOW, step: int = STEP) -> dict[str, np.ndarray]:
    """Pack documents of these lengths; arrays with one entry per piece.

    ``document`` and ``start`` say what a piece holds, ``sequence`` and
    ``offset`` where it lies. All sequences are full but the last few, whose
    sizes are descending powers of two.
    """
    lengths = np.asarray(lengths, np.int64)
    full, rest = lengths // window, lengths % window
    levels, parts, sequences = rest // step, [], int(full.sum())
    owner = np.repeat(np.arange(len(lengths)), full)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    none = np.zeros(len(owner), np.int64)
    parts.append((owner, turn * window, none + window, np.arange(len(owner)), none))

    waiting = np.argsort(levels, kind="stable")
    ends = np.cumsum(np.bincount(levels, minlength=window // step))
    begins = np.r_[0, ends[:-1]]
    choices = combinations(window // step, DEPTH)
    matrix = np.zeros((window // step, len(choices)))
    for number, choice in enumerate(choices):
        np.add.at(matrix[:, number], list(choice), 1)
    histogram = (ends - begins).astype(float)
    histogram[0] = 0
    repeats = np.rint(non_negative_least_squares(matrix, histogram)).astype(np.int64)
    placed = np.zeros(len(lengths), bool)
    for number in np.flatnonzero(repeats):
        need = matrix[:, number].astype(np.int64)
        kinds = np.flatnonzero(need)
        times = min(repeats[number], *((ends - begins)[kinds] // need[kinds]))
        offset = 0
        for level in choices[number]:
            taken = waiting[begins[level] : begins[level] + times]
            begins[level] += times
            placed[taken] = True
            size = np.full(times, level * step)
            places = sequences + np.arange(times)
            parts.append((taken, full[taken] * window, size, places, np.full(times, offset)))
            offset += level * step
        sequences += int(times)

    begin = full * window + np.where(placed, levels * step, 0)
    left = np.flatnonzero(lengths > begin)
    sizes = (lengths - begin)[left]
    reach = np.r_[0, np.cumsum(sizes)]
    total = int(reach[-1])
    last = total % window
    powers = [1 << bit for bit in reversed(range(last.bit_length())) if last >> bit & 1]
    borders = np.r_[np.arange(0, total - last + 1, window), total - last + np.cumsum(powers)]
    borders = np.unique(borders.astype(np.int64))
    cuts = np.union1d(reach, borders)
    piece = np.searchsorted(reach, cuts[:-1], side="right") - 1
    place = np.searchsorted(borders, cuts[:-1], side="right") - 1
    inside = begin[left][piece] + cuts[:-1] - reach[piece]
    parts.append((left[piece], inside, np.diff(cuts), sequences + place, cuts[:-1] - borders[place]))
    names = ("document", "start", "length", "sequence", "offset")
    return {name: np.concatenate(x) for name, x in zip(names, zip(*parts, strict=True), strict=True)}


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    batch_bytes: int = BATCH_BYTES,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """All documents as pieces of sequences of at most ``WINDOW`` tokens.

    Every id, the ``end_id`` after each document included, lies in one piece;
    ``ids_crc32`` covers a piece's ids as little-endian unsigned 32-bit
    integers. Null and empty texts consist of ``end_id`` alone. Rows are
    packed one by one, also when ids repeat or are null.

    ``batch_bytes`` of text are packed together, and ``known_words`` keep their
    ids from batch to batch; less of both takes less memory and more time.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer, False, known_words)
        # Sequence ids of different tasks lie in ranges of their own.
        done = TaskContext.get().partitionId() << 33
        for batch in text_batches(batches, limit=batch_bytes):
            ids, offsets = encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            pieces = pack(np.diff(offsets))
            owner = pieces["document"]
            first = offsets[owner] + pieces["start"]
            ranges = zip(first.tolist(), (first + pieces["length"]).tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(pieces["start"]),
                    pa.array(pieces["length"]),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in ranges], pa.int64()),
                    pa.array(np.diff(offsets)[owner]),
                    pa.array(done + pieces["sequence"]),
                    pa.array(pieces["offset"]),
                ],
                [column.split()[0] for column in PIECE_SCHEMA.split(", ")],
            )
            done += int(pieces["sequence"].max()) + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(place, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed under the word-end vocabulary."""
    return pack_documents(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    )

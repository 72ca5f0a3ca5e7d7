"""Text quality from a conditional random field over the lines of a document.

Every line is good or bad. What speaks for either is measured on the line and
on both of its neighbours; a linear chain ties the labels of adjacent lines.
The forward-backward pass gives each line's chance of being good, and the
average over the lines, weighted by their length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.samples import fold, labelled_sample
from feedrank.llm.words import text_batches

#: Labelled documents of each label to fit on, and characters taken of each.
SAMPLE, SAMPLE_CHARS = 3000, 20_000
ACCEPTED = 0.3


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8 bytes, each followed by a line break, and their starts."""
    lines = pc.binary_join_element_wise(
        pc.fill_null(texts, "").cast(pa.large_string()),
        pa.scalar("", pa.large_string()),
        pa.scalar("\n", pa.large_string()),
    )
    lengths = pc.binary_length(lines).to_numpy(zero_copy_only=False)
    start, data = lines.offset, np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    first = np.frombuffer(lines.buffers()[1], np.int64)[start] if len(lines) else 0
    starts = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    return data[first : first + starts[-1]], starts


def _classes() -> np.ndarray:
    """Byte tables, one row per kind of character, and word ends."""
    table = np.zeros((8, 256), np.uint8)
    for row, kind in enumerate(
        (
            range(ord("a"), ord("z") + 1),
            range(ord("A"), ord("Z") + 1),
            range(ord("0"), ord("9") + 1),
            b" \t",
            b".,;:'\"()?-",
            b"!",
            b"#$%&*+/<=>@[\\]^_`{|}~",
            range(0xC0, 0x100),
        )
    ):
        table[row, list(kind)] = 1
    return table


CLASSES = _classes()
#: Random weights of byte pairs; their sum tells repeated lines.
PAIRS = np.random.default_rng(1).integers(0, 2**32, 1 << 16, np.uint32)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures per line, line lengths in bytes, and each text's first line."""
    data, text_starts = text_bytes(texts)
    if not len(data):
        return np.zeros((0, 1), np.float32), np.zeros(0), np.zeros(1, np.int64)
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    lengths = ends - starts
    firsts = np.searchsorted(starts, text_starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    counts = [np.add.reduceat(kind[data], starts, dtype=np.int32) for kind in CLASSES]
    size = np.maximum(lengths, 1)
    words = counts[3] + 1
    letters = counts[0] + counts[1] + counts[7]
    shares = [count / size for count in counts]
    twice = np.r_[False, data[1:] == data[:-1]].view(np.uint8)
    codes = data.astype(np.uint16)
    codes[:-1] |= codes[1:] << 8
    marks = np.add.reduceat(PAIRS[codes], starts, dtype=np.uint32)
    # A word that repeats the one before it in its line.
    parted = (data == 32) | (data == 10)
    word_starts = np.r_[0, np.flatnonzero(parted[:-1]) + 1]
    word_marks = np.add.reduceat(PAIRS[codes], word_starts, dtype=np.uint32)
    line = np.searchsorted(starts, word_starts, side="right") - 1
    again = (word_marks[1:] == word_marks[:-1]) & (line[1:] == line[:-1])
    repeats = np.bincount(line[1:][again], minlength=len(starts))
    # The same line elsewhere in the same text.
    key = (owner.astype(np.uint64) << np.uint64(32)) + marks
    _, place, times = np.unique(key, return_inverse=True, return_counts=True)
    own = np.column_stack(
        [
            *shares,
            np.log1p(lengths),
            np.minimum(letters / words, 20) / 10,
            counts[1] / np.maximum(letters, 1),
            counts[6] / words,
            counts[5] / words,
            np.add.reduceat(twice, starts, dtype=np.int32) / size,
            np.minimum(times[place] - 1, 10) / 5 * (lengths > 0),
            repeats / words,
            lengths == 0,
            np.log1p(np.diff(firsts))[owner],
        ]
    ).astype(np.float32)
    blank = np.zeros((1, own.shape[1]), np.float32)
    before, after = np.vstack([blank, own[:-1]]), np.vstack([own[1:], blank])
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.hstack([own, before, after]), lengths, firsts


class LineChain:
    """A linear-chain field with the labels 0 (bad) and 1 (good)."""

    def __init__(self, features: int):
        self.mean, self.spread = np.zeros(features), np.ones(features)
        self.weights, self.bias = np.zeros(features), 0.0
        self.ties = np.zeros((2, 2))

    def _marginals(self, scores: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 per line, and the expected count of label pairs.

        The chains advance together, a line at a time; ``ahead`` and ``back``
        are log-odds given the lines up to and after a line.
        """
        lengths = np.diff(firsts)
        order = np.argsort(-lengths, kind="stable")
        begins, sizes = firsts[:-1][order], lengths[order]
        alive = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
        ahead, back = scores.astype(float).copy(), np.zeros(len(scores))
        (t00, t01), (t10, t11) = self.ties
        for line, count in enumerate(alive[1:], 1):
            at = begins[:count] + line
            odds = ahead[at - 1]
            ahead[at] += np.logaddexp(t01, odds + t11) - np.logaddexp(t00, odds + t10)
        for line in reversed(range(1, len(alive))):
            at = begins[: alive[line]] + line
            odds = scores[at] + back[at]
            back[at - 1] = np.logaddexp(t10, t11 + odds) - np.logaddexp(t00, t01 + odds)
        good = 1 / (1 + np.exp(-np.clip(ahead + back, -50, 50)))
        inner = np.ones(len(scores), bool)
        inner[firsts[:-1][lengths > 0]] = False
        later = np.flatnonzero(inner)
        before, after = ahead[later - 1], scores[later] + back[later]
        logs = np.stack([t00 + 0 * before, t01 + after, t10 + before, t11 + before + after])
        logs = np.exp(logs - logs.max(0))
        return good, (logs / logs.sum(0)).sum(1).reshape(2, 2)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights + self.bias

    def fit(
        self, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 300
    ) -> LineChain:
        """Raise the likelihood of every line having its document's label."""
        self.mean, self.spread = features.mean(0), features.std(0) + 1e-3
        scaled = (features - self.mean) / self.spread
        lengths = np.diff(firsts)
        truth = np.repeat(labels, lengths).astype(float)
        # Every document weighs the same, and so do both labels together.
        share = np.where(labels == 1, 1 / max(1, labels.sum()), 1 / max(1, (labels == 0).sum()))
        weight = np.repeat(share / np.maximum(lengths, 1), lengths) / 2
        pairs = np.zeros((2, 2))
        for label in (0, 1):
            pairs[label, label] = np.maximum(lengths[labels == label] - 1, 0).sum()
        values = np.zeros(len(self.weights) + 5)
        first, second = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            self.weights, self.bias, self.ties = values[:-5], values[-5], values[-4:].reshape(2, 2)
            good, expected = self._marginals(scaled @ self.weights + self.bias, firsts)
            error = (truth - good) * weight
            slope = np.r_[
                scaled.T @ error - 1e-4 * self.weights,
                error.sum(),
                ((pairs - expected) / max(1.0, pairs.sum())).ravel() - 0.05 * self.ties.ravel(),
            ]
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            rate = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            values = values + rate
        self.weights, self.bias, self.ties = values[:-5], values[-5], values[-4:].reshape(2, 2)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted chance that a text's lines are good."""
        features, lengths, firsts = line_features(texts)
        if not len(features):
            return np.zeros(0)
        good, _ = self._marginals(self._scores(features), firsts)
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])


def fit_quality(documents: DataFrame, labels: DataFrame) -> LineChain:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Without labelled documents the chain stays blank and scores all texts 0.5.
    """
    sample = labelled_sample(documents, labels, SAMPLE, SAMPLE_CHARS).select("text", "label").toArrow()
    texts = sample["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.array([], pa.string())
    features, _, firsts = line_features(texts)
    chain = LineChain(features.shape[1] if len(features) else line_features(pa.array([""]))[0].shape[1])
    return chain.fit(features, firsts, sample["label"].to_numpy()) if len(features) else chain


def score_quality(documents: DataFrame, chain: LineChain) -> DataFrame:
    """All columns of ``documents`` with ``quality_score``, 0 to 1.

    Null and empty texts are one empty line and get that line's chance. A
    column that has the new one's name already is replaced.
    """
    documents = documents.drop("quality_score")
    schema = documents.withColumn("quality_score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=2 << 20):
            scores = pa.array(chain.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, scores], [*batch.schema.names, "quality_score"]
            )

    return documents.mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from four of five folds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = labels.where(fold("doc_id", 5) > 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, fit_quality(documents, seen))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )

"""Language of texts from a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths run
over the embedded bytes, each keeps its strongest answer in the window, and a
softmax turns those into the languages' chances. A text gets the average over
all of its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.line_quality import text_bytes
from feedrank.llm.samples import fold, labelled_sample
from feedrank.llm.words import text_batches

WINDOW = 256
#: Filter widths in bytes, filters of each width, and numbers that stand for a byte.
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 12, 8
#: Labelled documents of each language to fit on, and characters taken of each.
SAMPLE, SAMPLE_CHARS = 1500, 1000
#: Windows evaluated at once.
BATCH = 256
UNKNOWN = "und"


class ByteConvolution:
    """Embedding, filters, max pooling and softmax, trained by gradient descent."""

    def __init__(self, labels: list[str], seed: int = 0):
        random, self.labels = np.random.default_rng(seed), labels
        widest, count = max(WIDTHS), FILTERS * len(WIDTHS)
        self.values = {
            "bytes": random.normal(0, 0.5, (256, DEPTH)),
            "filters": random.normal(0, 0.3, (widest * DEPTH, count)),
            "bias": np.zeros(count),
            "output": random.normal(0, 0.1, (count, len(labels))),
            "prior": np.zeros(len(labels)),
        }
        self.values = {name: x.astype(np.float32) for name, x in self.values.items()}
        # A narrower filter has no weights for the bytes beyond its width.
        reach = np.repeat(WIDTHS, FILTERS)
        self.reach = np.repeat(np.arange(widest), DEPTH)[:, None] < reach[None, :]
        self.values["filters"] *= self.reach

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes of every place in the windows, side by side."""
        embedded = self.values["bytes"][windows]
        count, length, _ = embedded.shape
        places = length - max(WIDTHS) + 1
        view = np.lib.stride_tricks.sliding_window_view(
            embedded.reshape(count, length * DEPTH), max(WIDTHS) * DEPTH, axis=1
        )
        return np.ascontiguousarray(view[:, ::DEPTH][:, :places])

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.values["output"] + self.values["prior"]
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Chance of every label for each window of bytes."""
        parts = [np.zeros((0, len(self.labels)), np.float32)]
        for first in range(0, len(windows), BATCH):
            answers = self._patches(windows[first : first + BATCH]) @ self.values["filters"]
            pooled = np.maximum(answers.max(1) + self.values["bias"], 0)
            parts.append(self._chances(pooled))
        return np.concatenate(parts)

    def fit(self, windows: np.ndarray, truth: np.ndarray, rounds: int = 5) -> ByteConvolution:
        """Adam on the log-likelihood; ``truth`` holds label numbers."""
        random, size = np.random.default_rng(1), 64
        first = {name: np.zeros_like(x) for name, x in self.values.items()}
        second = {name: np.zeros_like(x) for name, x in self.values.items()}
        share = np.bincount(truth, minlength=len(self.labels))
        weights = len(truth) / np.maximum(share, 1) / len(self.labels)
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(windows))
            for begin in range(0, len(order), size):
                chosen, step = order[begin : begin + size], step + 1
                slopes = self._slopes(windows[chosen], truth[chosen], weights)
                for name, slope in slopes.items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    change = first[name] / (1 - 0.9**step)
                    change /= np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                    self.values[name] = (self.values[name] - 0.003 * change).astype(np.float32)
        return self

    def _slopes(self, windows: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> dict:
        patches = self._patches(windows)
        answers = patches @ self.values["filters"] + self.values["bias"]
        place = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0], 0)
        error = self._chances(pooled)
        rows = np.arange(len(windows))
        error[rows, truth] -= 1
        error *= weights[truth][:, None] / len(windows)
        back = error @ self.values["output"].T * (pooled > 0)
        # Only the place with the strongest answer of a filter learns.
        strongest = patches[rows[:, None], place]
        to_bytes = np.zeros_like(self.values["bytes"])
        share = (back[:, :, None] * self.values["filters"].T).reshape(*back.shape, -1, DEPTH)
        for offset in range(max(WIDTHS)):
            np.add.at(to_bytes, windows[rows[:, None], place + offset], share[:, :, offset])
        return {
            "bytes": to_bytes,
            "filters": np.einsum("bf,bfd->df", back, strongest) * self.reach,
            "bias": back.sum(0),
            "output": pooled.T @ error,
            "prior": error.sum(0),
        }


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as zero-filled windows, with each window's text and length."""
    data, starts = text_bytes(texts)
    lengths = np.diff(starts)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = starts[:-1][owner] + turn * WINDOW
    sizes = np.minimum(WINDOW, starts[1:][owner] - begins)
    places = np.arange(WINDOW)
    windows = np.r_[data, np.zeros(WINDOW, np.uint8)][begins[:, None] + places.astype(np.int32)]
    windows[places >= sizes[:, None]] = 0
    return windows, owner, sizes


def fit_language(documents: DataFrame, labels: DataFrame) -> ByteConvolution:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``label``).

    Without labelled documents the only language is ``und``.
    """
    sample = labelled_sample(documents, labels, SAMPLE, SAMPLE_CHARS)
    sample = sample.orderBy("doc_id").select("text", "label").toArrow()
    if not sample.num_rows:
        return ByteConvolution([UNKNOWN])
    names = sample["label"].to_pylist()
    network = ByteConvolution(sorted(set(names)))
    windows, owner, _ = text_windows(sample["text"].combine_chunks())
    numbers = np.array([network.labels.index(name) for name in names])
    return network.fit(windows, numbers[owner])


def detect_language(documents: DataFrame, network: ByteConvolution) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``lang_score``.

    Texts that are null or have no letter are ``und`` with a score of 0.
    Columns that have the new ones' names already are replaced.
    """
    documents = documents.drop("lang_pred", "lang_score")
    schema = documents.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.labels, object)
        for batch in text_batches(batches, limit=1 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            windows, owner, sizes = text_windows(texts)
            chances = network.chances(windows) * sizes[:, None]
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            total = np.add.reduceat(chances, firsts) / np.add.reduceat(sizes, firsts)[:, None]
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            best = np.where(letters, names[total.argmax(1)], UNKNOWN)
            score = np.where(letters, np.clip(total.max(1), 0, 1), 0.0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    return documents.mapInArrow(detect, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learnt from three of four folds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    known = documents.where(~fold("doc_id", 4).isin(-1, 2))
    network = fit_language(documents, known.select("doc_id", F.col("lang").alias("label")))
    found = detect_language(documents.select("doc_id", "text"), network)
    return found.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )

"""Batches of whole texts as distinct words plus the order they occur in.

Tokenisers spend their time on words, and a few megabytes of text repeat most
of their words. The helpers here cut texts at spaces inside Arrow, keep each
distinct piece once and return codes, so that a tokeniser sees a piece once a
batch and the rest is array indexing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds a task's memory whatever the row count.
BATCH_BYTES = 12 << 20

#: Words whose ids an encoder keeps, at about 200 bytes each.
KNOWN_WORDS = 800_000

#: Where cutting before every space could part a run of white space that a
#: byte-level tokeniser keeps together.
_WIDE_GAP = r"[\s\x0B\x{85}\pZ] (?:[\s\x0B\x{85}\pZ]|$)"


def text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text.

    A single longer text still comes whole, in a batch of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False
        )
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last
    # The worker goes on to other tasks; what this one freed goes back.
    pa.default_memory_pool().release_unused()


def distinct_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces between spaces, each text's codes in order, and offsets.

    Text ``i`` is the pieces ``codes[offsets[i]:offsets[i + 1]]`` joined by one
    space. Null counts as the empty text, which is one empty piece.
    """
    parts = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
    encoded = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(zero_copy_only=False),
        offsets - offsets[0],
    )


def spread(
    codes: np.ndarray, values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[c]:starts[c + 1]]`` over ``codes``.

    Returns the values and the running number of values before each code.
    """
    lengths = np.diff(starts)[codes]
    before = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=before[1:])
    index = np.arange(before[-1]) + np.repeat(starts[codes] - before[:-1], lengths)
    return values[index], before


def load_tokenizer(path: str):
    """The tokenizer at ``path``, with truncation and padding off."""
    # One task has one core; the library's own threads would oversubscribe it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts with a tokenizer that sees each distinct word once.

    The ids equal those of encoding every text on its own. ``keeps_spaces``
    tells whether the tokenizer joins a space to the word after it; pieces
    then carry that space, and the few texts with wide gaps, where a cut could
    change the result, are encoded whole.

    Words stay known from batch to batch. Once the store holds ``capacity``
    words, only those that came back in a later batch stay, which bounds memory
    and changes no result.
    """

    #: Words given to the tokenizer as one text, to save its cost per text.
    JOINED = 512
    #: Parts joined words where the tokenizer drops white space.
    MARK = "\0"

    def __init__(self, path: str, keeps_spaces: bool, capacity: int = KNOWN_WORDS):
        self.tokenizer, self.keeps_spaces = load_tokenizer(path), keeps_spaces
        self.capacity = capacity
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # A byte-level token spells one byte with each character.
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.mark = self._ids([self.MARK])[0]
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        #: In how many batches each known word occurred.
        self.uses = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep the words that came back; none if they fill half of the store."""
        kept = np.flatnonzero(self.uses > 1)
        if 2 * len(kept) > self.capacity:
            kept = kept[:0]
        words = list(self.known)
        self.known = {words[place]: number for number, place in enumerate(kept.tolist())}
        self.ids, self.starts = spread(kept, self.ids, self.starts)
        self.uses = np.ones(len(kept), np.int32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [one.ids for one in encoded]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and offsets of words that hold no white space inside."""
        joined = (words[i : i + self.JOINED] for i in range(0, len(words), self.JOINED))
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in joined:
            if self.keeps_spaces:
                found = np.array(self._ids(["".join(part)])[0], np.uint32)
                ends = np.cumsum([len(word.encode()) for word in part])
                owner = np.searchsorted(ends, np.cumsum(self.width[found]), side="left")
            else:
                found = np.array(self._ids([f" {self.MARK} ".join(part)])[0], np.uint32)
                marks = found == self.mark[0]
                owner, found = np.cumsum(marks)[~marks], found[~marks]
            ids.append(found)
            counts.append(np.bincount(owner, minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, words: list[str]) -> None:
        if self.keeps_spaces:
            plain = [w for w in words if w[:1] == " " and w.split() == [w[1:]]]
        else:
            plain = [w for w in words if self.MARK not in w and w.split()]
        if len(plain) < len(words):
            chosen = set(plain)
            rest = [w for w in words if w not in chosen]
        else:
            rest = []
        ids, counts = self._encode_words(plain)
        others = self._ids(rest)
        self.known.update(zip(plain + rest, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(
            [self.ids, ids, np.array([i for one in others for i in one], np.uint32)]
        )
        counts = np.concatenate([counts, np.array([len(one) for one in others], np.int64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int32)])

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.capacity:
            self._forget()
        new = [word for word in words if word not in self.known]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.uses[places] += 1
        return places

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of ``texts`` and the offsets of each text in them."""
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        if self.keeps_spaces:
            whole = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
        rest = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        pieces, codes, offsets = distinct_pieces(rest)
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        if self.keeps_spaces:
            # A text's first piece has no space before it.
            first = np.zeros(len(codes), bool)
            first[offsets[:-1]] = True
            opening, opening_codes = np.unique(codes[first], return_inverse=True)
            codes = codes.astype(np.int64)
            codes[first] = len(words) + opening_codes
            words = [" " + word for word in words] + [words[i] for i in opening]
        flat, before = spread(self._places(words)[codes], self.ids, self.starts)
        bounds = before[offsets]
        if not whole.any():
            return flat, bounds
        found = self._ids(texts.filter(pa.array(whole)).to_pylist())
        lengths, begins = np.diff(bounds), bounds[:-1].copy()
        lengths[whole] = [len(one) for one in found]
        begins[whole] = len(flat) + np.cumsum(lengths[whole]) - lengths[whole]
        values = np.concatenate([flat, np.array([i for one in found for i in one], np.uint32)])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return values[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)], ends


@lru_cache(maxsize=1)
def word_encoder(path: str, keeps_spaces: bool, capacity: int = KNOWN_WORDS) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordEncoder(path, keeps_spaces, capacity)

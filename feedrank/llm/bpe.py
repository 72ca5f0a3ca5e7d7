"""Byte-pair encoding and decoding in batched numpy merge rounds.

The distinct words of a batch lie as symbols in one flat array. Every round
looks up all neighbouring pairs in the sorted merge table by binary search and
merges each word's lowest-ranked pair, so that a batch takes as many rounds as
its longest word has merges, not one Python step a word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.words import distinct_pieces, load_tokenizer, spread, text_batches

#: Stands between joined pieces; pieces that hold it are taken one by one.
MARK = "\0"
NO_RANK = np.int32(2**31 - 1)
SPACE = pa.scalar(" ", pa.large_string())


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordBpe:
    """Encoder and decoder of a vocabulary file with word-end merges.

    Ids equal those of the tokenizers library without added special tokens,
    and the decoded text equals its ``decode(ids, skip_special_tokens=False)``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        names = {**vocabulary, **special}
        self.base = max(names.values()) + 1
        strings = [""] * self.base
        for token, number in names.items():
            strings[number] = token
        self.strings = pa.array(strings)
        self.numbers = pa.array([str(number) for number in range(self.base)])
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int64)
        self.final = np.array([vocabulary[x + end] for x in letters], np.int64)

        left = np.array([vocabulary[a] for a, _ in model["merges"]], np.int64)
        right = np.array([vocabulary[b] for _, b in model["merges"]], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in model["merges"]], np.int64)
        keys = left * self.base + right
        # A pair listed twice counts with its later rank, as in a map.
        keys, order = np.unique(keys[::-1], return_index=True)
        order = len(joined) - 1 - order
        self.keys, self.ranks, self.joined = keys, order.astype(np.int32), joined

        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.normalizer = load_tokenizer(path).normalizer
        split = next(
            x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"
        )
        self.words = regex.compile(split["pattern"]["Regex"])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], NO_RANK)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words ``symbols[starts[i]:starts[i + 1]]``, none empty."""
        count = len(starts) - 1
        done_ids, done_words = [], []
        word = np.repeat(np.arange(count), np.diff(starts))
        rank = self._ranks_of(symbols, word)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.r_[first, len(word)])
            ended = np.repeat(lowest == NO_RANK, lengths)
            if ended.any():
                done_ids.append(symbols[ended])
                done_words.append(word[ended])
                symbols, word, rank = symbols[~ended], word[~ended], rank[~ended]
                lowest, lengths = lowest[lowest != NO_RANK], lengths[lowest != NO_RANK]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(lowest, lengths)
            places = np.flatnonzero(chosen)
            # In a run such as "aaa" pairs overlap; every second one merges.
            run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
            steps = np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))
            places = places[steps % 2 == 0]
            symbols[places] = self.joined[rank[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[places] = True
            symbols, word, rank, touched = symbols[keep], word[keep], rank[keep], touched[keep]
            changed = np.flatnonzero(touched | np.r_[touched[1:], False])
            rank[changed] = self._ranks_of(symbols, word, changed)
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.r_[0, np.cumsum(np.bincount(owner, minlength=count))]

    def _ranks_of(
        self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None
    ) -> np.ndarray:
        """Rank of the pair that starts at each place; none at a word's end."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (word[after] == word[at]) & (after > at)
        return np.where(inside, self._rank(symbols[at], symbols[after]), NO_RANK)

    def _segments(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words of all pieces; per word its piece, and its id if it is special."""
        odd = [i for i, piece in enumerate(pieces) if "<|" in piece or MARK in piece]
        plain = pieces
        if odd:
            plain = pieces.copy()
            for i in odd:
                plain[i] = ""
        # One call for all pieces; the mark between them is a word of its own.
        found = self.words.findall(self.normalizer.normalize_str(f" {MARK} ".join(plain)))
        marks = np.fromiter((word == MARK for word in found), bool, len(found))
        words = [word for word in found if word != MARK]
        owner = np.cumsum(marks)[~marks]
        fixed = np.full(len(words), -1)
        for i in odd:
            for part in self.special_pattern.split(pieces[i]):
                code = self.special.get(part, -1)
                more = [part] if code >= 0 else self.words.findall(self.normalizer.normalize_str(part))
                words += more
                owner = np.r_[owner, np.full(len(more), i)]
                fixed = np.r_[fixed, np.full(len(more), code)]
        if odd:
            order = np.argsort(owner, kind="stable")
            words, owner, fixed = [words[i] for i in order], owner[order], fixed[order]
        return words, owner, fixed

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the pieces and the offsets of each piece in them."""
        words, owner, fixed = self._segments(pieces)
        lengths = pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        data = np.frombuffer("".join(words).encode(), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.final[data[ends - 1]]
        special = fixed >= 0
        keep = np.repeat(~special, lengths)
        ids, starts = self.merge(symbols[keep], np.r_[0, np.cumsum(lengths[~special])])
        counts = np.ones(len(words), np.int64)
        counts[~special] = np.diff(starts)
        result = np.empty(counts.sum(), np.int64)
        result[np.repeat(~special, counts)] = ids
        result[np.repeat(special, counts)] = fixed[special]
        tokens = np.bincount(owner, weights=counts, minlength=len(pieces)).astype(np.int64)
        return result, np.r_[0, np.cumsum(tokens)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of whole texts and the offsets of each text; null is empty."""
        pieces, codes, offsets = distinct_pieces(texts)
        ids, starts = self.encode_pieces(pieces.to_pylist())
        flat, before = spread(codes, ids, starts)
        return flat, before[offsets]

    def _joined(self, strings: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        tokens = strings.take(pa.array(ids)).cast(pa.large_string())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), tokens), SPACE)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The text of each run of ids: its tokens as written, joined by spaces."""
        return self._joined(self.strings, ids, starts)

    def digest(self, texts: pa.Array) -> tuple[np.ndarray, list[str], list[str]]:
        """Token counts, and SHA-256 of the ids as text and of the decoded text."""
        pieces, codes, offsets = distinct_pieces(texts)
        ids, starts = self.encode_pieces(pieces.to_pylist())
        sizes = np.diff(starts)
        used = sizes[codes] > 0
        before = np.r_[0, np.cumsum(used)][offsets]
        counts = np.r_[0, np.cumsum(sizes[codes])]
        hashes = []
        for strings in (self.numbers, self.strings):
            words = self._joined(strings, ids, starts).take(pa.array(codes[used]))
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words), SPACE)
            hashes.append([hashlib.sha256(x.as_buffer()).hexdigest() for x in whole])
        return np.diff(counts[offsets]), *hashes


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every document with its token ids, ``doc_id`` and ``ids array<int>``.

    Null and empty texts give an empty list. Rows with equal or null ids stay
    as they are; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer)
        for batch in text_batches(batches):
            ids, starts = bpe.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's decoded ``text`` from ``ids``; null ids give empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer)
        for batch in batches:
            ids = batch.column("ids")
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            texts = bpe.decode(ids.flatten().to_numpy(), np.r_[0, np.cumsum(sizes, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts.cast(pa.string())], ["doc_id", "text"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token count and digests of its ids and decoded text.

    ``ids_sha256`` covers the decimal ids joined by one space. Null and empty
    texts have no tokens and the digest of the empty string. One output row
    an input row, also for repeated or null ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer)
        for batch in text_batches(batches):
            counts, ids, decoded = bpe.digest(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents under the word-end vocabulary."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

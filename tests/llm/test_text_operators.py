"""Operators on texts against the library, brute force and exact round trips.

All documents and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedrank.llm import bpe, curve_shards, main_text, packing, samples, shingle_join, token_shards
from feedrank.llm.words import WordEncoder, load_tokenizer

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    BASE,
    BASE.upper(),
    BASE.replace("word30", "other"),
    "a  b   c aaaaaaa \n x",
    "ΑΣ é 日本語 😀 it's",
    "<|endoftext|>A <|endoftext|>b",
    "",
    None,
    "  ",
    "one two",
    "One\ttwo",
    "long " * 5000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, None, "s", None) for i, text in enumerate(TEXTS)] + [(None, "no id", None, None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")


def test_bpe_equals_the_library(documents):
    library = load_tokenizer(WORD_BPE)
    for row in bpe.token_digests(documents, WORD_BPE).where("doc_id is not null").collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        hashes = tuple(hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *hashes)


def test_token_shards_round_trip(spark, documents, scratch_dir):
    token_shards.write_token_shards(documents.where("doc_id is not null"), BYTE_BPE, f"{scratch_dir}/shards")
    rows = token_shards.read_token_shards(spark, f"{scratch_dir}/shards").orderBy("doc_id").collect()
    library, start = load_tokenizer(BYTE_BPE), 0
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_wavelet_matrix_finds_values():
    values = np.random.default_rng(0).integers(0, 300, 2000)
    matrix = token_shards.WaveletMatrix.build(values)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(2000)) == values).all()
    assert (matrix.locate(7) == np.flatnonzero(values == 7)).all()
    assert matrix.count(7, 100, 900) == (values[100:900] == 7).sum()
    assert not len(matrix.locate(5000))


@pytest.mark.parametrize("lengths", [[1], [4096], [5, 4095, 1, 64, 8192], [700] * 300])
def test_packing_places_every_token_once_without_padding(lengths):
    pieces = packing.pack(np.array(lengths))
    assert np.bincount(pieces["document"], pieces["length"]).tolist() == lengths
    sizes = np.bincount(pieces["sequence"], pieces["length"]).astype(int)
    assert all(size == 4096 or size & (size - 1) == 0 for size in sizes)
    order = np.lexsort((pieces["offset"], pieces["sequence"]))
    ends = (pieces["offset"] + pieces["length"])[order]
    follows = np.diff(pieces["sequence"][order]) == 0
    assert (pieces["offset"][order][1:][follows] == ends[:-1][follows]).all()


def test_packed_documents_hold_their_ids(documents):
    library, held = load_tokenizer(WORD_BPE), {}
    for row in packing.pack_documents(documents, WORD_BPE).collect():
        held.setdefault(row.doc_id, []).append(row)
    for number, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert sum(row.length for row in held[number]) == len(ids)
        for row in held[number]:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())


def test_similar_documents_equal_brute_force(documents):
    def shingles(text, words):
        found = (text or "").lower().split() if (text or "").isascii() else text.split()
        if len(found) < words:
            return {tuple(found)} - {()}
        return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}

    for words, percent in ((4, 85), (2, 30)):
        sets = [shingles(text, words) for text in TEXTS]
        smallest = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((smallest[a], smallest[b]))
                    smallest = [low if x == high else x for x in smallest]
        rows = shingle_join.similar_documents(documents, words, percent).where("doc_id is not null")
        found = {row.doc_id: (row.n_shingles, row.component_id) for row in rows.collect()}
        assert found == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}


def test_similar_documents_of_an_empty_table(documents):
    assert shingle_join.similar_documents(documents.where("false")).count() == 0


def test_curve_shards_are_even(documents):
    rows = curve_shards.shard_documents(documents, 5).collect()
    slots = [sorted(row.slot for row in rows if row.shard == shard) for shard in range(5)]
    assert all(own == list(range(len(own))) for own in slots)
    assert {len(own) for own in slots} == {2, 3}


def test_written_shards_hold_every_row_once(spark, documents, scratch_dir):
    rows = documents.drop("shard")
    rows = rows.union(rows.where("doc_id is null or doc_id < 2"))
    curve_shards.write_shards(rows, f"{scratch_dir}/shards", 5)
    found = spark.read.parquet(f"{scratch_dir}/shards")
    assert rows.exceptAll(found.select(*rows.columns)).isEmpty()
    assert found.count() == rows.count() == found.select("shard", "slot").distinct().count()


def test_samples_reach_all_of_a_long_text(spark):
    text = "".join(chr(0x4E00 + i) for i in range(4000))
    rows = spark.createDataFrame([(i, text, "x") for i in range(200)] + [(200, "short", "x")], "doc_id long, text string, label string")
    found = {row.doc_id: row.text for row in samples.labelled_sample(rows, rows.select("doc_id", "label"), 300, 400).collect()}
    assert found.pop(200) == "short" and len(found) == 200
    assert all(len(part) == 100 and part in text for one in found.values() for part in one.split("\n"))
    assert len(set("".join(found.values())) - {"\n"}) > 3900


def test_main_text_leaves_the_surroundings_out():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='ad'>Buy this.</div><article><h1>Head &amp; line</h1><p>First <b>part</b>,\n on."
        "<p>Second.</p><div class=comments>Me too.</div></article><footer>&copy; x</footer>"
    )
    assert main_text.main_text(page) == "Head & line First part , on. Second.".replace(" ,", ",")
    assert main_text.main_text(None) == main_text.main_text("") == ""


PARAGRAPH = "A paragraph with several marks; it runs on, and on, to some length. " * 5


def test_main_text_finds_the_article_beside_marked_cards():
    card = "<article><h3>Card</h3><p>A short teaser.</p></article>"
    page = f"<body><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>{card}{card}</body>"
    assert main_text.main_text(page).split() == (PARAGRAPH * 2).split()


def test_main_text_keeps_linked_parts_of_the_article():
    page = f"<article><p>{PARAGRAPH}</p><ul><li><a>A source</a></li></ul></article>"
    assert main_text.main_text(page).split() == f"{PARAGRAPH} A source".split()


@pytest.mark.parametrize(
    "holder", ["div class='layout has-sidebar'", "div id=no-comments", "form", "div class='wide sidebar'", "div data-id=menu"]
)
def test_main_text_keeps_an_article_whatever_is_around_it(holder):
    comments = f"<div id=comments><article><p>{PARAGRAPH}</p></article></div>"
    page = f"<body><{holder}><article><h1>Title</h1><p>{PARAGRAPH}</p></article></{holder.split()[0]}>{comments}</body>"
    assert main_text.main_text(page).split() == f"Title {PARAGRAPH}".split()


@pytest.mark.parametrize("holder", ["div", "form", "td"])
def test_main_text_is_whole_without_landmarks(holder):
    parts = f"<h2>Short</h2><p>{PARAGRAPH}</p><ul><li>one</li><li><a>two</a></li></ul><table><tr><td>3</td></tr></table>"
    menu = "<ul><li><a>Home</a></li><li><a>News</a></li></ul>"
    page = f"<body>{menu}<{holder}><h1>Title</h1><p>{PARAGRAPH}</p>{parts}</{holder}><div><a>Imprint</a></div></body>"
    assert main_text.main_text(page).split() == f"Title {PARAGRAPH} Short {PARAGRAPH} one two 3".split()


@pytest.mark.parametrize(
    "name", ["notice", "reader-comments", "user_comments", "sidebar-left", "left-sidebar widget", "site-notice"]
)
def test_main_text_leaves_long_surroundings_out(name):
    beside = f"<div class='{name}'><p>{PARAGRAPH * 4}</p></div>"
    article = f"<article><h1>Title</h1><p>{PARAGRAPH}</p></article>"
    for page in (beside + article, article + beside):
        assert main_text.main_text(f"<body>{page}</body>").split() == f"Title {PARAGRAPH}".split()


@pytest.mark.parametrize("tags", ["<b>", "</i>", "<b></i>", "<b><p>"])
def test_main_text_of_many_open_tags_takes_no_time(tags):
    page = f"<body><article>{tags * 20_000}" + f"<p>{PARAGRAPH}</p>" * 50
    started = time.process_time()
    assert main_text.main_text(page).split() == (PARAGRAPH * 50).split()
    assert time.process_time() - started < 5


def test_many_near_copies_equal_brute_force(spark):
    random = np.random.default_rng(8)
    rows = []
    for family in range(4):
        base = [f"f{family}w{i}" for i in random.integers(0, 900, 220)]
        for _ in range(110):
            words = list(base)
            for place in random.integers(0, len(words), random.integers(0, 16)):
                words[place] = f"n{random.integers(0, 10**6)}"
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(words[i : i + 4]) for i in range(len(words) - 3)} for words in (text.split() for _, text in rows)]
    smallest = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a - a % 110, a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in shingle_join.similar_documents(table, 4, 85).collect()}
    assert found == dict(enumerate(smallest))
    assert 8 < len(set(smallest)) < len(rows) - 50


def test_encoder_takes_empty_batches():
    ids, starts = bpe.WordBpe(WORD_BPE).encode(pa.array([None], pa.string()))
    assert not len(ids) and starts.tolist() == [0, 0]


def test_words_that_come_back_are_encoded_once():
    encoder, learned = WordEncoder(BYTE_BPE, True, capacity=40), []
    learn = encoder._learn
    encoder._learn = lambda words: learned.extend(words) or learn(words)
    for batch in range(8):
        numbers = " ".join(str(100 * batch + i) for i in range(30))
        text = f"to be or not to be {numbers}"
        ids, _ = encoder(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) < 100
    assert learned.count(" be") == 1

"""Lexical search, hard negatives and decontamination against brute force.

All documents, items and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from feedrank.llm import bag_search, decontamination, hard_negatives
from feedrank.llm.storage import written

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
VOCABULARY = "Alpha beta GAMMA delta Éclair éclair x1 语言 the of".split()


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def made_up_text(random: np.random.Generator, words: int) -> str:
    gaps = random.choice([" ", ", ", "\n", "--", "_"], words)
    return "".join(a + b for a, b in zip(random.choice(VOCABULARY, words), gaps, strict=True))


@pytest.fixture(scope="module")
def texts() -> tuple[list, list]:
    random = np.random.default_rng(11)
    documents = [(i, made_up_text(random, int(random.integers(1, 40)))) for i in range(150)]
    documents += [(200 + i, documents[i % 3][1]) for i in range(60)]  # three groups of copies
    documents += [(300, None), (301, ""), (302, " .,;"), (303, made_up_text(random, 4000)), (304, "unrelated")]
    items = [(i, made_up_text(random, n)) for i, n in enumerate([1, 3, 9, 10, 11, 30])]
    items += [(6, "words of no document"), (7, None), (8, "...")]
    # One passage of a long document is an item, another item lies in its middle.
    long_text = documents[-2][1]
    items += [(20, long_text[500:700]), (21, long_text[600:900])]
    return documents, items


def frames(spark, texts):
    documents, items = texts
    return (
        spark.createDataFrame([(*row, "other") for row in documents], "doc_id long, text string, rank string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def brute_force_ranking(documents: list, items: list, k: int) -> set:
    bags = {doc_id: collections.Counter(terms(text)) for doc_id, text in documents}
    lengths = {doc_id: sum(bag.values()) for doc_id, bag in bags.items()}
    filled, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    held = collections.Counter(term for bag in bags.values() for term in bag)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags.items():
            m = 75 + 25 * lengths[doc_id] * filled // total
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m)) if bag[term] else 0
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranking_equals_brute_force(spark, texts, monkeypatch):
    expected = brute_force_ranking(*texts, 20)
    documents, items = frames(spark, texts)
    assert {tuple(row) for row in bag_search.best_documents(documents, items).collect()} == expected
    monkeypatch.setattr(bag_search, "ITEM_BYTES", 900)  # several passes
    assert {tuple(row) for row in bag_search.best_documents(documents, items).collect()} == expected


def test_ranking_of_empty_tables(spark, texts):
    documents, items = frames(spark, texts)
    assert bag_search.best_documents(documents.where("false"), items).count() == 0
    assert bag_search.best_documents(documents, items.where("false")).count() == 0
    assert bag_search.best_documents(documents, items.where("item_id in (7, 8)")).count() == 0


def brute_force_hits(documents: list, items: list) -> dict:
    windows = collections.defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        length = min(10, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            windows[tuple(words[start : start + length])].add(item_id)
    found = {}
    for doc_id, text in documents:
        words, hit, held = terms(text), set(), set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                owners = windows.get(tuple(words[start : start + length]), ())
                held.update(owners)
                hit.update(range(start, start + length) if owners else ())
        found[doc_id] = (words, hit, sorted(map(str, held)))
    return found


def test_contamination_equals_brute_force(spark, texts, monkeypatch):
    expected = {i: (len(words), len(hit), held) for i, (words, hit, held) in brute_force_hits(*texts).items()}
    assert any(hit for _, hit, _ in expected.values())
    documents, items = frames(spark, texts)
    for sent in (decontamination.SENT_BYTES, 3000):  # one pass, then several
        monkeypatch.setattr(decontamination, "SENT_BYTES", sent)
        found = decontamination.contamination(documents, items).collect()
        assert {row.doc_id: tuple(row)[1:] for row in found} == expected
        assert len(found) == len(texts[0])


def test_benchmark_text_is_removed(spark, texts):
    expected = brute_force_hits(*texts)
    documents, items = frames(spark, texts)
    kept = decontamination.without_benchmark_text(documents, items).collect()
    assert {row.doc_id for row in kept} == {i for i, (_, hit, _) in expected.items() if not hit}
    cut = decontamination.without_benchmark_text(documents, items, whole=False)
    assert cut.columns == documents.columns
    before = dict(texts[0])
    for row in cut.collect():
        words, hit, _ = expected[row.doc_id]
        assert terms(row.text) == [word for place, word in enumerate(words) if place not in hit]
        assert hit or row.text == before[row.doc_id]


def test_contamination_of_odd_tables(spark, texts):
    documents, items = frames(spark, texts)
    assert decontamination.contamination(documents.where("false"), items).count() == 0
    clean = decontamination.contamination(documents, items.where("false")).collect()
    assert len(clean) == len(texts[0]) and not any(row.n_hit for row in clean)
    same_ids = spark.createDataFrame([(None, texts[1][4][1]), (1, "x"), (1, texts[1][4][1])], "doc_id long, text string")
    assert sorted(row.n_hit for row in decontamination.contamination(same_ids, items).collect()) == [0, 11, 11]


def brute_force_negatives(rows: list) -> set:
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(np.dot(vector, other)), i, own) for i, own, other in rows if i != anchor)
        for positive, positive_id, _ in [row for row in ranked if row[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive]
            found |= {(anchor, positive_id, n, i, -positive, -s) for n, (s, i, _) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("rows_per_tree", [8192, 90])
def test_negatives_equal_brute_force(spark, monkeypatch, rows_per_tree):
    monkeypatch.setattr(hard_negatives, "ROWS", rows_per_tree)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    # Small tables keep all their partitions, as large ones do.
    monkeypatch.setattr(hard_negatives, "written", lambda df, name: written(df.repartition(7), name))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    random = np.random.default_rng(2)
    centres = random.integers(-60, 60, (5, 8))
    vectors = centres[random.integers(0, 5, 500)] + random.integers(-25, 25, (500, 8))
    vectors[300:450] = vectors[1]  # a large group of equal vectors, with many ties
    vectors[7] = 0
    rows = [(i, int(label), vector.tolist()) for i, (label, vector) in enumerate(zip(random.integers(0, 3, 500), vectors))]
    rows.append((999, 7, vectors[0].tolist()))  # the only row of its label
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_force_negatives(rows)
    assert expected and {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(table, table).count() == 0


def test_nodes_of_a_tree_cover_their_rows():
    rows = np.random.default_rng(4).integers(-90, 90, (2000, 6))
    order, nodes = hard_negatives.build_tree(rows)
    assert sorted(order) == list(range(len(rows)))
    lengths = (rows**2).sum(1)
    points = np.c_[rows, np.sqrt(lengths.max() - lengths)][order]
    for centre, radius, first, last in zip(*(nodes[x] for x in ("centres", "radii", "firsts", "lasts")), strict=True):
        assert np.sqrt(((points[first:last] - points[centre]) ** 2).sum(1)).max() <= radius + 1e-6

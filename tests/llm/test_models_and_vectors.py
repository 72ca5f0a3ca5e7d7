"""Vector operators against brute force, classifiers on unseen documents.

All vectors and odd rows here are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

import corpus_pipeline
from feedrank.llm import language, line_quality, projections, sliced_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def near_vectors() -> list[tuple]:
    """Clusters around few centres, copies, and vectors that cannot be compared."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 16))
    rows = []
    for number in range(240):
        vector = centres[number % 6] + random.standard_normal(16) * random.choice([0.1, 0.25, 0.4])
        rows.append((number, [float(x) for x in np.float32(vector)], number % 2))
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(5)]
    rows += [
        (400, None, 0),
        (401, [0.0] * 16, 0),
        (402, [math.nan] + [1.0] * 15, 0),
        (403, [math.inf] + [1.0] * 15, 0),
        (404, [None] + [1.0] * 15, 0),
        (405, rows[0][1], None),
        (406, [], 0),
    ]
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(near_vectors(), "vec_id long, embedding array<float>, label int")


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_near_duplicates_equal_brute_force(vectors):
    rows = near_vectors()
    links = {vec_id: set() for vec_id, *_ in rows}
    whole = [r for r in rows if usable(r[1]) and any(r[1]) and r[2] is not None]
    for a, one, label in whole:
        for b, other, other_label in whole:
            x, y = np.array(one), np.array(other)
            if a < b and label == other_label and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a].add(b)
                links[b].add(a)
    smallest = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in smallest:
                smallest[node] = start
                waiting += links[node]
    expected = {i: (len(links[i]), smallest[i], smallest[i] == i) for i in links}
    found = projections.near_duplicates(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert len(found) == len(rows)


def test_near_duplicates_of_an_empty_table(vectors):
    assert projections.near_duplicates(vectors.where("false")).count() == 0


def test_top_products_equal_brute_force(spark):
    random = np.random.default_rng(5)
    held = random.integers(-200, 200, (300, 12))
    held[100:110] = held[0]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(held)], "vec_id long, vector array<long>")
    found = sliced_search.top_products(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    expected = set()
    for query in range(0, 300, 20):
        best = sorted((-int(held[i] @ held[query]), i) for i in range(300) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected
    assert sliced_search.top_products(rows.where("false"), rows, 5).count() == 0


def test_quality_of_unseen_documents(spark, small):
    scored = line_quality.document_quality(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert len(rows) > 20
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.9


def test_language_of_unseen_documents(spark, small):
    found = language.document_languages(spark, small)
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out and lang_pred != 'und'").join(known, "doc_id").where("lang is not null").collect()
    assert len(rows) > 20
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.9


def test_classifiers_without_labels_and_with_clashing_columns(spark):
    rows = [(1, None, "x", None), (2, "", None, 1.0), (3, "12 34", "y", 2.0), (3, "Some words.", None, None), (None, "b" * 50_000, "", 3.0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, quality_score double")
    nothing = spark.createDataFrame([], "doc_id long, label int")
    scored = line_quality.score_quality(odd, line_quality.fit_quality(odd, nothing))
    assert [row.quality_score for row in scored.collect()] == [0.5] * 5
    found = language.detect_language(odd, language.fit_language(odd, nothing))
    assert [row.lang_pred for row in found.collect()] == ["und"] * 5
    assert found.columns.count("lang_pred") == 1


def test_one_of_each_group_of_similar_documents_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(4, text), (2, text), (7, text + " more"), (2, text), (9, "other words"), (None, text), (None, text), (5, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 0, 2, 5, 9]
    assert kept.columns == docs.columns


def test_pipeline_packs_what_its_stages_keep(spark, tiny):
    pieces = corpus_pipeline.run(spark, tiny)
    held = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    total = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert 0 < len(held) < total
    assert all(row["sum(length)"] == row["max(doc_tokens)"] for row in held)

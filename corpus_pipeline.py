"""A document corpus made ready for training, stage by stage.

Every stage takes the documents that its predecessor kept and returns a table;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import language, line_quality, packing, shingle_join
from feedrank.llm.storage import written

#: Languages found with less confidence count as unknown.
LEAST_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted on all labels, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chain = line_quality.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = line_quality.score_quality(docs, chain)
    return scored.where(F.col("quality_score") >= line_quality.ACCEPTED).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the network knows."""
    network = language.fit_language(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = language.detect_language(docs, network)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Of rows that repeat both id and text one stays; rows without an id all do.
    """
    groups = written(shingle_join.similar_documents(docs, words=5, percent=80), "similar-documents")
    others = written(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "similar-others")
    kept = docs.join(shingle_join.broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Executors still hold memory of the stages before this one.
    return packing.pack_documents(docs, tokenizer, batch_bytes=4 << 20, known_words=200_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written in between."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

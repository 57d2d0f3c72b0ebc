"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the stored tables) and returns the
documents it keeps, with their columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantwise.llm import decontaminate, exact_dedup, line_quality, packing, simhash_dedup
from grantwise.llm.corpus import read_documents, read_labels, stored
from grantwise.llm.jobs import labels_held_out, read_benchmark


def keep_good_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that the line classifier rejects."""
    labels = read_labels(spark, path, "quality").where(~labels_held_out())
    return line_quality.drop_low_quality(docs, line_quality.quality_model(docs, labels))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_leaked(docs, read_benchmark(spark, path))


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the stored documents; what each returns is written and read again by the next."""
    docs = read_documents(spark, path)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, path))
    return docs

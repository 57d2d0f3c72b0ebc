"""Every corpus operator as a job over the tables stored under one folder.

Each function takes a SparkSession and the folder holding ``<table>.parquet``
and returns the result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwise.llm import (
    decontaminate,
    exact_dedup,
    hidden_markov,
    language,
    line_quality,
    main_text,
    packing,
    ranked_search,
    secret_scan,
    simhash_dedup,
    token_alignment,
    toxicity,
    url_filter,
)
from grantwise.llm.corpus import in_fold, read_documents, read_labels

#: Documents are called toxic from this score on.
TOXIC_FROM = 0.7

#: (action, host, path) of the rules by which pages are judged.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def labels_held_out() -> Column:
    """A third of all documents, whose labels no model may learn from."""
    return in_fold(F.col("doc_id"), 3, 1)


def read_benchmark(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "benchmark.parquet"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, path)
    model = line_quality.quality_model(docs, read_labels(spark, path, "quality").where(~labels_held_out()))
    return docs.select(
        "doc_id", labels_held_out().alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(os.path.join(path, "pages.parquet")))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.piece_digests(packing.pack_documents(read_documents(spark, path)))


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of equal texts, and which document of each stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, path))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicate documents."""
    return simhash_dedup.near_duplicates(read_documents(spark, path))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontaminate.benchmark_leaks(read_documents(spark, path), read_benchmark(spark, path))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, path)
    model = toxicity.toxicity_model(docs, read_labels(spark, path, "toxic").where(~labels_held_out()))
    return docs.select(
        "doc_id", labels_held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from the named languages of those that are not held out."""
    docs = read_documents(spark, path)
    model = language.language_model(docs.where(~labels_held_out()))
    return docs.select(
        "doc_id", labels_held_out().alias("held_out"), language.predicted_language(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of every document by a hidden Markov model of six sevenths of them."""
    return hidden_markov.language_model_scores(read_documents(spark, path), in_fold(F.col("doc_id"), 7, 2))


def secrets(spark: SparkSession, path: str) -> DataFrame:
    """Credentials in every document, with their positions."""
    return secret_scan.scan_documents(read_documents(spark, path))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    return token_alignment.link_strengths(read_documents(spark, path))


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return ranked_search.rank_documents(read_benchmark(spark, path), read_documents(spark, path))


def judged_pages(spark: SparkSession, path: str) -> DataFrame:
    """Whether the address of each web page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_filter.judge_urls(spark.read.parquet(os.path.join(path, "pages.parquet")), rules)

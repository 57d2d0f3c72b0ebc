"""Every corpus operator on null, empty, repeated and clashing rows, and on an empty table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantwise.llm import (
    decontaminate,
    exact_dedup,
    hidden_markov,
    language,
    line_quality,
    main_text,
    packing,
    secret_scan,
    simhash_dedup,
    toxicity,
)

# Columns named like the operators' own, which must not get in the way.
SCHEMA = "doc_id long, text string, lang string, kept boolean, bits long, label int, block long, score double, blob string"
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three four five six",
    "one two three four five six",
    "one  two\nthree four five six",
    "0123 !!! ---",
    "A long text. " * 3000,
    "Straße — naïve, 日本語 😀 \x1c  end",
]


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(spark, request):
    rows = [(i, t, "en" if i % 2 else None, True, 7, 1, 2, 0.5, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4] if request.param == "rows" else [], SCHEMA)


def _model_of(texts, kind):
    labels = np.array([i % 2 for i in range(len(texts))])
    return line_quality.fit_field(texts, labels) if kind == "quality" else toxicity.fit_toxicity(texts, labels)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_exact_duplicates(docs):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    if got:
        assert got == {
            0: (0, 2, True), 1: (0, 2, False), 2: (2, 1, True), 3: (3, 4, True), 4: (3, 4, False), 5: (3, 4, False),
            6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True),
        }
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == ({0, 2, 3, 6, 7, 8} if got else set())


def test_near_duplicates(docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == ({0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8} if got else {})
    assert simhash_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_secrets(docs):
    got = secret_scan.scan_documents(docs).collect()
    assert len(got) == docs.count()
    assert {r["spans"] for r in got} <= {""}


def test_packing(docs):
    pieces = packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("of"))
    got = {r["doc_id"]: (r["n"], r["of"]) for r in pieces.collect()}
    assert set(got) == {r["doc_id"] for r in docs.collect()}
    if got:
        assert got[0] == got[1] == got[2] == (1, 1)
        assert got[3] == (14, 7)  # the repeated row is packed once each
        assert got[7][0] == got[7][1] == 12001


def test_scores(docs):
    for kind, score in (("quality", line_quality.quality_score), ("toxicity", toxicity.toxicity_score)):
        for texts in ([], ["only one kind"], ["plain words here", "!!! ### $$$", "more plain words", "%%% &&& ***"]):
            got = docs.select(score(F.col("text"), _model_of(texts, kind)).alias("s")).collect()
            assert len(got) == docs.count()
            assert all(0 <= r["s"] <= 1 for r in got)


def test_language(docs):
    model = language.language_model(docs)
    got = [r["p"] for r in docs.orderBy("doc_id").select(language.predicted_language(F.col("text"), model).alias("p")).collect()]
    if got:
        assert [p["lang"] for p in got] == ["und", "und", "und", "en", "en", "en", "en", "und", "en", "en"]


def test_language_model_scores(docs):
    got = {r["doc_id"]: r for r in hidden_markov.language_model_scores(docs, F.col("doc_id") == 8).collect()}
    assert set(got) == {r["doc_id"] for r in docs.collect()}
    if got:
        assert [got[i]["n_tokens"] for i in (0, 1, 2, 3, 7)] == [1, 1, 1, 7, 9001]
        assert got[8]["held_out"] and got[8]["n_known"] == 1
        assert all(r["score"] < 0 for r in got.values())


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "short"), (4, "two three four five six")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert got == ({(3, 4, 0), (4, 4, 0), (5, 4, 0)} if docs.count() else set())
    words = spark.createDataFrame([(5, "six"), (6, "si")], "item_id long, text string")  # whole words only
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(docs, words).collect()} == {(d, 5) for d, *_ in got}
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_pages(spark, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"), F.lit(None).cast("string").alias("url"), "text")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    if got:
        assert got[0] == got[1] == got[2] == ""
        assert got[5] == "one two three four five six"


def test_ids_are_kept_next_to_missing_ones(spark):
    """Ids too large for exact floating-point numbers, in the same batch as a null."""
    ids = [9007199254740993, None, 9007199254740995]
    docs = spark.createDataFrame([(i, f"copied passage of words {i}") for i in ids], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(9007199254740997, "copied passage of words")], "item_id long, text string")
    pages = docs.selectExpr("doc_id as page_id", "null as url", "text as html")
    results = [
        packing.pack_documents(docs), decontaminate.benchmark_leaks(docs, items), hidden_markov.language_model_scores(docs, F.lit(False)),
        main_text.extract_main_text(pages),
    ]
    for result in results:
        assert {r[0] for r in result.collect()} == set(ids)


def test_repeated_rows_stay_once(spark):
    texts = {1: "a b c d e f g h", 2: "a  b c d e f g h", 3: "quite another text with other words", 4: None}
    rows = [(i, t, i * 2) for i, t in texts.items()] * 3 + [(3, "the same id with yet another text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count long")
    for dropped in (exact_dedup.drop_exact_duplicates(docs), simhash_dedup.drop_near_duplicates(docs)):
        kept = sorted((r["doc_id"], r["text"] or "") for r in dropped.collect())
        assert kept == sorted([(1, texts[1]), (3, texts[3]), (3, rows[-1][1]), (4, "")])

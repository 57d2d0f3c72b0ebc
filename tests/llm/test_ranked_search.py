"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from grantwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def full_scan(queries, docs, top):
    """Every document's score by the formula, word for word."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in queries:
        scored = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:top])]
    return sorted(rows, key=repr)


def words(draw, n):
    """Made-up words, the first ones by far the most frequent."""
    return " ".join(draw.choice(["The", "of", "straße", "x1"] if draw.random() < 0.5 else [f"w{i}" for i in range(200)]) for _ in range(n))


ODD = [None, "", " ,;\x7f ", "THE the\nthe-of", "É é ÉCOLE", "a\x00b", "the " * 400_000, "x" * 3_000_000]


@pytest.mark.parametrize("shard", [7, 1 << 15])
def test_equals_full_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 20)
    draw = random.Random(5)
    texts = ODD + [words(draw, draw.randint(1, 120)) for _ in range(600)]
    docs = [(i if i != 20 else None, t, 1, 2) for i, t in enumerate(texts)] + [(3, texts[3], 1, 2)] * 3
    docs += [(i + 5000, texts[40], 1, 2) for i in range(30)]  # ties around the last rank
    queries = [(i % 25, words(draw, 12)) for i in range(30)] + [(None, "the of"), (90, None), (91, "absent"), (92, texts[40])]
    got = ranked_search.rank_documents(
        spark.createDataFrame(queries, "item_id long, text string"),
        spark.createDataFrame(docs, "doc_id long, text string, score long, rank long"),
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == full_scan(queries, docs, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank_documents(queries.limit(0), docs).collect() == []
    assert ranked_search.rank_documents(queries, docs.limit(0)).collect() == []


def test_pair_bounds_hold_and_are_tighter():
    """No document beats the bound, and terms that never peak together are bounded below the sum of their maxima."""
    import numpy as np

    draw = np.random.default_rng(1)
    docs, terms = np.divmod(np.flatnonzero(draw.random(500 * 6) < 0.7), 6)
    impacts = np.where(terms % 2 == docs % 2, 1000, 10) + draw.integers(0, 50, len(docs))
    shard = ranked_search.Shard(ranked_search.build_shard(np.arange(500), docs, terms, impacts))
    query = [(t, 1 + t % 3) for t in range(6)]
    bounds = shard.bounds(query)
    tighter = 0
    for i in range(6):
        scores = np.zeros(500, dtype=np.int64)
        for t, n in query[i:]:
            np.add.at(scores, docs[terms == t], n * impacts[terms == t])
        alone = sum(n * shard.greatest[t] for t, n in query[i:])
        assert scores.max() <= bounds[i] <= alone
        tighter += bounds[i] < alone
    assert tighter >= 4

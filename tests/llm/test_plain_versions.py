"""Corpus operators against plain versions of themselves on stored documents, and models on documents held out."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from grantwise.llm import corpus, exact_dedup, hidden_markov, jobs, secret_scan, simhash_dedup
from grantwise.llm.corpus import in_fold, read_documents, read_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_documents(spark, sf001).select("doc_id", "text").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("frequent_share", [0.003, 0.5])
def test_exact_duplicates_are_those_of_a_dictionary(docs, texts, frequent_share):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()].append(doc_id)
    sizes = {len(ids) for ids in groups.values()}
    assert min(sizes) == 1 and max(sizes) > 1
    got = {tuple(r) for r in exact_dedup.exact_duplicates(docs, frequent_share).collect()}
    assert got == {(i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids}


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("frequent_share", [0.002, 0.5])
def test_near_duplicates_are_those_of_all_pairs(docs, texts, monkeypatch, frequent_share):
    monkeypatch.setattr(corpus, "FREQUENT_SHARE", frequent_share)
    ids = sorted(texts)
    bits = np.array([fingerprint(texts[i]) for i in ids], np.uint64)
    component = list(range(len(ids)))

    def root(n):
        while component[n] != n:
            n = component[n]
        return n

    for a in range(len(ids)):
        for b in a + 1 + np.flatnonzero(np.bitwise_count(bits[a + 1 :] ^ bits[a]) <= 4):
            low, high = sorted((root(a), root(int(b))))
            component[high] = low
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (f"{int(bits[n]):016x}", ids[root(n)]) for n, i in enumerate(ids)}


def test_secrets_are_those_of_plain_patterns(docs, texts):
    rules = {
        "assign": re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        "access": re.compile("AKIA[A-Z0-9]+"),
        "hex": re.compile("[0-9a-f]+"),
    }
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    expected = {}
    for doc_id, text in texts.items():
        found = [(m.start(), n, k, m.end()) for n, (k, rule) in enumerate(rules.items()) for m in rule.finditer(text) if long_enough[k](m)]
        listed = ",".join(f"{k}:{start}:{end}" for start, _, k, end in sorted(found))
        counts = Counter(k for _, _, k, _ in found)
        expected[doc_id] = (*(counts[k] for k in rules), hashlib.sha256(listed.encode()).hexdigest())
    assert sum(e[0] for e in expected.values())
    got = secret_scan.scan_documents(docs).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_base_scores_are_those_of_word_counts(docs, texts):
    held = {r["doc_id"] for r in docs.where(in_fold(F.col("doc_id"), 7, 2)).collect()}
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}  # None ends a text
    counts = Counter(t for i, found in tokens.items() if i not in held for t in found)
    total, distinct = counts.total(), len(counts)
    for r in hidden_markov.language_model_scores(docs, in_fold(F.col("doc_id"), 7, 2)).collect():
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(own), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        expected = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert math.isclose(r["base_score"], expected, rel_tol=1e-9) and r["score"] < 0


def test_toxic_documents_held_out_are_found_in_every_language(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    judged = jobs.document_toxicity(spark, path).where("held_out").join(read_labels(spark, path, "toxic"), "doc_id")
    judged = judged.join(read_documents(spark, path).select("doc_id", "lang"), "doc_id").where("label is not null")
    rows = judged.groupBy("label", "lang").agg(F.sum("predicted").alias("flagged"), F.count("*").alias("n")).collect()
    toxic, ordinary = ([r for r in rows if r["label"] == k] for k in (1, 0))
    assert sum(r["flagged"] for r in toxic) >= 0.9 * sum(r["n"] for r in toxic)
    assert all(r["flagged"] >= 0.8 * r["n"] for r in toxic if r["n"] >= 10)
    assert sum(r["flagged"] for r in ordinary) <= 0.02 * sum(r["n"] for r in ordinary)


def test_languages_held_out_are_found(spark, sf001):
    judged = jobs.document_languages(spark, sf001).where("held_out and lang_pred != 'und'")
    judged = judged.join(read_documents(spark, sf001).select("doc_id", "lang").where("lang is not null"), "doc_id")
    right, n = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * n > 0


def test_pipeline_keeps_what_each_stage_should(spark, tmp_path):
    rng = random.Random(8)
    # Made-up words; junk lines, copies and a benchmark passage are planted on purpose.
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=rng.randrange(3, 9))) for _ in range(900)]

    def prose(words=240):
        return "\n".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(words // 12))

    junk = ["\n".join("$$$ BUY NOW!!! " * 4 for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    good = [prose() for _ in range(80)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = [(i, t) for i, t in enumerate(good)] + [(100 + i, t) for i, t in enumerate(junk)]
    labels = [(i, int(i < 100), 0) for i, _ in rows]
    rows += [
        (200, good[3].replace("\n", "  ")),  # an equal text
        (201, prose(2400)),
        (203, good[5] + "\n" + passage + "\n" + prose()),
        (5, good[5]),  # a repeated row
    ]
    rows.append((202, rows[-3][1] + " Word."))  # a near copy of 201
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    first = [*range(80)]
    expected = {
        "quality": sorted([*first, 5, 200, 201, 202, 203]),
        "exact duplicates": [*first, 201, 202, 203],
        "near duplicates": [*first, 201, 203],
        "benchmark leaks": [*first, 201],
    }
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == documents.columns
        assert sorted(r["doc_id"] for r in docs.collect()) == expected[name], name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*first, 201}

"""Language-model scores from a hidden Markov model trained on the corpus itself.

Hidden states emit word classes.  A word frequent enough has a class of its
own; all other words share classes by their last letters, and within such a
class a word has the share that the corpus counts give it.  Every training
token is counted, and every Baum-Welch pass goes over all training documents:
tasks work out expected counts, Spark adds them up.  The score of a text is its
exact likelihood by the scaled forward recursion.

Word counts are joined back to the documents through per-block dictionaries:
a block is a bounded stretch of documents, and each of its distinct words is
shuffled once, however often it occurs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwise.llm.chains import Layout, forward, forward_backward
from grantwise.llm.corpus import NO_ID, stored

STATES = 8
#: Baum-Welch passes over all training documents, after a start from a small sample.
PASSES = 3
#: A word has a class of its own from this share of all training tokens on, so at most 1 / OWN_CLASS_SHARE words do.
OWN_CLASS_SHARE = 1e-4
#: Classes of the other words, by their last letters.
SPELLING_CLASSES = 2048
#: Characters of text per block.
BLOCK_CHARS = 32_000_000
#: Tokens whose states are worked out at once.
CHUNK_TOKENS = 400_000
#: About so many whole documents give the first states.
SAMPLE_DOCUMENTS = 400
SMOOTHING = 0.05

BLOCK_SCHEMA = "block long, doc_ids binary, held_out binary, lengths binary, tokens binary, words array<binary>, counts array<long>"
ENCODED_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within_class double, classes binary"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents as numbers of words, with each block's dictionary and training counts. Word 0 ends a text."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_block = TaskContext.get().partitionId() << 20

        def begin() -> tuple[defaultdict, list, list, list]:
            words: defaultdict = defaultdict()
            words.default_factory = words.__len__
            words[b""]  # the end of a text
            return words, [], [], []

        def block() -> pd.DataFrame:
            lengths = np.array([len(t) for t in tokens], dtype=np.int64)
            every = np.concatenate(tokens)
            counts = np.bincount(every[np.repeat(~np.array(held), lengths)], minlength=len(words))
            packed = zstandard.compress(every.astype("<u4").tobytes(), 3)
            row = (next_block, np.array(ids, np.int64).tobytes(), np.array(held, np.uint8).tobytes(), lengths.tobytes(), packed, list(words), counts)
            return pd.DataFrame([row], columns=["block", "doc_ids", "held_out", "lengths", "tokens", "words", "counts"])

        words, ids, held, tokens = begin()
        size = 0
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"], strict=True):
                found = (text or "").encode().lower().split()
                found.append(b"")
                tokens.append(np.fromiter(map(words.__getitem__, found), dtype=np.uint32, count=len(found)))
                ids.append(NO_ID if doc_id is None else int(doc_id))
                held.append(bool(out))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield block()
                    next_block += 1
                    words, ids, held, tokens = begin()
                    size = 0
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInPandas(number, BLOCK_SCHEMA)


def _encode(blocks: DataFrame, words: DataFrame, totals: dict) -> DataFrame:
    """One row per document: what the word counts alone say of it, and its word classes."""
    n, v, own, sizes = totals["tokens"], totals["words"], totals["own"], totals["class_sizes"]

    def encode(block: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        count, spelling = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
        place = counted["place"].to_numpy()
        count[place], spelling[place] = counted["count"], counted["spelling"]
        classes = len(own) + spelling
        within = np.log10((count + 1) / sizes[spelling])
        for at, word in zip(counted["place"][counted["own"].notna()], counted["own"].dropna(), strict=True):
            classes[at], within[at] = own[bytes(word)], 0.0
        base = np.log10((count + 1) / (n + v + 1))
        found = []
        for row in block.itertuples():
            tokens = np.frombuffer(zstandard.decompress(row.tokens), dtype="<u4")
            lengths = np.frombuffer(row.lengths, dtype=np.int64)
            begins = np.cumsum(lengths) - lengths
            coded = classes[tokens].astype("<u2")
            found.append(
                pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, dtype=np.int64),
                        "held_out": np.frombuffer(row.held_out, dtype=np.uint8).astype(bool),
                        "n_tokens": lengths,
                        "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), begins),
                        "base_score": np.add.reduceat(base[tokens], begins),
                        "within_class": np.add.reduceat(within[tokens], begins),
                        "classes": [coded[a : a + k].tobytes() for a, k in zip(begins, lengths, strict=True)],
                    }
                )
            )
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in ENCODED_SCHEMA.split(", ")])

    tokens = blocks.select("block", "doc_ids", "held_out", "lengths", "tokens")
    return tokens.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(encode, ENCODED_SCHEMA)


class HiddenMarkovModel:
    """Chances of the first state, of the next state after each, and of each class in each state."""

    def __init__(self, start: np.ndarray, step: np.ndarray, emission: np.ndarray):
        self.start, self.step, self.emission = start, step, emission

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emission: np.ndarray) -> HiddenMarkovModel:
        """``emission`` has a row per state; every class keeps some chance in every state."""
        common = emission.sum(axis=0) + SMOOTHING
        emission = emission + SMOOTHING * len(common) * common / common.sum()
        return cls(
            (start + SMOOTHING) / (start + SMOOTHING).sum(),
            (step + SMOOTHING) / (step + SMOOTHING).sum(axis=1, keepdims=True),
            emission / emission.sum(axis=1, keepdims=True),
        )

    @classmethod
    def first(cls, counts: np.ndarray, states: int) -> HiddenMarkovModel:
        """States that each stand for a kind of document in a small sample: ``counts`` has a row of class counts for each."""
        classes = counts.shape[1]
        rng = np.random.default_rng(0)
        kinds = rng.dirichlet(np.ones(states), len(counts))
        for _ in range(30):
            emission = kinds.T @ counts + 0.01 * (counts.sum(axis=0) + 1) / (counts.sum() + classes)
            weights = np.log(kinds.sum(axis=0) + 0.1)
            likely = counts @ np.log(emission / emission.sum(axis=1, keepdims=True)).T + weights
            kinds = np.exp(likely - likely.max(axis=1, keepdims=True, initial=-np.inf))
            kinds /= kinds.sum(axis=1, keepdims=True)
        stay = np.full((states, states), 1.0) + np.eye(states) * 20 * states
        return cls.from_counts(kinds.sum(axis=0), stay, kinds.T @ counts)

    def chunks(self, sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, Layout]]:
        """(numbers of the sequences, their classes in position order, layout), longest sequences first."""
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        chunk = np.cumsum(lengths[order]) // CHUNK_TOKENS
        for rows in np.split(order, np.flatnonzero(np.diff(chunk)) + 1) if len(order) else ():
            layout = Layout.of(lengths[rows])
            yield rows, layout.by_position(np.concatenate([sequences[i] for i in rows])), layout

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        found, chances = np.zeros(len(sequences)), np.ascontiguousarray(self.emission.T)
        for rows, classes, layout in self.chunks(sequences):
            found[rows] = forward(chances[classes], layout, self.start, self.step)[2] / math.log(10)
        return found

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected first states, steps and emissions, one after another in one array."""
        states, classes = self.emission.shape
        start, step, emission = np.zeros(states), np.zeros((states, states)), np.zeros((states, classes))
        chances = np.ascontiguousarray(self.emission.T)
        for _, seen, layout in self.chunks(sequences):
            marginals, moves, _ = forward_backward(chances[seen], layout, self.start, self.step)
            start += marginals[: layout.first[1]].sum(axis=0)
            step += moves
            for state in range(states):
                emission[state] += np.bincount(seen, weights=marginals[:, state], minlength=classes)
        return np.concatenate([start, step.ravel(), emission.ravel()])


def _sequences(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(c, dtype="<u2") for c in batch["classes"]]


def train(encoded: DataFrame, classes: int, states: int = STATES, passes: int = PASSES) -> HiddenMarkovModel:
    """Baum-Welch over all documents of ``encoded`` that are not held out."""
    training = encoded.where("not held_out")
    share = SAMPLE_DOCUMENTS / max(SAMPLE_DOCUMENTS, training.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(s, return_counts=True) for s in _sequences(batch)]
            yield pd.DataFrame({"seen": [k.tobytes() for k, _ in found], "n": [n.astype(np.int64).tobytes() for _, n in found]})

    rows = training.where(drawn).select("classes").mapInPandas(count, "seen binary, n binary").toPandas()
    counts = np.zeros((len(rows), classes))
    for row, seen, n in zip(counts, rows["seen"], rows["n"], strict=True):
        row[np.frombuffer(seen, dtype="<u2")] = np.frombuffer(n, dtype=np.int64)
    model = HiddenMarkovModel.first(counts, states)
    for _ in range(passes):

        def expect(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            total = sum(model.expected_counts(_sequences(batch)) for batch in batches)
            if np.ndim(total):
                yield pd.DataFrame({"at": np.flatnonzero(total), "value": total[total != 0]})

        sums = training.select("classes").mapInPandas(expect, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros(states + states**2 + states * classes)
        total[sums["at"].to_numpy(np.int64)] = sums["value"]
        start, step, emission = np.split(total, [states, states + states**2])
        model = HiddenMarkovModel.from_counts(start, step.reshape(states, states), emission.reshape(states, classes))
    return model


def language_model_scores(docs: DataFrame, held_out: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word counts alone) and score
    (log10 probability by the model).  Words are split at ASCII white space,
    with A-Z as a-z; each text ends with one more token, which is all that a
    null or empty one has.
    """
    blocks = stored(_blocks(docs, held_out))
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    n = blocks.select(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    same_word = Window.partitionBy("word")
    counted = stored(
        words.select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
        .select("*", F.sum("n").over(same_word).alias("count"), F.min("block").over(same_word).alias("first_block"))
        .select(
            "block",
            "place",
            "count",
            F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(SPELLING_CLASSES)).cast("int").alias("spelling"),
            F.when(F.col("count") >= max(1.0, OWN_CLASS_SHARE * n), F.col("word")).alias("own"),
            (F.col("block") == F.col("first_block")).alias("counts_here"),
        )
    )
    vocabulary = counted.where("counts_here and count > 0")
    own = sorted(bytes(r["own"]) for r in vocabulary.where("own is not null").select("own").collect())
    sizes = np.ones(SPELLING_CLASSES)
    v = len(own)
    for r in vocabulary.where("own is null").groupBy("spelling").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["spelling"]] += r["n"] + r["v"]
        v += r["v"]
    totals = {"tokens": n, "words": v, "own": {w: i for i, w in enumerate(own)}, "class_sizes": sizes}
    encoded = stored(_encode(blocks, counted.drop("counts_here"), totals))
    model = train(encoded, len(own) + SPELLING_CLASSES, states, passes)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = batch["within_class"] + model.log10_likelihoods(_sequences(batch))
            yield batch.drop(columns=["within_class", "classes"]).assign(score=scores)

    return encoded.mapInPandas(score, SCORE_SCHEMA).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )

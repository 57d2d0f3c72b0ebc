"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features and those of the
lines next to it.  It learns from labelled documents: their lines first take
the document's label, then lines of bad documents that look good are relabelled
and the field is fitted again.  A document's quality is the mean probability
of its lines to be good, weighted by their length and fitted to the labels.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantwise.llm.chains import Layout, forward_backward
from grantwise.llm.corpus import labelled_sample
from grantwise.llm.logistic import fit_logistic

#: Labelled documents of each label that the field is fitted on, at most about this many.
SAMPLE_PER_LABEL = 1500
PASSES = 120

UPPER, LOWER, DIGIT, SPACE, SIGN = range(5)


def _kinds() -> np.ndarray:
    """Kind of each character up to the general punctuation block; letters without case count as lower."""
    by_category = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Cc": SPACE}
    found = [unicodedata.category(chr(c)) for c in range(0x2070)]
    return np.array([by_category.get(k, SIGN if k[0] in "PSC" else LOWER) for k in found], dtype=np.uint8)


KINDS = _kinds()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, length) of every line of a text that is not empty."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.where(codes < len(KINDS), KINDS[np.minimum(codes, len(KINDS) - 1)], LOWER)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    begins = np.append(0, ends[:-1] + 1)
    size = (ends - begins).astype(np.float64)
    own = [np.log1p(size) / 10]
    for kind in (UPPER, DIGIT, SPACE, SIGN):
        so_far = np.append(0, np.cumsum(kinds == kind))
        own.append((so_far[ends] - so_far[begins]) / np.maximum(size, 1))
    words = [line.split() for line in text.split("\n")]
    own.append(np.array([len(set(w)) / len(w) if w else 1.0 for w in words]))
    own.append(np.minimum(own[4] * 10, 1))
    own = np.stack(own, axis=1)
    edge = np.zeros((1, own.shape[1] + 1))
    known = np.column_stack([own, np.ones(len(own))])
    before, after = np.concatenate([edge, known[:-1]]), np.concatenate([known[1:], edge])
    return np.concatenate([known, before, after], axis=1), size


@dataclass
class LineField:
    """Weights of the fitted field and of the step from its marginals to a document's score."""

    weights: np.ndarray
    step: np.ndarray
    slope: float
    shift: float
    prior: float

    def good_share(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of the lines of each text to be good; NaN without text."""
        found = [line_features(t) for t in texts]
        lengths = np.array([len(size) for _, size in found], dtype=np.int64)
        if not len(lengths):
            return np.zeros(0)
        good = _marginals(np.concatenate([f for f, _ in found]), Layout.of(lengths), self.weights, self.step)[0]
        size = np.concatenate([size for _, size in found])
        begins = np.cumsum(lengths) - lengths
        total = np.add.reduceat(size, begins)
        with np.errstate(invalid="ignore"):
            return np.add.reduceat(good * size, begins) / total

    def scores(self, texts: list[str]) -> np.ndarray:
        share = self.good_share(texts)
        return np.where(np.isnan(share), self.prior, 1 / (1 + np.exp(-(self.slope * share + self.shift))))


def _marginals(x: np.ndarray, layout: Layout, weights: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of each line to be good, expected transitions)."""
    lean = np.clip(x @ weights, -30, 30)
    emission = layout.by_position(np.column_stack([np.exp(-lean / 2), np.exp(lean / 2)]))
    marginals, moves, _ = forward_backward(emission, layout, np.ones(2), np.exp(step))
    return marginals[layout.place, 1], moves


def fit_field(texts: list[str], labels: np.ndarray, prior: float | None = None) -> LineField:
    """Fit the field to documents labelled 1 (good) or 0 (bad).

    ``prior`` is the quality of a document without text, by default the share of good ones given.
    """
    found = [(line_features(t), y) for t, y in zip(texts, labels, strict=True) if t]
    if prior is None:
        prior = float(np.mean(labels)) if len(labels) else 0.5
    if not found or len({y for _, y in found}) < 2:
        width = len(line_features("a")[0][0])
        return LineField(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log((prior + 0.01) / (1.01 - prior))), prior)
    x, size = (np.concatenate([f[k] for f, _ in found]) for k in (0, 1))
    lengths = np.array([len(f[1]) for f, _ in found], dtype=np.int64)
    y = np.array([label for _, label in found], dtype=np.float64)
    layout, document = Layout.of(lengths), np.repeat(np.arange(len(lengths)), lengths)
    importance = 0.5 / np.where(y == 1, y.sum(), len(y) - y.sum())[document] / lengths[document]

    weights, step = np.zeros(x.shape[1]), np.zeros((2, 2))
    line_labels = y[document]
    same_document = document[1:] == document[:-1]
    for _ in range(2):
        speed = np.zeros_like(weights)
        seen = np.zeros((2, 2))
        np.add.at(seen, (line_labels[:-1][same_document].astype(int), line_labels[1:][same_document].astype(int)), 1)
        for _ in range(PASSES):
            good, moves = _marginals(x, layout, weights, step)
            slope = x.T @ ((line_labels - good) * importance) - 1e-4 * weights
            speed = 0.9 * speed + slope
            weights = weights + 10 * speed
            step = np.clip(step + 0.5 * ((seen - moves) / max(1, same_document.sum()) - 1e-3 * step), -2, 2)
        good = _marginals(x, layout, weights, step)[0]
        worst = np.minimum.reduceat(good, np.cumsum(lengths) - lengths)[document]
        line_labels = np.where(y[document] == 1, 1.0, ((good > 0.5) & (good > worst)).astype(np.float64))

    field = LineField(weights, step, 1.0, 0.0, prior)
    share = field.good_share([t for t in texts if t])
    kept = ~np.isnan(share)
    field.slope, field.shift = fit_logistic(share[kept], y[kept])
    return field


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> LineField:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) names."""
    sample = labelled_sample(docs, labels, per_label).select("text", "label").toPandas()
    good = labels.agg(F.avg("label")).first()[0]  # of all labelled documents: the sample has as many bad ones
    return fit_field([t or "" for t in sample["text"]], sample["label"].to_numpy(np.float64), good)


def quality_score(text: Column, model: LineField) -> Column:
    """Quality from 0 to 1; a null or empty text gets the share of good documents among the labelled ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        whole = [t or "" for t in texts]
        return pd.Series(np.concatenate([model.scores(whole[i : i + 500]) for i in range(0, len(whole), 500)] or [np.zeros(0)]))

    return score(text)


def drop_low_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """``docs`` without the rows whose quality is below one half."""
    return docs.where(quality_score(F.col("text"), model) >= 0.5)

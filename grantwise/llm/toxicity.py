"""Toxicity from class-conditional Kneser-Ney models.

One model is learned from words of toxic documents, one from words of ordinary
ones.  An expression is as toxic as the difference of its length-normalised
log-likelihoods under the two.  A word counts once for each different word
before it, so copies of one document do not make its words look usual in a
class.  Words that the sample does not know are scored by their characters;
there, both models back off to the same continuation counts, pooled over the
classes, so an expression that neither class knows well scores the same under
both.  A document is as toxic as its most toxic expression: a few insults in a
long text count in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantwise.llm.corpus import labelled_sample
from grantwise.llm.logistic import fit_logistic
from grantwise.llm.remembered import Remembered

#: Labelled documents of each label that the models are fitted on, at most about this many.
SAMPLE_PER_LABEL = 2000
#: Share of the sample that fits the curve from expression scores to probabilities.
CURVE_SHARE = 0.3
ORDER = 5
#: Up to this many characters, both classes share their counts.
SHARED_ORDER = 2
#: The largest discount: what a single document shows is left to the backoff.
DISCOUNT = 1.0
#: Discount of the counts of whole words, which already leave out repeated contexts.
WORD_DISCOUNT = 0.5
#: A word is known from this many different words before it, in both classes together.
KNOWN_FROM = 2
ALPHABET = 200
#: Expressions remembered at a time; bounds the memory of a task.
REMEMBERED = 500_000

EXPRESSION = re.compile(r"[^\W\d_]+")


def expressions(text: str | None) -> list[str]:
    return EXPRESSION.findall((text or "").lower())


def continuations(texts: Iterable[str | None]) -> Counter:
    """For each word, the number of different words before it (the start of a text is one)."""
    pairs = set()
    for text in texts:
        words = expressions(text)
        pairs.update(zip(["", *words], words, strict=False))
    return Counter(word for _, word in pairs)


def word_ratios(toxic: Counter, ordinary: Counter) -> dict[str, float]:
    """Log-likelihood ratio of each known word, from ``continuations`` of both classes.

    What the discount frees is shared equally by all words that either class has.
    """
    words = toxic + ordinary
    chances = []
    for counts in (toxic, ordinary):
        total, left = max(counts.total(), 1), WORD_DISCOUNT * max(len(counts), 1) / max(len(words), 1)
        chances.append(lambda word, counts=counts, total=total, left=left: (max(counts[word] - WORD_DISCOUNT, 0) + left) / total)
    return {w: math.log(chances[0](w) / chances[1](w)) for w, n in words.items() if n >= KNOWN_FROM}


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(level, rise) of the straight line nearest to ``y`` over ``x``; the identity if ``x`` does not vary."""
    spread = np.var(x) if len(x) else 0.0
    if not spread:
        return 0.0, 1.0
    rise = np.mean((x - x.mean()) * (y - y.mean())) / spread
    return float(y.mean() - rise * x.mean()), float(rise)


class CharacterModel:
    """Interpolated Kneser-Ney model of the characters of words, with marked word ends.

    ``following`` maps a context to (its count, its distinct continuations),
    ``seen`` an n-gram to its count; below the highest order the counts are
    numbers of distinct preceding characters.
    """

    def __init__(self, words: Counter):
        self.seen: Counter = Counter()
        for word, count in words.items():
            marked = f"\x02{word}\x03"
            for end in range(2, len(marked) + 1):
                self.seen[marked[max(0, end - ORDER) : end]] += count
        for size in range(ORDER, 1, -1):
            for gram in [g for g in self.seen if len(g) == size]:
                self.seen[gram[1:]] += 1
        following: defaultdict = defaultdict(lambda: [0, 0])
        for gram, count in self.seen.items():
            context = following[gram[:-1]]
            context[0] += count
            context[1] += 1
        self.following = {k: tuple(v) for k, v in following.items()}

    def chance(self, gram: str, lower: float) -> float:
        """Probability of the last character after the others, given that after one fewer."""
        total, distinct = self.following.get(gram[:-1], (0, 0))
        if not total:
            return lower
        return (max(self.seen.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * distinct * lower) / total

    def left(self, context: str) -> float:
        """What a context leaves to characters never seen after it."""
        total, distinct = self.following.get(context, (0, 0))
        return DISCOUNT * distinct / total if total else 1.0


class ToxicityModel:
    """Log-likelihood ratios of the class models, and the curve from the worst expression to a probability.

    ``words`` has those of known words.  For the characters of others, ``ratio``
    has the n-grams that either class has seen.  Any other n-gram has the ratio of
    the one without its first character plus ``backoff``, the ratio of what the
    classes' contexts leave to shorter n-grams.  ``level`` and ``rise`` put what
    characters tell on the scale of known words.
    """

    def __init__(self, toxic: list[str | None], ordinary: list[str | None]):
        self.words = word_ratios(continuations(toxic), continuations(ordinary))
        # Each text counts once for each of its words.
        toxic, ordinary = (Counter(w for text in texts for w in set(expressions(text))) for texts in (toxic, ordinary))
        classes, shared = (CharacterModel(toxic), CharacterModel(ordinary)), CharacterModel(toxic + ordinary)
        chances: dict[str, tuple[float, float]] = {}
        for gram in sorted({*classes[0].seen, *classes[1].seen}, key=len):
            lower = chances.get(gram[1:], (1 / ALPHABET,) * 2)
            models = (shared, shared) if len(gram) <= SHARED_ORDER else classes
            chances[gram] = tuple(m.chance(gram, c) for m, c in zip(models, lower, strict=True))
        self.ratio = {g: math.log(t / o) for g, (t, o) in chances.items() if len(g) > SHARED_ORDER}
        contexts = {g[:-1] for g in self.ratio}
        self.backoff = {c: math.log(classes[0].left(c) / classes[1].left(c)) for c in contexts}
        # Known words show how much the characters of a word tell about it.
        self.level, self.rise = fit_line(np.array([self.excess(w) for w in self.words]), np.array([*self.words.values()]))
        self.slope, self.shift = 0.0, 0.0

    def excess(self, word: str) -> float:
        """Length-normalised log-likelihood as a toxic expression, less that as an ordinary one."""
        marked, total = f"\x02{word}\x03", 0.0
        ratio, backoff = self.ratio, self.backoff
        for end in range(SHARED_ORDER + 1, len(marked) + 1):
            gram = marked[max(0, end - ORDER) : end]
            while len(gram) > SHARED_ORDER:
                known = ratio.get(gram)
                if known is not None:
                    total += known
                    break
                total += backoff.get(gram[:-1], 0.0)
                gram = gram[1:]
        return total / (len(word) + 1)

    def toxicity(self, word: str) -> float:
        known = self.words.get(word)
        return self.level + self.rise * self.excess(word) if known is None else known

    def worst(self, texts: Iterable[str | None]) -> np.ndarray:
        """Score of the most toxic expression of each text; 0 without expressions."""
        known = Remembered(self.toxicity)
        found = []
        for text in texts:
            if len(known) > REMEMBERED:
                known.clear()
            found.append(max(map(known.__getitem__, expressions(text)), default=0.0))
        return np.array(found)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -30, 30)))


def fit_toxicity(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Fit to texts labelled 1 (toxic) or 0.

    The curve is fitted to texts that a first model has not seen; the model returned has seen all.
    """
    for_curve = np.random.default_rng(0).random(len(texts)) < CURVE_SHARE

    def model(chosen: np.ndarray) -> ToxicityModel:
        return ToxicityModel(*([t for t, label, c in zip(texts, labels, chosen, strict=True) if c and label == k] for k in (1, 0)))

    first, whole = model(~for_curve), model(np.ones(len(texts), bool))
    worst = first.worst(t for t, c in zip(texts, for_curve, strict=True) if c)
    whole.slope, whole.shift = fit_logistic(worst, labels[for_curve], penalty=1e-4)
    return whole


def toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) names."""
    sample = labelled_sample(docs, labels, per_label).select("text", "label").orderBy("doc_id").toPandas()
    return fit_toxicity([t or None for t in sample["text"]], sample["label"].to_numpy(np.int64))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1; a text without letters scores like its mildest possible neighbour, near 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(t or None for t in texts))

    return score(text)

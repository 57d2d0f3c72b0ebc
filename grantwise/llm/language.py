"""Language identification that looks up whole words first.

A word seen in training scores by its log frequency in each language.  An
unseen word falls back to its character n-grams, the longest length of which
any is known, then ever shorter ones.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantwise.llm.corpus import labelled_sample
from grantwise.llm.remembered import Remembered

#: Documents of each language that the frequencies are taken from, at most about this many.
SAMPLE_PER_LANGUAGE = 1000
LONGEST_GRAM = 5
#: A word counts as known if it was seen at least this often.
KNOWN_WORD = 3
REMEMBERED = 500_000
UNDETERMINED = "und"

WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _log_shares(counts: list[Counter], least: int) -> dict[str, list[float]]:
    """Log frequency in each language of everything seen ``least`` times or more."""
    keys = [k for k, n in sum(counts, Counter()).items() if n >= least]
    table = np.array([[c[k] for c in counts] for k in keys], dtype=np.float64).reshape(-1, len(counts)) + 0.1
    totals = np.array([sum(c.values()) for c in counts]) + 0.1 * (len(keys) + 1)
    return dict(zip(keys, np.log(table / totals).tolist(), strict=True))


class LanguageModel:
    """Log frequencies per language of words and of character n-grams of each length."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        self.languages = sorted(set(languages))
        words = {code: Counter() for code in self.languages}
        for text, code in zip(texts, languages, strict=True):
            words[code].update(_words(text))
        counts = list(words.values())
        self.words = _log_shares(counts, KNOWN_WORD) if counts else {}
        self.grams = {}
        for size in range(LONGEST_GRAM, 0, -1):
            of_size = [Counter() for _ in counts]
            for found, seen in zip(of_size, counts, strict=True):
                for word, n in seen.items():
                    for gram in _grams(word, size):
                        found[gram] += n
            self.grams[size] = _log_shares(of_size, KNOWN_WORD) if counts else {}

    def word_score(self, word: str) -> list[float]:
        known = self.words.get(word)
        if known is not None:
            return known
        for size, table in self.grams.items():
            found = [table[g] for g in _grams(word, size) if g in table]
            if found:
                return [sum(scores) / len(found) for scores in zip(*found, strict=True)]
        return [0.0] * len(self.languages)

    def predict(self, texts: Iterator[str | None]) -> tuple[list[str], list[float]]:
        """(language, its probability) of each text."""
        codes, scores = [], []
        table = array("f")  # the scores of every known word, one after another

        def number(word: str) -> int:
            table.extend(self.word_score(word))
            return len(known)

        known = Remembered(number)
        for text in texts:
            if len(known) > REMEMBERED:
                known.clear()
                del table[:]
            if not self.languages or not any(map(str.isalpha, text or "")):
                codes.append(UNDETERMINED)
                scores.append(0.0)
                continue
            at = np.fromiter(map(known.__getitem__, _words(text)), dtype=np.int64)
            total = np.frombuffer(table, dtype=np.float32).reshape(len(known), -1)[at].sum(axis=0, dtype=np.float64)
            chances = np.exp(total - total.max())
            best = int(np.argmax(chances))
            codes.append(self.languages[best])
            scores.append(float(chances[best] / chances.sum()))
        return codes, scores


def language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from a bounded sample of ``docs`` (doc_id, text, lang) for each language that is not null."""
    labels = docs.where(F.col("lang").isNotNull()).groupBy("doc_id").agg(F.min("lang").alias("label"))
    sample = labelled_sample(docs, labels, per_language).select("text", "label").toPandas()
    return LanguageModel([t or None for t in sample["text"]], list(sample["label"]))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score); ``und`` with score 0 for a null text or one without a letter."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            codes, scores = model.predict(t or None for t in texts)
            yield pd.DataFrame({"lang": codes, "score": scores})

    return predict(text)

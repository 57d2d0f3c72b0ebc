"""Finding benchmark passages in documents, also with some characters changed.

A copy of a passage of m characters with at most k edits still shares at least
m - q + 1 - k * q of its character q-grams with the passage, all on diagonals
(place in the document less place in the passage) that lie k apart at most.
So q-gram matches are counted in overlapping bands of diagonals, regions with
fewer matches than that are ruled out, and the rest are verified by aligning
the whole passage within the band.

Case and the amount of white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Edits that a copy may have, as a share of the passage's length. Below 1 / Q, else matches prove nothing.
EDIT_SHARE = 0.08
#: Passages are looked for in blocks of so many characters, one pass over the documents each.
BLOCK_CHARS = 10_000_000
#: Characters of documents examined at once.
CHUNK_CHARS = 400_000

LEAK_SCHEMA = "doc_id long, item_id long, start long, stop long, edits int"
LEAK_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q = 8 characters from each place on, by doubling the length three times."""
    hashes, size = codes.astype(np.uint64) + np.uint64(1), 1
    while size < Q:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        hashes = hashes[:-size] * factor + hashes[size:] if len(hashes) > size else hashes[:0]
        size *= 2
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def alignment(passage: np.ndarray, text: np.ndarray, first: int, width: int, most: int) -> tuple[int, int] | None:
    """(edits, end in ``text``) of the best copy of the whole passage on diagonals ``first`` to ``first + width``.

    None if every copy there needs more than ``most`` edits.
    """
    far = most + 1
    diagonals = np.arange(first, first + width + 1)
    steps = np.arange(width + 1)
    padded = np.concatenate([np.zeros(max(0, -first) + 1, np.uint32), text, np.zeros(len(passage) + width + max(0, first) + 1, np.uint32)])
    shift = max(0, -first) + 1
    edits = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    for i, letter in enumerate(passage):
        at = i + first + shift
        now = edits + (padded[at : at + width + 1] != letter)
        now[:-1] = np.minimum(now[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(now - steps) + steps
        if edits.min() > most:
            return None
    ends = diagonals + len(passage)
    edits = np.where((ends >= 0) & (ends <= len(text)), edits, far)
    best = int(np.argmin(edits))
    return (int(edits[best]), int(ends[best])) if edits[best] <= most else None


@dataclass
class PassageIndex:
    """Where each q-gram occurs in a bounded block of passages; shorter ones are looked for as whole words."""

    items: list[int]
    passages: list[np.ndarray]

    def __post_init__(self) -> None:
        lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.budget = (lengths * EDIT_SHARE).astype(np.int64)
        self.least = np.maximum(1, lengths - Q + 1 - self.budget * Q)
        hashes = [_gram_hashes(p) for p in self.passages]
        grams = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.passage = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes] or [np.zeros(0, np.int32)])[order]
        self.grams, self.begin = np.unique(grams[order], return_index=True)
        self.begin = np.append(self.begin, len(grams))
        # A table of first bits, mostly empty, in which most of a text's q-grams are not found.
        self.unused_bits = np.uint64(64 - max(22, len(self.grams).bit_length() + 2))
        self.maybe = np.zeros(1 << (64 - int(self.unused_bits)), dtype=bool)
        self.maybe[self.grams >> self.unused_bits] = True
        self.longest = int(lengths.max(initial=0))
        self.short = [(i, f" {p.tobytes().decode('utf-32-le', 'surrogatepass')} ") for i, p in enumerate(self.passages) if len(p) < Q]

    def regions(self, codes: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Rows (document, passage, first diagonal) of the bands with enough matches."""
        hashes = _gram_hashes(codes)
        at = np.flatnonzero(self.maybe[hashes >> self.unused_bits])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[gram] == hashes[at] if len(self.grams) else np.zeros(0, bool)
        at, gram = at[same], gram[same]
        times = self.begin[gram + 1] - self.begin[gram]
        total = int(times.sum())
        entry = np.arange(total) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.begin[gram], times)
        at, passage = np.repeat(at, times), self.passage[entry]
        band = (at - self.place[entry] + self.longest) // (self.budget[passage] + 1)
        pairs, pair = np.unique(document[at].astype(np.int64) * len(self.passages) + passage, return_inverse=True)
        bands, matches = np.unique((pair.astype(np.int64) << 32) | band, return_counts=True)
        following = np.searchsorted(bands, bands + 1)
        next_matches = np.where(
            (following < len(bands)) & (bands[np.minimum(following, len(bands) - 1)] == bands + 1) if len(bands) else False,
            matches[np.minimum(following, len(bands) - 1)] if len(bands) else 0,
            0,
        )
        found, total = pairs[bands >> 32], matches + next_matches
        passage = found % len(self.passages)
        enough = total >= self.least[passage]
        diagonal = (bands & 0xFFFFFFFF) * (self.budget[passage] + 1) - self.longest
        return np.column_stack([found // len(self.passages), passage, diagonal])[enough]

    def leaks(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, passage number, start, stop, edits) of the best copy of each passage in each text."""
        codes = [_codes(t) for t in texts]
        begins = np.cumsum([0, *[len(c) + 1 for c in codes]])
        joined = np.zeros(begins[-1], dtype=np.uint32)
        for begin, c in zip(begins, codes, strict=False):
            joined[begin : begin + len(c)] = c
        document = np.repeat(np.arange(len(codes)), np.diff(begins))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, passage, diagonal in self.regions(joined, document).tolist():
            budget, known = int(self.budget[passage]), best.get((text, passage))
            if known and known[0] == 0:
                continue
            found = alignment(self.passages[passage], codes[text], diagonal - int(begins[text]) - budget, 4 * budget + 2, budget)
            if found and (not known or found[0] < known[0]):
                best[text, passage] = (found[0], max(0, found[1] - len(self.passages[passage])), found[1])
        for p, words in self.short:
            for t, text in enumerate(texts):
                start = f" {text} ".find(words)
                if start >= 0:
                    best[t, p] = (0, start, start + len(words) - 2)
        return [(t, p, start, stop, edits) for (t, p), (edits, start, stop) in best.items()]


def _passage_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The passages in blocks of bounded size, read one after another."""
    items, passages, size = [], [], 0
    rows = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator()
    for row in rows:
        codes = _codes(normalised(row["text"]))
        if not len(codes):
            continue
        items.append(row["item_id"])
        passages.append(codes)
        size += len(codes)
        if size >= BLOCK_CHARS:
            yield PassageIndex(items, passages)
            items, passages, size = [], [], 0
    if items:
        yield PassageIndex(items, passages)


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield begin, texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) found in ``docs`` (doc_id, text).

    One row per document and passage: the best copy's ``start`` and ``stop`` in
    the document with single spaces, and its number of edits.  Documents
    without a passage have no row.  Passages of fewer than eight characters are
    found where they are whole words, unchanged; null and empty ones match nothing.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for block in _passage_blocks(benchmark):
        index = spark.sparkContext.broadcast(vars(block))  # plain arrays, which executors can read without this package

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            block = PassageIndex.__new__(PassageIndex)
            vars(block).update(index.value)
            for batch in batches:
                ids, texts = batch["doc_id"].to_pylist(), [normalised(t.as_py()) for t in batch["text"]]
                for begin, chunk in _chunks(texts):
                    leaks = [(ids[begin + t], block.items[p], *rest) for t, p, *rest in block.leaks(chunk)]
                    columns = [pa.array(c, k) for c, k in zip(zip(*leaks), LEAK_TYPES)] if leaks else [pa.array([], k) for k in LEAK_TYPES]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "stop", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(find, LEAK_SCHEMA))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaked = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)

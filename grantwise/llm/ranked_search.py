"""Ranked full-text search that skips documents by bounds on pairs of terms.

A document's score sums, over a query's terms, the term's weight times a
saturating function of its frequency (its impact).  The index is cut into
shards of documents; each holds its postings, every term's greatest impact and,
for pairs of its most frequent terms, the greatest *joint* impact found in the
intersection of their postings.

A search goes through the terms from the greatest impact down.  Once what the
remaining terms could add stays below the score of the last wanted hit, no new
document is looked at, and those already met drop out as soon as they cannot
reach it.  Two frequent terms rarely peak in one document, so their joint
maximum is lower than the sum of their own: bounding the remaining terms in
pairs ends the search for new documents earlier.  All bounds are exact, so the
hits are those of a full scan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwise.llm.corpus import stored

TOP = 20
#: Queries answered in one pass over the index.
QUERIES_AT_ONCE = 10_000
#: Limits of a shard, which bound a task's memory.
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 15, 1 << 21
#: Terms of a shard, the most frequent ones, whose pairs are indexed.
PAIRED_TERMS = 48
#: Documents kept of each intersection, those with the greatest joint impact; a search starts from them.
PAIR_HEAD = 32
#: Bytes of a text that are cut into terms at once.
PIECE = 1 << 20
#: Stands for a missing document id, so that it comes last among equal scores.
NO_ID = (1 << 63) - 1

#: Every byte that ends a term becomes a space, A-Z become a-z; letters outside ASCII stay.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def count_terms(text: str | None) -> Counter:
    """How often each term (UTF-8) occurs: runs of letters, digits and characters outside ASCII, A-Z as a-z."""
    folded = (text or "").encode().translate(FOLD)
    counts, first = Counter(), 0
    while first < len(folded):
        end = folded.find(b" ", first + PIECE)
        end = len(folded) if end < 0 else end
        counts.update(folded[first:end].split())
        first = end
    return counts


def term_weight(documents: int, holding: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def saturated(frequency: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What frequencies count in documents with ``length`` terms, of ``documents`` that have ``terms`` in all."""
    norm = 100 - 25 + (25 * length * documents) // terms
    return (1_000_000_000 * frequency) // (1000 * frequency + 12 * norm)


# --- the index ------------------------------------------------------------------

COUNTED_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
SHARD_SCHEMA = "doc_ids binary, terms binary, ends binary, docs binary, impacts binary, pairs binary, joint binary, heads binary"


def _counter(vocabulary: dict[bytes, int]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                found = count_terms(text.as_py())
                lengths.append(found.total())
                asked = found.keys() & vocabulary.keys()
                terms += [vocabulary[t] for t in asked]
                counts += [found[t] for t in asked]
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    return count


def joint_maxima(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, greatest joint impact, documents with the greatest ones) for all pairs of ``rows`` (term by document).

    Impacts are positive where a document holds the term.  Pairs that never
    meet have joint impact 0; short intersections are filled up with -1.
    """
    pairs, best, heads = [], [], []
    for i in range(len(rows)):
        both = np.where((rows[i] > 0) & (rows[i + 1 :] > 0), rows[i] + rows[i + 1 :], 0)
        for j, joint in enumerate(both, start=i + 1):
            head = np.argpartition(joint, -PAIR_HEAD)[-PAIR_HEAD:] if len(joint) > PAIR_HEAD else np.arange(len(joint))
            head = np.where(joint[head] > 0, head, -1)
            pairs.append((i, j))
            best.append(joint.max(initial=0))
            heads.append(np.pad(head, (0, PAIR_HEAD - len(head)), constant_values=-1))
    return (
        np.array(pairs, dtype=np.int32).reshape(-1, 2), np.array(best, dtype=np.int64),
        np.array(heads, dtype=np.int32).reshape(-1, PAIR_HEAD),
    )


def build_shard(doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> dict[str, bytes]:
    """One shard from its postings: document (its place in ``doc_ids``), term and impact."""
    order = np.lexsort((docs, terms))
    docs, impacts = docs[order].astype(np.int32), impacts[order]
    held, sizes = np.unique(terms, return_counts=True)
    ends = np.cumsum(sizes)
    frequent = np.sort(np.argsort(-sizes, kind="stable")[:PAIRED_TERMS])
    rows = np.zeros((len(frequent), len(doc_ids)), dtype=np.int64)
    for row, t in zip(rows, frequent):
        row[docs[ends[t] - sizes[t] : ends[t]]] = impacts[ends[t] - sizes[t] : ends[t]]
    pairs, joint, heads = joint_maxima(rows)
    arrays = {
        "doc_ids": doc_ids, "terms": held.astype(np.int32), "ends": ends, "docs": docs, "impacts": impacts,
        "pairs": held[frequent].astype(np.int32)[pairs], "joint": joint, "heads": heads,
    }
    return {name: a.tobytes() for name, a in arrays.items()}


def _builder(weights: np.ndarray, documents: int, all_terms: int) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def shard() -> pa.RecordBatch:
            ids, docs, terms, impacts = (np.concatenate(part) for part in zip(*held))
            docs = docs + np.repeat(np.cumsum([0, *[len(h[0]) for h in held[:-1]]]), [len(h[1]) for h in held])
            held.clear()
            return pa.RecordBatch.from_pylist([build_shard(ids, docs, terms, impacts)])

        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                per_doc = part.column("terms").value_lengths().to_numpy()
                terms = part.column("terms").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                lengths = np.repeat(part.column("length").to_numpy(), per_doc)
                impacts = weights[terms] * saturated(counts, lengths, documents, all_terms)
                held.append((ids, np.repeat(np.arange(len(ids)), per_doc), terms, impacts))
                size += len(terms)
                if size >= SHARD_POSTINGS or sum(len(h[0]) for h in held) + 1000 > SHARD_DOCUMENTS:
                    yield shard()
                    size = 0
        if held:
            yield shard()

    return build


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards over all ``docs`` (doc_id, text) with the postings of the terms in ``vocabulary`` (term to number).

    Weights and lengths count all documents that have terms, whichever these are.
    """
    counted = stored(docs.select("doc_id", "text").mapInArrow(_counter(vocabulary), COUNTED_SCHEMA).where("length > 0"))
    totals = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, documents in holding.toLocalIterator():  # at most one row per term of the vocabulary
        weights[term] = term_weight(totals["documents"], documents)
    return stored(counted.mapInArrow(_builder(weights, totals["documents"], totals["terms"]), SHARD_SCHEMA))


# --- searching ------------------------------------------------------------------


class Shard:
    """One shard of the index, ready to be searched."""

    def __init__(self, row: dict[str, bytes]):
        kinds = {"terms": np.int32, "docs": np.int32, "pairs": np.int32, "heads": np.int32}
        a = {name: np.frombuffer(data, dtype=kinds.get(name, np.int64)) for name, data in row.items()}
        self.doc_ids, self.docs, self.impacts = a["doc_ids"], a["docs"], a["impacts"]
        starts = [0, *a["ends"][:-1].tolist()]
        self.span = dict(zip(a["terms"].tolist(), zip(starts, a["ends"].tolist())))
        greatest = np.maximum.reduceat(self.impacts, starts) if len(self.impacts) else self.impacts
        self.greatest = dict(zip(a["terms"].tolist(), greatest.tolist()))
        pairs = [tuple(p) for p in a["pairs"].reshape(-1, 2).tolist()]
        self.joint = dict(zip(pairs, a["joint"].tolist()))
        self.heads = dict(zip(pairs, a["heads"].reshape(-1, PAIR_HEAD)))
        self.paired = {t for p in pairs for t in p}

    def bounds(self, terms: list[tuple[int, int]]) -> list[int]:
        """For each place in ``terms`` (term, times asked), the most that it and all later ones add to any document.

        Each term is joined with the later, still single one whose joint maximum
        saves most.  A document with both gets at most the joint maximum for each
        time both are asked; one with a single term at most that term's own.
        """
        bound, single, found = 0, {}, [0]
        for term, times in reversed(terms):
            own = times * self.greatest[term]
            partner, saved = None, 0
            if term in self.paired:
                for other, (again, others_own) in single.items():
                    both = min(times, again)
                    together = (
                        both * self.joint[min(term, other), max(term, other)]
                        + (times - both) * self.greatest[term] + (again - both) * self.greatest[other]
                    )
                    saving = own + others_own - max(together, own, others_own)
                    if saving > saved:
                        partner, saved = other, saving
                if partner is None:
                    single[term] = (times, own)
                else:
                    del single[partner]
            bound += own - saved
            found.append(bound)
        return found[::-1]

    def add(self, term: int, times: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Add the term's impacts to the ``scores`` of the sorted ``docs``."""
        first, end = self.span[term]
        held = self.docs[first:end]
        places = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        scores += np.where(held[places] == docs, times * self.impacts[first:end][places], 0)

    def start(self, terms: list[tuple[int, int]], top: int) -> int:
        """A score that ``top`` documents reach: those at the head of the best intersection, scored in full."""
        asked = sorted(t for t, _ in terms if t in self.paired)
        pairs = [(self.joint[a, b], a, b) for i, a in enumerate(asked) for b in asked[i + 1 :]]
        if not pairs:
            return 0
        docs = np.sort(self.heads[max(pairs)[1:]])
        docs = docs[docs >= 0]
        if len(docs) < top:
            return 0
        scores = np.zeros(len(docs), dtype=np.int64)
        for term, times in terms:
            self.add(term, times, docs, scores)
        return int(np.partition(scores, -top)[-top])

    def search(self, query: dict[int, int], top: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the ``top`` best documents, without some of those that score below ``least``."""
        terms = [(t, n) for t, n in query.items() if self.greatest.get(t, 0) > 0]
        terms.sort(key=lambda t: -t[1] * self.greatest[t[0]])
        left = self.bounds(terms)
        least = least or self.start(terms, top)
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        done = 0
        while done < len(terms) and left[done] >= max(least, 1):  # a document not met yet could still be a hit
            (first, end), times = self.span[terms[done][0]], terms[done][1]
            scores[self.docs[first:end]] += times * self.impacts[first:end]
            done += 1
        docs = np.flatnonzero(scores + left[done] * (scores > 0) >= max(least, 1))
        scores = scores[docs]
        for place in range(done, len(terms)):
            self.add(*terms[place], docs, scores)
            hopeful = scores + left[place + 1] >= least
            if not hopeful.all():
                docs, scores = docs[hopeful], scores[hopeful]
        return best_of(self.doc_ids[docs], scores, top)


def best_of(doc_ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores, equal ones by ascending id."""
    if len(scores) > top:
        enough = scores >= np.partition(scores, -top)[-top]
        doc_ids, scores = doc_ids[enough], scores[enough]
    order = np.lexsort((doc_ids, -scores))[:top]
    return doc_ids[order], scores[order]


def _searcher(queries: list[dict[int, int]], top: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        hits = [(nothing, nothing)] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                for q, query in enumerate(queries):
                    ids, scores = hits[q]
                    least = int(scores[-1]) if len(scores) == top else 0
                    more_ids, more = shard.search(query, top, least)
                    hits[q] = best_of(np.concatenate([ids, more_ids]), np.concatenate([scores, more]), top)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(queries)), [len(h[0]) for h in hits]), pa.int64()),
                pa.array(np.concatenate([h[0] for h in hits] or [nothing]), pa.int64()),
                pa.array(np.concatenate([h[1] for h in hits] or [nothing]), pa.int64()),
            ],
            ["query", "doc_id", "score"],
        )

    return search


def rank_documents(queries: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for every row of ``queries`` (item_id, text).

    Returns item_id, rank, doc_id and score; fewer rows where fewer documents
    hold a term.  A term repeated in the query counts each time.  Null and empty
    texts match nothing and count nowhere.  Repeated documents are ranked once
    each, repeated queries answered once each.  Equal scores are ranked by
    ascending doc_id, a missing one last.  Queries are answered in blocks, so
    any number can be asked.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, -(-queries.count() // QUERIES_AT_ONCE))))
    blocks = [r[0] for r in queries.select(block.alias("block")).distinct().collect()]
    item_type = queries.schema["item_id"].dataType.simpleString()
    answered = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for b in blocks:
        asked = queries.where(block == b).select("item_id", "text").collect()
        counts = [count_terms(r["text"]) for r in asked]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        numbered = [{vocabulary[t]: n for t, n in c.items()} for c in counts]
        hits = build_index(docs, vocabulary).mapInArrow(_searcher(numbered, top), "query long, doc_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        items = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"query long, item_id {item_type}")
        ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        answered = answered.unionByName(
            ranked.join(F.broadcast(items), "query").select(
                "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
            )
        )
    return answered

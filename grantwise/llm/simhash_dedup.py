"""Near-duplicate detection on 64-bit SimHash fingerprints of word shingles.

Fingerprints are embedded as the bit counts of their 32 two-bit segments.  The
Manhattan distance of two such vectors is never more than the number of bits
in which the fingerprints differ, so it serves as a lower bound.  A grid join
finds the pairs that may be within it: the vector is cut into eight parts, and
two vectors at Manhattan distance d <= 4 agree exactly on at least four of
them, so they meet in a cell made of four agreeing parts.  What meets is then
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.llm.components import connected_components
from grantwise.llm.corpus import join_to_groups, rows_once, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

PARTS = 8
#: Every choice of the parts that still agree when MAX_BITS of them differ.
CELLS = np.array(list(combinations(range(PARTS), PARTS - MAX_BITS)))
#: For each byte, its four two-bit segments' bit counts as one number in base 3.
_BYTE = np.arange(256)
SEGMENT_COUNTS = sum(np.bitwise_count((_BYTE >> (2 * k)) & 3).astype(np.int64) * 3**k for k in range(4))

#: Runs of one cell up to this length are compared by shifting the whole column.
SHORT_RUN = 32
#: Shingles whose bits are counted at once; bounds the memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, min(n, start + CHUNK))],
            dtype=">u8",
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put each fingerprint into its cells of the grid."""
    for batch in batches:
        bits = batch["bits"].to_numpy(np.int64)
        for rows in np.array_split(bits, max(1, len(bits) // 20_000)):
            counts = SEGMENT_COUNTS[rows.view(np.uint8).reshape(-1, PARTS)]
            cell = np.zeros((len(rows), len(CELLS)), dtype=np.int64)
            for part in CELLS.T:
                cell = cell * 81 + counts[:, part]
            cell = cell * len(CELLS) + np.arange(len(CELLS))
            yield pd.DataFrame({"cell": cell.ravel(), "bits": np.repeat(rows, len(CELLS))})


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever links within ``max_bits`` connect, without listing all pairs.

    Each reached fingerprint is compared with those not reached yet, so a dense
    group is left after a few comparisons of the whole rest.
    """
    a, b = [], []
    rest, queue = bits, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = _differing_bits(rest, at) <= max_bits
        if near.any():
            reached = rest[near]
            a.append(np.full(len(reached), at))
            b.append(reached)
            queue.extend(reached)
            rest = rest[~near]
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def _links_in_runs(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> pd.DataFrame:
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    found = [_spanning_links(bits[s : s + n], max_bits) for s, n in zip(starts, sizes, strict=True) if n > SHORT_RUN] if (
        sizes.max(initial=0) > SHORT_RUN
    ) else []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    cell, bits = cell[short], bits[short]
    for shift in range(1, int(min(SHORT_RUN, sizes.max(initial=0)))):
        near = (cell[shift:] == cell[:-shift]) & (_differing_bits(bits[shift:], bits[:-shift]) <= max_bits)
        found.append((bits[:-shift][near], bits[shift:][near]))
    links = pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])}) if found else (
        pd.DataFrame({"a": [], "b": []}, dtype="int64")
    )
    return links.drop_duplicates()


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect the fingerprints in ``distinct`` (bits) as all links within ``max_bits`` do."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the grid finds links of up to {MAX_BITS} differing bits")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, bits = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy(np.int64)])
            bits = np.concatenate([bits, batch["bits"].to_numpy(np.int64)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            if whole:
                yield _links_in_runs(cell[:whole], bits[:whole], max_bits)
                cell, bits = cell[whole:], bits[whole:]
        if len(cell):
            yield _links_in_runs(cell, bits, max_bits)

    cells = distinct.select("bits").mapInPandas(_cells, "cell long, bits long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (hex), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, a document's own
    id if there is no smaller one.  Texts without words, null ones included,
    have fingerprint zero and are linked like any other.
    """
    marked = stored(fingerprints(docs, shingle_words))
    groups = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")))
    component = stored(connected_components(fingerprint_links(groups, max_bits)))
    linked = groups.join(component, groups["bits"] == component["node"], "left").select(
        "bits", "first_id", "group_size", F.coalesce("component", "bits").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(linked.join(smallest, "component").select("bits", "group_size", "component_id"))
    return join_to_groups(marked, named, "bits", marked.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each group of near duplicates.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    near = near_duplicates(docs, shingle_words, max_bits)
    dropped = near.where("doc_id <> component_id").select("doc_id").distinct()
    return rows_once(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)

"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizations of a text cover the same bytes.  Wherever a token of each
ends at the same byte, the text is cut and these two tokens are linked.  The
cuts are found by merging the two lists of token ends.  Instead of one text
after the other, all texts of a batch are merged in lockstep: a vector holds
each one's place in both lists, every step compares all current ends at once
and moves on where an end is not ahead, and texts that are through leave the
vector.  Long texts are merged in several stretches at the same time, so none
of them keeps the others' step count up.

How often two ids are linked in the whole corpus tells which id of one
vocabulary best stands for an id of the other.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwise.llm.corpus import stored

#: How the byte-level vocabulary cuts a text before merging: contractions, words, numbers, signs, white space.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the library's search for pieces.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: Bytes of text merged as one entry of the vector.
STRETCH = 2048
#: Bytes of text held as tokens at a time, which bounds a task's memory; a longer text is held alone.
GROUP_BYTES = 4 << 20
#: An id pair is one number: the id of A times this, plus the id of B.
PAIR_BASE = 1 << 20
#: Id pairs that hold at least this share of all links are joined by broadcast: at most 1 / share of them can.
FREQUENT_LINKS = 5e-6

ALIGNED_SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string,"
    " links array<struct<pair: long, times: int>>"
)


class Tokenizers:
    """The byte-level vocabulary A and the word-piece vocabulary B, with the bytes of every id."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.bytes_a = [token for token, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]

    def encode_a(self, text: str) -> list[int]:
        """Ids of A; white space of any length is one piece up to the character before the next word."""
        ids, first = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))
            ids += self.a.encode_ordinary(text[first : run.start()]) + self.a._encode_single_piece(text[run.start() : end])
            first = end
        return ids + self.a.encode_ordinary(text[first:])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for the text after a space; none if it is empty or either loses a byte of it."""
        nothing = np.zeros(0, dtype=np.int32)
        if not text:
            return nothing, nothing
        whole = b" " + text.encode()
        a, b = self.encode_a(" " + text), self.b.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return nothing, nothing
        return np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists of ends that hold the same end, merged in lockstep by stretches of the range."""
    if not len(ends_a) or not len(ends_b):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    bounds = np.arange(0, int(ends_a[-1]) + stretch, stretch)
    at_a, at_b = np.searchsorted(ends_a, bounds, "right"), np.searchsorted(ends_b, bounds, "right")
    # The state: where each stretch stands in both lists, and where it stops.
    a, stop_a, b, stop_b = at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]
    found_a, found_b = [], []
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, stop_a, b, stop_b = a[going], stop_a[going], b[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        found_a.append(a[cut])
        found_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    found_a, found_b = np.concatenate(found_a), np.concatenate(found_b)
    order = np.argsort(found_a, kind="stable")
    return found_a[order], found_b[order]


def _written(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in the order in which groups are written, A before B, and whether each is the last of its side."""
    last_a, last_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order_a = np.arange(len(ids_a)) + np.concatenate([[0], cut_b + 1])[group_a]
    order_b = np.arange(len(ids_b)) + (cut_a + 1)[group_b]
    tokens, last = np.empty(len(ids_a) + len(ids_b), dtype=np.int64), np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    tokens[order_a], tokens[order_b] = ids_a, ids_b
    last[order_a], last[order_b] = last_a, 2 + last_b
    return tokens, last


def _aligner(folder: str) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(folder)
        size_a, size_b = (np.array([len(t) for t in side], dtype=np.int64) for side in (tools.bytes_a, tools.bytes_b))
        most = max(len(size_a), len(size_b))
        pair_range = PAIR_BASE * PAIR_BASE
        # How an id is written, by whether it is A's or B's and whether it ends its side of a group.
        names = [f"{i}{mark}" for mark in (",", "|", ",", ";") for i in range(most)]
        row = TaskContext.get().partitionId() << 40

        def aligned(doc_ids: list, tokens: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            nonlocal row
            n_a, n_b = (np.array([len(t[side]) for t in tokens], dtype=np.int64) for side in (0, 1))
            ids_a, ids_b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
            # Texts follow each other without gaps, so their ends ascend throughout and every text's last one is a cut.
            cut_a, cut_b = common_ends(np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b]))
            doc = np.repeat(np.arange(len(tokens)), n_a)[cut_a]
            order, last = _written(ids_a, ids_b, cut_a, cut_b)
            written = (order + most * last).tolist()
            ends = np.cumsum(n_a + n_b).tolist()
            digests = [
                hashlib.sha256("".join(map(names.__getitem__, written[first:end]))[:-1].encode()).hexdigest() if end > first else ""
                for first, end in zip([0, *ends], ends)
            ]
            linked, times = np.unique(doc * pair_range + ids_a[cut_a] * PAIR_BASE + ids_b[cut_b], return_counts=True)
            links = pa.StructArray.from_arrays([pa.array(linked % pair_range), pa.array(times.astype(np.int32))], ["pair", "times"])
            starts = np.searchsorted(linked, np.arange(len(tokens) + 1) * pair_range)
            rows = np.arange(row, row + len(tokens))
            row += len(tokens)
            columns = [
                rows, pa.array(doc_ids, pa.int64()), n_a, n_b, np.bincount(doc, minlength=len(tokens)), digests,
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links),
            ]
            names_of = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names_of)

        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                text = text.as_py()
                tokens.append(tools.encode(text))
                size += len(text or "") + 1
                if size >= GROUP_BYTES:  # at most 2**22 texts, whose numbers fit before a pair's 40 bits
                    yield aligned(doc_ids, tokens)
                    doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield aligned(doc_ids, tokens)

    return align


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies line up in every row of ``docs`` (doc_id, text).

    Returns row (a number of its own for each row), doc_id, n_a, n_b, n_groups,
    groups_sha256 over the groups' ids, and links: how often each pair of ids
    ends a group, as ``id of A * PAIR_BASE + id of B``.
    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens and an empty digest.  ``folder`` holds the tokenizer
    files, by default the one in ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return docs.select("doc_id", "text").mapInArrow(_aligner(folder), ALIGNED_SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) of every linked pair: its links in all documents, and whether no id of A has more with its id of B."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pair") % PAIR_BASE)
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def link_strengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs``, its alignment and how usual its links are in the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the
    most frequent of its B id, ties included), count_sum (the corpus-wide counts
    of all links) and groups_sha256; zeros for rows without tokens.  Repeated
    rows count and are returned once each.
    """
    aligned = stored(align_tokenizers(docs, folder))
    counts = stored(link_counts(aligned))
    total = counts.agg(F.sum("count")).first()[0] or 0
    # Most links are of a few frequent pairs; these are looked up where they are read and only the others are shuffled.
    is_frequent = F.col("count") >= FREQUENT_LINKS * total
    links = aligned.select("row", F.inline("links"))
    frequent = F.broadcast(counts.where(is_frequent))
    looked_up = links.join(frequent, "pair", "left")
    here = looked_up.where(F.col("count").isNotNull())
    others = looked_up.where(F.col("count").isNull()).drop("count", "best").join(counts.where(~is_frequent), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    strengths = here.select("row", "times", "count", "best").unionByName(others.select("row", "times", "count", "best"))
    return aligned.join(strengths.groupBy("row").agg(*sums), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


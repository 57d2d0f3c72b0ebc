"""Packing tokenised examples into training sequences under several limits at once.

Each example has a size in three dimensions: tokens, segments and loss-bearing
tokens.  A sequence is filled by taking, again and again, the example that
fits and has the largest dot product with the room left.  When nothing fits
any more, an example is cut to fill the gap, so only sequences that run out of
segments are padded.  What remains at the end of a task is written as
sequences whose lengths are powers of two, which need no padding.

Every task packs the rows it reads: nothing is shuffled, and no more than a
bounded pool of examples is held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.llm.tokens import Encoder, default_tokenizer

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
END_ID = 2
#: Examples from which the next one is chosen.
POOL = 512

PIECE_SCHEMA = "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Fills sequences from a pool of examples; ``pieces`` collects what was placed."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, sequence_base: int = 0):
        self.limits = np.array([tokens, segments, loss_tokens], dtype=np.float64)
        self.examples: list[tuple] = []  # (key, ids, loss mask, start of what is left)
        self.sizes = np.zeros((0, 3))
        self.pieces: list[tuple] = []  # (key, start, length, ids, tokens of the example, sequence, offset)
        self.sequence = sequence_base

    def add(self, examples: list[tuple]) -> None:
        """``examples``: (key, ids, loss mask or None if every token bears loss)."""
        self.examples += [(key, ids, loss, 0) for key, ids, loss in examples]
        sizes = [(len(ids), 1, len(ids) if loss is None else int(loss.sum())) for _, ids, loss in examples]
        self.sizes = np.concatenate([self.sizes, np.array(sizes, dtype=np.float64).reshape(-1, 3)])

    def _place(self, i: int, most: int, offset: int) -> np.ndarray:
        """Put up to ``most`` tokens of example ``i`` at ``offset``; return the size placed."""
        key, ids, loss, start = self.examples[i]
        stop = min(len(ids), start + most)
        self.pieces.append((key, start, stop - start, ids[start:stop], len(ids), self.sequence, offset))
        placed = np.array([stop - start, 1, stop - start if loss is None else int(loss[start:stop].sum())], dtype=np.float64)
        if stop < len(ids):
            self.examples[i] = (key, ids, loss, stop)
            self.sizes[i] -= placed - (0, 1, 0)
        else:
            last = self.examples.pop()
            if i < len(self.examples):
                self.examples[i] = last
                self.sizes[i] = self.sizes[-1]
            self.sizes = self.sizes[:-1]
        return placed

    def _cut(self, room: np.ndarray) -> tuple[int, int]:
        """An example to cut and the tokens of it that fill the room in tokens or loss-bearing tokens."""
        enough = np.flatnonzero(self.sizes[:, 0] >= room[0])
        i = int(enough[np.argmin(self.sizes[enough, 0])]) if len(enough) and room[1] == 1 else int(np.argmax(self.sizes[:, 0]))
        _, ids, loss, start = self.examples[i]
        if loss is None:
            return i, int(min(room[0], room[2]))
        bearing = np.cumsum(loss[start : start + int(room[0])])
        return i, int(np.searchsorted(bearing, room[2], side="right"))

    def fill(self, tokens: int | None = None) -> None:
        """Make one sequence of ``tokens`` (the limit by default) tokens, or fewer if the pool or the limits end it."""
        room, offset = self.limits.copy(), 0
        room[0] = tokens or room[0]
        while len(self.examples) and (room[:2] > 0).all():
            fits = np.flatnonzero((self.sizes <= room).all(axis=1)) if room[1] > 1 else ()
            if len(fits):
                chosen = int(fits[np.argmax((self.sizes[fits] / self.limits) @ (room / self.limits))])
                most = int(room[0])
            else:
                chosen, most = self._cut(room)
                if not most:
                    break
            placed = self._place(chosen, most, offset)
            room -= placed
            offset += int(placed[0])
        self.sequence += 1

    def finish(self) -> None:
        """Place all that is left; the last incomplete sequence becomes some with a power of two tokens."""
        while len(self.examples):
            left = int(self.sizes[:, 0].sum())
            self.fill(None if left >= self.limits[0] else 1 << (left.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int | None = None,
    end_id: int = END_ID,
    loss_spans: str | None = None,
) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text); one row per piece of a document.

    A document is its token ids and then ``end_id``, so an empty or null text
    has one token.  ``ids`` are the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document and ``offset`` in the sequence.
    Repeated rows are packed once each.

    ``loss_spans`` names a column of the text's parts that bear loss, an array of
    structs of their first character and the one after their last, counted from 0.
    The end token bears loss if a part reaches the text's end.  Without the column,
    or where it is null, all tokens do.
    """
    path = tokenizer or default_tokenizer()

    def example(encoder: Encoder, doc_id: int, text: str | None, spans: np.ndarray | None) -> tuple:
        ids = np.append(encoder.encode(text), np.uint16(end_id))
        if spans is None:
            return doc_id, ids, None
        spans = np.asarray(spans, dtype=np.int64).reshape(-1, 2)
        return doc_id, ids, np.append(encoder.within(text, spans), (spans[:, 1] >= len(text or "")).any())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        packer = Packer(sequence_tokens, max_segments, max_loss_tokens or sequence_tokens, TaskContext.get().partitionId() << 40)

        def placed() -> pd.DataFrame:
            rows = [(*p[:3], p[3].astype("<u4").tobytes(), *p[4:]) for p in packer.pieces]
            packer.pieces.clear()
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for first in range(0, len(batch), POOL):
                part = batch.iloc[first : first + POOL]
                packer.add([example(encoder, *row) for row in zip(part["doc_id"], part["text"], part["spans"], strict=True)])
                while len(packer.examples) > POOL:
                    packer.fill()
                yield placed()
        packer.finish()
        yield placed()
    spans = F.lit(None).cast("array<long>")
    if loss_spans:
        ends = F.transform(loss_spans, lambda s: F.array(*[s[c].cast("long") for c in docs.schema[loss_spans].dataType.elementType.names]))
        spans = F.flatten(ends)
    # Ids travel as text: next to a missing one, pandas would turn them into inexact numbers.
    source = docs.select(F.col("doc_id").cast("string"), "text", spans.alias("spans"))
    return source.mapInPandas(pack, PIECE_SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

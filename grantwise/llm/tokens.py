"""Token ids of whole texts from a public tokenizer file, fast enough for corpora.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its space-separated chunks in a row.  Each distinct
chunk is encoded once per task.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

from grantwise.llm.remembered import Remembered

#: Chunks of these characters are unchanged by Unicode composition, so lower-casing is all the normalising they need.
PLAIN = regex.compile(r"[\x21-\x7EÀ-įı-ɏ]+")
#: How the tokenizer cuts a chunk: contractions, words, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Chunks remembered at a time; bounds the memory of a task.
REMEMBERED = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_names() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class Encoder:
    """Encodes texts to unsigned 16-bit ids with the tokenizer stored at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer need more than 16 bits")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.names = _byte_names()
        self.chunks = Remembered(self._chunk)
        self.pieces = Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        named = piece if piece.isascii() else "".join(map(self.names.__getitem__, piece.encode()))
        return array("H", [t.id for t in self.tokenize(named)]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if not PLAIN.fullmatch(chunk) or any(s in chunk for s in self.special):
            return array("H", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        lower = chunk.lower()
        if lower.isalpha():
            return self.pieces[lower]
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(lower)))

    def within(self, text: str | None, spans: np.ndarray) -> np.ndarray:
        """Whether each token of ``text`` shares characters with one of the ``spans`` (first, end)."""
        places = np.array(self.tokenizer.encode(text or "", add_special_tokens=False).offsets, dtype=np.int64).reshape(-1, 2)
        found = np.zeros(len(places), dtype=bool)
        for first, end in spans:
            found |= (places[:, 0] < end) & (places[:, 1] > first)
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.pieces.clear()
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), dtype=np.uint16)

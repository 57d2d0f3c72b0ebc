"""Token alignment against a plain comparison of all token ends, with the tokenizers' own files."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from grantwise.llm import token_alignment

TEXTS = [
    None, "", " ", "  a  b ", "plain words and 12345 numbers, it's", "Straße — naïve, 日本語 😀 \x1c  end", "a▁b", "ﬁne\r\n\tx",
    "<|endoftext|> </s> <s> <0x41> <unk>", "a\x00b", "é   ﻿", "word " * 30_000, "ab" * 3000, "\n" * 5000 + "x",
    "x" + " " * 12_000 + "y\n" + "\n" * 12_000 + "z" + "\t " * 9000, "\u2003" * 11_000,
] + ["plain words and more words"] * 3


def byte_characters():
    """The character that the byte-level vocabulary writes for each byte, the other way round."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@pytest.fixture(scope="module")
def expected():
    """Per text: ids of A and B in groups, by looking for each end of A among all ends of B."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_characters()

    def ends(pieces):
        place, found = 0, []
        for piece in pieces:
            place += len(piece)
            found.append(place)
        return found

    def groups(text):
        if not text:
            return []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b
        ]
        if not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            return []
        end_a, end_b = ends(bytes_a), ends(bytes_b)
        cuts, out, i, j = sorted(set(end_a) & set(end_b)), [], 0, 0
        for cut in cuts:
            next_i, next_j = end_a.index(cut, i) + 1, end_b.index(cut, j) + 1
            out.append((ids_a[i:next_i], ids_b[j:next_j]))
            i, j = next_i, next_j
        return out

    return [groups(t) for t in TEXTS]


@pytest.mark.parametrize(("frequent", "group_bytes"), [(5e-6, 4 << 20), (0.05, 100), (2.0, 4 << 20)])
def test_equals_plain_comparison(spark, monkeypatch, expected, frequent, group_bytes):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", group_bytes)
    links = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    best = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    want = []
    for i, groups in enumerate(expected):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        counts = [(links[a[-1], b[-1]], b[-1]) for a, b in groups]
        want.append((
            i or None, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(n == best[b] for n, b in counts), sum(n for n, _ in counts), hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    docs = spark.createDataFrame([(i or None, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string")
    got = [tuple(r) for r in token_alignment.link_strengths(docs.repartition(3)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert token_alignment.link_strengths(spark.createDataFrame([], "doc_id long, text string")).collect() == []

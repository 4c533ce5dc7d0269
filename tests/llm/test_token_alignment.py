"""Aligned tokens against a plain version that compares all pairs of tokens of a text."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablework.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_letters():
    """The letter for each byte: itself where it can be seen, else the next free one from U+0100 on."""
    free = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(free)) for b in range(256)]


def spans(ids, spelt):
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(spelt(i))))
        at += len(spelt(i))
    return found


def plain_alignment(texts, files):
    b_side = sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    spelt = {c: bytes([b]) for b, c in enumerate(byte_letters())}

    def token_bytes(i):
        return b"".join(spelt[c] for c in tokenizer.id_to_token(i))

    def piece_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        a = spans(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, token_bytes)
        b = spans(b_side.encode(text or ""), piece_bytes)
        whole = (" " + (text or "")).encode()
        joined = [b"".join(of(i) for i, _, _ in side) for side, of in ((a, token_bytes), (b, piece_bytes))]
        if not text or joined != [whole, whole]:
            a, b = [], []
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            inside = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        rows.append([len(a), len(b), len(groups), len(links[-1]), ";".join(groups)])
    counts = Counter(pair for found in links for pair in found)
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    return [
        (*row[:4], sum(counts[i, j] == best[j] for i, j in found), sum(counts[pair] for pair in found), row[4])
        for row, found in zip(rows, links, strict=True)
    ]


TEXTS = ["Hello world, hello", None, "", " ", "a  b\n\n\tc", "ünï cödé 🎉 ▁x", "<|endoftext|> <s> </s> <0x41>", "the cat and the dog " * 40, "internationalisation of tokenisers", "x" * 500, "a" + " " * 3000 + "\n" * 3000 + "b"]


@pytest.mark.parametrize("run_links", [4_000_000, 50])
def test_alignment_matches_a_plain_version(spark, files, monkeypatch, run_links):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    texts = [*TEXTS, *[f"number {i} of the words {i * i}" for i in range(300)]]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    got = {r.doc_id or 0: tuple(r)[1:] for r in token_alignment.align_texts(docs, *files).collect()}
    assert got == dict(enumerate(plain_alignment(texts, files)))


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_texts(docs, *files).count() == 0

"""Token alignment against a plain version that walks over one text at a time."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import alignment

# Made up for the test: prose, repeats, odd spacing, scripts, special-token strings and text that U+2581 makes ambiguous.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.", "the the the the",
    "Überraschung, niño: l'été 2024!\n\n  indented\tline  ", "<|endoftext|> and <s> are plain text</s>", "数据 αβγ 🙂🙂 ​", "▁ stands alone",
    " ", "\n", "", None, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab", "x" * 5000 + " 1234567890" * 300, "\x00\x1f don't we'll",
]


def tokens(folder: str, text: str | None):
    """(id, bytes) of both tokenizers, or nothing where one doesn't spell the text back."""
    if not text:
        return [], []
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
        for i in second.encode(text) for p in [second.id_to_piece(i)]
    ]
    whole = (" " + text).encode()
    return (a, b) if all(b"".join(t for _, t in side) == whole for side in (a, b)) else ([], [])


def expected(folder: str, texts: list[str | None]) -> list[tuple]:
    groups = []
    for text in texts:
        a, b = tokens(folder, text)
        found, at, bt, ia, ib = [], 0, 0, [], []
        a, b = list(a), list(b)
        while a or b:
            if at <= bt:
                i, spelled = a.pop(0)
                ia.append(i)
                at += len(spelled)
            else:
                i, spelled = b.pop(0)
                ib.append(i)
                bt += len(spelled)
            if at == bt:
                found.append((ia, ib))
                ia, ib = [], []
        groups.append(found)
    links = [Counter((x, y) for ia, ib in g for x in ia for y in ib) for g in groups]
    count = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [
        (
            sum(len(ia) for ia, _ in g), sum(len(ib) for _, ib in g), len(g), sum(doc.values()),
            sum(n for pair, n in doc.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in doc.items()),
            ";".join(",".join(map(str, ia)) + "|" + ",".join(map(str, ib)) for ia, ib in g),
        )
        for g, doc in zip(groups, links)
    ]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_equals_plain_alignment(spark, folder, monkeypatch):
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pos string")
    found = alignment.align_documents(docs.repartition(3), *alignment.read_tokenizers(folder)).collect()
    want = sorted((i if i % 5 else -1, *row) for i, row in enumerate(expected(folder, TEXTS)))
    got = sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found
    )
    assert got == want
    assert sum(r.n_links > 0 for r in found) >= 9


def test_blocks_of_any_size_give_the_same_counts(folder):
    """Texts dealt over parts and positions, without Spark."""
    coders = alignment._tokenizers(*alignment.read_tokenizers(folder))
    aligner = alignment._Aligner(*coders, digest=False)
    _, whole = aligner.align(TEXTS, 0)
    parts = [aligner.align([t], n)[1] for n, t in enumerate(TEXTS)]
    joined = alignment._summed(*map(np.concatenate, zip(*parts)))
    assert all((a == b).all() for a, b in zip(whole, joined))


def test_bitmaps_round_trip():
    rng = np.random.default_rng(7)
    for n in (0, 1, 5, 511, 512, 513, 8192):
        held = np.sort(rng.choice(alignment.BLOCK_DOCUMENTS, n, replace=False))
        bitmap = alignment.pack(held)
        assert (alignment.unpack(bitmap) == held).all()
        assert len(bitmap) <= 1 + min(2 * n, alignment.BLOCK_DOCUMENTS // 8)


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, *alignment.read_tokenizers(folder)).count() == 0

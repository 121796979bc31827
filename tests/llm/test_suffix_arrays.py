"""Suffix arrays and repeated text against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vitrine.llm import suffix_arrays as sa


def test_induced_sorting_equals_plain_sorting():
    rng = random.Random(1)
    for n in [1, 2, 3, 5, 40, 300]:
        for letters in (1, 2, 4, 200):
            text = [rng.randint(1, letters) for _ in range(n)] * rng.choice([1, 3]) + [0]
            order = sa.suffix_array(np.array(text))
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            shared = sa.common_prefixes(np.array(text), order)
            for a, b in zip(order, order[1:]):
                k = 0
                while text[a + k] == text[b + k]:
                    k += 1
                assert shared[b] == k


def plain(texts, length=100):
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(window)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sa, "_PIECE", 700)
    rng = random.Random(8)
    words = ["é", "the ", "of ", "lorem", "ipsum ", "x", "\n", "dolor"]

    def some(n):
        return "".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(n))

    shared = [some(60) for _ in range(6)]
    texts = [None, "", "a" * 99, "a" * 100, "b" * 900, "ab" * 300, "b" * 5_000]
    for _ in range(50):
        parts = [some(rng.randrange(60)), rng.choice(shared)[rng.randrange(40) :], some(5), rng.choice(shared), some(9)]
        texts.append("".join(parts[: rng.randrange(6)]))
    texts += [texts[20], texts[20], texts[30] + "!"]
    docs = spark.createDataFrame([(i * 2, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    got = {r.doc_id // 2: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in sa.remove_repeats(docs).collect()}
    want = plain([(t or "").encode() for t in texts])
    assert [got[i] for i in range(len(texts))] == want
    assert sa.remove_repeats(docs.filter(F.lit(False))).count() == 0
    # The same with every anchor too common for one task.
    monkeypatch.setattr(sa, "ANCHOR_ROWS", 0)
    again = {r.doc_id // 2: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in sa.remove_repeats(docs).collect()}
    assert again == got


def first_runs(found):
    return found.loc[found["row"] == 0, ["key", "start", "count", "met"]].itertuples(index=False)


def test_copies_are_not_gathered_by_anchor():
    rng = random.Random(3)
    text = "".join(rng.choice("abcdefgh ") for _ in range(600)).encode()
    texts = pd.DataFrame({"row": range(1000), "doc": range(1000), "text": [text] * 1000})
    found = pd.concat(sa._find_anchors(100)(iter([texts])))
    assert (~found["met"]).sum() == 2 * found["key"].nunique()
    runs = [{"key": k, "start": s, "count": c, "large": False} for k, s, c, _ in first_runs(found)]
    passages = pd.concat(sa._passages(100)(iter([texts.assign(runs=[runs] * 1000)])))
    compared = passages[passages["size"] == 0]
    assert len(compared) == len(runs) and set(compared["row"]) == {0}
    assert (passages["size"] > 0).sum() == 999

"""SimHash groups against a brute-force version on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from vitrine.llm import simhash


def plain_simhash(text, words=4):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        tokens = tokens.replace(c, " ")
    tokens = [t for t in tokens.split(" ") if t]
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + words]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def plain_groups(fps, radius):
    """{index: smallest index reachable}, all pairs compared."""
    root = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i in range(len(fps)):
            for j in range(i):
                if (fps[i] ^ fps[j]).bit_count() <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_brute_force_on_odd_texts(spark):
    rng = random.Random(5)
    vocab = ["Ab", "été", "x y", "ZZ", "lorem", "ipsum", "ß", "1"]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "É é"]
    for _ in range(25):
        base = [rng.choice(vocab) + str(rng.randrange(50)) for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(base))
        near = base[:]
        near[rng.randrange(len(near))] = "changed"
        texts += ["\n".join(near), " ".join(base)]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    fps = [plain_simhash(t) for t in texts]
    roots = plain_groups(fps, 4)
    assert got == {i * 3: (fps[i], roots[i] * 3) for i in range(len(texts))}


def test_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fps = [int(b) for b in base]
    for b in list(fps):
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 7), replace=False):
                b ^= 1 << int(bit)
            fps.append(b)
    fps = sorted(set(fps))
    for radius in (1, 3, 4, 7):
        a, b = simhash._links(np.array(fps, np.uint64), radius)
        assert all((int(x) ^ int(y)).bit_count() >= 0 for x, y in zip(a, b))
        want = plain_groups(fps, radius)
        at = {f: i for i, f in enumerate(fps)}
        root = list(range(len(fps)))
        for x, y in zip(a, b):
            root[at[int(x)]] = at[int(y)]
        for i in range(len(root)):
            while root[i] != root[root[i]]:
                root[i] = root[root[i]]
        assert root == want


def test_large_buckets_are_compared_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 16)
    fps = [(1 << i) | (1 << j) for i in range(12) for j in range(i)] + [2**40 - 1]
    edges = simhash.close_links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4)
    labels = simhash.connected_components(edges, "a", "b").distinct().collect()
    assert {r.node for r in labels} == set(fps[:-1]) and len({r.root for r in labels}) == 1


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (9, "other words stand in here"), (None, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "9", "None"]
    assert simhash.keep_one_per_group(docs.filter(F.lit(False))).count() == 0

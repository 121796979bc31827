"""Weighted-sampling fingerprints against exact similarity and hand-made neighbours."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from vitrine.llm import weighted_sampling as ws


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    weights = {
        0: {t: 1 + t % 4 for t in range(60)},
        1: {t: 1 + (t * 7) % 5 for t in range(20, 90)},
        2: {t: 9 for t in range(200, 210)},
    }
    rows = [(d, t, w) for d, terms in weights.items() for t, w in terms.items()]
    prints = {
        r.doc: r.fingerprint
        for r in ws.sample_terms(
            spark.createDataFrame(rows, "doc int, term long, weight long"), ["doc"], "term", "weight", 400
        ).collect()
    }

    def exact(a, b):
        keys = set(a) | set(b)
        return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)

    def estimated(a, b):
        return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, 1600, 4)) / 400

    for a, b in ((0, 1), (0, 2), (1, 1)):
        assert abs(estimated(prints[a], prints[b]) - exact(weights[a], weights[b])) < 0.08


def test_edits_use_the_next_document_and_equal_texts_agree(spark, monkeypatch):
    monkeypatch.setattr(ws, "BUCKET_ROWS", 2)
    texts = [None, "a b c d", "", "ßé 💡x yz", "a b c d", " \n ", "lorem ipsum " * 900, "q"]
    docs = spark.createDataFrame([(i * 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, b int")
    rows = {r.doc_id // 10: r for r in ws.fingerprint_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].near_edited == 1.0) or edited != text
        assert 0 <= rows[i].near_next <= 1
    assert rows[1].fingerprint == rows[4].fingerprint != ""
    assert rows[0].fingerprint == rows[2].fingerprint == rows[5].fingerprint == ""


def test_null_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "c d"), (3, "c d"), (None, None)], "doc_id long, text string")
    got = ws.fingerprint_with_edits(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "3", "None", "None"]
    assert ws.fingerprint_with_edits(docs.filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("ids", ["hashed", "far off"])
def test_ids_may_lie_anywhere(spark, monkeypatch, ids):
    monkeypatch.setattr(ws, "BUCKET_ROWS", 4)
    numbers = range(600)
    if ids == "hashed":
        keys = [int.from_bytes(hashlib.sha256(str(i).encode()).digest()[:8], "big", signed=True) for i in numbers]
    else:
        keys = [-(2**63) + 1, *numbers[1:-1], 2**63 - 1]
    docs = spark.createDataFrame([(k, f"w{i} w{i % 7}") for i, k in enumerate(keys)], "doc_id long, text string")
    placed, _ = ws._in_buckets(docs, "doc_id", "text")
    largest = max(r["count"] for r in placed.filter(~F.col("borrowed")).groupBy("b").count().collect())
    assert largest <= 40
    text = dict(docs.collect())
    order = sorted(text)
    following = dict(zip(order, order[1:] + order[:1]))
    for r in ws.fingerprint_with_edits(docs).collect():
        own, then = text[r.doc_id], text[following[r.doc_id]]
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - half] + then[:half]).encode()).hexdigest()

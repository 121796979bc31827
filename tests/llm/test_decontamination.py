"""Benchmark items in made-up documents, against every window compared by shingles."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import decontamination as d


def _texts(seed, n, size):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice(size))) for _ in range(n)]


def test_planted_items_are_found_and_clean_texts_left_alone(spark, monkeypatch):
    monkeypatch.setattr(d, "PIECE_WORDS", 300)
    items = _texts(1, 30, [3, 8, 15, 40, 70]) + ["", None, "Only one. ", "x " * 130]
    docs = _texts(2, 40, [1, 50, 900]) + [None, "", " . "]
    for i in range(30):
        words = docs[i].split()
        words.insert(len(words) * i // 30, items[i].upper().replace(" ", ",\n"))
        docs[i] = " ".join(words)
    changed = items[4].split()
    docs[35] += " " + " ".join(changed[:-1] + ["other"])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id): r.similarity for r in d.contaminated(table, benchmark).collect()}
    want = {}
    for n, doc in enumerate(docs):
        words = d.tokens(doc)
        for i, item in enumerate(items):
            own = d.tokens(item)
            starts = range(len(words) - len(own) + 1) if own else []
            best = max((d.shingle_similarity(d.shingle_counts(own), d.shingle_counts(words[a : a + len(own)])) for a in starts), default=0)
            if best >= 0.8:
                want[n, i] = best
    assert got == want and {(i, i) for i in range(30)} <= set(got)
    assert d.remove_contaminated(table, benchmark).columns == table.columns
    assert d.remove_contaminated(table, benchmark).count() == len(docs) - len({n for n, _ in want})
    assert d.contaminated(table.filter(F.lit(False)), benchmark).count() == 0
    assert d.contaminated(table, benchmark.filter(F.lit(False))).count() == 0


def test_every_copy_above_the_threshold_is_found_wherever_it_was_edited():
    rng = random.Random(5)
    found = 0
    for size in [3, 5, 9, 14, 15, 20, 23, 24, 40, 59, 127, 200]:
        item = _texts(size, 1, [size])[0].split()
        matcher = d.Matcher([(7, " ".join(item))])
        own = d.shingle_counts(item)
        for at in range(size):
            for edits in (1, 1 + size // 50, 1 + size // 45):
                copy = list(item)
                for k in range(edits):
                    place = (at + k * rng.randrange(1, 9)) % len(copy)
                    copy[place : place + rng.randrange(2)] = ["new"] * rng.randrange(2)
                words = [*_texts(at, 1, [30])[0].split(), *copy, *_texts(at + 1, 1, [size])[0].split()]
                runs = [d.shingle_similarity(own, d.shingle_counts(words[a : a + size])) for a in range(len(words))]
                want = [(0, 7, runs.index(max(runs)), max(runs))] if max(runs) >= 0.8 else []
                assert list(matcher.find([" ".join(words)])) == want
                found += len(want)
    assert found > 500


def test_stored_fingerprints_within_the_radius_are_all_found():
    rng = np.random.default_rng(4)
    stored = rng.integers(0, 2**63, 50, dtype=np.uint64)
    changed = [sum(1 << int(b) for b in rng.choice(64, n % (d.RADIUS + 3), replace=False)) for n in range(2000)]
    asked = stored[np.arange(2000) % 50] ^ np.array(changed, np.uint64)
    want = {(i, j) for i in range(2000) for j in range(50) if (int(asked[i]) ^ int(stored[j])).bit_count() <= d.RADIUS}
    assert set(d.NearPrints(stored).pairs(asked)) == want and len(want) > 1500


def test_window_fingerprints_are_majorities_of_each_bit():
    hashes = np.random.default_rng(5).integers(0, 2**63, 700, dtype=np.uint64)
    for lengths in ([1, 2, 7, 255], [3, 256, 600]):
        for length, prints in d.window_prints(hashes, lengths):
            assert len(prints) == len(hashes) - length + 1
            for at in (0, len(prints) // 2, len(prints) - 1):
                run = hashes[at : at + length].tolist()
                ones = [sum(h >> b & 1 for h in run) for b in range(64)]
                assert int(prints[at]) == sum(1 << b for b in range(64) if 2 * ones[b] > length)


def test_items_with_missing_or_repeated_ids_are_found(spark):
    items = _texts(11, 4, [20])
    benchmark = spark.createDataFrame(list(zip([None, None, 2**60 + 1, 2**60 + 1], items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate([*items, "clean"])), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in d.contaminated(docs, benchmark).collect()}
    assert got == {(0, None), (1, None), (2, 2**60 + 1), (3, 2**60 + 1)}

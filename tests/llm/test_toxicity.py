"""Insults in made-up texts: spelling mistakes, stems, and quotations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vitrine.llm import toxicity


def distance(a: str, b: str) -> int:
    """Levenshtein distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(3)
    terms = ["abcab", "bcabcab", "cabbage", "aabbccaab", "ccc", "abca*", "bbbbbbbb*", "cacacacacaca*"]
    trie = toxicity.LexiconTrie(terms)
    words = {"".join(rng.choices("abc", k=rng.randint(0, 13))) for _ in range(4_000)}
    words |= {t.rstrip("*")[:n] + c + t[n + rng.randint(0, 1) :].rstrip("*") for t in terms for n in range(len(t)) for c in ("", "a", "x")}
    matched = 0
    for word in words:
        options = []
        for term in terms:
            forms = [word[:n] for n in range(len(word) + 1)] if term.endswith("*") else [word]
            edits = min(distance(form, term.rstrip("*")) for form in forms)
            if edits <= toxicity.allowed_edits(term):
                options.append((edits, term))
        assert trie.match(word) == min(options, default=None), word
        matched += bool(options)
    assert matched > 100


def texts(rng: random.Random, kind: str) -> str:
    """A text of made-up words, with an insult, a quoted one, or none."""
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 80))]
    insult = rng.choice(["blockhead", "nincompoop", "grumpf" + rng.choice(["", "ing", "ed", "ishly", "ers"])])
    put = {"toxic": insult, "quoted": f'"{insult}"', "clean": ""}[kind]
    words.insert(rng.randrange(len(words)), put)
    return " ".join(words)


def test_learns_terms_stems_and_quotations():
    rng = random.Random(5)
    toxic = [texts(rng, "toxic") for _ in range(300)]
    clean = [texts(rng, "clean") for _ in range(400)] + [texts(rng, "quoted") for _ in range(100)]
    # A thousand copies of one text must not make its words terms.
    model = toxicity.train(toxic + ["lorem copied ipsum dolor"] * 100, clean)
    assert {"blockhead", "nincompoop", "grumpf*"} == set(model.terms)
    scorer = toxicity.Scorer(model)
    for kind, want in (("toxic", True), ("clean", False), ("quoted", False)):
        right = sum((scorer.score(texts(rng, kind)) >= 0.5) == want for _ in range(300))
        assert right >= 294, kind
    assert scorer.score("you are such a BL0CKHEAD, really") >= 0.5
    assert scorer.score("what a nincom*oop he is") >= 0.5
    assert scorer.score("they are grumpfelig") >= 0.5


def test_odd_rows_and_tables(spark):
    rng = random.Random(9)
    rows = [(i, texts(rng, "toxic" if i % 2 else "clean"), "x") for i in range(200)]
    rows += [(None, None, None), (None, "", "x"), (7, "you blockhead " * 50_000, "x"), (7, rows[7][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = docs.select("doc_id", F.expr("if(doc_id % 10 = 0, null, doc_id % 2)").alias("toxic"), F.lit(1).alias("text"))
    model = toxicity.fit(docs, labels)
    found = toxicity.score_texts(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert [r.score < 0.5 for r in found if r.doc_id is None] == [True, True]
    assert [r.score >= 0.5 for r in found if r.doc_id == 7] == [True] * 3
    assert toxicity.score_texts(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).count() == 0
    assert {r.score for r in toxicity.score_texts(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}

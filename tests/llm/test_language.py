"""The conditional random field: exact probabilities, held-out accuracy, code-switched and odd texts."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import language


def test_forward_backward_equals_the_sum_over_all_labelings():
    rng = np.random.default_rng(1)
    e, t = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    lengths = np.array([4, 2])
    got, pairs, logs = language.forward_backward(e, t, lengths)
    all_pairs = np.zeros((3, 3))
    for c, n in enumerate(lengths):
        want, total = np.zeros((4, 3)), 0.0
        turns = np.zeros((3, 3))
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(e[c, i, k] for i, k in enumerate(path)) + sum(t[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for i, k in enumerate(path):
                want[i, k] += weight
            for a, b in zip(path, path[1:]):
                turns[a, b] += weight
        assert np.allclose(got[c], want / total) and np.isclose(logs[c], np.log(total))
        all_pairs += turns / total
    assert np.allclose(pairs, all_pairs)


def test_held_out_accuracy_and_odd_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit(docs.filter(~held_out))
    rows = language.predict(docs.filter(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    texts = {lang: docs.filter((F.col("lang") == lang) & held_out & (F.col("n_chars") > 900)).first().text for lang in ("de", "en")}
    mixed = [language.letter_words(texts[k])[:40] for k in ("de", "en")]
    labels = next(language.label_words(model, [mixed[0] + mixed[1]])).argmax(axis=1)
    want = [model.languages.index(k) for k, own in zip(("de", "en"), mixed) for _ in own]
    assert np.mean(labels == want) > 0.9
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "12 + 3", "x")], "doc_id long, text string, score string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    assert language.predict(odd.filter(F.lit(False)), model).count() == 0
    unlabelled = docs.limit(3).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.predict(docs.limit(3), language.fit(unlabelled)).collect()} == {"und"}


def test_signs_for_numbers_are_no_letters():
    assert language.letter_words("² ½ ① Ⅷ 12 m² Été") == ["m²", "été"]

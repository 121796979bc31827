"""Personal data against plain regular expressions, and words that disclose it. All data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from vitrine.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n if n < 10 else n - 9
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if name == "ip" else True,
                "card": 14 <= len(digits) <= 19 and plain_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[name]
            if good:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a@b.co", "x.y+z@", "@", "@q-r.s.t", ".", "-", " ", "1.2.3.4", "256.1.1.1", "007.0.0.1", "4111 1111 1111 1111", "+1 (743) 555-3824", "é", "💡", "+", "12", "(", "5500-0000-0000-0004", "ab"]
    for _ in range(6000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(9)))
        assert privacy.base_spans(text) == plain_spans(text), text
    assert len(privacy.base_spans("1" * 200_000 + "a" * 200_000)) == 0


def test_words_that_disclose_an_entity_are_found_and_masked(spark):
    rng = random.Random(6)
    common = [f"common{chr(97 + i)}" for i in range(20)]
    texts = [" ".join(rng.choice(common) for _ in range(30)) for _ in range(200)]
    for i in range(5):
        texts[i] = f"{' '.join(rng.choice(common) for _ in range(4))} Zanzibar ann@ex.org {texts[i]}"
    texts += [None, "", texts[0]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b@c.de", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in privacy.find_personal_data(docs).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        base = privacy.spell(plain_spans(text or ""))
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        terms = [s for s in got[i].spans.split(",") if s.startswith("term")]
        assert len(terms) == (text is not None and "Zanzibar" in text)
    clean = {r.doc_id: r for r in privacy.remove_personal_data(docs).collect()}
    assert " [TERM] [EMAIL] common" in clean[0].text and clean[9].text == texts[9]
    assert clean[None].text == "[EMAIL]" and clean[200].text is None and clean[0].spans == "clash"
    assert privacy.find_personal_data(docs.filter(F.lit(False))).count() == 0


def test_disclosing_words_count_in_whole_texts_and_are_masked_everywhere(spark):
    rng = random.Random(9)
    common = [f"common{chr(97 + i)}" for i in range(20)]

    def some(n):
        return " ".join(rng.choice(common) for _ in range(n))

    texts = [some(60) for _ in range(200)]
    for i in range(5):
        # Far from the address: a name, a word of two letters and a number.
        texts[i] = f"Zanzibar {some(20)} ann@ex.org {some(20)} Xu, 7741 {some(3)} zanzibar"
    texts[5] += " ZANZIBAR."
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(docs).collect()}
    for i in range(5):
        want = texts[i].replace("ann@ex.org", "[EMAIL]")
        assert clean[i] == re.sub("Zanzibar|zanzibar|Xu|7741", "[TERM]", want)
    assert clean[5] == texts[5].replace("ZANZIBAR", "[TERM]")
    assert all(clean[i] == texts[i] for i in range(6, 200))

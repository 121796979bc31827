"""Licence notices in made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.llm import licenses


def test_alignment_counts_matches_and_skips():
    assert licenses.align([1, 2, 3, 4], [9, 1, 2, 8, 3, 4, 9], 1) == (4, 1, 6)
    assert licenses.align([1, 2, 3], [7, 7, 7], 0)[0] == 0


def test_notices_are_found_with_spans_and_coverage(spark):
    exact = "Released under the MIT License."
    long = licenses.NOTICES["GPL-3.0"][1]
    changed = long.replace("redistribute it", "freely redistribute it").replace("published", "issued").upper()
    texts = [None, "", f"é 💡 {exact} More.", f"a b c\n{changed}\n{exact}", "under the license of the version", "the " * 50]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, exact, 0)], "doc_id long, text string, name int")
    got = {r.doc_id: [(x.name, x.start, x.end, x.coverage) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert got[2] == [("MIT", 4, 4 + len(exact), 1.0)] and got[None] == [("MIT", 0, len(exact), 1.0)]
    assert [(x[0], texts[3][x[1] : x[2]]) for x in got[3]] == [("GPL-3.0", changed), ("MIT", exact)]
    assert 0.8 <= got[3][0][3] < 1
    assert all(got[i] == [] for i in (0, 1, 4, 5))
    assert licenses.find_licenses(docs.filter(F.lit(False))).count() == 0


def test_every_notice_is_told_from_its_neighbours():
    scanner = licenses.Scanner(licenses._templates())
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            assert [f[0] for f in scanner.find(f"Some words first. {notice} And some after.")] == [name], notice
    line = "This work is licensed under the GNU General Public License, version {}."
    assert [f[0] for f in scanner.find(line.format(2))] == ["GPL-2.0"]
    assert scanner.find(line.format(1)) == []

"""Operators: global numbering, running sums, histograms and distinct counts."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.distinct import distinct_per_group
from vitrine.operators.histogram import equal_width_histogram
from vitrine.operators.sequence import number_rows


@pytest.fixture()
def keyed(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), f"{rng.getrandbits(64):016x}", Decimal(rng.randint(-500, 5000)) / 100) for _ in range(3000)]
    # One batch holds a third of the rows, as a hot key would.
    rows += [(9, f"hot{i:05d}", Decimal("1.00")) for i in range(1500)]
    return spark.createDataFrame(rows, "batch int, key string, amount decimal(12,2)").dropDuplicates(["batch", "key"])


@pytest.mark.parametrize("parts", [1, 7, 31])
def test_numbering_equals_a_global_row_number(spark, keyed, parts):
    want = {
        (r.batch, r.key): (r.n, r.cum)
        for r in keyed.select(
            "batch",
            "key",
            F.row_number().over(Window.orderBy("batch", "key")).alias("n"),
            F.sum("amount").over(Window.orderBy("batch", "key").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        ).collect()
    }
    got = number_rows(
        keyed.repartition(parts), ["batch", "key"], "n", start=100,
        running_sums={"cum": "amount"},
    ).collect()
    assert len(got) == len(want)
    for r in got:
        n, cum = want[(r.batch, r.key)]
        assert r.n == n + 100 and r.cum == cum


def test_numbering_descending_order(spark):
    df = spark.createDataFrame([(f"s{i}", Decimal(i % 4)) for i in range(40)], "k string, v decimal(12,2)")
    got = number_rows(df, [F.desc("v"), F.asc("k")], "rank").orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 41))
    assert [(r.v, r.k) for r in got] == sorted([(r.v, r.k) for r in got], key=lambda t: (-t[0], t[1]))


def test_histogram_bins_are_exact_and_complete(spark):
    values = [(1, v) for v in [-1, 0, 0, 5, 13, 41]] + [(2, 7), (2, 7)]
    df = spark.createDataFrame(values, "g int, v int")
    hist = equal_width_histogram(df, "v", ["g"], 30).orderBy("g", "bin").collect()
    g1 = [r for r in hist if r.g == 1]
    g2 = [r for r in hist if r.g == 2]
    assert len(g1) == 30 and len(g2) == 30
    assert sum(r.n for r in g1) == 6 and sum(r.n for r in g2) == 2
    # lo=-1, hi=41: bin = floor(30 * (v + 1) / 42), the maximum in the last bin.
    expected = {}
    for v in [-1, 0, 0, 5, 13, 41]:
        b = min(30 * (v + 1) // 42, 29)
        expected[b] = expected.get(b, 0) + 1
    assert {r.bin: r.n for r in g1 if r.n} == expected
    assert g1[0].lower == -1.0 and g1[29].upper == 41.0
    assert {r.bin: r.n for r in g2 if r.n} == {15: 2}
    assert g2[0].lower == 6.5 and abs(g2[29].upper - 7.5) < 1e-12


def test_distinct_estimates_stay_within_two_percent_at_every_size(spark):
    # Groups 0 to 39 have 120,000 keys each, the others 50; every key comes twice.
    large = spark.range(40 * 240_000).select((F.col("id") % 40).alias("g"), (F.col("id") % (40 * 120_000)).alias("k"))
    small = spark.range(100 * 100).select((40 + F.col("id") % 100).alias("g"), (F.col("id") % (100 * 50)).alias("k"))
    nulls = spark.createDataFrame([(40, None)], "g long, k long")
    got = {r.g: (r.rows, r.distinct) for r in distinct_per_group(large.union(small).union(nulls), ["g"], F.col("k")).collect()}
    assert got[40] == (101, 50) and all(got[g] == (100, 50) for g in range(41, 140))
    assert all(got[g][0] == 240_000 and abs(got[g][1] - 120_000) <= 0.02 * 120_000 for g in range(40))


def _batches(seed: int):
    rng = random.Random(seed)
    out = []
    for batch in range(1, 5):
        keys = rng.sample(range(12), rng.randint(3, 9))
        out.append([
            (f"k{k}", batch, rng.choice([None, "x", "y", ""]), rng.choice([None, 1, 2, 3]))
            for k in keys
        ])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_folding_the_history_equals_merging_batch_by_batch(spark, seed):
    from vitrine.operators.merge import (
        fold_coalesce,
        fold_first,
        fold_update_columns,
        merge_coalesce,
        merge_insert_missing,
        merge_update_columns,
    )

    schema = "k string, batch int, a string, b int"
    batches = [spark.createDataFrame(rows, schema) for rows in _batches(seed)]
    history = batches[0]
    for b in batches[1:]:
        history = history.unionByName(b)

    def as_set(df, cols):
        return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)

    empty = spark.createDataFrame([], "k string, a string, b int")
    coalesced, updated, inserted = empty, empty, empty
    for b in batches:
        rows = b.drop("batch")
        coalesced = merge_coalesce(coalesced, rows, ["k"], ["a", "b"])
        updated = merge_update_columns(updated, rows, ["k"], ["b"])
        inserted = merge_insert_missing(inserted, rows, ["k"])
    cols = ["k", "a", "b"]
    assert as_set(coalesced, cols) == as_set(fold_coalesce(history, ["k"], ["a", "b"], "batch"), cols)
    assert as_set(updated, cols) == as_set(fold_update_columns(history, ["k"], ["a"], ["b"], "batch"), cols)
    assert as_set(inserted, cols) == as_set(fold_first(history, ["k"], "batch"), cols)

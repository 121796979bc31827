"""Exact percentages and cent ratios agree with decimal arithmetic, ties included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from vitrine.functions.rates import money_ratio_half_up, percent_half_up, round_half_even_2


def test_percentages_round_half_away_from_zero(spark):
    rng = random.Random(11)
    cases = [(23, 160), (1, 8), (0, 5), (5, 5), (1, 3), (2, 3), (0, 0)]
    cases += [(rng.randint(0, n), n) for n in (rng.randint(1, 10**9) for _ in range(500))]
    df = spark.createDataFrame(cases, "p long, n long")
    got = {(r.p, r.n): r.pct for r in df.select("p", "n", percent_half_up(F.col("p"), F.col("n")).alias("pct")).collect()}
    for p, n in cases:
        want = None if n == 0 else float((Decimal(100 * p) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[(p, n)] == want, (p, n)
    assert got[(23, 160)] == 14.38


def test_cent_ratios_round_half_away_from_zero(spark):
    rng = random.Random(12)
    cases = [(Decimal("185.01"), 2), (Decimal("-0.05"), 2), (Decimal("0.05"), 2), (None, 3)]
    cases += [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(500)]
    df = spark.createDataFrame(cases, "amount decimal(20,2), n long")
    rows = df.select("amount", "n", money_ratio_half_up(F.col("amount"), F.col("n")).alias("r")).collect()
    for r in rows:
        if r.amount is None:
            assert r.r is None
            continue
        q = (abs(r.amount) / Decimal(r.n)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.r == (q if r.amount >= 0 else -q), (r.amount, r.n)
    assert [x.r for x in rows[:3]] == [Decimal("92.51"), Decimal("-0.03"), Decimal("0.03")]


def test_half_even_rounding_follows_binary_doubles(spark):
    df = spark.createDataFrame([(2.675,), (91.88710145528421,), (0.125,), (None,)], "x double")
    got = [r.v for r in df.select(round_half_even_2(F.col("x")).alias("v")).collect()]
    # 2.675 * 100 is exactly 267.5 in doubles, and the tie goes to the even 268.
    assert got == [2.68, 91.89, 0.12, None]

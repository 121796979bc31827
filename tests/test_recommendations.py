"""Products bought together, against a count of every pair of made-up purchases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from vitrine.plans.recommendations import bought_together


def _purchases():
    rng = random.Random(8)
    customers = [(f"c{n}", f"u{n // 2}" if n % 9 else None) for n in range(80)]
    items = [(f"c{rng.randrange(85)}", f"p{int(rng.random() ** 2 * 40)}") for _ in range(260)]
    # Two persons who bought nearly everything, partly the same.
    items += [("c2", f"p{n}") for n in range(45)] + [("c5", f"p{n}") for n in range(20, 70)] * 2
    return customers, items


@pytest.mark.parametrize("many", [1_000, 15, 4])
def test_ranks_equal_a_count_of_all_pairs(spark, many):
    customers, items = _purchases()
    person, bought = dict(customers), defaultdict(set)
    for customer, product in items:
        if person.get(customer):
            bought[person[customer]].add(product)
    buyers = Counter(p for own in bought.values() for p in own)
    shared = defaultdict(Counter)
    for own in bought.values():
        for p in own:
            shared[p].update(own - {p})
    want = set()
    for p, others in shared.items():
        for rank, (other, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:3], 1):
            want.add((p, rank, other, n, 100.0 * n / buyers[p]))
    found = bought_together(
        spark.createDataFrame(items, "customer_id string, product_id string"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string"), k=3, many=many,
    ).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_no_purchases(spark):
    items = spark.createDataFrame([], "customer_id string, product_id string")
    people = spark.createDataFrame([], "customer_id string, customer_unique_id string")
    assert bought_together(items, people).collect() == []

"""Known answers of the audit, profile, customer, seller and review reports on hand-made extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from handmade import FIRST, FIRST_BATCH, SECOND, SECOND_BATCH, feed_from_extracts, write_extracts
from vitrine.plans import analytics, audit, load, profile, quality
from vitrine.plans import warehouse as wh

THIRD = dt.date(2017, 5, 1)
# Made up: c1 moves back, repeated and keyless rows reach no fact, reviews repeat and are shared by two orders.
THIRD_BATCH = {
    "raw_customers": ["c1,u1,,sao paulo,", "c8,u1,,natal,"],
    "raw_sellers": ["s1,1000,santos,SP"],
    "raw_products": ["p1,jogos,,,,,,,"],
    "raw_orders": ["o5,c8,created,2017-04-30 10:00:00,,,,", "o6,c9,created,2017-04-30 10:00:00,,,,"],
    "raw_order_items": ["o5,1,p1,s1,,5.00,1.00", "o6,1,p1,s7,,1.00,1.00", "o1,1,p1,s1,,1.00,", "o1,1,p1,s1,,1.00,", ",,,,,,"],
    "raw_payments": ["o5,1,boleto,1,8.50", ",1,boleto,1,8.00", "o1,1,boleto,1,8.00"],
    "raw_reviews": [
        "r1,o1,5,,,2017-01-11 00:00:00,", "r2,o1,2,,,2017-01-11 00:00:00,", "r2,o2,2,,,2017-01-11 00:00:00,",
        "r3,o3,4,,,2017-01-11 00:00:00,", "r4,o2,,,,2017-01-11 00:00:00,", "r5,o99,1,,,2017-01-11 00:00:00,",
    ],
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extracts"))
    write_extracts(root, {FIRST: FIRST_BATCH, SECOND: SECOND_BATCH, THIRD: THIRD_BATCH})
    return feed_from_extracts(spark, root)


def test_change_log(feed):
    log = audit.dimension_change_log(feed).collect()
    city = sorted((r.valid_from, r.valid_to, r.value) for r in log if (r.natural_key, r.column_name) == ("c1", "city"))
    assert city == [(FIRST, SECOND, "sao paulo"), (SECOND, THIRD, "campinas"), (THIRD, None, "sao paulo")]
    # A NULL and an equal value end nothing.
    zips = [(r.valid_from, r.valid_to, r.value) for r in log if (r.natural_key, r.column_name) == ("c1", "zip_prefix")]
    assert zips == [(FIRST, None, "1037")]
    current = {(r.natural_key, r.column_name): r.value for r in log if r.valid_to is None}
    for spec in wh.DIMENSIONS:
        for row in wh.fold_dimension(spec, feed).collect():
            for a in spec.attributes:
                assert current.pop((row[spec.key], a), None) == (None if row[a] is None else str(row[a]))
    assert not current


def test_unloaded_rows(feed):
    found = audit.unloaded_rows(feed).collect()
    third = {
        (r.order_id, r.line_number): (r.amount, r.missing_order, r.missing_customer, r.missing_seller, r.missing_product, r.loaded_otherwise)
        for r in found if r.extract_date == THIRD and r.table_name == "raw_order_items"
    }
    assert third == {
        ("o6", 1): (Decimal("2.00"), False, True, True, False, False),
        ("o1", 1): (None, True, None, False, False, True),
        (None, None): (None, True, None, True, True, False),
    }
    assert sum(r.order_id == "o1" and r.extract_date == THIRD for r in found) == 3  # the item twice, and the payment
    for table, used in (("raw_order_items", wh.item_rows(feed)), ("raw_payments", wh.payment_rows(feed))):
        assert feed.table(table).count() == used.count() + sum(r.table_name == table for r in found)


def test_payment_gaps_and_reconciliation_agree(feed):
    gaps = quality.payment_gap_distribution(feed).collect()
    first = sorted(((r.gap, r.n_orders, r.cum_pct) for r in gaps if r.extract_date == FIRST), key=str)
    assert first == sorted([(Decimal("1.00"), 1, 100 / 3), (Decimal("1.01"), 1, 200 / 3), (None, 1, None)], key=str)
    for row in quality.payment_reconciliation(feed).collect():
        within = [r.cum_pct for r in gaps if r.extract_date == row.extract_date and r.gap is not None and r.gap <= 1]
        assert row.pass_pct == pytest.approx(max(within, default=0.0), abs=0.005)


def test_cohorts_follow_persons(feed):
    found = analytics.cohort_retention(wh.fold_items(feed), wh.fold_dimension(wh.CUSTOMER, feed)).collect()
    # u1 and u2 first bought in January, u1 again as another customer in April; u3 bought in February.
    assert sorted(map(tuple, found)) == [
        (dt.date(2017, 1, 1), 0, 2, 100.0), (dt.date(2017, 1, 1), 3, 1, 50.0), (dt.date(2017, 2, 1), 0, 1, 100.0)
    ]


def test_review_scores_by_delay(feed):
    found = {r.delay_days: (r.reviews, r.avg_score) for r in analytics.review_score_by_delay(feed).collect()}
    # o1's latest extract has no dates, o3 was never delivered, o2 came seven days early.
    assert found == {None: (3, (5 + 2 + 4) / 3), -7: (1, 2.0)}


def test_restated_revenue(feed):
    found = {(r.extract_date, str(r.purchase_month)[:7]): tuple(r)[2:] for r in audit.revenue_restatement(feed).collect()}
    d = Decimal
    assert found == {
        (FIRST, "2017-01"): (3, d("185.01"), 0, d(0), d("185.01")),
        (FIRST, "2017-02"): (1, d(0), 0, d(0), d(0)),  # no freight
        # The price of one item was 110.00 with freight and is missing now; the other one's product is not in the extract.
        (SECOND, "2017-01"): (0, d(0), 1, d("-110.00"), d("75.01")),
        (THIRD, "2017-04"): (1, d("6.00"), 0, d(0), d("6.00")),
    }


def test_profile_orders_numbers_by_value_and_keeps_text(feed):
    found = {(r.table_name, r.extract_date, r.column_name): tuple(r)[3:] for r in profile.extract_profile(feed).collect()}
    assert found["raw_payments", FIRST, "payment_value"] == (5, 0, 5, "9.00", "151.00")
    assert found["raw_customers", FIRST, "customer_zip_code_prefix"] == (4, 0, 4, "1037", "40000")
    assert found["raw_customers", FIRST, "customer_state"] == (4, 1, 3, "RJ", "sp")
    assert found["raw_orders", FIRST, "order_approved_at"] == (4, 3, 1, "2017-01-02 08:00:00", "2017-01-02 08:00:00")
    assert found["raw_products", SECOND, "product_weight_g"] == (1, 1, 0, None, None)
    assert found["raw_category_translation", None, "product_category_name"] == (1, 0, 1, "casa", "casa")


def test_seller_scorecard(feed):
    found = {r.seller_id: tuple(r)[1:] for r in analytics.seller_scorecard(wh.fold_items(feed), feed.raw_reviews).collect()}
    # s1 has o1 (canceled later), o2 (early) and o5; the second item of o1 from s2 came on the promised day.
    assert found == {
        "s1": (3, Decimal("31.01"), pytest.approx(100 / 3), 0.0, 3, 3.0),
        "s2": (2, Decimal("50.00"), 0.0, 0.0, 3, pytest.approx(11 / 3)),
    }


def test_rfm_scores_count_persons_that_are_worse(feed):
    found = {r.customer_unique_id: tuple(r)[1:] for r in analytics.customer_rfm(wh.fold_items(feed), wh.fold_dimension(wh.CUSTOMER, feed)).collect()}
    # Persons by last purchase: u2, u3, u1. u2 and u3 both bought once.
    assert found == {
        "u1": (0, 2, Decimal("56.00"), 4, 4, 4),
        "u2": (105, 1, Decimal("25.01"), 1, 1, 2),
        "u3": (88, 1, Decimal("0.00"), 2, 1, 1),
    }
    nobody = analytics.customer_rfm(wh.fold_items(feed).limit(0), wh.fold_dimension(wh.CUSTOMER, feed))
    assert nobody.collect() == []


def test_states_are_repaired_by_spelling_then_by_neighbours(spark, tmp_path):
    # Made up: the sellers' zip prefix 7 has two states equally often, 8 none.
    batch = {
        "raw_customers": ["a,u,7,x,RJ", 'b,u,7,x," sp "', "c,u,7,x,", "d,u,8,x,XX", "e,u,,x,p\u0131"],
        "raw_sellers": ["s,7,x,BA", "t,7,x,BAH"],
    }
    write_extracts(str(tmp_path), {FIRST: batch})
    found = {(r.table_name, r.natural_key): tuple(r)[2:] for r in quality.state_repairs(feed_from_extracts(spark, str(tmp_path))).collect()}
    assert found == {
        ("dim_customer", "b"): (" sp ", "SP", "spelling"),
        ("dim_customer", "c"): (None, "BA", "zip_prefix"),
        ("dim_customer", "d"): ("XX", None, None),
        ("dim_customer", "e"): ("p\u0131", None, None),
        ("dim_seller", "t"): ("BAH", "BA", "zip_prefix"),
    }


def test_foreign_keys_count_orphans_and_read_each_table_once(feed):
    built = wh.build_warehouse(feed)
    tables = {name: built.table(name) for name in ("fact_order_item", "fact_payment", "dim_customer", "dim_seller", "dim_product")}
    tables["dim_date"] = built.dim_date.filter("date_id <> '2017-01-15'")
    reads = []

    def table(name):
        reads.append(name)
        return tables[name]

    found = {r.child: (r.checked_rows, r.orphan_rows) for r in load.foreign_key_report(table, load.FOREIGN_KEYS).collect()}
    assert sorted(reads) == sorted(tables)
    assert found["fact_order_item.customer_sk"] == (5, 0)
    assert found["fact_order_item.purchase_date_id"] == (5, 1)
    assert found["fact_order_item.approved_date_id"] == (2, 0)
    assert found["fact_payment.purchase_date_id"][1] == 1
    empty = load.foreign_key_report(lambda name: tables[name].limit(0), load.FOREIGN_KEYS).collect()
    assert len(empty) == 9 and all((r.checked_rows, r.orphan_rows) == (0, 0) for r in empty)

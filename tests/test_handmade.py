"""Known answers on the hand-sized feed: rebuild, incremental load and quality reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from handmade import FIRST, FIRST_BATCH, SECOND, handmade_feed
from vitrine.plans import analytics, load, quality
from vitrine.plans import warehouse as wh


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture()
def first(spark, scratch):
    return handmade_feed(spark, scratch)


@pytest.fixture()
def built_first(first):
    return wh.build_warehouse(first)


def test_calendar_skips_carrier_date(first):
    dates = {r.d for r in wh.harvest_dates(first).collect()}
    assert len(dates) == 15
    assert dt.date(2017, 1, 4) not in dates
    cal = {r.date_id: r for r in wh.build_dim_date(first).collect()}
    jan1 = cal[dt.date(2017, 1, 1)]
    assert (jan1.year, jan1.quarter, jan1.month, jan1.day, jan1.week, jan1.dow) == (2017, 1, 1, 1, 52, 0)


def test_facts_drop_orphans_and_keep_payments_of_orders_without_items(built_first):
    assert built_first.fact_order_item.count() == 4
    assert built_first.fact_payment.count() == 5


def test_monthly_ticket_rounds_half_up_and_keeps_empty_months(built_first):
    got = _rows(analytics.monthly_avg_ticket(wh.fold_items(built_first.feed)), "year", "month", "ticket_medio")
    assert got == [(2017, 1, Decimal("92.51")), (2017, 2, None)]


def test_top_categories_groups_missing_and_untranslated(built_first):
    got = _rows(analytics.top_categories(wh.fold_items(built_first.feed), wh.fold_dimension(wh.PRODUCT, built_first.feed)), "category_name_en", "receita")
    assert got == [("home", Decimal("110.00")), (None, Decimal("75.01"))]


def test_delivery_days_weigh_items(built_first):
    assert analytics.avg_delivery_days(wh.fold_items(built_first.feed)).first().media_dias == 7.0


def test_seller_revenue_drops_items_with_null_money(built_first):
    got = _rows(analytics.seller_revenue(wh.fold_items(built_first.feed)), "seller_id", "receita")
    assert got == [("s1", Decimal("135.01")), ("s2", Decimal("50.00"))]


def test_abc_curve(built_first):
    got = _rows(analytics.seller_abc_curve(wh.fold_items(built_first.feed)), "seller_id", "rank", "abc_class")
    assert got == [("s1", 1, "A"), ("s2", 2, "C")]


def test_completeness_reads_the_warehouse(built_first):
    got = dict(_rows(quality.completeness(built_first.feed), "feature", "completeness_pct"))
    assert got == {
        "dim_customer.city": 75.0,
        "dim_customer.state": 75.0,
        "dim_product.category_name": 66.67,
        "fact_order_item.freight_value": 75.0,
        "fact_order_item.price": 100.0,
        "fact_order_item.purchase_date_id": 100.0,
    }


def test_validity_and_consistency(first):
    validity = dict(_rows(quality.validity(first), "rule", "pass_pct"))
    assert validity == {
        "price>0": 80.0,
        "freight>=0": 80.0,
        "seller_state in UF": 50.0,
        "customer_state in UF": 50.0,
        "dims>0 (produto)": 66.67,
    }
    consistency = dict(_rows(quality.consistency(first), "rule", "pass_pct"))
    assert consistency == {
        "delivered_has_date": 75.0,
        "delivered_after_purchase": 75.0,
        "shipping_limit_after_purchase": 75.0,
        "sum(payments)≈sum(items)": 33.33,
    }
    assert {r.duplicates for r in quality.uniqueness(first).collect()} == {0}


def test_timeliness(first):
    assert sorted(r.lead_time_days for r in quality.lead_time(first).collect()) == [3, 9]
    assert quality.on_time_rate(first).first().ontime_pct == 50.0
    hist = quality.lead_time_histogram(first).collect()
    assert len(hist) == 30
    assert {r.bin: r.n for r in hist if r.n} == {0: 1, 29: 1}
    assert hist[0].lower == 3.0 and hist[29].upper == 9.0


def test_second_batch_merges_by_policy(spark, scratch):
    feed = handmade_feed(spark, scratch, second=True)
    built = wh.build_warehouse(feed)
    customers = {r.customer_id: r for r in built.dim_customer.collect()}
    assert (customers["c1"].city, customers["c1"].zip_prefix, customers["c1"].state) == ("campinas", 1037, "SP")
    assert customers["c1"].customer_sk == 1 and customers["c0"].customer_sk == 5
    p1 = [r for r in built.dim_product.collect() if r.product_id == "p1"][0]
    assert (p1.category_name, p1.category_name_en, p1.weight_g) == ("jogos", "home", 500)
    assert built.dim_date.count() == 16
    items = {(r.order_id, r.order_item_id): r for r in built.fact_order_item.collect()}
    o1 = items[("o1", 1)]
    assert o1.price is None and o1.delivered_customer_date_id is None
    assert o1.freight_value == Decimal("12.00") and o1.order_status == "canceled"
    assert o1.seller_sk == 1 and o1.purchase_date_id == dt.date(2017, 1, 1)
    assert ("o1", 3) not in items
    pay = [r for r in built.fact_payment.collect() if (r.order_id, r.payment_sequential) == ("o1", 1)][0]
    assert (pay.payment_type, pay.payment_installments, pay.payment_value) == ("debit_card", 1, Decimal("12.00"))
    assert pay.purchase_date_id == dt.date(2017, 1, 1)


@pytest.mark.parametrize("segment_keys", [2, 3, 1_000_000])
def test_incremental_load_equals_rebuild_and_reruns_change_nothing(spark, scratch, segment_keys):
    feed = handmade_feed(spark, f"{scratch}/csv", second=True)
    counts = load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", segment_keys=segment_keys)
    assert dict(_rows(counts, "table_name", "row_count"))["fact_order_item"] == 4
    store = load.WarehouseStore(spark, f"{scratch}/wh", segment_keys)
    diff = load.compare_states(spark, wh.build_warehouse(feed), load.stored_warehouse(store))
    assert {r.changed_rows for r in diff.collect()} == {0}
    customers = load.stored_warehouse(store).dim_customer
    assert sorted(r.customer_sk for r in customers.collect()) == [1, 2, 3, 4, 5]
    if segment_keys == 2:
        # Customers 1..5 live in three segments of two keys.
        assert sorted(k for k in store.versions()["dim_customer"].segments if k is not None) == [0, 1, 2]
    rerun = load.rerun_latest_extract(spark, feed, f"{scratch}/wh", f"{scratch}/stage", segment_keys)
    assert all(r.rows_before == r.rows_after and r.changed_rows == 0 for r in rerun.collect())


def test_interrupted_load_resumes_to_the_same_warehouse(spark, scratch):
    feed = handmade_feed(spark, f"{scratch}/csv", second=True)
    with pytest.raises(load.LoadInterrupted):
        load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=load.stop_after_writes(9))
    store = load.WarehouseStore(spark, f"{scratch}/wh")
    assert store.applied() == {FIRST}
    load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage")
    resumed = load.stored_warehouse(load.WarehouseStore(spark, f"{scratch}/wh"))
    diff = load.compare_states(spark, wh.build_warehouse(feed), resumed)
    assert {r.changed_rows for r in diff.collect()} == {0}
    assert load.WarehouseStore(spark, f"{scratch}/wh").applied() == {FIRST, SECOND}


def _with(table: str, extra: list[str]) -> dict:
    batch = {t: list(rows) for t, rows in FIRST_BATCH.items()}
    batch[table] = batch[table] + extra
    return batch


def test_conflicting_dimension_rows_fail(spark, scratch):
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_customers", ["c1,u1,01037,rio,SP"]))
    with pytest.raises(PySparkException, match="dim_customer"):
        wh.build_dimension(wh.CUSTOMER, feed).collect()


def test_identical_repeat_passes_dimension_but_fails_fact(spark, scratch):
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_customers", ["c1,u1,01037,sao paulo,SP"]))
    assert wh.build_dimension(wh.CUSTOMER, feed).count() == 4
    with pytest.raises(PySparkException, match="fact_order_item"):
        wh.item_rows(feed).collect()
    dup = {r.entity: r.duplicates for r in quality.uniqueness(feed).collect()}
    assert dup["raw_customers.customer_id"] == 1


def test_null_customer_key_fails_dimension_and_counts_as_surplus(spark, scratch):
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_customers", [",u9,1,x,SP"]))
    with pytest.raises(PySparkException, match="NULL key"):
        wh.build_dimension(wh.CUSTOMER, feed).collect()
    dup = {r.entity: r.duplicates for r in quality.uniqueness(feed).collect()}
    assert dup["raw_customers.customer_id"] == 1


def test_empty_string_city_counts_as_complete(spark, scratch):
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_customers", ['c5,u5,1,"",SP']))
    cities = {r.customer_id: r.city for r in wh.build_dimension(wh.CUSTOMER, feed).collect()}
    assert cities["c5"] == "" and cities["c2"] is None


def test_composite_key_nulls_are_ordinary_values(spark, scratch):
    batch = dict(FIRST_BATCH)
    batch["raw_order_items"] = [
        "o1,1,p1,s1,,1.00,1.00",
        "o1,,p1,s1,,1.00,1.00",
        "o1,,p1,s1,,1.00,1.00",
        ",,p1,s1,,1.00,1.00",
        ",,p1,s1,,1.00,1.00",
    ]
    feed = handmade_feed(spark, scratch, first_batch=batch)
    dup = {r.entity: r.duplicates for r in quality.unique_composite_keys(feed).collect()}
    assert dup["raw_order_items(order_id,order_item_id)"] == 2


@pytest.mark.parametrize("broken", ["dim_customer", "raw_orders"])
def test_rejected_batch_leaves_the_warehouse_as_it_was(spark, scratch, broken):
    from handmade import SECOND_BATCH, feed_from_extracts, write_extracts

    bad = {t: list(rows) for t, rows in SECOND_BATCH.items()}
    if broken == "dim_customer":
        bad["raw_customers"] += ["c1,u1,,recife,"]  # c1 twice, differently
    else:
        bad["raw_orders"] += ["," + bad["raw_orders"][0].partition(",")[2]]  # an order without an id
    write_extracts(f"{scratch}/csv", {FIRST: FIRST_BATCH, SECOND: bad})
    feed = feed_from_extracts(spark, f"{scratch}/csv")
    with pytest.raises(Exception, match=broken):
        load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage")
    store = load.WarehouseStore(spark, f"{scratch}/wh")
    assert store.applied() == {FIRST}
    first_only = wh.build_warehouse(feed.batch(FIRST))
    diff = load.compare_states(spark, first_only, load.stored_warehouse(store))
    assert {r.changed_rows for r in diff.collect()} == {0}


def test_repeated_seller_row_counts_as_a_second_use_of_its_items(spark, scratch):
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_sellers", ["s1,1000,santos,SP"]))
    assert wh.build_dimension(wh.SELLER, feed).count() == 2
    with pytest.raises(PySparkException, match="fact_order_item"):
        wh.item_rows(feed).collect()


def test_orphan_item_with_null_number_does_not_reject_the_fact(spark, scratch):
    # The check must apply to used items only, not to every staged item row.
    feed = handmade_feed(spark, scratch, first_batch=_with("raw_order_items", ["o8,,p1,s1,,1.00,1.00"]))
    assert wh.build_warehouse(feed).fact_order_item.count() == 4


def test_completeness_after_the_last_load_equals_the_warehouse_completeness(spark, scratch):
    feed = handmade_feed(spark, scratch, second=True)
    by_load = quality.completeness_by_load(feed).collect()
    last = max(r.extract_date for r in by_load)
    got = {r.feature: r.completeness_pct for r in by_load if r.extract_date == last}
    want = dict(_rows(quality.completeness(feed), "feature", "completeness_pct"))
    assert got == want
    first = {r.feature: r.completeness_pct for r in by_load if r.extract_date == FIRST}
    assert first["dim_customer.city"] == 75.0 and first["fact_order_item.price"] == 100.0


def test_foreign_key_check_counts_orphans_and_rejects_them(spark, scratch):
    from vitrine.functions.guards import DataRuleViolation

    built = wh.build_warehouse(handmade_feed(spark, scratch))
    broken = wh.Warehouse(
        dim_date=built.dim_date,
        dim_customer=built.dim_customer,
        dim_seller=built.dim_seller.filter("seller_id <> 's2'"),
        dim_product=built.dim_product,
        fact_order_item=built.fact_order_item,
        fact_payment=built.fact_payment,
    )
    report = {r.child: (r.checked_rows, r.orphan_rows) for r in load.foreign_keys(broken).collect()}
    assert report["fact_order_item.seller_sk"] == (4, 2)
    assert report["fact_order_item.delivered_customer_date_id"] == (3, 0)
    assert all(orphans == 0 for child, (_, orphans) in report.items() if child != "fact_order_item.seller_sk")
    with pytest.raises(DataRuleViolation):
        load.require_foreign_keys(broken)
    load.require_foreign_keys(built)

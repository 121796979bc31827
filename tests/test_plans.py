"""Physical plans stay JVM-side, avoid all-pairs joins and read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from vitrine import queries
from vitrine.plans import analytics, quality
from vitrine.plans import warehouse as wh
from vitrine.sources.feed import Feed

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return Feed.from_parquet(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def built(feed):
    return wh.build_warehouse(feed)


PLANS = {
    "monthly_avg_ticket": lambda f, w: analytics.monthly_avg_ticket(wh.fold_items(w.feed)),
    "top_categories": lambda f, w: analytics.top_categories(wh.fold_items(w.feed), wh.fold_dimension(wh.PRODUCT, w.feed)),
    "seller_revenue": lambda f, w: analytics.seller_revenue(wh.fold_items(w.feed)),
    "seller_abc_curve": lambda f, w: analytics.seller_abc_curve(wh.fold_items(w.feed)),
    "item_rows": lambda f, w: wh.item_rows(f),
    "uniqueness": lambda f, w: quality.uniqueness(f),
    "validity": lambda f, w: quality.validity(f),
    "consistency": lambda f, w: quality.consistency(f),
    "completeness_by_load": lambda f, w: quality.completeness_by_load(f),
    "lead_time_histogram": lambda f, w: quality.lead_time_histogram(f),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_python_and_no_all_pairs_join(feed, built, name):
    text = plan_text(PLANS[name](feed, built))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


@pytest.mark.parametrize("name", [
    "monthly_avg_ticket", "monthly_avg_ticket_approx", "top_categories", "avg_delivery_days",
    "seller_revenue", "seller_monthly_revenue", "dq_completeness",
])
def test_reports_number_and_store_nothing(spark, data_root, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert "ExistingRDD" not in text and not re.search(r"_sk\b", text)


def test_rule_reports_read_only_their_columns(feed):
    text = plan_text(quality.price_positive(feed))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("product_id" not in s and "seller_id" not in s for s in schemas)
    assert any("price" in s for s in schemas)


def test_item_layout_reads_one_month_by_partition_pruning(spark, built, scratch):
    from vitrine.sources.warehouse_store import read_fact_items, write_fact_items

    write_fact_items(built.fact_order_item, f"{scratch}/fact")
    month = built.fact_order_item.selectExpr("date_format(min(purchase_date_id), 'yyyy-MM')").first()[0]
    one = read_fact_items(spark, f"{scratch}/fact", month)
    assert "PartitionFilters: [isnotnull(purchase_month" in plan_text(one)
    everything = read_fact_items(spark, f"{scratch}/fact")
    assert sorted(everything.collect(), key=str) == sorted(built.fact_order_item.collect(), key=str)
    assert [(f.name, f.dataType) for f in everything.schema] == [(f.name, f.dataType) for f in built.fact_order_item.schema]
    assert one.count() == built.fact_order_item.filter(f"date_format(purchase_date_id, 'yyyy-MM') = '{month}'").count()


def test_items_are_dealt_out_once_by_order(spark, feed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(wh.item_rows(feed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The check of repeated keys finds the rows where the join with their orders left them.
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, order_item_id", text)

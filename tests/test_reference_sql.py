"""Every query with reference SQL returns exactly what the SQL states, at sf0.01.

The warehouse is rebuilt once per module and shared by the warehouse reports.
"""

from __future__ import annotations

import pytest

from reference import assert_same_rows
from vitrine import queries
from vitrine.plans import analytics, load, quality
from vitrine.plans import warehouse as wh
from vitrine.plans.sql import reference_sql
from vitrine.sources.feed import Feed
from vitrine.streaming import jobs as streaming
from vitrine.streaming.sql import reference_sql as streaming_reference_sql

SQL = reference_sql()
STREAM_SQL = streaming_reference_sql()

FEED_QUERIES = [
    name for name in SQL
    if name.startswith("dq_") and name not in ("dq_completeness", "dq_suite", "dq_findings_below_target")
] + [
    "date_harvest", "dim_date", "merge_coalesce", "merge_update_columns", "order_current_state",
    "surrogate_keys", "check_duplicate_keys", "check_not_null", "metrics_csv_export",
    "dimension_change_log", "warehouse_unloaded_rows", "customer_cohort_retention", "review_score_by_delivery_delay",
    "monthly_revenue_restatement", "extract_profile", "seller_scorecard", "customer_rfm_segments", "dimension_state_repair",
    "products_bought_together",
]

ORDERED = {
    "monthly_avg_ticket", "top_categories", "seller_revenue", "seller_abc_curve", "seller_monthly_revenue",
    "dq_completeness", "dq_validity", "dq_consistency", "dq_uniqueness",
}


@pytest.fixture(scope="module")
def feed_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def built(spark, feed_dir):
    return wh.build_warehouse(Feed.from_parquet(spark, feed_dir))


WAREHOUSE_REPORTS = {
    "dim_customer": lambda w: w.dim_customer,
    "dim_seller": lambda w: w.dim_seller,
    "dim_product": lambda w: w.dim_product,
    "fact_order_item": lambda w: w.fact_order_item,
    "fact_payment": lambda w: w.fact_payment,
    "monthly_avg_ticket": lambda w: analytics.monthly_avg_ticket(wh.fold_items(w.feed)),
    "top_categories": lambda w: analytics.top_categories(wh.fold_items(w.feed), wh.fold_dimension(wh.PRODUCT, w.feed)),
    "avg_delivery_days": lambda w: analytics.avg_delivery_days(wh.fold_items(w.feed)),
    "seller_revenue": lambda w: analytics.seller_revenue(wh.fold_items(w.feed)),
    "seller_abc_curve": lambda w: analytics.seller_abc_curve(wh.fold_items(w.feed)),
    "seller_monthly_revenue": lambda w: analytics.seller_monthly_revenue(wh.fold_items(w.feed)),
    "dq_completeness": lambda w: quality.completeness(w.feed),
    "dq_suite": lambda w: quality.summary(
        quality.completeness(w.feed),
        quality.uniqueness(w.feed),
        quality.validity(w.feed),
        quality.consistency(w.feed),
        quality.on_time_metric(w.feed),
    ),
    "dq_findings_below_target": lambda w: quality.findings_below_target(
        quality.summary(
            quality.completeness(w.feed),
            quality.uniqueness(w.feed),
            quality.validity(w.feed),
            quality.consistency(w.feed),
            quality.on_time_metric(w.feed),
        )
    ),
    "check_foreign_keys": lambda w: load.foreign_keys(w),
}


@pytest.mark.parametrize("name", sorted(n for n in WAREHOUSE_REPORTS if n in SQL))
def test_warehouse_report_matches_reference(built, feed_dir, name):
    df = WAREHOUSE_REPORTS[name](built)
    assert_same_rows(df, SQL[name], feed_dir, ordered=name in ORDERED)


def test_every_reference_file_names_a_query():
    for name in SQL:
        assert hasattr(queries, name), name
    for name in STREAM_SQL:
        assert hasattr(streaming, name), name


def test_approximate_ticket_is_within_two_percent(built):
    exact = {(r.year, r.month): r.ticket_medio for r in analytics.monthly_avg_ticket(wh.fold_items(built.feed)).collect()}
    approx = {(r.year, r.month): r.ticket_medio for r in analytics.monthly_avg_ticket_approx(wh.fold_items(built.feed)).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - float(v)) <= 0.02 * abs(float(v)) + 0.005


def test_approximate_uniqueness_is_within_two_percent_of_rows(spark, feed_dir):
    feed = Feed.from_parquet(spark, feed_dir)
    exact = {(r.extract_date, r.entity): r.duplicates for r in quality.uniqueness(feed).collect()}
    approx = {(r.extract_date, r.entity): r.duplicates for r in quality.uniqueness_approx(feed).collect()}
    assert set(exact) == set(approx)
    tables = {lab: t for lab, (t, _) in {**quality.SINGLE_KEYS, **quality.COMPOSITE_KEYS}.items()}
    rows = {}
    for lab, t in tables.items():
        for r in feed.table(t).groupBy("extract_date").count().collect():
            rows[(r[0], lab)] = r[1]
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * rows[k]
        assert 0 <= approx[k] <= rows[k]


def test_abc_curve_is_empty_without_positive_revenue(spark):
    items = spark.createDataFrame([("s1", None, None)], "seller_id string, price decimal(12,2), freight_value decimal(12,2)")
    assert analytics.seller_abc_curve(items).count() == 0

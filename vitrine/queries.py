"""Ready-to-run jobs over a feed folder: one function per report or load.

Every function takes a SparkSession and the folder holding the feed's
``<table>.parquet`` datasets, and returns a DataFrame. Jobs that must store
tables (loads, exports) write under a fresh folder inside the session's
``spark.checkpoint.dir``, the shared location every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.guards import fail_when
from vitrine.operators.constraints import duplicate_keys, null_counts, union_all
from vitrine.operators.merge import fold_coalesce, fold_first, fold_update_columns, reduce_batch
from vitrine.operators.sequence import checkpoint_dir, number_rows
from vitrine.plans import analytics, audit, load, profile, quality, recommendations
from vitrine.plans import warehouse as wh
from vitrine.schemas import EXTRACT, SOURCE_KEYS, SOURCE_SCHEMAS
from vitrine.sources.feed import Feed
from vitrine.sources.reports import export_reports, save_histogram, saved_reports
from vitrine.sources.warehouse_store import read_fact_items, write_fact_items

E = EXTRACT


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored tables, inside the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/vitrine-{name}-{uuid.uuid4().hex[:12]}"


def _feed(spark: SparkSession, root: str) -> Feed:
    return Feed.from_parquet(spark, root)


def _warehouse(spark: SparkSession, root: str) -> wh.Warehouse:
    return wh.build_warehouse(_feed(spark, root))


# ------------------------------------------------------------------ analytics


def monthly_avg_ticket(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_avg_ticket(wh.fold_items(_feed(spark, root)))


def monthly_avg_ticket_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_avg_ticket_approx(wh.fold_items(_feed(spark, root)))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return analytics.top_categories(wh.fold_items(feed), wh.fold_dimension(wh.PRODUCT, feed))


def avg_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.avg_delivery_days(wh.fold_items(_feed(spark, root)))


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_revenue(wh.fold_items(_feed(spark, root)))


def seller_abc_curve(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_abc_curve(wh.fold_items(_feed(spark, root)))


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_monthly_revenue(wh.fold_items(_feed(spark, root)))


# ------------------------------------------------------------------ warehouse


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return analytics.cohort_retention(wh.fold_items(feed), wh.fold_dimension(wh.CUSTOMER, feed))


def review_score_by_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_score_by_delay(_feed(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return analytics.seller_scorecard(wh.fold_items(feed), feed.raw_reviews)


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return analytics.customer_rfm(wh.fold_items(feed), wh.fold_dimension(wh.CUSTOMER, feed))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return recommendations.bought_together(wh.fold_items(feed), wh.fold_dimension(wh.CUSTOMER, feed))


def date_harvest(spark: SparkSession, root: str) -> DataFrame:
    return wh.harvest_dates(_feed(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_dim_date(_feed(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_dimension(wh.CUSTOMER, _feed(spark, root))


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_dimension(wh.SELLER, _feed(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_dimension(wh.PRODUCT, _feed(spark, root))


def fact_order_item(spark: SparkSession, root: str) -> DataFrame:
    return _warehouse(spark, root).fact_order_item


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    return wh.build_fact_payment(_feed(spark, root))


def warehouse_table_io(spark: SparkSession, root: str) -> DataFrame:
    """Write the item fact in its lookup layout and read it back."""
    path = f"{work_dir(spark, 'fact-layout')}/fact_order_item"
    write_fact_items(_warehouse(spark, root).fact_order_item, path)
    return read_fact_items(spark, path)


# -------------------------------------------------------------- keyed merges


def merge_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every seller as first seen: later rows of a stored key never change it."""
    sellers = _feed(spark, root).raw_sellers.filter(F.col("seller_id").isNotNull())
    first = fold_first(sellers, ["seller_id"], E)
    return first.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
        F.col(E).alias("first_extract_date"),
    )


def merge_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Latest known catalogue entry of every product: NULLs never erase a stored value."""
    products = _feed(spark, root).raw_products
    attrs = [c for c in SOURCE_SCHEMAS["raw_products"].fieldNames() if c != "product_id"]
    rows = reduce_batch(products, ["product_id"], E, "raw_products")
    return fold_coalesce(rows, ["product_id"], attrs, E).select("product_id", *attrs)


ORDER_TRACKED = ("order_status", "order_delivered_customer_date")
ORDER_FROZEN = (
    "customer_id",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_estimated_delivery_date",
)


def merge_update_columns(spark: SparkSession, root: str) -> DataFrame:
    """Order tracking: status and delivery follow each extract, the rest keeps its first value."""
    orders = _feed(spark, root).raw_orders
    rows = reduce_batch(orders, ["order_id"], E, "raw_orders")
    folded = fold_update_columns(
        rows, ["order_id"], list(ORDER_FROZEN), list(ORDER_TRACKED), E,
        "first_extract_date", "last_extract_date",
    )
    return folded.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        "first_extract_date", "last_extract_date",
    )


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """One stable integer per customer_unique_id, in order of first extract then key."""
    people = (
        _feed(spark, root).raw_customers.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min(E).alias("first_extract_date"))
    )
    numbered = number_rows(people, ["first_extract_date", "customer_unique_id"], "person_sk")
    return numbered.select("customer_unique_id", F.col("person_sk").cast("int"), "first_extract_date")


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every order; the latest extract must not disagree with itself."""
    orders = _feed(spark, root).raw_orders.filter(F.col("order_id").isNotNull())
    cols = [c for c in SOURCE_SCHEMAS["raw_orders"].fieldNames() if c != "order_id"]
    row = F.struct(*[F.col(c) for c in cols])
    per_extract = (
        orders.groupBy("order_id", E)
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    latest = per_extract.groupBy("order_id").agg(
        F.max_by(F.struct("lo", "hi"), F.col(E)).alias("v"),
        F.max(E).alias("last_extract_date"),
        F.count(F.lit(1)).alias("n_extracts"),
    )
    latest = fail_when(
        latest,
        ~F.col("v.lo").eqNullSafe(F.col("v.hi")),
        F.concat(F.lit("raw_orders: two different rows in the latest extract for order "), F.col("order_id")),
    )
    return latest.select(
        "order_id", *[F.col("v.lo")[c].alias(c) for c in cols], "last_extract_date",
        F.col("n_extracts").cast("long"),
    )


# ------------------------------------------------------------------ audit


def dimension_change_log(spark: SparkSession, root: str) -> DataFrame:
    return audit.dimension_change_log(_feed(spark, root))


def warehouse_unloaded_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.unloaded_rows(_feed(spark, root))


def monthly_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return audit.revenue_restatement(_feed(spark, root))


def extract_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.extract_profile(_feed(spark, root))


# ------------------------------------------------------------------ constraints

REQUIRED_SOURCE_COLUMNS = {
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
}


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return union_all(
        [duplicate_keys(feed.table(t), keys, E, t) for t, keys in SOURCE_KEYS.items()]
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return union_all(
        [null_counts(feed.table(t), cols, E, t) for t, cols in REQUIRED_SOURCE_COLUMNS.items()]
    ).select("table_name", "column_name", E, "null_rows")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return load.foreign_keys(_warehouse(spark, root))


# ------------------------------------------------------------------ loads


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "load")
    return load.load_warehouse(spark, _feed(spark, root), f"{base}/warehouse", f"{base}/staging")


def warehouse_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load halfway (between two table writes of one extract), then restart it."""
    feed = _feed(spark, root)
    base = work_dir(spark, "resume")
    n_extracts = len(load.feed_extract_dates(feed))
    # Six table writes per extract: stop after the third write of the middle extract.
    stop = load.stop_after_writes(6 * (n_extracts // 2) + 3)
    try:
        load.load_warehouse(spark, feed, f"{base}/warehouse", f"{base}/staging", on_write=stop)
    except load.LoadInterrupted:
        pass
    return load.load_warehouse(spark, feed, f"{base}/warehouse", f"{base}/staging")


def warehouse_rerun_same_extract(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "rerun")
    return load.rerun_latest_extract(spark, _feed(spark, root), f"{base}/warehouse", f"{base}/staging")


def warehouse_catch_up_load(spark: SparkSession, root: str, applied_through: str = "2020-08-31") -> DataFrame:
    """Load the extracts up to a date, then all later ones as one backlog; returns what the backlog changed."""
    feed = _feed(spark, root)
    base = work_dir(spark, "catch-up")
    load.catch_up(spark, feed.up_to(applied_through), f"{base}/warehouse", f"{base}/staging")
    return load.catch_up(spark, feed, f"{base}/warehouse", f"{base}/staging")


def warehouse_version_cleanup(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Load every extract, remove all but the latest versions, and count what the kept ones hold."""
    base = work_dir(spark, "versions")
    load.load_warehouse(spark, _feed(spark, root), f"{base}/warehouse", f"{base}/staging")
    store = load.WarehouseStore(spark, f"{base}/warehouse")
    store.remove_old_versions(keep)
    return load.version_counts(store).orderBy(E, "table_name")


# ------------------------------------------------------------------ quality


def dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.completeness(_feed(spark, root))


def dq_completeness_by_load(spark: SparkSession, root: str) -> DataFrame:
    return quality.completeness_by_load(_feed(spark, root))


def dq_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_keys(_feed(spark, root)).orderBy(E, "entity")


def dq_unique_composite_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_composite_keys(_feed(spark, root)).orderBy(E, "entity")


def dq_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return quality.uniqueness(_feed(spark, root))


def dq_unique_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.uniqueness_approx(_feed(spark, root))


def dq_price_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_positive(_feed(spark, root))


def dq_freight_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.freight_non_negative(_feed(spark, root))


def dq_seller_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.seller_state(_feed(spark, root))


def dq_customer_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_state(_feed(spark, root))


def dq_product_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_dimensions(_feed(spark, root))


def dq_validity(spark: SparkSession, root: str) -> DataFrame:
    return quality.validity(_feed(spark, root))


def dq_delivered_has_date(spark: SparkSession, root: str) -> DataFrame:
    return quality.delivered_has_date(_feed(spark, root))


def dq_delivered_after_purchase(spark: SparkSession, root: str) -> DataFrame:
    return quality.delivered_after_purchase(_feed(spark, root))


def dq_shipping_limit(spark: SparkSession, root: str) -> DataFrame:
    return quality.shipping_limit(_feed(spark, root))


def dq_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_reconciliation(_feed(spark, root))


def dq_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.consistency(_feed(spark, root))


def dq_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return quality.lead_time(_feed(spark, root))


def dq_lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return quality.lead_time_histogram(_feed(spark, root))


def dq_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.on_time_rate(_feed(spark, root))


def dq_on_time_metric(spark: SparkSession, root: str) -> DataFrame:
    return quality.on_time_metric(_feed(spark, root))


def dq_payment_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_gap_distribution(_feed(spark, root))


def dimension_state_repair(spark: SparkSession, root: str) -> DataFrame:
    return quality.state_repairs(_feed(spark, root))


def _reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feed = _feed(spark, root)
    return {
        "completeness": quality.completeness(feed),
        "uniqueness": quality.uniqueness(feed),
        "validity": quality.validity(feed),
        "consistency": quality.consistency(feed),
        "timeliness_ontime": quality.on_time_rate(feed),
        "timeliness_leadtime": quality.lead_time(feed),
    }


def _summary(reports: dict[str, DataFrame]) -> DataFrame:
    return quality.summary(
        reports["completeness"],
        reports["uniqueness"],
        reports["validity"],
        reports["consistency"],
        quality.metric_of(reports["timeliness_ontime"]),
    )


def dq_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the five dimensions, save every report, return the summary rows of the saved ones."""
    reports = _reports(spark, root)
    out = work_dir(spark, "quality")
    export_reports(reports, out)
    saved = saved_reports(reports, out)
    save_histogram(quality.histogram_of(saved["timeliness_leadtime"]), f"{out}/lead_time_histogram")
    return _summary(saved)


def dq_findings_below_target(spark: SparkSession, root: str, target: float = 98.0) -> DataFrame:
    return quality.findings_below_target(_summary(_reports(spark, root)), target)


def metrics_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the six report CSV files and describe what was written."""
    return export_reports(_reports(spark, root), work_dir(spark, "reports"))


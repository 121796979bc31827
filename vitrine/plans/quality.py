"""Data-quality monitor: five dimensions scored per load batch.

Completeness reads the warehouse; every other check reads the staging batches
of the feed, one result row per ``extract_date``. Each table is scanned once
per report: all rules on one table are columns of a single aggregate, which is
then unpivoted into labelled rows. Labels are data and are kept exactly.

It only measures: no rule has a threshold and no value makes a run fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import days_between
from vitrine.functions.rates import (
    pass_rate,
    percent_half_up,
    percent_unrounded,
    round_half_even_2,
)
from vitrine.operators.distinct import distinct_per_group
from vitrine.operators.histogram import equal_width_histogram
from vitrine.operators.sequence import number_rows
from vitrine.plans.warehouse import (
    CUSTOMER,
    ITEM_KEYS,
    PRODUCT,
    SELLER,
    dimension_rows,
    fold_dimension,
    fold_items,
    item_rows,
)
from vitrine.schemas import BRAZIL_STATE_CODES, EXTRACT
from vitrine.sources.feed import Feed

E = EXTRACT


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def labelled(agg: DataFrame, ids: Sequence[str], metrics: dict[str, str], label: str, value: str) -> DataFrame:
    """Unpivot metric columns of an aggregate into (ids..., label, value) rows.

    ``metrics`` maps each report label to the aggregate column holding it.
    """
    stacked = agg.unpivot(list(ids), list(metrics.values()), "__metric", value)
    names = F.create_map(*[x for lab, col in metrics.items() for x in (F.lit(col), F.lit(lab))])
    return stacked.select(*ids, names[F.col("__metric")].alias(label), value)


# -------------------------------------------------------------- completeness

COMPLETENESS_FEATURES = {
    "fact_order_item.price": ("fact_order_item", "price"),
    "fact_order_item.freight_value": ("fact_order_item", "freight_value"),
    "fact_order_item.purchase_date_id": ("fact_order_item", "purchase_date_id"),
    "dim_customer.city": ("dim_customer", "city"),
    "dim_customer.state": ("dim_customer", "state"),
    "dim_product.category_name": ("dim_product", "category_name"),
}


def completeness(feed: Feed) -> DataFrame:
    """Percent non-NULL of six critical warehouse columns (an empty string is present).

    Surrogate keys play no part, so the folded rows are read without them.
    """
    tables = {
        "fact_order_item": fold_items(feed),
        "dim_customer": fold_dimension(CUSTOMER, feed),
        "dim_product": fold_dimension(PRODUCT, feed),
    }
    parts = []
    for table, rows in tables.items():
        feats = {f: c for f, (t, c) in COMPLETENESS_FEATURES.items() if t == table}
        agg = rows.agg(
            *[pass_rate(F.col(c).isNotNull()).alias(f"m{i}") for i, c in enumerate(feats.values())]
        )
        metrics = {f: f"m{i}" for i, f in enumerate(feats)}
        parts.append(labelled(agg.withColumn("__k", F.lit(0)), ["__k"], metrics, "feature", "completeness_pct"))
    out = _union(parts).select("feature", F.col("completeness_pct").cast("double"))
    return out.orderBy("feature")


def completeness_by_load(feed: Feed) -> DataFrame:
    """Completeness of the same six columns after each extract's load.

    The warehouse after extract E is never materialized. Each key instead
    emits change events (+1 row at first load; +/-1 non-NULL when a column's
    state flips), and a running sum over the extract dates (one small row per
    extract and feature) gives every state.
    """
    o = F.col(E)
    events = []

    # Coalesce-merged dimension columns: present from the first non-NULL load on.
    for spec, column, feature in (
        (CUSTOMER, "city", "dim_customer.city"),
        (CUSTOMER, "state", "dim_customer.state"),
        (PRODUCT, "category_name", "dim_product.category_name"),
    ):
        per_key = dimension_rows(spec, feed).groupBy(spec.key).agg(
            F.min(o).alias("__first"), F.min(F.when(F.col(column).isNotNull(), o)).alias("__filled")
        )
        rows = per_key.select(F.col("__first").alias(E), F.lit(1).alias("d_rows"), F.lit(0).alias("d_nn"))
        filled = per_key.filter(F.col("__filled").isNotNull()).select(
            F.col("__filled").alias(E), F.lit(0).alias("d_rows"), F.lit(1).alias("d_nn")
        )
        events.append(rows.unionByName(filled).withColumn("feature", F.lit(feature)))

    # Item fact: purchase date frozen at first use, price and freight overwritten by each use.
    items = item_rows(feed).select(*ITEM_KEYS, E, "price", "freight_value", "purchase_date_id")
    by_key = Window.partitionBy(*ITEM_KEYS).orderBy(E)
    first_use = F.row_number().over(by_key) == 1
    for column, feature in (("price", "fact_order_item.price"), ("freight_value", "fact_order_item.freight_value")):
        nn = F.col(column).isNotNull().cast("int")
        events.append(
            items.select(
                E,
                first_use.cast("int").alias("d_rows"),
                (nn - F.coalesce(F.lag(nn).over(by_key), F.lit(0))).alias("d_nn"),
            ).withColumn("feature", F.lit(feature))
        )
    events.append(
        items.select(
            E,
            first_use.cast("int").alias("d_rows"),
            F.when(first_use, F.col("purchase_date_id").isNotNull().cast("int")).otherwise(0).alias("d_nn"),
        ).withColumn("feature", F.lit("fact_order_item.purchase_date_id"))
    )

    deltas = _union(events).groupBy("feature", E).agg(F.sum("d_rows").alias("d_rows"), F.sum("d_nn").alias("d_nn"))
    grid = feed.extract_dates().select(
        E, F.explode(F.array(*[F.lit(f) for f in COMPLETENESS_FEATURES])).alias("feature")
    )
    series = grid.join(deltas, ["feature", E], "left").fillna(0, ["d_rows", "d_nn"])
    # One row per (feature, extract): the running sums are over a small table.
    upto = Window.partitionBy("feature").orderBy(E).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = series.select(
        E, "feature", F.sum("d_rows").over(upto).alias("rows"), F.sum("d_nn").over(upto).alias("nn")
    )
    return state.select(
        E, "feature", percent_half_up(F.col("nn"), F.col("rows")).cast("double").alias("completeness_pct")
    ).orderBy(E, "feature")


# ---------------------------------------------------------------- uniqueness

SINGLE_KEYS = {
    "raw_orders.order_id": ("raw_orders", "order_id"),
    "raw_customers.customer_id": ("raw_customers", "customer_id"),
    "raw_sellers.seller_id": ("raw_sellers", "seller_id"),
    "raw_products.product_id": ("raw_products", "product_id"),
}
COMPOSITE_KEYS = {
    "raw_order_items(order_id,order_item_id)": ("raw_order_items", ("order_id", "order_item_id")),
    "raw_payments(order_id,payment_sequential)": ("raw_payments", ("order_id", "payment_sequential")),
}


def _surplus(df: DataFrame, distinct: Column, label: str) -> DataFrame:
    return df.groupBy(E).agg(
        (F.count(F.lit(1)) - distinct).cast("long").alias("duplicates")
    ).select(E, F.lit(label).alias("entity"), "duplicates")


def unique_keys(feed: Feed) -> DataFrame:
    """Rows minus distinct non-NULL key values, per batch; every NULL key is surplus."""
    return _union(
        [_surplus(feed.table(t), F.count_distinct(F.col(k)), lab) for lab, (t, k) in SINGLE_KEYS.items()]
    )


def unique_composite_keys(feed: Feed) -> DataFrame:
    """Rows minus distinct key pairs, per batch; a NULL member is an ordinary value."""
    return _union(
        [
            _surplus(feed.table(t), F.count_distinct(F.struct(*[F.col(c) for c in ks])), lab)
            for lab, (t, ks) in COMPOSITE_KEYS.items()
        ]
    )


def uniqueness(feed: Feed) -> DataFrame:
    """The uniqueness report: all six natural keys, per batch."""
    return unique_keys(feed).unionByName(unique_composite_keys(feed)).orderBy(E, "entity")


def uniqueness_approx(feed: Feed) -> DataFrame:
    """Uniqueness from distinct estimates: one sketch per batch, no shuffle on the key."""
    parts = []
    for lab, (t, k) in SINGLE_KEYS.items():
        parts.append(_approx_surplus(feed.table(t), F.col(k), lab))
    for lab, (t, ks) in COMPOSITE_KEYS.items():
        # NULL members must stay ordinary values: count the pair as a struct.
        parts.append(_approx_surplus(feed.table(t), F.struct(*[F.col(c) for c in ks]), lab))
    return _union(parts).orderBy(E, "entity")


def _approx_surplus(df: DataFrame, key: Column, label: str) -> DataFrame:
    agg = distinct_per_group(df, [E], key)
    dup = F.greatest(F.lit(0), F.least(F.col("rows"), F.col("rows") - F.col("distinct")))
    return agg.select(E, F.lit(label).alias("entity"), dup.cast("long").alias("duplicates"))


# ------------------------------------------------------------------ validity

VALIDITY_RULES = ("price>0", "freight>=0", "seller_state in UF", "customer_state in UF", "dims>0 (produto)")
PRODUCT_SIZES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def _rule_report(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    agg = df.groupBy(E).agg(*[pass_rate(p).alias(f"r{i}") for i, p in enumerate(rules.values())])
    metrics = {lab: f"r{i}" for i, lab in enumerate(rules)}
    return labelled(agg, [E], metrics, "rule", "pass_pct").select(E, "rule", F.col("pass_pct").cast("double"))


def item_rules(feed: Feed) -> DataFrame:
    """price>0 (zero and NULL fail) and freight>=0 (zero passes, NULL fails)."""
    return _rule_report(
        feed.raw_order_items,
        {"price>0": F.col("price") > 0, "freight>=0": F.col("freight_value") >= 0},
    )


def price_positive(feed: Feed) -> DataFrame:
    return _rule_report(feed.raw_order_items, {"price>0": F.col("price") > 0})


def freight_non_negative(feed: Feed) -> DataFrame:
    return _rule_report(feed.raw_order_items, {"freight>=0": F.col("freight_value") >= 0})


def seller_state(feed: Feed) -> DataFrame:
    """Exact match to one of the 27 state codes; case, padding, XX and NULL fail."""
    return _rule_report(feed.raw_sellers, {"seller_state in UF": F.col("seller_state").isin(*BRAZIL_STATE_CODES)})


def customer_state(feed: Feed) -> DataFrame:
    return _rule_report(
        feed.raw_customers, {"customer_state in UF": F.col("customer_state").isin(*BRAZIL_STATE_CODES)}
    )


def product_dimensions(feed: Feed) -> DataFrame:
    """Weight and three sizes all positive; a missing value passes, zero fails."""
    ok = reduce(lambda a, b: a & b, [F.coalesce(F.col(c), F.lit(1)) > 0 for c in PRODUCT_SIZES])
    return _rule_report(feed.raw_products, {"dims>0 (produto)": ok})


def validity(feed: Feed) -> DataFrame:
    """The validity report: five domain rules, per batch, ordered by batch then rule."""
    return _union(
        [item_rules(feed), seller_state(feed), customer_state(feed), product_dimensions(feed)]
    ).orderBy(E, "rule")


# --------------------------------------------------------------- consistency



def _delivered() -> Column:
    return F.col("order_status") == F.lit("delivered")


def _order_rules(feed: Feed, which: Sequence[str]) -> DataFrame:
    rules = {
        # Only an exactly 'delivered' order is checked; every other status passes.
        "delivered_has_date": F.when(_delivered(), F.col("order_delivered_customer_date").isNotNull()).otherwise(True),
        "delivered_after_purchase": F.when(
            _delivered(), F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp")
        ).otherwise(True),
    }
    return _rule_report(feed.raw_orders, {k: rules[k] for k in which})


def delivered_has_date(feed: Feed) -> DataFrame:
    return _order_rules(feed, ["delivered_has_date"])


def delivered_after_purchase(feed: Feed) -> DataFrame:
    return _order_rules(feed, ["delivered_after_purchase"])


def shipping_limit(feed: Feed) -> DataFrame:
    """Shipping limit not before purchase, over every (item, order) pair of a batch.

    The left join keeps every batch of the items: a batch with no pairs
    reports NULL. NULL on either side of a pair fails.
    """
    orders = feed.raw_orders.select(E, "order_id", "order_purchase_timestamp", F.lit(True).alias("__order"))
    pairs = feed.raw_order_items.select(E, "order_id", "shipping_limit_date").join(orders, [E, "order_id"], "left")
    matched = F.col("__order").isNotNull()
    agg = pairs.groupBy(E).agg(
        F.count_if(matched & (F.col("shipping_limit_date") >= F.col("order_purchase_timestamp"))).alias("p"),
        F.count_if(matched).alias("n"),
    )
    return agg.select(
        E,
        F.lit("shipping_limit_after_purchase").alias("rule"),
        percent_half_up(F.col("p"), F.col("n")).cast("double").alias("pass_pct"),
    )


PAYMENT_TOLERANCE = "1.00"


def _payment_gaps(feed: Feed) -> DataFrame:
    """(extract, gap) for every order with payments and items in one extract: |paid - billed|, exact.

    Both sides are aggregated per (batch, order) before the join, so the join
    carries one row per order. A total without terms is NULL, and so is its gap.
    """
    paid = (
        feed.raw_payments.filter(F.col("order_id").isNotNull())
        .groupBy(E, "order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    billed = (
        feed.raw_order_items.filter(F.col("order_id").isNotNull())
        .groupBy(E, "order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("billed"))
    )
    return paid.join(billed, [E, "order_id"]).select(E, F.abs(F.col("paid") - F.col("billed")).alias("gap"))


def payment_reconciliation(feed: Feed) -> DataFrame:
    """Orders whose payments match item price plus freight within 1.00, per batch.

    The tolerance is absolute, inclusive and exact in decimals; a NULL total
    fails; orders on one side only are not counted.
    """
    ok = F.col("gap") <= F.lit(PAYMENT_TOLERANCE).cast("decimal(12,2)")
    per_batch = _payment_gaps(feed).groupBy(E).agg(F.count_if(ok).alias("p"), F.count(F.lit(1)).alias("n"))
    batches = feed.raw_payments.select(E).unionByName(feed.raw_order_items.select(E)).distinct()
    return batches.join(per_batch, E, "left").select(
        E,
        F.lit("sum(payments)≈sum(items)").alias("rule"),
        percent_half_up(F.coalesce(F.col("p"), F.lit(0)), F.coalesce(F.col("n"), F.lit(0)))
        .cast("double")
        .alias("pass_pct"),
    )


def payment_gap_distribution(feed: Feed) -> DataFrame:
    """How many orders of each extract miss their billed total by how much, with the cumulative share.

    Orders without a gap count towards the total and form a row without a
    share. An extract may have as many gaps as orders, so the running total
    does not gather it: rows are numbered in ranges over all extracts, and each
    extract's start is taken off again.
    """
    counts = _payment_gaps(feed).groupBy(E, "gap").agg(F.count(F.lit(1)).alias("n_orders"))
    running = number_rows(counts, [F.col(E), F.col("gap").asc_nulls_last()], "__row", running_sums={"__upto": "n_orders"})
    totals = running.groupBy(E).agg(F.sum("n_orders").alias("__all"), F.max("__upto").alias("__end"))
    within = F.col("__upto") - F.col("__end") + F.col("__all")
    share = F.when(F.col("gap").isNotNull(), F.lit(100.0) * within / F.col("__all"))
    return running.join(totals, E).select(E, F.col("gap").cast("decimal(38,2)").alias("gap"), "n_orders", share.alias("cum_pct"))


def consistency(feed: Feed) -> DataFrame:
    """The consistency report: four business rules, per batch, ordered by batch then rule."""
    return _union(
        [
            _order_rules(feed, ["delivered_has_date", "delivered_after_purchase"]),
            shipping_limit(feed),
            payment_reconciliation(feed),
        ]
    ).orderBy(E, "rule")


# ---------------------------------------------------------------- timeliness

LEAD_TIME_BINS = 30


def lead_time(feed: Feed) -> DataFrame:
    """Calendar days from purchase to delivery, one row per order row with both times."""
    o = feed.raw_orders.filter(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    return o.select(
        E,
        "order_id",
        days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
        .cast("int")
        .alias("lead_time_days"),
    )


def histogram_of(lead_times: DataFrame, bins: int = LEAD_TIME_BINS) -> DataFrame:
    """Equal-width bins of each batch's lead times, empty bins included."""
    return equal_width_histogram(lead_times, "lead_time_days", [E], bins).orderBy(E, "bin")


def lead_time_histogram(feed: Feed, bins: int = LEAD_TIME_BINS) -> DataFrame:
    """The histogram over the lead times of a feed."""
    return histogram_of(lead_time(feed), bins)


def on_time_rate(feed: Feed) -> DataFrame:
    """Percent delivered at or before the estimate among rows with both times; unrounded.

    Full timestamps are compared, so an afternoon delivery on the estimated
    (midnight) day is late.
    """
    both = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    agg = feed.raw_orders.groupBy(E).agg(
        F.count_if(both & (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"))).alias("p"),
        F.count_if(both).alias("n"),
    )
    return agg.select(E, percent_unrounded(F.col("p"), F.col("n")).alias("ontime_pct"))


def metric_of(rates: DataFrame) -> DataFrame:
    """On-time rates as one labelled metric per batch, rounded half to even."""
    return rates.select(
        E, F.lit("on_time_delivery_rate").alias("metric"), round_half_even_2(F.col("ontime_pct")).alias("value")
    )


def on_time_metric(feed: Feed) -> DataFrame:
    """The labelled on-time metric of a feed."""
    return metric_of(on_time_rate(feed))


# -------------------------------------------------------------------- suite

PERCENT_DIMENSIONS = ("completeness", "validity", "consistency", "timeliness")


def summary(
    completeness_report: DataFrame,
    uniqueness_report: DataFrame,
    validity_report: DataFrame,
    consistency_report: DataFrame,
    on_time_report: DataFrame,
) -> DataFrame:
    """All summary rows as (dimension, extract_date, label, value)."""
    def rows(df: DataFrame, dim: str, batch: Column, label: str, value: str) -> DataFrame:
        return df.select(
            F.lit(dim).alias("dimension"),
            batch.cast("date").alias(E),
            F.col(label).alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    return _union(
        [
            rows(completeness_report, "completeness", F.lit(None), "feature", "completeness_pct"),
            rows(uniqueness_report, "uniqueness", F.col(E), "entity", "duplicates"),
            rows(validity_report, "validity", F.col(E), "rule", "pass_pct"),
            rows(consistency_report, "consistency", F.col(E), "rule", "pass_pct"),
            rows(on_time_report, "timeliness", F.col(E), "metric", "value"),
        ]
    )


def staging_summary(feed: Feed) -> DataFrame:
    """Summary rows of the four dimensions that read staging batches."""
    return summary(
        completeness_report=_empty_completeness(feed),
        uniqueness_report=uniqueness(feed),
        validity_report=validity(feed),
        consistency_report=consistency(feed),
        on_time_report=on_time_metric(feed),
    )


def _empty_completeness(feed: Feed) -> DataFrame:
    spark = feed.raw_orders.sparkSession
    return spark.createDataFrame([], "feature string, completeness_pct double")


def findings_below_target(suite_rows: DataFrame, target: float = 98.0) -> DataFrame:
    """Percentages below ``target``; NULLs and uniqueness counts are never findings."""
    return suite_rows.filter(
        F.col("dimension").isin(*PERCENT_DIMENSIONS)
        & F.col("value").isNotNull()
        & (F.col("value") < F.lit(float(target)))
    ).withColumn("target", F.lit(float(target)))


# ------------------------------------------------------------------- repair


def state_repairs(feed: Feed) -> DataFrame:
    """The right state for every customer and seller whose stored state is invalid or missing.

    A code that is only written wrongly (spaces around it, small letters) is
    corrected. Otherwise the state that most customers and sellers with the
    same zip prefix have is proposed, the alphabetically first among equals;
    without one, both new columns are NULL.
    """
    places = _union([
        fold_dimension(spec, feed).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("natural_key"), "zip_prefix", "state"
        )
        for spec in (CUSTOMER, SELLER)
    ])
    valid = F.coalesce(F.col("state").isin(*BRAZIL_STATE_CODES), F.lit(False))
    usual = (
        places.filter(valid & F.col("zip_prefix").isNotNull())
        .groupBy("zip_prefix", "state").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("zip_prefix").agg(F.min_by("state", F.struct(-F.col("n"), "state")).alias("usual"))
    )
    spelled = F.translate(F.trim("state"), ascii_lowercase, ascii_uppercase)
    spelled = F.when(spelled.isin(*BRAZIL_STATE_CODES), spelled)
    return places.filter(~valid).join(usual, "zip_prefix", "left").select(
        "table_name", "natural_key", "state", F.coalesce(spelled, "usual").alias("repaired_state"),
        F.when(spelled.isNotNull(), "spelling").when(F.col("usual").isNotNull(), "zip_prefix").alias("source"),
    )

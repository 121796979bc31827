"""What a load does without a trace: overwritten values, restated revenue, and rows that reach no fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.constraints import union_all
from vitrine.plans.analytics import revenue
from vitrine.plans.warehouse import DIMENSIONS, ITEM_KEYS, DimensionSpec, dimension_rows, item_rows
from vitrine.schemas import EXTRACT
from vitrine.sources.feed import Feed

E = EXTRACT


def _value_periods(spec: DimensionSpec, feed: Feed) -> DataFrame:
    """Periods of one dimension's attributes. A key has at most one row an extract, so its windows stay short."""
    values = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias("value")) for a in spec.attributes])
    seen = dimension_rows(spec, feed).select(F.col(spec.key).alias("natural_key"), E, F.explode(values).alias("v"))
    history = Window.partitionBy("natural_key", "column_name").orderBy(E)
    starts = (
        seen.select("natural_key", E, "v.*")
        .filter(F.col("value").isNotNull())
        .withColumn("before", F.lag("value").over(history))
        .filter(~F.col("value").eqNullSafe(F.col("before")))
    )
    return starts.select(
        F.lit(spec.name).alias("table_name"), "natural_key", "column_name", "value",
        F.col(E).alias("valid_from"), F.lead(E).over(history).alias("valid_to"),
    )


def dimension_change_log(feed: Feed) -> DataFrame:
    """Every period in which an attribute of a customer, seller or product held one value.

    Follows the dimensions' own rule: a NULL or equal value, or an extract
    without the key, ends nothing. ``valid_to`` is the extract that brought the
    next value, NULL for current ones. Extracts that a load would reject fail
    this job too.
    """
    return union_all([_value_periods(spec, feed) for spec in DIMENSIONS])


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The extract's different ids, marked; a NULL id is never known."""
    return df.filter(F.col(key).isNotNull()).select(E, key).distinct().withColumn(flag, F.lit(True))


def _unloaded(rows: DataFrame, table: str) -> DataFrame:
    """Rows with a missing part, and whether another row with their key is loaded."""
    missing = F.coalesce("missing_order", F.lit(False)) | F.coalesce("missing_customer", F.lit(False))
    missing |= F.coalesce("missing_seller", F.lit(False)) | F.coalesce("missing_product", F.lit(False))
    keys = ["order_id", "line_number"]
    loaded = rows.filter(~missing).select(*keys).dropna().distinct().withColumn("__loaded", F.lit(True))
    return rows.filter(missing).join(loaded, keys, "left").select(
        F.lit(table).alias("table_name"), E, *keys, F.col("amount").cast("decimal(38,2)").alias("amount"),
        "missing_order", "missing_customer", "missing_seller", "missing_product",
        F.coalesce("__loaded", F.lit(False)).alias("loaded_otherwise"),
    )


def unloaded_rows(feed: Feed) -> DataFrame:
    """Item and payment rows that no fact uses, repeats included, with what their extract lacks.

    An item needs its order, the order's customer, its seller and its product
    in the same extract; a payment needs its order. The lookups hold one row per
    id, so they never multiply rows, and keys that would make a load fail are
    just reported here.
    """
    customers = _known(feed.raw_customers, "customer_id", "__customer")
    orders = (
        feed.raw_orders.filter(F.col("order_id").isNotNull())
        .select(E, "order_id", "customer_id").distinct()
        .join(customers, [E, "customer_id"], "left")
        .groupBy(E, "order_id").agg(F.count("__customer").alias("__customers"))
    )
    missing_order = F.col("__customers").isNull()
    items = (
        feed.raw_order_items.join(orders, [E, "order_id"], "left")
        .join(_known(feed.raw_sellers, "seller_id", "__seller"), [E, "seller_id"], "left")
        .join(_known(feed.raw_products, "product_id", "__product"), [E, "product_id"], "left")
        .select(
            E, "order_id", F.col("order_item_id").alias("line_number"), (F.col("price") + F.col("freight_value")).alias("amount"),
            missing_order.alias("missing_order"), (F.col("__customers") == 0).alias("missing_customer"),
            F.col("__seller").isNull().alias("missing_seller"), F.col("__product").isNull().alias("missing_product"),
        )
    )
    unknown = F.lit(None).cast("boolean")
    payments = feed.raw_payments.join(orders, [E, "order_id"], "left").select(
        E, "order_id", F.col("payment_sequential").alias("line_number"), F.col("payment_value").alias("amount"),
        missing_order.alias("missing_order"), unknown.alias("missing_customer"),
        unknown.alias("missing_seller"), unknown.alias("missing_product"),
    )
    return _unloaded(items, "raw_order_items").unionByName(_unloaded(payments, "raw_payments"))


def revenue_restatement(feed: Feed) -> DataFrame:
    """What each load added to, and changed in, the revenue of every purchase month.

    One row per extract and purchase month that it has an item of. An item stays
    in the month of its first purchase date; an item without price or freight
    counts 0. ``total_revenue`` is the month's revenue as reported after that
    extract. An item has one row an extract, and a month one sum an extract, so
    both windows stay short.
    """
    history = Window.partitionBy(*ITEM_KEYS).orderBy(E)
    loads = item_rows(feed).select(
        E, F.trunc(F.first("purchase_date_id").over(history), "month").alias("purchase_month"),
        F.coalesce(revenue(), F.lit(0)).alias("after"),
        F.lag(F.coalesce(revenue(), F.lit(0))).over(history).alias("before"),
    )
    new, change = F.col("before").isNull(), F.col("after") - F.col("before")
    months = loads.groupBy(E, "purchase_month").agg(
        F.count_if(new).alias("new_items"),
        F.coalesce(F.sum(F.when(new, F.col("after"))), F.lit(0)).cast("decimal(38,2)").alias("new_revenue"),
        F.count_if(F.coalesce(change != 0, F.lit(False))).alias("corrected_items"),
        F.coalesce(F.sum(change), F.lit(0)).cast("decimal(38,2)").alias("correction"),
    )
    so_far = Window.partitionBy("purchase_month").orderBy(E)
    total = F.sum("new_revenue").over(so_far) + F.sum("correction").over(so_far)
    return months.withColumn("total_revenue", total.cast("decimal(38,2)"))

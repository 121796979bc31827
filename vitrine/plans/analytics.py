"""Business questions answered over the order items and products of the warehouse.

``items`` and ``products`` name customers, sellers and products by their own
ids (see ``fold_items`` and ``fold_dimension``): no report returns a surrogate
key, so none is numbered or joined for it.

Revenue is ``price + freight_value`` of an item; an item with either value NULL
adds nothing to a sum, and a group whose sum has no terms is NULL. No query
filters on order status. Rankings put NULL revenue first (as a descending SQL
sort does) and break ties by name.

Items are summed per product before they meet the products, so that join
carries one row per product instead of one per item.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rates import money_ratio_half_up, percent_unrounded
from vitrine.operators.distinct import distinct_per_group
from vitrine.operators.sequence import checkpoint_dir, number_rows
from vitrine.schemas import EXTRACT
from vitrine.sources.feed import Feed


def revenue():
    """Item revenue: price plus freight (NULL when either is NULL)."""
    return F.col("price") + F.col("freight_value")


def _by_month(items: DataFrame) -> DataFrame:
    """Items with the year and month of their purchase; those without a purchase date are left out."""
    day = F.col("purchase_date_id")
    return items.filter(day.isNotNull()).withColumns({"year": F.year(day), "month": F.month(day)})


def monthly_avg_ticket(items: DataFrame) -> DataFrame:
    """Revenue per distinct order for each purchase (year, month), exact, 2 decimals.

    Orders are pre-aggregated per month first, so the distinct count is a plain
    count of one row per (month, order).
    """
    per_order = _by_month(items).groupBy("year", "month", "order_id").agg(F.sum(revenue()).alias("rev"))
    per_month = per_order.groupBy("year", "month").agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("orders")
    )
    return per_month.select(
        F.col("year").cast("short"),
        F.col("month").cast("short"),
        money_ratio_half_up(F.col("rev"), F.col("orders")).alias("ticket_medio"),
    ).orderBy("year", "month")


def monthly_avg_ticket_approx(items: DataFrame) -> DataFrame:
    """Monthly ticket with an estimated distinct-order count.

    Orders are counted by one sketch per month, built before the shuffle. The
    revenue sum stays exact; only the divisor is estimated.
    """
    dated = _by_month(items)
    revenue_per_month = dated.groupBy("year", "month").agg(F.sum(revenue()).alias("rev"))
    orders = distinct_per_group(dated, ["year", "month"], F.col("order_id"))
    per_month = revenue_per_month.join(orders, ["year", "month"])
    return per_month.select(
        F.col("year").cast("short"),
        F.col("month").cast("short"),
        (F.col("rev").cast("double") / F.col("distinct")).alias("ticket_medio"),
    ).orderBy("year", "month")


def _ranked(df: DataFrame, name: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_first("receita"), F.asc_nulls_first(name))


def top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` English categories with most revenue; NULL (untranslated) is one group."""
    per_product = items.groupBy("product_id").agg(F.sum(revenue()).alias("receita"))
    joined = per_product.join(products.select("product_id", "category_name_en"), "product_id")
    per_category = joined.groupBy("category_name_en").agg(
        F.sum("receita").cast("decimal(38,2)").alias("receita")
    )
    return _ranked(per_category, "category_name_en").limit(k)


def avg_delivery_days(items: DataFrame) -> DataFrame:
    """Mean days from purchase to delivery over items with both dates; unrounded."""
    dated = items.filter(
        F.col("delivered_customer_date_id").isNotNull() & F.col("purchase_date_id").isNotNull()
    )
    return dated.agg(
        F.avg(F.datediff("delivered_customer_date_id", "purchase_date_id")).cast("double").alias("media_dias")
    )


def _revenue_per_seller(items: DataFrame) -> DataFrame:
    return items.groupBy("seller_id").agg(F.sum(revenue()).cast("decimal(38,2)").alias("receita"))


def seller_revenue(items: DataFrame) -> DataFrame:
    """Revenue per seller, highest first, no limit."""
    return _ranked(_revenue_per_seller(items), "seller_id")


def seller_abc_curve(items: DataFrame, a: float = 80.0, b: float = 95.0) -> DataFrame:
    """ABC (Pareto) classes of sellers by cumulative revenue share.

    Sellers with revenue are ranked by revenue (ties by seller_id); the running
    share is computed exactly in decimals with a distributed prefix sum, and a
    seller is A up to ``a`` percent, B up to ``b``, else C. An empty output
    results when total revenue is not positive.
    """
    numbered = number_rows(
        _revenue_per_seller(items).filter(F.col("receita").isNotNull()),
        [F.desc("receita"), F.asc("seller_id")],
        "rank",
        running_sums={"__cum": "receita"},
    )
    # One scalar, read from the rows that numbering has stored.
    total = numbered.agg(F.sum("receita")).first()[0]
    if total is None or total <= 0:
        numbered = numbered.limit(0)
        total = Decimal(1)
    cum = F.col("__cum")
    exact_total = F.lit(total)
    share = cum.cast("double") * 100.0 / float(total)
    # Class edges are compared exactly: 100 x cum <= edge x total, in decimals.
    return numbered.select(
        "seller_id",
        "receita",
        F.col("rank").cast("int"),
        share.alias("cum_share_pct"),
        F.when(cum * 100 <= F.lit(Decimal(str(a))) * exact_total, "A")
        .when(cum * 100 <= F.lit(Decimal(str(b))) * exact_total, "B")
        .otherwise("C")
        .alias("abc_class"),
    ).orderBy("rank")


def seller_monthly_revenue(items: DataFrame) -> DataFrame:
    """Revenue, items and distinct orders per seller and purchase month.

    The seller's time axis behind the overall ranking. Items are first reduced
    to one row per (seller, month, order) with map-side combining, so a seller
    holding a large share of the items is summed in parallel; items with a NULL
    purchase date are left out.
    """
    per_order = _by_month(items).groupBy("seller_id", "year", "month", "order_id").agg(
        F.sum(revenue()).alias("rev"), F.count(F.lit(1)).alias("items")
    )
    per_month = per_order.groupBy("seller_id", "year", "month").agg(
        F.sum("rev").alias("rev"), F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders")
    )
    return per_month.select(
        "seller_id",
        F.col("year").cast("short"),
        F.col("month").cast("short"),
        F.col("rev").cast("decimal(38,2)").alias("receita"),
        F.col("items").cast("long").alias("items"),
        F.col("orders").cast("long").alias("orders"),
    ).orderBy("seller_id", "year", "month")


def cohort_retention(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each month's new buyers who bought again so many months later.

    ``customers`` tells which person (customer_unique_id) stands behind each
    customer_id; items without a person or a purchase date are left out. A
    person is first reduced to the months with a purchase.
    """
    bought = items.filter(F.col("purchase_date_id").isNotNull()).select(
        "customer_id", F.trunc("purchase_date_id", "month").alias("month")
    )
    months = bought.distinct().join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    persons = (
        months.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
        .select("cohort_month", F.explode("months").alias("month"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    buyers = persons.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    # Everybody bought in the first month, so the greatest count is the cohort. One row per pair of months is left here.
    cohort = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return buyers.withColumn("retention_pct", F.lit(100.0) * F.col("buyers") / cohort)


def review_score_by_delay(feed: Feed) -> DataFrame:
    """Mean review score by days between the promised and the real delivery; early ones are negative.

    Repeated reviews count once, and one shared by two orders counts for both.
    An order's dates are those of its latest extract; reviews of unknown orders
    are left out, and those of orders without both dates form a row of their own.
    """
    reviews = feed.raw_reviews.select("review_id", "order_id", "review_score").dropna(subset=["order_id", "review_score"]).distinct()
    dates = ("order_delivered_customer_date", "order_estimated_delivery_date")
    per_extract = feed.raw_orders.groupBy("order_id", EXTRACT).agg(*[F.max(c).alias(c) for c in dates])
    latest = per_extract.groupBy("order_id").agg(F.max_by(F.struct(*dates), EXTRACT).alias("latest"))
    delay = F.datediff(*[F.col("latest")[c].cast("date") for c in dates])
    return reviews.join(latest, "order_id").groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def seller_scorecard(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, revenue, cancellations, late deliveries and review scores of every seller.

    Shares are percentages of the seller's items; lateness counts only items
    with both dates. A repeated review counts once, and once for each seller in
    its order. Items and reviews are both reduced to orders before they meet.
    """
    dated = F.col("delivered_customer_date_id").isNotNull() & F.col("estimated_delivery_date_id").isNotNull()
    late = F.col("delivered_customer_date_id") > F.col("estimated_delivery_date_id")
    orders = items.groupBy("seller_id", "order_id").agg(
        F.sum(revenue()).alias("rev"), F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(dated).alias("dated"), F.count_if(late).alias("late"),
    )
    scores = (
        reviews.select("review_id", "order_id", "review_score").dropna(subset=["order_id", "review_score"]).distinct()
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    )
    sellers = orders.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").cast("decimal(38,2)").alias("receita"),
        *[F.sum(c).alias(c) for c in ("items", "canceled", "dated", "late", "reviews", "score")],
    )
    return sellers.select(
        "seller_id", "orders", "receita",
        percent_unrounded(F.col("canceled"), F.col("items")).alias("canceled_pct"),
        percent_unrounded(F.col("late"), F.col("dated")).alias("late_pct"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        (F.col("score").cast("double") / F.col("reviews")).alias("avg_score"),
    )


RFM_CLASSES = 5


def customer_rfm(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and value of every person, each scored from 1 to 5 (best).

    A score is 1 plus the whole part of five times the share of persons with a
    strictly worse value, so equal values score alike. Persons are counted per
    distinct value, in ranges; only the lowest value of each score, at most 15
    numbers, is read back.
    """
    dated = items.filter(F.col("purchase_date_id").isNotNull())
    orders = dated.groupBy("customer_id", "order_id").agg(
        F.max("purchase_date_id").alias("last"), F.sum(F.coalesce(revenue(), F.lit(0))).alias("rev")
    )
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    # An order can belong to two customers of one person if its items came in different extracts.
    per_order = orders.join(people, "customer_id").groupBy("customer_unique_id", "order_id").agg(
        F.max("last").alias("last"), F.sum("rev").alias("rev")
    )
    checkpoint_dir(items.sparkSession)
    persons = per_order.groupBy("customer_unique_id").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("rev").cast("decimal(38,2)").alias("monetary")
    ).checkpoint()

    n, latest = persons.agg(F.count(F.lit(1)), F.max("last")).first()
    measures = {"r_score": F.unix_date("last"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    cells = [F.struct(F.lit(k).alias("m"), c.cast("decimal(38,2)").alias("value")) for k, c in enumerate(measures.values())]
    counts = persons.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.m", "c.value").agg(F.count(F.lit(1)).alias("n"))
    running = number_rows(counts, ["m", "value"], "__row", running_sums={"upto": "n"})
    # Every measure before this one has counted all persons.
    worse = F.col("upto") - F.col("n") - F.col("m") * F.lit(n)
    edges = (
        running.withColumn("worse", worse * RFM_CLASSES)
        .groupBy("m", F.expr(f"1 + worse div {max(n, 1)}").alias("score")).agg(F.min("value").alias("lowest")).collect()
    )

    def score(k: int, value: Column) -> Column:
        reached = [F.when(value >= F.lit(e["lowest"]), F.lit(e["score"])) for e in edges if e["m"] == k]
        return F.greatest(F.lit(1), F.lit(1), *reached).cast("int")

    return persons.select(
        "customer_unique_id", F.datediff(F.lit(latest).cast("date"), "last").alias("recency_days"), "frequency", "monetary",
        *[score(k, c).alias(name) for k, (name, c) in enumerate(measures.items())],
    )

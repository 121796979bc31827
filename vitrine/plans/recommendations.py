"""Products that the same persons bought, for recommendations in the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rates import percent_unrounded
from vitrine.operators.sequence import checkpoint_dir

# Persons with more different products than this are counted by sets of products instead of by pairs.
MANY_PRODUCTS = 1_000


def _best(shared: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` other products with most shared buyers in each group, ties by name; Spark cuts groups before it shuffles them."""
    order = Window.partitionBy(group).orderBy(F.desc("shared_buyers"), "other_product_id")
    return shared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _pairs(bought: DataFrame) -> DataFrame:
    """Persons who bought both, for every pair of products in both directions; each pair is counted once."""
    other = bought.select("person", F.col("product_id").alias("other_product_id"))
    counts = (
        bought.join(other, "person").filter(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_buyers"))
    )
    mirrored = counts.select(
        F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "shared_buyers"
    )
    return counts.unionByName(mirrored)


def _with_large_buyers(pairs: DataFrame, bought: DataFrame, k: int) -> DataFrame:
    """Add the persons of ``bought``, who have very many products each, to the counts of ``pairs``.

    Products with the same buyers among them form a set, and all products of
    two sets share the same number of them. So sets are compared instead of products,
    and only the first products of the best sets can reach a rank that ``pairs`` doesn't give.
    """
    buyers = F.struct(F.bit_xor(F.xxhash64("person")), F.bit_xor(F.xxhash64(F.lit(1), "person")), F.count(F.lit(1)))
    sets = bought.groupBy("product_id").agg(buyers.alias("buyers"))
    in_set = Window.partitionBy("buyers").orderBy("product_id")
    first = sets.withColumn("place", F.row_number().over(in_set)).filter(F.col("place") <= k + 1)

    members = bought.join(first.filter("place = 1"), "product_id").select("person", "buyers")
    others = members.withColumnRenamed("buyers", "other_buyers")
    shared = members.join(others, "person").groupBy("buyers", "other_buyers").agg(F.count(F.lit(1)).alias("large"))

    other_first = first.select(F.col("buyers").alias("other_buyers"), F.col("product_id").alias("other_product_id"))
    # One more than asked for, as a product isn't its own partner.
    best = _best(shared.join(other_first, "other_buyers").withColumnRenamed("large", "shared_buyers"), "buyers", k + 1)
    added = sets.join(best, "buyers").filter(F.col("product_id") != F.col("other_product_id"))

    other_sets = sets.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    known = (
        pairs.join(sets, "product_id", "left").join(other_sets, "other_product_id", "left")
        .join(shared, ["buyers", "other_buyers"], "left")
        .withColumn("shared_buyers", F.col("shared_buyers") + F.coalesce("large", F.lit(0)))
    )
    columns = ["product_id", "other_product_id", "shared_buyers"]
    # A pair that is in both has its full count in the first.
    return known.select(columns).unionByName(added.select(columns)).groupBy(columns[:2]).agg(F.max("shared_buyers").alias("shared_buyers"))


def bought_together(items: DataFrame, customers: DataFrame, k: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """For every product, the ``k`` others that most of its buyers also bought.

    A person counts once per product, over all their customer ids; items of
    unknown persons are left out. Products that share no buyer have no row.
    ``many`` changes how persons are counted, not the result.
    """
    checkpoint_dir(items.sparkSession)
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", F.col("customer_unique_id").alias("person")
    )
    bought = items.select("customer_id", "product_id").distinct().join(people, "customer_id").select("person", "product_id").distinct().checkpoint()
    products = bought.groupBy("person").agg(F.count(F.lit(1)).alias("products")).filter("products > 1").checkpoint()

    pairs = _pairs(bought.join(products.filter(F.col("products") <= many), "person").select("person", "product_id"))
    large = products.filter(F.col("products") > many)
    if not large.isEmpty():
        pairs = _with_large_buyers(pairs, bought.join(large, "person").select("person", "product_id"), k)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return _best(pairs, "product_id", k).join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_buyers",
        percent_unrounded(F.col("shared_buyers"), F.col("buyers")).alias("share_pct"),
    )

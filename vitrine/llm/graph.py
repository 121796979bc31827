"""Connected components over an edge table, for groups of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.sequence import checkpoint_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours (only larger or only smaller ones) on its smallest neighbour."""
    if large:
        sides = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges
    lowest = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    joined = sides.join(lowest, "u")
    if large:
        out = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v"))
        )
    return out.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``edges``; ``root`` is the smallest node it can reach.

    Alternating large-star and small-star steps: every step is a minimum per
    node and a join, so no node's neighbours are ever gathered in one place,
    and long chains shrink by a constant factor a step. Each step is
    checkpointed to the shared folder, which also survives lost executors.
    Null ends and loops are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    cur = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        cur = _star(_star(cur, large=True), large=False).checkpoint()
        now = cur.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    roots = cur.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return cur.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)

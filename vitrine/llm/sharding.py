"""Extendible hashing: shards that fit a byte limit, split only where they are too large.

A directory maps hash prefixes to shards. It is a table like any other: a few
rows for every shard, made and joined by Spark. Only single numbers reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

SHARD_BYTES = 64 << 20


def split_buckets(cells: DataFrame, depth: int, limit: int) -> DataFrame:
    """(shard, cell, used, prefix, bytes, n): the bucket of every cell; one over ``limit`` splits on its next bit.

    ``cells`` holds the bytes and rows (n) of each cell, a prefix of ``depth``
    bits, for every ``shard`` that is to be split. A cell that is too large
    itself stays a bucket of its own. ``used`` is the number of bits that lead
    to the bucket and ``prefix`` their value.
    """

    def prefixes(table: DataFrame, least: int) -> DataFrame:
        """The cells once for each prefix of ``least`` bits or more."""
        each = table.withColumn("used", F.explode(F.sequence(F.lit(least), F.lit(depth))))
        return each.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - used)"))

    sizes = prefixes(cells, 0).groupBy("shard", "used", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    # Two siblings make up the bucket they came from.
    origin = F.sum("bytes").over(Window.partitionBy("shard", "used", F.shiftright("prefix", 1)))
    buckets = stored(
        sizes.withColumn("origin", origin)
        .filter((F.col("used") == 0) | (F.col("origin") > limit))
        .filter((F.col("used") == depth) | (F.col("bytes") <= limit))
        .drop("origin"),
        "buckets",
    )
    # No bucket has a shorter prefix: the few that all cells share would meet in one task.
    least = buckets.agg(F.min("used")).first()[0]
    return prefixes(cells.select("shard", "cell"), least or 0).join(buckets, ["shard", "used", "prefix"])


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES
) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) per row, with ``shard_bytes`` within ``limit``.

    ``n_bytes`` is the UTF-8 size of the text (null: 0). The shard's name spells
    the hash bits that lead to it, so a document keeps its shard while that
    shard doesn't split. Rows of one id that exceed the limit together are split
    on further bits, which also depend on the row; only a single text above the
    limit gives a shard above it, and then stands there alone.
    """
    left = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    ).withColumn("shard", F.lit(""))
    out, level = None, 0
    while True:
        largest = left.groupBy("shard").agg(F.sum("n_bytes").alias("bytes")).agg(F.max("bytes")).first()[0]
        if largest is None:
            return left.select("doc_id", "n_bytes", "shard", F.col("n_bytes").alias("shard_bytes"))
        depth = max(1, math.ceil(math.log2(largest / limit + 1)) + 2)
        # The first bits hash the id alone; where those can't part rows, later ones hash the row too.
        key = F.xxhash64("doc_id") if level == 0 else F.xxhash64("doc_id", "row", F.lit(level))
        celled = left.withColumn("cell", F.shiftrightunsigned(key, 64 - depth))
        cells = stored(
            celled.groupBy("shard", "cell").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n")), "cells"
        )
        bits = F.when(F.col("used") > 0, F.lpad(F.bin("prefix"), F.col("used"), F.lit("0")))
        name = F.concat_ws(".", F.when(F.col("shard") != "", F.col("shard")), bits)
        directory = stored(
            split_buckets(cells, depth, limit).select(
                "shard", "cell", F.when(name == "", "all").otherwise(name).alias("name"), F.col("bytes").alias("shard_bytes"),
                ((F.col("bytes") > limit) & (F.col("n") > 1)).alias("again"),
            ),
            "directory",
        )
        placed = celled.join(directory, ["shard", "cell"])
        done = placed.filter(~F.col("again")).select("doc_id", "n_bytes", F.col("name").alias("shard"), "shard_bytes")
        out = done if out is None else out.unionByName(done)
        if directory.filter("again").isEmpty():
            return out
        left = placed.filter("again").select("doc_id", "n_bytes", "row", F.col("name").alias("shard"))
        level += 1

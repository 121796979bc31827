"""Key constraints of the warehouse, checked as DataFrame reports.

Parquet tables enforce no primary, unique, NOT NULL or foreign keys, so each
constraint is a small aggregate: a report of violations per batch that a load
inspects before it writes anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.guards import DataRuleViolation
from vitrine.operators.merge import any_null


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], batch_col: str, table_name: str
) -> DataFrame:
    """Keys held by two or more rows of one batch.

    Rows with a NULL key member are left out. ``n_variants`` counts the distinct
    whole rows among the repeats (1 for identical copies). Output columns:
    table_name, batch, key_1 (first key member as text), key_2 (second member,
    NULL for single keys), n_rows, n_variants.
    """
    keys = list(keys)
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = (
        df.filter(~any_null(keys))
        .groupBy(batch_col, *keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_variants"))
        .filter(F.col("n_rows") > 1)
    )
    second = F.col(keys[1]).cast("int") if len(keys) > 1 else F.lit(None).cast("int")
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        F.col(batch_col),
        F.col(keys[0]).cast("string").alias("key_1"),
        second.alias("key_2"),
        "n_rows",
        "n_variants",
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], batch_col: str, table_name: str
) -> DataFrame:
    """Rows with NULL in each column, per batch, zeros included.

    One scan and one aggregate for all columns; the per-column counts are then
    unpivoted into (table_name, column_name, batch, null_rows).
    """
    agg = df.groupBy(batch_col).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    long = agg.unpivot(batch_col, list(columns), "column_name", "null_rows")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        batch_col,
        F.col("null_rows").cast("long").alias("null_rows"),
    )


class ForeignKey(NamedTuple):
    """A column of one table whose values must stand in a column of another."""

    child: str
    column: str
    parent: str
    parent_column: str


def foreign_key_report(table: Callable[[str], DataFrame], keys: Sequence[ForeignKey]) -> DataFrame:
    """Checked and orphan rows of every foreign key; NULL references are never orphans.

    ``table`` gives a table by its name. Each table is read once, whatever the
    number of its keys. References are reduced to distinct ones with their row
    counts (map-side combined) before they meet their parents, so one held by
    many rows is joined once.
    """

    def values(name: str, columns: dict[int, str]) -> DataFrame:
        pairs = [F.struct(F.lit(k).alias("__key"), F.col(c).cast("string").alias("__ref")) for k, c in columns.items()]
        return table(name).select(F.explode(F.array(*pairs)).alias("__v")).select("__v.*").filter(F.col("__ref").isNotNull())

    children: dict[str, dict[int, str]] = {}
    parents: dict[str, dict[int, str]] = {}
    for n, key in enumerate(keys):
        children.setdefault(key.child, {})[n] = key.column
        parents.setdefault(key.parent, {})[n] = key.parent_column
    refs = union_all([values(t, c) for t, c in children.items()]).groupBy("__key", "__ref").agg(F.count(F.lit(1)).alias("__n"))
    known = union_all([values(t, c) for t, c in parents.items()]).distinct().withColumn("__has", F.lit(True))
    totals = refs.join(known, ["__key", "__ref"], "left").groupBy("__key").agg(
        F.sum("__n").alias("checked"), F.sum(F.when(F.col("__has").isNull(), F.col("__n"))).alias("orphans")
    )
    names = [(n, f"{k.child}.{k.column}", f"{k.parent}.{k.parent_column}") for n, k in enumerate(keys)]
    labels = refs.sparkSession.createDataFrame(names, "__key int, child string, parent string")
    return labels.join(totals, "__key", "left").select(
        "child", "parent",
        F.coalesce("checked", F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphan_rows"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def require_no_null_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise before a write when a required key column holds NULL."""
    bad = df.filter(any_null(keys)).limit(1).count()
    if bad:
        raise DataRuleViolation(f"{what}: NULL in required column(s) {', '.join(keys)}")

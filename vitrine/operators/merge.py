"""Keyed upserts on plain DataFrames, in two equivalent forms.

Three merge policies cover every warehouse table:

* insert-missing: a new key is added, stored rows never change;
* coalesce: per column, an incoming NULL keeps the stored value;
* update-columns: listed columns are overwritten, NULL included, and every
  other column keeps its first value.

Each policy comes as a *pairwise* merge of a stored table with one batch (used
by incremental loads) and as a *history* merge that folds many ordered batches
in one aggregation (used to rebuild a table from its whole feed). Folding a
history gives the same table as merging its batches one by one, and costs one
shuffle on the key instead of one join per batch. Where the table is needed as
every batch left it, the *running* form gives a key's row after each of them.

Both forms expect at most one source row per key and batch; see
``reduce_batch`` and the checks in ``vitrine.operators.constraints``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.functions.guards import fail_when

_IN_SOURCE = "__in_source"
BATCHES = "__batches"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def any_null(names: Sequence[str]) -> Column:
    """True when any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])


def reduce_batch(
    df: DataFrame, keys: Sequence[str], batch_col: str, what: str
) -> DataFrame:
    """Collapse whole-row repeats within each batch, keeping one row per key and batch.

    Fails at execution time on a NULL key member or on a key that still has two
    different rows in one batch. Repeats are combined map-side before the
    shuffle on (key, batch), so a key repeated on many rows never lands whole
    in one task; what a following fold on the key shuffles is one row per key
    and batch.
    """
    keys = list(keys)
    attrs = [c for c in df.columns if c not in keys and c != batch_col]
    checked = fail_when(df, any_null(keys), f"{what}: NULL key in a load batch")
    if not attrs:
        return checked.dropDuplicates(keys + [batch_col])
    row = F.struct(*_cols(attrs))
    grouped = (
        checked.groupBy(*keys, batch_col)
        .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    )
    grouped = fail_when(
        grouped,
        ~F.col("__lo").eqNullSafe(F.col("__hi")),
        F.concat(
            F.lit(f"{what}: key has two different rows in batch "),
            F.col(batch_col).cast("string"),
            F.lit(": "),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]),
        ),
    )
    return grouped.select(*keys, batch_col, *[F.col("__lo")[a].alias(a) for a in attrs])


def batches_by_key(df: DataFrame, keys: Sequence[str], batch_col: str, what: str) -> DataFrame:
    """One row per key, with its row of each batch in ``BATCHES``, ascending.

    Collapses and rejects rows as ``reduce_batch`` does. The batches of a key
    come together in the only shuffle, so folding them needs no other.
    """
    keys = list(keys)
    checked = fail_when(df, any_null(keys), f"{what}: NULL key in a load batch")
    row = F.struct(batch_col, *[c for c in df.columns if c not in keys and c != batch_col])
    # The set drops repeats before the shuffle too; two different rows of a batch both stay in it.
    grouped = checked.groupBy(*keys).agg(F.sort_array(F.collect_set(row)).alias(BATCHES))
    return fail_when(
        grouped,
        F.size(BATCHES) > F.size(F.array_distinct(F.col(BATCHES)[batch_col])),
        F.concat(
            F.lit(f"{what}: key has two different rows in one batch: "),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]),
        ),
    )


def last_values(attrs: Sequence[str]) -> list[Column]:
    """Each attribute as ``fold_coalesce`` leaves it, from the rows in ``BATCHES``."""
    return [F.try_element_at(F.array_compact(F.col(BATCHES)[a]), F.lit(-1)).alias(a) for a in attrs]


# ---------------------------------------------------------------- history form


def fold_first(history: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Insert-missing over ordered batches: each key keeps its earliest row."""
    attrs = [c for c in history.columns if c not in keys and c != order_col]
    agg = history.groupBy(*keys).agg(
        F.min(order_col).alias(order_col),
        *([F.min_by(F.struct(*_cols(attrs)), F.col(order_col)).alias("__first")] if attrs else []),
    )
    return agg.select(*keys, order_col, *[F.col("__first")[a].alias(a) for a in attrs])


def fold_coalesce(
    history: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    order_col: str,
    first_col: str = "first_batch",
) -> DataFrame:
    """Coalesce merge over ordered batches.

    Each attribute is its value in the latest batch where it is non-NULL.
    ``first_col`` is the earliest batch holding the key.
    """
    o = F.col(order_col)
    return history.groupBy(*keys).agg(
        F.min(o).alias(first_col),
        *[F.max_by(F.col(a), F.when(F.col(a).isNotNull(), o)).alias(a) for a in attrs],
    )


def fold_update_columns(
    history: DataFrame,
    keys: Sequence[str],
    frozen: Sequence[str],
    updatable: Sequence[str],
    order_col: str,
    first_col: str = "first_batch",
    last_col: str = "last_batch",
) -> DataFrame:
    """Update-columns merge over ordered batches.

    ``frozen`` columns keep the earliest batch's values (NULL included);
    ``updatable`` columns take the latest batch's values (NULL included).
    """
    o = F.col(order_col)
    aggs = [F.min(o).alias(first_col), F.max(o).alias(last_col)]
    if frozen:
        aggs.append(F.min_by(F.struct(*_cols(frozen)), o).alias("__first"))
    if updatable:
        aggs.append(F.max_by(F.struct(*_cols(updatable)), o).alias("__last"))
    agg = history.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys,
        first_col,
        last_col,
        *[F.col("__first")[c].alias(c) for c in frozen],
        *[F.col("__last")[c].alias(c) for c in updatable],
    )


# ---------------------------------------------------------------- running form


def _so_far(keys: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_coalesce(history: DataFrame, keys: Sequence[str], attrs: Sequence[str], order_col: str) -> DataFrame:
    """Each row of the history as ``fold_coalesce`` leaves its key after that row's batch."""
    so_far = _so_far(keys, order_col)
    return history.withColumns({a: F.last(a, ignorenulls=True).over(so_far) for a in attrs})


def running_update_columns(history: DataFrame, keys: Sequence[str], frozen: Sequence[str], order_col: str) -> DataFrame:
    """Each row of the history as ``fold_update_columns`` leaves its key after that row's batch.

    Columns that are not ``frozen`` already have the values of their batch.
    """
    so_far = _so_far(keys, order_col)
    return history.withColumns({c: F.first(c).over(so_far) for c in frozen})


# --------------------------------------------------------------- pairwise form


def new_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not stored in ``target``."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def merge_insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows with new keys; stored rows never change."""
    return target.unionByName(new_keys(target, source, keys).select(*target.columns))


def coalesce_existing(
    target: DataFrame, source: DataFrame, keys: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Stored rows with each incoming non-NULL attribute applied; new keys are not added."""
    keys = list(keys)
    src = source.select(*keys, *[F.col(a).alias(f"__src_{a}") for a in attrs])
    joined = target.join(src, keys, "left")
    return joined.select(
        *[F.coalesce(F.col(f"__src_{c}"), F.col(c)).alias(c) if c in attrs else F.col(c)
          for c in target.columns]
    )


def update_existing(
    target: DataFrame, source: DataFrame, keys: Sequence[str], updatable: Sequence[str]
) -> DataFrame:
    """Stored rows with ``updatable`` columns overwritten by the source, NULL included."""
    keys = list(keys)
    src = source.select(
        *keys, F.lit(True).alias(_IN_SOURCE), *[F.col(c).alias(f"__src_{c}") for c in updatable]
    )
    joined = target.join(src, keys, "left")
    hit = F.col(_IN_SOURCE).isNotNull()
    return joined.select(
        *[F.when(hit, F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c) if c in updatable else F.col(c)
          for c in target.columns]
    )


def merge_coalesce(
    target: DataFrame, source: DataFrame, keys: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Upsert where each incoming non-NULL attribute replaces the stored one.

    Stored keys absent from the source stay as they are; source keys absent
    from the target are added with their incoming values.
    """
    fresh = new_keys(target, source, keys).select(*target.columns)
    return coalesce_existing(target, source, keys, attrs).unionByName(fresh)


def merge_update_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    updatable: Sequence[str],
) -> DataFrame:
    """Upsert that overwrites ``updatable`` columns (even with NULL) and freezes the rest.

    A stored key absent from the source keeps its row; a new key is inserted
    with all its source values.
    """
    fresh = new_keys(target, source, keys).select(*target.columns)
    return update_existing(target, source, keys, updatable).unionByName(fresh)

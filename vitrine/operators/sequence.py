"""Global row numbers and running totals without a single-task window.

``Window.orderBy(...)`` with no partition moves a whole table into one task.
Instead the rows are range-partitioned on the ordering, sorted within each
partition and materialized with a reliable checkpoint, so each row's partition
and position in it are fixed. A per-partition count (one row per partition,
bounded by the partition count) gives every partition its offset, and
offset + position is the row's global number. The result equals a global
``row_number`` over the same unique ordering, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PID = "__seq_partition"
_POS = "__seq_position"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; required for reliable checkpoints."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def _positioned(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )
    # Reliable checkpoint: partition and position must not change if any part is recomputed.
    return ranged.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int | Column = 0,
    running_sums: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1-based global position of each row in ``order_by`` order.

    ``order_by`` must order the rows uniquely. ``running_sums`` maps an output
    column to a numeric input column whose running total (this row included,
    in the same order) is added as well.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    running_sums = running_sums or {}
    start_col = start if isinstance(start, Column) else F.lit(start)
    positioned = _positioned(df, order)

    per_partition = positioned.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(src).alias(f"__sum_{out}") for out, src in running_sums.items()],
    )
    # One row per partition: a window over it is small by construction.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        _PID,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__row_offset"),
        *[
            F.sum(f"__sum_{out}").over(before).alias(f"__sum_offset_{out}")
            for out in running_sums
        ],
    )
    out = positioned.join(F.broadcast(offsets), _PID)
    out = out.withColumn(name, start_col + F.col("__row_offset") + F.col(_POS) + 1)
    if running_sums:
        within = (
            Window.partitionBy(_PID)
            .orderBy(_POS)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for out_col, src in running_sums.items():
            out = out.withColumn(
                out_col,
                F.sum(src).over(within) + F.coalesce(F.col(f"__sum_offset_{out_col}"), F.lit(0)),
            )
    return out.drop(_PID, _POS, "__row_offset", *[f"__sum_offset_{o}" for o in running_sums])

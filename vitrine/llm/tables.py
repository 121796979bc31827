"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.sequence import checkpoint_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A new path for one run's files inside the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/vitrine-{name}-{uuid.uuid4().hex[:12]}"


# Rows that Spark hands to Python at once; its default of 10,000 whole texts takes hundreds of megabytes a task.
TEXTS_PER_BATCH = 1_000


def use_text_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in small batches; a smaller size that it has already stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if not 0 < now <= TEXTS_PER_BATCH:
        spark.conf.set(key, TEXTS_PER_BATCH)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by its id and text, as ids can be null or repeated; equal rows have equal keys."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once and survive lost executors, and the planner
    knows their real size when it chooses a join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

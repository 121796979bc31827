"""A profile of every column of every extract, to notice changes that no fixed rule looks for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitrine.operators.constraints import union_all
from vitrine.schemas import EXTRACT, LOOKUP_TABLES, SOURCE_SCHEMAS
from vitrine.sources.feed import Feed

E = EXTRACT


def _column_profiles(df: DataFrame, table: str) -> DataFrame:
    """One row per extract and column of a table.

    Every cell becomes (column, number, text). Equal values are counted before
    the shuffle, so a value that fills a column travels once per task. Times
    written out sort like times; numbers are compared by their own value.
    """
    batch = F.lit(None).cast("date") if table in LOOKUP_TABLES else F.col(E)
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(None)).cast("decimal(38,2)").alias("number"),
            F.col(f.name).cast("string").alias("text"),
        )
        for f in SOURCE_SCHEMAS[table].fields
    ]
    values = (
        df.select(batch.alias(E), F.explode(F.array(*cells)).alias("cell"))
        .groupBy(E, "cell.column_name", "cell.number", "cell.text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    value = F.when(F.col("text").isNotNull(), F.struct("number", "text"))
    return values.groupBy(E, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count("text").alias("distinct_values"),
        F.min(value)["text"].alias("min_value"),
        F.max(value)["text"].alias("max_value"),
    ).select(F.lit(table).alias("table_name"), "*").select(
        "table_name", E, "column_name", "n_rows", "null_rows", "distinct_values", "min_value", "max_value"
    )


def extract_profile(feed: Feed) -> DataFrame:
    """Rows, NULLs, different values, least and greatest value of every column, per table and extract.

    Text is compared as it stands, by code points. The lookup that all extracts
    share counts as one extract without a date.
    """
    return union_all([_column_profiles(df, table) for table, df in feed.tables().items()])

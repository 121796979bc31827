"""The extract feed: every monthly extract of the eight source tables.

A feed holds the rows of many load batches side by side, each row tagged with
the ``extract_date`` of the batch it arrived in. A single staging batch is just
a feed whose rows share one extract date, so every batch rule in this library
is written per ``extract_date`` and runs unchanged on one batch or on the whole
history at once.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import EXTRACT, EXTRACT_TABLES, SOURCE_TABLES, feed_schema


def read_feed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one feed table stored as Parquet, enforcing its declared schema."""
    return spark.read.schema(feed_schema(table)).parquet(path)


@dataclass(frozen=True)
class Feed:
    """The eight source tables; the seven extract tables carry ``extract_date``."""

    raw_customers: DataFrame
    raw_orders: DataFrame
    raw_order_items: DataFrame
    raw_products: DataFrame
    raw_sellers: DataFrame
    raw_payments: DataFrame
    raw_reviews: DataFrame
    raw_category_translation: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Feed":
        """Read a folder holding one ``<table>.parquet`` dataset per source table."""
        return cls(**{t: read_feed_table(spark, f"{root}/{t}.parquet", t) for t in SOURCE_TABLES})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Feed":
        return cls(**{t: tables[t] for t in SOURCE_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def where_extract(self, condition: Column) -> "Feed":
        """Keep the extract rows matching ``condition``; the lookup is shared by all."""
        out = {}
        for name, df in self.tables().items():
            out[name] = df.filter(condition) if name in EXTRACT_TABLES else df
        return Feed(**out)

    def batch(self, extract_date) -> "Feed":
        """The staging batch of one extract."""
        return self.where_extract(F.col(EXTRACT) == F.lit(extract_date).cast("date"))

    def up_to(self, extract_date) -> "Feed":
        """Every extract up to and including ``extract_date``."""
        return self.where_extract(F.col(EXTRACT) <= F.lit(extract_date).cast("date"))

    def extract_dates(self) -> DataFrame:
        """Distinct extract dates present in any extract table (one small column)."""
        dates = None
        for name in EXTRACT_TABLES:
            d = self.table(name).select(EXTRACT).distinct()
            dates = d if dates is None else dates.unionByName(d)
        return dates.distinct()

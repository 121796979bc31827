"""Staging: each extract's eight source files loaded into typed tables.

Files of extract ``E`` live at ``<root>/<table>/extract_date=<E>`` (a CSV file
or a folder of CSV part files); the shared category lookup lives at
``<root>/raw_category_translation``. A load checks that all eight paths exist
before it replaces anything, then overwrites each staging table with the batch.
Staging therefore holds only the latest extract: the only retention rule.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import EXTRACT, EXTRACT_TABLES, LOOKUP_TABLES, SOURCE_TABLES, feed_schema
from vitrine.sources.csv import read_source_csv
from vitrine.sources.warehouse_store import Files


def extract_file(root: str, table: str, extract_date) -> str:
    """Path of a table's file in one extract (the lookup has a single shared file)."""
    if table in LOOKUP_TABLES:
        return f"{root}/{table}"
    return f"{root}/{table}/{EXTRACT}={_iso(extract_date)}"


def _iso(d) -> str:
    return d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d)


def read_extract(spark: SparkSession, root: str, extract_date) -> dict[str, DataFrame]:
    """The eight typed tables of one extract. Every path is resolved here, so a
    missing file fails before any staging table is touched."""
    return {
        t: read_source_csv(spark, extract_file(root, t, extract_date), t, None if t in LOOKUP_TABLES else extract_date)
        for t in SOURCE_TABLES
    }


def _together(step: Callable[[str], object], tables: Iterable[str]) -> list:
    """Run a step for every table at the same time, as its Spark jobs do not depend on each other."""
    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        return [f.result() for f in [pool.submit(step, t) for t in tables]]


class Staging:
    """Typed staging tables stored as Parquet under one folder, one per source table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace(self, batch: dict[str, DataFrame]) -> None:
        """Overwrite every staging table with the batch; never appends.

        Each write parses and casts every column, so a malformed row fails
        that table's load.
        """
        def write(table: str) -> None:
            batch[table].write.mode("overwrite").parquet(self.path(table))

        _together(write, SOURCE_TABLES)

    def replace_in_turn(self, tables: dict[str, DataFrame], extract_dates: list) -> Iterator[object]:
        """Replace staging by one extract after another, yielding each once it is staged.

        The first is written as ever. The batches of all others are written
        beside it in one pass a table, and then only take its place.
        """
        first, *later = extract_dates
        column = F.col(EXTRACT)
        self.replace({t: df if t in LOOKUP_TABLES else df.filter(column == F.lit(first)) for t, df in tables.items()})
        folder = f"{self.root}/batches-{uuid.uuid4().hex[:12]}"
        files = Files(self.spark, self.root)

        def write(table: str) -> set[str]:
            rows = tables[table].filter(column.isin(*later)).withColumn("__batch", column)
            rows.write.partitionBy("__batch").parquet(f"{folder}/{table}")
            return set(files.folders(f"{folder}/{table}"))

        try:
            written = dict(zip(EXTRACT_TABLES, _together(write, EXTRACT_TABLES))) if later else {}
            yield first
            for e in later:
                for table, batches in written.items():
                    batch = f"{folder}/{table}/__batch={_iso(e)}"
                    if batch in batches:
                        # What stands there was written above: it is the batch before this one.
                        files.delete(self.path(table))
                        files.move(batch, self.path(table))
                    else:
                        self.spark.createDataFrame([], feed_schema(table)).write.mode("overwrite").parquet(self.path(table))
                yield e
        finally:
            files.delete(folder)

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(feed_schema(table)).parquet(self.path(table))

    def create_missing(self) -> None:
        """Give every absent staging table an empty typed first state; present ones are untouched."""
        def create(table: str) -> None:
            try:
                self.table(table)
            except AnalysisException:
                self.spark.createDataFrame([], feed_schema(table)).write.parquet(self.path(table))

        _together(create, SOURCE_TABLES)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in SOURCE_TABLES}

    def row_counts(self) -> dict[str, int]:
        return {t: self.table(t).count() for t in SOURCE_TABLES}


def load_extract(staging: Staging, csv_root: str, extract_date) -> dict[str, int]:
    """Replace staging with one extract's files; returns the staged row counts."""
    batch = read_extract(staging.spark, csv_root, extract_date)
    staging.replace(batch)
    return staging.row_counts()


def load_extracts(
    staging: Staging, csv_root: str, extract_dates: Iterable
) -> DataFrame:
    """Load extracts in ascending order, each replacing the last.

    Returns (extract_date, table_name, row_count) with the staged counts right
    after each load. The loop runs once per monthly batch; each load is a
    distributed read, cast and write.
    """
    rows = []
    for e in sorted(extract_dates):
        counts = load_extract(staging, csv_root, e)
        rows.extend((e, t, n) for t, n in counts.items())
    return staging.spark.createDataFrame(
        rows, "extract_date date, table_name string, row_count bigint"
    ).orderBy("extract_date", "table_name")


def latest_counts(staging: Staging) -> DataFrame:
    """Rows per staging table as it stands now."""
    return staging.spark.createDataFrame(
        list(staging.row_counts().items()), "table_name string, row_count bigint"
    ).orderBy("table_name")

"""Streaming jobs: ingest, a warehouse that follows the stream, a live quality monitor.

All three read the extract tables as streams (see ``landing``) and keep their
progress in checkpoint folders and their own stored state, so a stop at any
moment is followed by a restart that neither skips nor repeats work.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from vitrine.plans import load, quality
from vitrine.queries import work_dir
from vitrine.schemas import EXTRACT, EXTRACT_TABLES, feed_schema
from vitrine.sources.feed import Feed, read_feed_table
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse_store import WarehouseStore
from vitrine.streaming.landing import land_all, landed_counts, read_landed

E = EXTRACT
QUALITY_TABLES = ("raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_sellers", "raw_payments")


def landed_feed(spark: SparkSession, landing: str, lookup_path: str) -> Feed:
    """The landed rows as a feed; a table with nothing landed yet is empty."""
    tables = {}
    for t in EXTRACT_TABLES:
        try:
            tables[t] = read_landed(spark, landing, t)
        except AnalysisException:
            tables[t] = spark.createDataFrame([], feed_schema(t))
    tables["raw_category_translation"] = read_feed_table(
        spark, lookup_path, "raw_category_translation"
    )
    return Feed.from_tables(tables)


def staging_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the seven extract tables by extract, then restart once over the same input."""
    base = work_dir(spark, "stream-ingest")
    land_all(spark, root, f"{base}/landing", f"{base}/checkpoints")
    # A restart resumes from the checkpoints: nothing is read or stored twice.
    land_all(spark, root, f"{base}/landing", f"{base}/checkpoints")
    return landed_counts(spark, f"{base}/landing")


class WarehouseFollower:
    """Applies each extract to the warehouse once all of its rows have landed.

    An extract counts as complete once every extract table has landed a row of
    a later extract, or when the input has ended. Complete extracts are applied
    one at a time in ascending order by the incremental loader, whose commit
    log also records which extracts are done, so a restart neither skips nor
    repeats an extract.

    Micro-batches are only noted as they land. Extracts are applied by
    ``follow``, once the input available now has landed, or by ``finish``: a
    table that comes in several micro-batches may have rows of any extract in
    each, and would have the same extracts applied again after every one.

    Rows that land for an applied extract, or for one before it, take the
    warehouse back to its state before that extract. A micro-batch is reported
    before its stream counts it as done, so a stop in between loses no late row.
    """

    def __init__(self, spark: SparkSession, landing: str, lookup_path: str, base: str):
        self.spark = spark
        self.landing = landing
        self.lookup_path = lookup_path
        self.store = WarehouseStore(spark, f"{base}/warehouse")
        self.staging = Staging(spark, f"{base}/staging")
        self.latest: dict[str, object] = {}
        self._lock = threading.Lock()
        self.store.create_missing()

    def observe(self, table: str, touched: list) -> None:
        """Note the extracts that a micro-batch holds; tables may land at the same time."""
        if touched:
            with self._lock:
                self.latest[table] = max(touched + [self.latest[table]] if table in self.latest else touched)
                self.store.go_back_before(min(touched))

    def follow(self) -> None:
        """The input available now has landed: apply the extracts that are complete."""
        if len(self.latest) == len(EXTRACT_TABLES):
            self._apply(before=min(self.latest.values()))

    def finish(self) -> None:
        """The input has ended: every landed extract is complete."""
        self._apply(before=None)

    def _apply(self, before) -> None:
        feed = landed_feed(self.spark, self.landing, self.lookup_path)
        complete = [e for e in load.pending_extracts(self.store, feed) if before is None or e < before]
        if complete:
            load.apply_extracts(self.store, self.staging, feed, complete)

    def row_counts(self) -> DataFrame:
        load.require_foreign_keys(load.stored_warehouse(self.store))
        return self.store.row_counts().orderBy("table_name")


def warehouse_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Follow the streamed extracts with warehouse loads; returns the final table sizes."""
    base = work_dir(spark, "stream-warehouse")
    landing = f"{base}/landing"
    follower = WarehouseFollower(spark, landing, f"{root}/raw_category_translation.parquet", base)
    land_all(spark, root, landing, f"{base}/checkpoints", on_landed=follower.observe, together=True)
    follower.follow()
    follower.finish()
    return follower.row_counts()


class QualityMonitor:
    """Per-extract quality metrics kept current as rows land, late rows included.

    Each landed micro-batch names the extracts it touched; their metrics are
    recomputed from everything landed for them and replace the stored ones
    (dynamic overwrite of those extract partitions only).
    """

    def __init__(self, spark: SparkSession, landing: str, lookup_path: str, metrics_path: str):
        self.spark = spark
        self.landing = landing
        self.lookup_path = lookup_path
        self.metrics_path = metrics_path

    def refresh(self, table: str, touched: list) -> None:
        if not touched:
            return
        feed = landed_feed(self.spark, self.landing, self.lookup_path).where_extract(
            F.col(E).isin(*touched)
        )
        (
            quality.staging_summary(feed)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(E)
            .parquet(self.metrics_path)
        )

    def read(self) -> DataFrame:
        df = self.spark.read.schema(
            "dimension string, label string, value double, extract_date date"
        ).parquet(self.metrics_path)
        return df.select("dimension", E, "label", "value").orderBy("dimension", E, "label")


def dq_stream_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """Stream six extract tables and keep per-extract quality metrics current."""
    base = work_dir(spark, "stream-quality")
    landing = f"{base}/landing"
    monitor = QualityMonitor(spark, landing, f"{root}/raw_category_translation.parquet", f"{base}/metrics")
    land_all(spark, root, landing, f"{base}/checkpoints", tables=QUALITY_TABLES, on_landed=monitor.refresh)
    return monitor.read()

"""Streaming jobs: exactly-once landing across restarts, live metrics and the following warehouse."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from handmade import FIRST, SECOND, handmade_feed
from reference import normalize, sort_key
from vitrine.plans import load, quality
from vitrine.plans import warehouse as wh
from vitrine.schemas import EXTRACT, EXTRACT_TABLES
from vitrine.sources.feed import Feed
from vitrine.streaming.jobs import QualityMonitor, WarehouseFollower, landed_feed
from vitrine.streaming.landing import land_all, land_table, landed_counts, read_landed


def _split(feed: Feed, root: str, tables, parts: int = 3) -> None:
    """Write each table as several files, rows of one extract spread over them."""
    for t in tables:
        feed.table(t).repartition(parts).write.parquet(f"{root}/{t}")


def _counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_landing_is_exactly_once_across_restarts_and_late_rows(spark, data_root, scratch):
    feed = Feed.from_parquet(spark, f"{data_root}/sf0.001")
    _split(feed, f"{scratch}/src", ["raw_orders"])
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    land_table(spark, f"{scratch}/src/raw_orders", "raw_orders", landing, ckpt)
    land_table(spark, f"{scratch}/src/raw_orders", "raw_orders", landing, ckpt)
    want = {("raw_orders", r[0]): r[1] for r in feed.raw_orders.groupBy(EXTRACT).count().collect()}
    assert _counts(landed_counts(spark, landing, ["raw_orders"])) == want
    # Late rows of the oldest extract arrive in a new file after the restart.
    oldest = min(e for _, e in want)
    late = feed.raw_orders.filter(F.col(EXTRACT) == F.lit(oldest))
    late.write.mode("append").parquet(f"{scratch}/src/raw_orders")
    land_table(spark, f"{scratch}/src/raw_orders", "raw_orders", landing, ckpt)
    want[("raw_orders", oldest)] *= 2
    assert _counts(landed_counts(spark, landing, ["raw_orders"])) == want
    assert read_landed(spark, landing, "raw_orders").schema == feed.raw_orders.schema


def test_a_table_lands_whole_as_one_file_or_as_a_folder(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    feed = Feed.from_parquet(spark, root)
    feed.raw_orders.repartition(3).write.parquet(f"{scratch}/src/raw_orders.parquet")
    land_all(spark, f"{scratch}/src", f"{scratch}/a", f"{scratch}/ckpt-a", ["raw_orders"])
    land_all(spark, root, f"{scratch}/b", f"{scratch}/ckpt-b", ["raw_orders"])
    folder, file = (_counts(landed_counts(spark, f"{scratch}/{x}", ["raw_orders"])) for x in "ab")
    assert folder == file and sum(file.values()) == feed.raw_orders.count()
    with pytest.raises(AnalysisException):
        land_all(spark, f"{scratch}/src", f"{scratch}/c", f"{scratch}/ckpt-c", ["raw_sellers"])


def test_quality_monitor_ends_equal_to_the_batch_reports(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    feed = Feed.from_parquet(spark, root)
    tables = ["raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_sellers", "raw_payments"]
    _split(feed, f"{scratch}/src", tables, parts=2)
    monitor = QualityMonitor(spark, f"{scratch}/landing", f"{root}/raw_category_translation.parquet", f"{scratch}/metrics")
    for t in tables:
        land_table(spark, f"{scratch}/src/{t}", t, f"{scratch}/landing", f"{scratch}/ckpt", monitor.refresh)
    got = sorted(normalize(monitor.read().collect()), key=sort_key)
    want = sorted(normalize(quality.staging_summary(feed).select("dimension", EXTRACT, "label", "value").collect()), key=sort_key)
    assert got == want


def test_following_warehouse_equals_the_rebuild(spark, scratch):
    feed = handmade_feed(spark, f"{scratch}/csv", second=True)
    _split(feed, f"{scratch}/src", EXTRACT_TABLES, parts=2)
    feed.raw_category_translation.write.parquet(f"{scratch}/src/raw_category_translation.parquet")
    follower = WarehouseFollower(
        spark, f"{scratch}/landing", f"{scratch}/src/raw_category_translation.parquet", f"{scratch}/wh"
    )
    for t in EXTRACT_TABLES:
        land_table(spark, f"{scratch}/src/{t}", t, f"{scratch}/landing", f"{scratch}/ckpt", follower.observe)
    follower.finish()
    stored = load.stored_warehouse(follower.store)
    rebuilt = wh.build_warehouse(landed_feed(spark, f"{scratch}/landing", f"{scratch}/src/raw_category_translation.parquet"))
    assert {r.changed_rows for r in load.compare_states(spark, rebuilt, stored).collect()} == {0}
    assert {r.table_name: r.row_count for r in follower.row_counts().collect()}["fact_order_item"] == 4


def test_late_rows_reach_a_warehouse_that_has_applied_their_extract(spark, scratch):
    feed = handmade_feed(spark, f"{scratch}/csv", second=True)
    lookup = f"{scratch}/src/raw_category_translation.parquet"
    feed.raw_category_translation.write.parquet(lookup)
    first = min(load.feed_extract_dates(feed))
    late = (F.col(EXTRACT) == F.lit(first)) & (F.col("order_id") == feed.raw_order_items.agg(F.min("order_id")).first()[0])

    def land(follower: WarehouseFollower) -> None:
        for t in EXTRACT_TABLES:
            land_table(spark, f"{scratch}/src/{t}", t, f"{scratch}/landing", f"{scratch}/ckpt", follower.observe)

    for t in EXTRACT_TABLES:
        rows = feed.table(t)
        (rows.filter(~late) if t == "raw_order_items" else rows).write.parquet(f"{scratch}/src/{t}")
    follower = WarehouseFollower(spark, f"{scratch}/landing", lookup, f"{scratch}/wh")
    land(follower)
    follower.finish()
    assert len(follower.store.applied()) == 2
    without = follower.store.read("fact_order_item").count()

    feed.raw_order_items.filter(late).write.mode("append").parquet(f"{scratch}/src/raw_order_items")
    land(WarehouseFollower(spark, f"{scratch}/landing", lookup, f"{scratch}/wh"))
    # Stopped here, with the late rows landed: the next run still knows what to apply again.
    restarted = WarehouseFollower(spark, f"{scratch}/landing", lookup, f"{scratch}/wh")
    assert restarted.store.applied() == set()
    restarted.finish()
    assert restarted.store.read("fact_order_item").count() > without
    diff = load.compare_states(spark, wh.build_warehouse(feed), load.stored_warehouse(restarted.store))
    assert {r.changed_rows for r in diff.collect()} == {0}


def test_extracts_are_applied_once_though_tables_land_in_several_steps(spark, scratch, monkeypatch):
    feed = handmade_feed(spark, f"{scratch}/csv", second=True)
    lookup = f"{scratch}/src/raw_category_translation.parquet"
    feed.raw_category_translation.write.parquet(lookup)
    applied, apply_extracts = [], load.apply_extracts

    def note(store, staging, rows, extracts):
        applied.extend(extracts)
        apply_extracts(store, staging, rows, extracts)

    monkeypatch.setattr(load, "apply_extracts", note)
    follower = WarehouseFollower(spark, f"{scratch}/landing", lookup, f"{scratch}/wh")
    # Made up: the reviews come in two files, which both hold rows of both extracts.
    reviews = feed.raw_reviews.unionByName(feed.raw_reviews.withColumn(EXTRACT, F.lit(SECOND)))
    for t in EXTRACT_TABLES:
        rows = reviews if t == "raw_reviews" else feed.table(t)
        for _ in range(2 if t == "raw_reviews" else 1):
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/src/{t}")
        land_table(spark, f"{scratch}/src/{t}", t, f"{scratch}/landing", f"{scratch}/ckpt", follower.observe, batch_bytes=1)
    follower.finish()
    assert sorted(applied) == [FIRST, SECOND]
    assert {r.changed_rows for r in load.compare_states(spark, wh.build_warehouse(feed), load.stored_warehouse(follower.store)).collect()} == {0}

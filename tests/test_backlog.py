"""Loading a backlog at once, and removing old versions, on hand-made extracts."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from handmade import FIRST, FIRST_BATCH, SECOND, SECOND_BATCH, feed_from_extracts, write_extracts
from vitrine.plans import load
from vitrine.plans import warehouse as wh
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse_store import WarehouseStore

THIRD, FOURTH = dt.date(2017, 5, 1), dt.date(2017, 6, 1)
# Made up: o1 comes again with another price, then without one; c1 moves twice; a seller and an order are new.
THIRD_BATCH = {
    "raw_customers": ["c1,u1,5,natal,RN", "c7,u7,7,olinda,PE"],
    "raw_sellers": ["s1,1000,santos,SP", "s9,9,belem,PA"],
    "raw_products": ["p1,casa,,,,700,,,", "p9,jogos,,,,,,,"],
    "raw_orders": ["o1,c1,shipped,2017-01-05 10:00:00,,,2017-05-02 10:00:00,", "o7,c7,created,2017-04-20 10:00:00,,,,"],
    "raw_order_items": ["o1,1,p1,s1,,77.00,", "o7,1,p9,s9,,7.00,0.70"],
    "raw_payments": ["o1,1,voucher,1,1.00", "o7,1,boleto,1,7.70"],
}
FOURTH_BATCH = {
    "raw_customers": ["c1,u1,,,", "c7,u7,7,,"],
    "raw_sellers": ["s9,9,,PA"],
    "raw_products": ["p9,,,,,,,,"],
    "raw_orders": ["o7,c7,delivered,2017-04-21 10:00:00,,,2017-05-30 10:00:00,"],
    "raw_order_items": ["o7,1,p9,s9,,,0.90"],
    "raw_payments": ["o7,1,,,"],
}
BATCHES = {FIRST: FIRST_BATCH, SECOND: SECOND_BATCH, THIRD: THIRD_BATCH, FOURTH: FOURTH_BATCH}


@pytest.fixture()
def feed(spark, scratch):
    write_extracts(f"{scratch}/csv", BATCHES)
    return feed_from_extracts(spark, f"{scratch}/csv")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def same_tables(store: WarehouseStore, want: wh.RebuiltWarehouse) -> bool:
    found = load.stored_warehouse(store)
    return all(rows(found.table(t)) == rows(df) for t, df in want.tables().items())


@pytest.mark.parametrize("applied_through", ["2016-01-01", "2017-03-15", "2017-06-01"])
def test_backlog_gives_the_tables_of_single_loads(spark, scratch, feed, applied_through):
    paths = f"{scratch}/wh", f"{scratch}/stage"
    load.load_warehouse(spark, feed.up_to(applied_through), *paths, segment_keys=2)
    before = {r.table_name: r.row_count for r in WarehouseStore(spark, paths[0]).row_counts().collect()}
    changed = {r.table_name: r for r in load.catch_up(spark, feed, *paths).collect()}
    store = WarehouseStore(spark, paths[0])
    assert same_tables(store, wh.build_warehouse(feed))
    assert store.applied() == set(BATCHES)
    assert {t: r.rows_before for t, r in changed.items()} == before
    if applied_through == "2017-03-15":
        # c1 moved; p1 has a new weight; o1's first item and payment have new values.
        assert {t: r.updated_rows for t, r in changed.items()} == {
            "dim_date": 0, "dim_customer": 1, "dim_seller": 0, "dim_product": 1, "fact_order_item": 1, "fact_payment": 1
        }
        assert changed["dim_customer"].rows_after == 6 and changed["fact_order_item"].rows_after == 5
    if applied_through == "2017-06-01":
        assert all(r.updated_rows == 0 and r.rows_before == r.rows_after for r in changed.values())
    if applied_through == "2017-03-15":
        # The backlog came as one batch, so it is undone as one.
        assert store.go_back_before(FOURTH) and store.applied() == {FIRST}
        assert same_tables(store, wh.build_warehouse(feed.batch(FIRST)))


def test_bad_extract_rejects_the_whole_backlog(spark, scratch):
    bad = FOURTH_BATCH | {"raw_payments": ["o7,1,boleto,1,1.00", "o7,1,boleto,1,1.00"]}
    write_extracts(f"{scratch}/csv", BATCHES | {FOURTH: bad})
    feed = feed_from_extracts(spark, f"{scratch}/csv")
    load.load_warehouse(spark, feed.batch(FIRST), f"{scratch}/wh", f"{scratch}/stage")
    written = []
    with pytest.raises(Exception, match="fact_payment"):
        load.catch_up(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=lambda e, table: written.append(table))
    assert "fact_payment" not in written
    store = WarehouseStore(spark, f"{scratch}/wh")
    assert store.applied() == {FIRST} and same_tables(store, wh.build_warehouse(feed.batch(FIRST)))


def folders(root: str) -> set[str]:
    return {os.path.join(d, n) for d, names, _ in os.walk(f"{root}/tables") for n in names}


def test_clean_up_keeps_the_latest_versions_readable(spark, scratch, feed):
    paths = f"{scratch}/wh", f"{scratch}/stage"
    load.load_warehouse(spark, feed.up_to(THIRD), *paths, segment_keys=2)
    with pytest.raises(load.LoadInterrupted):
        load.load_warehouse(spark, feed, *paths, on_write=load.stop_after_writes(3))
    store = WarehouseStore(spark, paths[0])
    want = {e: {t: rows(store.read_version(t, v)) for t, v in store.state_after(e).items()} for e in (SECOND, THIRD)}
    many = folders(paths[0])
    assert store.remove_old_versions(5) == [] and len(store.kept_versions()) == 3
    assert same_tables(store, wh.build_warehouse(feed.up_to(THIRD)))
    some = folders(paths[0])
    assert len(some) < len(many)  # leftovers of the stopped load
    assert store.remove_old_versions() == []
    store = WarehouseStore(spark, paths[0])
    assert store.kept_versions() == [SECOND, THIRD]
    assert {e: {t: rows(store.read_version(t, v)) for t, v in store.state_after(e).items()} for e in (SECOND, THIRD)} == want
    few = folders(paths[0])
    assert len(few) < len(some)
    store.remove_old_versions()
    assert folders(paths[0]) == few
    with pytest.raises(ValueError, match="removed"):
        store.go_back_before(SECOND)
    load.load_warehouse(spark, feed, *paths)
    assert same_tables(WarehouseStore(spark, paths[0]), wh.build_warehouse(feed))
    counts = {(r.extract_date, r.table_name): r.row_count for r in load.version_counts(WarehouseStore(spark, paths[0])).collect()}
    assert len(counts) == 18 and counts[FOURTH, "fact_order_item"] == 5


def test_clean_up_leaves_folders_of_other_processes(spark, scratch, feed, monkeypatch):
    paths = f"{scratch}/wh", f"{scratch}/stage"
    load.load_warehouse(spark, feed, *paths)
    monkeypatch.setattr("vitrine.sources.warehouse_store._WRITTEN", set())
    before = folders(paths[0])
    unneeded = WarehouseStore(spark, paths[0]).remove_old_versions(1)
    assert unneeded and folders(paths[0]) == before


def test_segment_size_is_fixed_at_creation(spark, scratch, feed):
    load.load_warehouse(spark, feed.batch(FIRST), f"{scratch}/wh", f"{scratch}/stage", segment_keys=3)
    assert WarehouseStore(spark, f"{scratch}/wh").segment_keys == 3
    with pytest.raises(ValueError, match="3 keys a segment"):
        load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", segment_keys=4)


def test_each_extract_of_a_load_takes_few_jobs(spark, scratch, feed):
    tracker, last = spark.sparkContext.statusTracker(), {}

    def note(extract, table):
        last[extract] = max(tracker.getJobIdsForGroup(None))

    load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=note)
    # Eight staging tables, six warehouse tables and the commit; the rest is worked out once for all extracts.
    assert max(last[b] - last[a] for a, b in ((FIRST, SECOND), (SECOND, THIRD), (THIRD, FOURTH))) <= 25


def test_applying_an_extract_only_stages_and_publishes_it(spark, scratch, feed):
    tracker, last = spark.sparkContext.statusTracker(), {}

    def note(extract, table):
        last[extract] = max(tracker.getJobIdsForGroup(None))

    load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=note)
    # Eight staging tables, the dates and the commit; the other tables were written for all extracts at once.
    assert max(last[b] - last[a] for a, b in ((FIRST, SECOND), (SECOND, THIRD), (THIRD, FOURTH))) <= 12


def test_an_extract_needs_no_pass_over_the_feed_once_all_are_written(spark, scratch, feed):
    tracker, last = spark.sparkContext.statusTracker(), {}

    def note(extract, table):
        last[extract] = max(tracker.getJobIdsForGroup(None))

    load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=note)
    # The commit, and an empty staging table for the reviews that these extracts lack.
    assert max(last[b] - last[a] for a, b in ((FIRST, SECOND), (SECOND, THIRD), (THIRD, FOURTH))) <= 3


def test_staging_holds_each_extract_alone_while_it_is_applied(spark, scratch, feed):
    staging, staged = Staging(spark, f"{scratch}/stage"), {}

    def note(extract, table):
        if table == "fact_payment":
            staged[extract] = {t: rows(df) for t, df in staging.tables().items()}

    load.load_warehouse(spark, feed, f"{scratch}/wh", f"{scratch}/stage", on_write=note)
    assert staged == {e: {t: rows(df) for t, df in feed.batch(e).tables().items()} for e in BATCHES}
    assert sorted(os.listdir(f"{scratch}/stage")) == sorted(feed.tables())


def test_segments_are_as_large_as_an_extract(spark):
    extracts = F.date_add(F.lit("2017-01-01").cast("date"), (F.col("id") % 4).cast("int")).alias("extract_date")
    items = spark.range(100_000).select(extracts)
    assert load.keys_of_an_extract(SimpleNamespace(raw_order_items=items)) == 25_000
    assert load.keys_of_an_extract(SimpleNamespace(raw_order_items=items.limit(0))) == 10_000


def test_rows_joined_to_their_orders_are_not_moved_again(spark, feed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = wh.fold_payments(feed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the payments and one for the orders.
    assert plan.count("Exchange hashpartitioning") == 2


def test_the_extracts_of_a_dimension_row_meet_in_one_shuffle(feed):
    for spec in wh.DIMENSIONS:
        plan = wh.fold_dimension(spec, feed)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_new_keys_of_a_backlog_are_merged_without_a_shuffle(spark, scratch, feed):
    store = WarehouseStore(spark, f"{scratch}/wh", 3)
    store.create_missing()
    changes = load.Changes(store, feed, sorted(BATCHES))
    merged = wh.merged_fact(wh.PAYMENT_FACT, store.read("fact_payment"), changes.by_key["fact_payment"], 0)
    assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
    assert rows(merged) == rows(wh.build_fact_payment(feed))


def test_items_look_up_sellers_once_and_not_per_extract(spark, scratch, feed, monkeypatch):
    looked_up = {}

    def item_rows(batch, dims):
        looked_up.update(dims)
        return wh.item_rows(batch, dims)

    monkeypatch.setattr(load, "item_rows", item_rows)
    store = WarehouseStore(spark, f"{scratch}/wh", 3)
    store.create_missing()
    load.Changes(store, feed, sorted(BATCHES))
    sellers = [r[0] for r in looked_up["dim_seller"].select("seller_id").collect()]
    assert sorted(sellers) == ["s1", "s2", "s9"]

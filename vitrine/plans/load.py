"""Incremental warehouse load: one extract at a time, or a backlog at once.

For each batch, in ascending order: staging is replaced by it, then dim_date,
dim_customer, dim_seller, dim_product, fact_order_item and fact_payment are
merged and written, each as a new version.

What pending extracts change is worked out for all of them together, before the
first is applied: one record per key and extract, with its surrogate key (see
``Changes``). What each of them makes of the stored segments that it touches is
then written for all extracts in one pass, as are their staging batches, and
applying an extract stages its batch and publishes its segments (see ``States``); a backlog is folded onto them at once. The records
carry in-plan checks (NULL key, repeated key within an extract) and are stored
before anything reads them, so they are computed once and a bad batch fails
before its table is written; a write that fails anyway is never committed.
Extracts are marked applied only after all six tables are written, together with
them, and a restart resumes at the first extract not marked. Re-applying an
extract is harmless: every merge matches on natural keys and the batch's values
are already stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.guards import DataRuleViolation
from vitrine.operators.constraints import ForeignKey, foreign_key_report, require_no_null_keys
from vitrine.plans.warehouse import (
    CUSTOMER,
    DIMENSIONS,
    ITEM_FACT,
    PAYMENT_FACT,
    PRODUCT,
    SELLER,
    DimensionSpec,
    FactSpec,
    Warehouse,
    dimension_batches,
    dimension_states,
    fact_batches,
    fact_states,
    item_rows,
    merged_dimension,
    merged_fact,
    new_dates,
    payment_rows,
    single_records,
    with_surrogate_keys,
)
from vitrine.schemas import EXTRACT, SOURCE_TABLES, WAREHOUSE_SCHEMAS
from vitrine.sources.feed import Feed
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse_store import (
    SEGMENT,
    SEGMENT_KEYS,
    SURROGATE_KEYS,
    Transaction,
    Version,
    WarehouseStore,
    count_rows,
    segment_of,
)

# Called after each table write with (extract_date, table_name).
WriteHook = Callable[[object, str], None]

NATURAL_KEYS = {
    "dim_date": ("date_id",),
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_product": ("product_id",),
    "fact_order_item": ("order_id", "order_item_id"),
    "fact_payment": ("order_id", "payment_sequential"),
}


def feed_extract_dates(feed: Feed) -> list:
    """Ascending extract dates present in any extract table."""
    return [r[0] for r in feed.extract_dates().orderBy(EXTRACT).collect()]


def stored_warehouse(store: WarehouseStore) -> Warehouse:
    return Warehouse(**{t: store.read(t) for t in WAREHOUSE_SCHEMAS})


def _in_parallel(steps: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs from concurrent driver threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()


class Changes:
    """What pending extracts change in the six tables, worked out for all of them in one pass.

    Each keyed table gets one row per key, with its record of each extract. It
    has its surrogate key, so that applying an extract needs no look-up in the
    warehouse: its records name the segments they belong to.
    Raises if any of the extracts breaks a rule.
    """

    def __init__(self, store: WarehouseStore, feed: Feed, extracts: list):
        self.store = store
        self._records: dict[str, DataFrame] = {}
        self.by_key: dict[str, DataFrame] = {}
        # Per table and extract: the segments touched and the largest surrogate key.
        self._extent: dict[str, dict] = {}
        batch = feed.where_extract(F.col(EXTRACT).isin(*extracts))
        # A join would drop such an order without a word; the other required keys are checked in the records.
        require_no_null_keys(batch.raw_orders, ["order_id"], "raw_orders")

        def dimension(spec: DimensionSpec) -> Callable[[], None]:
            return lambda: self._number(spec.name, (spec.key,), dimension_batches(spec, batch))

        def dates() -> None:
            fresh = new_dates(store.read("dim_date"), batch)
            self._records["dim_date"] = kept = store.keep_records("dim_date", fresh)
            self.with_new_dates = sorted(r[0] for r in kept.select(EXTRACT).distinct().collect())

        _in_parallel([
            dates,
            *[dimension(spec) for spec in DIMENSIONS],
            lambda: self._number(PAYMENT_FACT.name, PAYMENT_FACT.keys, fact_batches(payment_rows(batch), PAYMENT_FACT.keys)),
        ])
        # Sellers come again in most extracts. Their records are far more rows than the planner expects when it
        # chooses what to broadcast, so their surrogate keys are looked up once per seller.
        numbered = self._records | {SELLER.name: self.by_key[SELLER.name]}
        self._number(ITEM_FACT.name, ITEM_FACT.keys, fact_batches(item_rows(batch, numbered), ITEM_FACT.keys))

    def _number(self, table: str, keys: tuple[str, ...], by_key: DataFrame) -> None:
        sk, store = SURROGATE_KEYS[table], self.store
        numbered = with_surrogate_keys(by_key, store.read(table), keys, sk, store.high_water(table))
        self.by_key[table] = store.keep_records(table, numbered)
        self._records[table] = records = single_records(self.by_key[table])
        extent = records.groupBy(EXTRACT).agg(
            F.collect_set(segment_of(F.col(sk), store.segment_keys)).alias("segments"), F.max(sk).alias("largest")
        )
        self._extent[table] = {r[EXTRACT]: r for r in extent.collect()}

    def records(self, table: str, extracts: list) -> DataFrame:
        return self._records[table].filter(F.col(EXTRACT).isin(*extracts))

    def extent(self, table: str, extracts: list) -> tuple[set[int], int]:
        """The segments that the extracts touch, new ones included, and their largest surrogate key."""
        found = [self._extent[table][e] for e in extracts if e in self._extent[table]]
        return {s for r in found for s in r.segments}, max((r.largest for r in found), default=0)


class States:
    """The tables as each of several extracts leaves them, written in one pass a table.

    A version of a keyed table is made of the segments that its extract touches
    and of all others as they were before. An extract with new dates has the
    whole, small date dimension written.
    """

    def __init__(self, changes: Changes, extracts: list):
        self.changes, self.store = changes, changes.store
        self._folders: dict[str, dict] = {}
        _in_parallel([self._write_dates, *[lambda spec=spec: self._write(spec, dimension_states, extracts) for spec in DIMENSIONS]])
        _in_parallel([lambda spec=spec: self._write(spec, fact_states, extracts) for spec in (ITEM_FACT, PAYMENT_FACT)])

    def _write_dates(self) -> None:
        if found := self.changes.with_new_dates:
            stored = self.store.read("dim_date").withColumn(EXTRACT, F.lit(None).cast("date"))
            rows = stored.unionByName(self.changes.records("dim_date", found))
            self._folders["dim_date"] = self.store.write_whole_states("dim_date", rows, found)

    def _write(self, spec: DimensionSpec | FactSpec, states: Callable[..., DataFrame], extracts: list) -> None:
        table, store = spec.name, self.store
        touched: dict[int, list] = {}
        for e in extracts:
            for s in self.changes.extent(table, [e])[0]:
                touched.setdefault(s, []).append(e)
        if touched:
            stored = store.read_version(table, store.versions()[table].only(set(touched)))
            stored, records = (store.with_segment(table, rows) for rows in (stored, self.changes.records(table, extracts)))
            rows = states(spec, stored.filter(F.col(SEGMENT).isin(*touched)), records, [SEGMENT])
            self._folders[table] = store.write_states(table, rows, touched)

    def publish(self, tx: Transaction, table: str, extract) -> None:
        """Make the table's next version the one that ``extract`` leaves."""
        if table == "dim_date":
            if extract in self.changes.with_new_dates:
                tx.use_segments(table, {None: self._folders[table][extract, None]}, 0)
            return
        segments, largest = self.changes.extent(table, [extract])
        if segments:
            folders = {s: self._folders[table][extract, s] for s in segments}
            tx.use_segments(table, folders, max(largest, tx.high_water(table)))


def apply_changes(
    changes: Changes,
    staging: Staging,
    feed: Feed,
    extracts: list,
    on_write: WriteHook | None = None,
) -> None:
    """Merge ``extracts`` (ascending), which are those of ``changes``, into the six warehouse tables as one batch.

    The tables end up as if the extracts had been applied one by one: a row
    meets only orders, customers, sellers and products of its own extract, and
    folding keeps or overwrites values in the order of the extracts. Staging
    holds the latest extract afterwards.

    Staging and the four dimensions are independent of each other, and so are
    the two facts once these are written, so each group runs concurrently.
    Nothing becomes visible until the final commit, which also marks the
    extracts applied; an interruption before it leaves the warehouse as it was.
    """
    latest = feed.batch(extracts[-1])
    tx = changes.store.begin()

    def written(table: str) -> None:
        if on_write is not None:
            on_write(extracts[-1], table)

    def stage() -> None:
        staging.replace({t: latest.table(t) for t in SOURCE_TABLES})

    def dim_date() -> None:
        fresh = changes.records("dim_date", extracts).drop(EXTRACT)
        tx.write("dim_date", tx.read("dim_date").unionByName(fresh), 0)
        written("dim_date")

    def keyed(spec: DimensionSpec | FactSpec, merged: Callable[..., DataFrame]) -> Callable[[], None]:
        def step() -> None:
            segments, largest = changes.extent(spec.name, extracts)
            if segments:
                start = tx.high_water(spec.name)
                rows = merged(spec, tx.read(spec.name, segments), changes.by_key[spec.name], start)
                tx.write_segments(spec.name, rows, max(largest, start), segments)
            written(spec.name)
        return step

    _in_parallel([stage, dim_date, *[keyed(spec, merged_dimension) for spec in DIMENSIONS]])
    _in_parallel([keyed(spec, merged_fact) for spec in (ITEM_FACT, PAYMENT_FACT)])
    tx.commit(extracts)


def apply_extracts(
    store: WarehouseStore, staging: Staging, feed: Feed, extracts: list, on_write: WriteHook | None = None
) -> None:
    """Merge pending extracts (ascending) of ``feed`` into the warehouse as one batch."""
    apply_changes(Changes(store, feed, extracts), staging, feed, extracts, on_write)


def apply_in_order(
    store: WarehouseStore, staging: Staging, feed: Feed, extracts: list, on_write: WriteHook | None = None
) -> None:
    """Merge pending extracts (ascending) one after another, each as a batch of its own.

    If one of them breaks a rule, those before it are applied all the same.
    """
    try:
        changes = Changes(store, feed, extracts)
    except Exception:
        if len(extracts) == 1:
            raise
        half = len(extracts) // 2
        apply_in_order(store, staging, feed, extracts[:half], on_write)
        apply_in_order(store, staging, feed, extracts[half:], on_write)
        return
    states = States(changes, extracts)
    with closing(staging.replace_in_turn(feed.tables(), extracts)) as staged:
        for e in staged:
            tx = store.begin()
            for table in WAREHOUSE_SCHEMAS:
                states.publish(tx, table, e)
                if on_write is not None:
                    on_write(e, table)
            tx.commit([e])


def load_warehouse(
    spark: SparkSession,
    feed: Feed,
    store_root: str,
    staging_root: str,
    on_write: WriteHook | None = None,
    segment_keys: int | None = None,
) -> DataFrame:
    """Apply every extract not yet applied, in order, then check the foreign keys.

    Returns one row per warehouse table with its final row count.
    ``segment_keys`` (surrogate keys per storage segment) is fixed when the
    store is created, by default to about as many as an extract has items;
    later loads may leave it out.
    """
    store, staging = _open(spark, feed, store_root, staging_root, segment_keys)
    if pending := pending_extracts(store, feed):
        apply_in_order(store, staging, feed, pending, on_write)
    require_foreign_keys(stored_warehouse(store))
    return store.row_counts().orderBy("table_name")


def keys_of_an_extract(feed: Feed) -> int:
    """Keys per storage segment with which an extract touches few segments, and rewrites little besides its own keys."""
    items = feed.raw_order_items.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(EXTRACT).alias("extracts")).first()
    return min(SEGMENT_KEYS, max(SEGMENT_KEYS // 100, items.n // max(1, items.extracts)))


def _open(
    spark: SparkSession, feed: Feed, store_root: str, staging_root: str, segment_keys: int | None
) -> tuple[WarehouseStore, Staging]:
    """The warehouse and the staging tables, created where they are missing."""
    store, staging = WarehouseStore(spark, store_root, segment_keys), Staging(spark, staging_root)
    if segment_keys is None and not store.versions():
        store = WarehouseStore(spark, store_root, keys_of_an_extract(feed))
    _in_parallel([staging.create_missing, store.create_missing])
    return store, staging


def pending_extracts(store: WarehouseStore, feed: Feed) -> list:
    """Extracts of the feed that the warehouse does not hold yet, ascending."""
    applied = store.applied()
    return [e for e in feed_extract_dates(feed) if e not in applied]


def catch_up(
    spark: SparkSession,
    feed: Feed,
    store_root: str,
    staging_root: str,
    on_write: WriteHook | None = None,
    segment_keys: int | None = None,
) -> DataFrame:
    """Apply all pending extracts as one batch, for instance after an outage, then check the foreign keys.

    Each table is merged and written once, whatever the number of extracts. An
    extract that breaks a rule rejects the whole backlog. Returns, per
    warehouse table, its rows before and after and how many of the rows it had
    before were changed.
    """
    store, staging = _open(spark, feed, store_root, staging_root, segment_keys)
    before = store.versions()
    if pending := pending_extracts(store, feed):
        apply_extracts(store, staging, feed, pending, on_write)
        require_foreign_keys(stored_warehouse(store))
    return updated_rows(store, before, store.versions()).orderBy("table_name")


def updated_rows(store: WarehouseStore, before: dict[str, Version], after: dict[str, Version]) -> DataFrame:
    """(table_name, rows_before, rows_after, updated_rows) between two states of a warehouse.

    Only folders that one state has and the other hasn't are compared: all
    other rows are the same ones.
    """
    compared = []
    for table, keys in NATURAL_KEYS.items():
        old, new = before[table], after[table]
        values = [F.col(c) for c in WAREHOUSE_SCHEMAS[table].fieldNames() if c not in keys]
        left = store.read_version(table, old.without(new)).select(*keys, F.struct(*values).alias("__old"))
        right = store.read_version(table, new.without(old)).select(*keys, F.struct(*values).alias("__new"))
        changed = left.join(right, list(keys)).filter(~F.col("__old").eqNullSafe(F.col("__new")))
        compared += [store.read_version(table, old), store.read_version(table, new), changed]
    counts = count_rows(compared)
    rows = [(t, *counts[3 * n : 3 * n + 3]) for n, t in enumerate(NATURAL_KEYS)]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, updated_rows bigint")


def version_counts(store: WarehouseStore) -> DataFrame:
    """(extract_date, table_name, row_count) of every version that can still be read."""
    kept = [(e, table, v) for e in store.kept_versions() for table, v in store.state_after(e).items()]
    counts = count_rows([store.read_version(table, v) for _, table, v in kept]) if kept else []
    rows = [(e, table, n) for (e, table, _), n in zip(kept, counts)]
    return store.spark.createDataFrame(rows, "extract_date date, table_name string, row_count bigint")


DATE_COLUMNS = (
    "purchase_date_id",
    "approved_date_id",
    "shipping_limit_date_id",
    "delivered_customer_date_id",
    "estimated_delivery_date_id",
)
FOREIGN_KEYS = (
    *[ForeignKey("fact_order_item", spec.sk, spec.name, spec.sk) for spec in (CUSTOMER, SELLER, PRODUCT)],
    *[ForeignKey("fact_order_item", column, "dim_date", "date_id") for column in DATE_COLUMNS],
    ForeignKey("fact_payment", "purchase_date_id", "dim_date", "date_id"),
)


def foreign_keys(wh: Warehouse) -> DataFrame:
    """The nine foreign keys of the two facts with their checked and orphan rows."""
    return foreign_key_report(wh.table, FOREIGN_KEYS)


def require_foreign_keys(wh: Warehouse) -> None:
    """Raise when any fact reference has no parent row."""
    bad = foreign_keys(wh).filter(F.col("orphan_rows") > 0).collect()
    if bad:
        detail = "; ".join(f"{r.child}: {r.orphan_rows} orphan rows" for r in bad)
        raise DataRuleViolation(f"foreign key check failed: {detail}")


def compare_states(
    spark: SparkSession, before: Warehouse, after: Warehouse
) -> DataFrame:
    """Per table: rows before and after, and rows that differ or exist on one side only."""
    rows = []
    for table, keys in NATURAL_KEYS.items():
        b = before.table(table)
        a = after.table(table)
        cols = [c for c in b.columns if c not in keys]
        bs = b.select(*keys, F.struct(*cols).alias("__b"))
        as_ = a.select(*keys, F.struct(*cols).alias("__a"))
        joined = bs.join(as_, list(keys), "full_outer")
        agg = joined.agg(
            F.count("__b").alias("rows_before"),
            F.count("__a").alias("rows_after"),
            F.count_if(~F.col("__b").eqNullSafe(F.col("__a"))).alias("changed_rows"),
        ).first()
        rows.append((table, agg.rows_before, agg.rows_after, agg.changed_rows))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint"
    ).orderBy("table_name")


def rerun_latest_extract(
    spark: SparkSession,
    feed: Feed,
    store_root: str,
    staging_root: str,
    segment_keys: int | None = None,
) -> DataFrame:
    """Load everything, then apply the latest extract once more and compare the two states."""
    load_warehouse(spark, feed, store_root, staging_root, segment_keys=segment_keys)
    store = WarehouseStore(spark, store_root, segment_keys)
    before = stored_warehouse(store)
    apply_extracts(store, Staging(spark, staging_root), feed, feed_extract_dates(feed)[-1:])
    after = stored_warehouse(WarehouseStore(spark, store_root, segment_keys))
    return compare_states(spark, before, after)


class LoadInterrupted(RuntimeError):
    """Raised by a write hook to stop a load at a chosen point."""


def stop_after_writes(n: int) -> WriteHook:
    """A write hook that interrupts the load after ``n`` table writes."""
    count = {"writes": 0}

    def hook(extract_date, table: str) -> None:
        count["writes"] += 1
        if count["writes"] >= n:
            raise LoadInterrupted(f"stopped after writing {table} of extract {extract_date}")

    return hook


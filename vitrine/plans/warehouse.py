"""Star-schema builders: a date dimension, three keyed dimensions and two facts.

Every builder starts from *batch rows*: the rows one load batch contributes to
a table, computed per ``extract_date`` with the batch's own checks (NULL keys
fail, a key with two different rows in one batch fails). The same batch rows
feed two ways of maintaining the warehouse:

* ``build_warehouse`` folds the whole feed at once: one shuffle per table on its
  key, the earliest/latest values picked by aggregation;
* ``merged_dimension`` / ``merged_fact`` fold the records of one or more batches,
  which ``with_surrogate_keys`` has numbered, onto stored rows, as a monthly load does.

Both produce the same tables. Surrogate keys are numbered in order of first
load and then natural key, starting after the largest stored key, so the two
ways agree on them too.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import calendar_columns, to_date
from vitrine.functions.guards import fail_when
from vitrine.operators.merge import (
    BATCHES,
    any_null,
    batches_by_key,
    coalesce_existing,
    fold_update_columns,
    last_values,
    new_keys,
    reduce_batch,
    running_coalesce,
    running_update_columns,
    update_existing,
)
from vitrine.operators.sequence import number_rows
from vitrine.schemas import EXTRACT, WAREHOUSE_SCHEMAS
from vitrine.sources.feed import Feed

E = EXTRACT
FIRST = "__first_batch"
LAST = "__last_batch"

ORDER_DATE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_DATE_COLUMNS = ("review_creation_date", "review_answer_timestamp")


# ------------------------------------------------------------------ dim_date


def _dated_rows(feed: Feed) -> DataFrame:
    """(extract_date, d) for seven timestamps of orders, items and reviews; NULLs are skipped."""
    orders = feed.raw_orders.select(
        E, F.explode(F.array(*[to_date(F.col(c)) for c in ORDER_DATE_COLUMNS])).alias("d")
    )
    items = feed.raw_order_items.select(E, to_date(F.col("shipping_limit_date")).alias("d"))
    reviews = feed.raw_reviews.select(
        E, F.explode(F.array(*[to_date(F.col(c)) for c in REVIEW_DATE_COLUMNS])).alias("d")
    )
    return orders.unionByName(items).unionByName(reviews).filter(F.col("d").isNotNull())


def harvest_dates(feed: Feed) -> DataFrame:
    """Distinct calendar dates of seven timestamps of orders, items and reviews.

    The carrier hand-over date is not part of the calendar. NULLs are skipped;
    every row of every extract contributes. One scan per table.
    """
    return _dated_rows(feed).select("d").distinct()


def date_rows(dates: DataFrame, column: str = "d") -> DataFrame:
    """Calendar rows (date_id and six attributes) for a column of dates."""
    d = F.col(column)
    return dates.select(d.alias("date_id"), *calendar_columns(d))


def build_dim_date(feed: Feed) -> DataFrame:
    return date_rows(harvest_dates(feed))


def new_dates(target: DataFrame, batch: Feed) -> DataFrame:
    """Calendar rows of the batch's dates that are not stored yet, each with the first extract that holds it."""
    first = _dated_rows(batch).groupBy(F.col("d").alias("date_id")).agg(F.min(E).alias(E))
    d = F.col("date_id")
    return new_keys(target, first, ["date_id"]).select(d, *calendar_columns(d), E)


# ------------------------------------------------------------- keyed dimensions


@dataclass(frozen=True)
class DimensionSpec:
    """A type-1 dimension: natural key, surrogate key and attribute mapping."""

    name: str
    source: str
    key: str
    sk: str
    attributes: dict[str, str]  # warehouse column -> source column


CUSTOMER = DimensionSpec(
    "dim_customer",
    "raw_customers",
    "customer_id",
    "customer_sk",
    {
        "customer_unique_id": "customer_unique_id",
        "zip_prefix": "customer_zip_code_prefix",
        "city": "customer_city",
        "state": "customer_state",
    },
)
SELLER = DimensionSpec(
    "dim_seller",
    "raw_sellers",
    "seller_id",
    "seller_sk",
    {"zip_prefix": "seller_zip_code_prefix", "city": "seller_city", "state": "seller_state"},
)
PRODUCT = DimensionSpec(
    "dim_product",
    "raw_products",
    "product_id",
    "product_sk",
    {
        "category_name": "product_category_name",
        "category_name_en": "product_category_name_english",
        "weight_g": "product_weight_g",
        "length_cm": "product_length_cm",
        "height_cm": "product_height_cm",
        "width_cm": "product_width_cm",
    },
)
DIMENSIONS = (CUSTOMER, SELLER, PRODUCT)


def _dimension_source(spec: DimensionSpec, feed: Feed) -> DataFrame:
    src = feed.table(spec.source)
    if spec is PRODUCT:
        # Exact-match lookup of the English category; untranslated and NULL stay NULL.
        src = src.join(feed.raw_category_translation, "product_category_name", "left")
    return src


def _attribute_rows(spec: DimensionSpec, feed: Feed) -> DataFrame:
    src = _dimension_source(spec, feed)
    return src.select(
        spec.key, *[F.col(s).alias(a) for a, s in spec.attributes.items()], E
    )


def dimension_rows(spec: DimensionSpec, feed: Feed) -> DataFrame:
    """One row per (key, extract): the batch's distinct rows, checked.

    Identical repeats collapse; a NULL key, or a key with two different rows in
    one extract, fails the job.
    """
    return reduce_batch(_attribute_rows(spec, feed), [spec.key], E, spec.name)


def dimension_batches(spec: DimensionSpec, feed: Feed) -> DataFrame:
    """The same rows and checks, with the extracts of a key together in ``BATCHES``."""
    return batches_by_key(_attribute_rows(spec, feed), [spec.key], E, spec.name)


def _finish_dimension(spec: DimensionSpec, df: DataFrame) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[spec.name]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def fold_dimension(spec: DimensionSpec, feed: Feed) -> DataFrame:
    """Natural key and attributes after every extract of the feed, folded in one aggregation."""
    first = F.col(BATCHES)[0][E].alias(FIRST)
    return dimension_batches(spec, feed).select(spec.key, first, *last_values(list(spec.attributes)))


def build_dimension(spec: DimensionSpec, feed: Feed) -> DataFrame:
    """The dimension after every extract of the feed."""
    numbered = number_rows(fold_dimension(spec, feed), [FIRST, spec.key], spec.sk)
    return _finish_dimension(spec, numbered)


def _history(target: DataFrame, records: DataFrame) -> DataFrame:
    """Stored rows and the records of later extracts, to be folded: stored rows come before every extract."""
    return target.withColumn(E, F.lit("0001-01-01").cast("date")).unionByName(records)


def fact_batches(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of a fact, with its records of all extracts in ``BATCHES``, ascending."""
    record = F.struct(E, *[c for c in records.columns if c not in keys and c != E])
    return records.groupBy(*keys).agg(F.sort_array(F.collect_list(record)).alias(BATCHES))


def with_surrogate_keys(by_key: DataFrame, target: DataFrame, keys: Sequence[str], sk: str, start: int) -> DataFrame:
    """Add each key's surrogate key: the stored one, or a new one after ``start``.

    New keys are numbered by their first extract and then by natural key, as if
    the extracts had been loaded one by one. ``by_key`` has a key's records in
    ``BATCHES``: they travel with it, so they need not be joined to the numbers.
    """
    keys = list(keys)
    found = by_key.withColumn(FIRST, F.col(BATCHES)[0][E])
    found = found.join(target.select(*keys, sk), keys, "left")
    # Stored keys come first, so the positions of the new ones follow their number.
    placed = number_rows(found, [F.col(sk).isNull(), FIRST, *keys], "__position")
    stored = placed.agg(F.count(sk)).first()[0]
    number = F.coalesce(F.col(sk), F.col("__position") + F.lit(start - stored)).cast(target.schema[sk].dataType)
    return placed.select(*keys, number.alias(sk), BATCHES)


def single_records(by_key: DataFrame) -> DataFrame:
    """One row per key and extract from rows with their records in ``BATCHES``."""
    return by_key.withColumn("__record", F.explode(BATCHES)).select(*[c for c in by_key.columns if c != BATCHES], "__record.*")


def merged_dimension(spec: DimensionSpec, target: DataFrame, by_key: DataFrame, start: int) -> DataFrame:
    """Stored rows of a dimension after the records of one or more extracts: a NULL never erases a value.

    Only keys that were stored before, up to ``start``, have to meet their stored rows.
    """
    attrs = list(spec.attributes)
    folded = by_key.select(spec.sk, spec.key, *last_values(attrs))
    stored = coalesce_existing(target, folded.filter(F.col(spec.sk) <= start), [spec.sk], attrs)
    return _finish_dimension(spec, stored.unionByName(folded.filter(F.col(spec.sk) > start)))


def dimension_states(spec: DimensionSpec, target: DataFrame, records: DataFrame, within: Sequence[str]) -> DataFrame:
    """A dimension's stored rows, and those of every key after each of its records.

    ``within`` names columns, constant for a key, by which the rows are dealt out.
    """
    history = _history(target, records).repartition(*within)
    return running_coalesce(history, [*within, spec.sk], list(spec.attributes), E)


# ------------------------------------------------------------------- facts

ITEM_KEYS = ("order_id", "order_item_id")
ITEM_FROZEN = (
    "customer_id",
    "seller_id",
    "product_id",
    "purchase_date_id",
    "approved_date_id",
    "shipping_limit_date_id",
    "estimated_delivery_date_id",
)
# The same columns with the dimensions' surrogate keys in place of the natural ones.
ITEM_FROZEN_SK = ("customer_sk", "seller_sk", "product_sk", *ITEM_FROZEN[3:])
ITEM_UPDATABLE = ("price", "freight_value", "order_status", "delivered_customer_date_id")

PAYMENT_KEYS = ("order_id", "payment_sequential")
PAYMENT_FROZEN = ("purchase_date_id",)
PAYMENT_UPDATABLE = ("payment_type", "payment_installments", "payment_value")


def _single_use_per_batch(
    df: DataFrame, keys: tuple[str, ...], what: str, weight: str | None = None
) -> DataFrame:
    """Fail on a NULL key member or on two rows with one key in one batch.

    Facts keep repeats (no DISTINCT), so even identical rows with one key in a
    batch fail. ``weight`` names a column holding how many times a row is used
    (its multiplicity through the batch's lookups). The check reads the
    per-batch use count, so the optimizer cannot move it below the joins that
    decide which rows are used. Counting is combined map-side before the
    shuffle on (key, batch).
    """
    keys_l = list(keys)
    attrs = [c for c in df.columns if c not in keys_l and c != E and c != weight]
    uses = F.sum(weight) if weight else F.count(F.lit(1))
    grouped = (
        df.groupBy(*keys_l, E)
        .agg(uses.alias("__uses"), F.first(F.struct(*[F.col(a) for a in attrs])).alias("__row"))
    )
    grouped = fail_when(
        grouped,
        any_null(keys_l) | (F.col("__uses") > 1),
        F.concat(
            F.lit(f"{what}: NULL key or key used twice in batch "),
            F.col(E).cast("string"),
            F.lit(": "),
            F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys_l]),
        ),
    )
    return grouped.select(*keys_l, E, *[F.col("__row")[a].alias(a) for a in attrs])


def _present(feed: Feed, spec: DimensionSpec, count_col: str, dims: dict[str, DataFrame] | None) -> DataFrame:
    """One row per (extract, key) with the number of rows holding it in that extract.

    With ``dims``, each row also has the key's surrogate key.
    """
    rows = feed.table(spec.source).groupBy(E, spec.key).agg(F.count(F.lit(1)).alias(count_col))
    if dims is None:
        return rows
    # Numbered records of a load hold a key once per extract, a finished dimension once.
    dim = dims[spec.name]
    on = [c for c in (E, spec.key) if c in dim.columns]
    return rows.join(dim.select(*on, spec.sk), on)


def _with_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Join rows to their orders of the same extract, dealt out by order alone.

    All extracts of an order then stand together, so neither the check of
    repeated keys nor a fold over the extracts has to move the rows again. The
    extracts are compared by their distance, as an equality would become part
    of the key by which rows are dealt out.
    """
    orders = orders.withColumnsRenamed({"order_id": "__order_id", E: "__order_extract"})
    same = (F.col("order_id") == F.col("__order_id")) & (F.datediff(E, "__order_extract") == 0)
    return rows.join(orders, same).drop("__order_id", "__order_extract")


def item_rows(feed: Feed, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Order items a batch may load, one per (order_id, order_item_id, extract).

    An item is used only when its extract also holds its order, the order's
    customer, its seller and its product, once per such combination (a repeated
    lookup row counts as a second use, which rejects the batch); the five
    timestamps become calendar dates. ``dims`` (the three keyed dimensions by
    name) replaces the natural keys by surrogate keys, which are looked up
    once per extract and id and not once per item.
    """
    orders = feed.raw_orders.select(
        E,
        "order_id",
        "customer_id",
        "order_status",
        to_date(F.col("order_purchase_timestamp")).alias("purchase_date_id"),
        to_date(F.col("order_approved_at")).alias("approved_date_id"),
        to_date(F.col("order_delivered_customer_date")).alias("delivered_customer_date_id"),
        to_date(F.col("order_estimated_delivery_date")).alias("estimated_delivery_date_id"),
    )
    # The batch's lookups, reduced to one row per id with its multiplicity: a row
    # repeated in the batch multiplies the item's uses without multiplying rows.
    customers = _present(feed, CUSTOMER, "__nc", dims)
    sellers = _present(feed, SELLER, "__ns", dims)
    products = _present(feed, PRODUCT, "__np", dims)
    items = feed.raw_order_items.select(
        E,
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        to_date(F.col("shipping_limit_date")).alias("shipping_limit_date_id"),
        "price",
        "freight_value",
    )
    frozen = ITEM_FROZEN if dims is None else ITEM_FROZEN_SK
    kept = {*ITEM_KEYS, E, *frozen, *ITEM_UPDATABLE}

    def looked_up(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        found = rows.join(lookup, [E, key])
        return found if key in kept else found.drop(key)

    # Orders come last: the rows are then already dealt out by order for what follows.
    sold = looked_up(looked_up(items, sellers, "seller_id"), products, "product_id")
    used = _with_order(sold, looked_up(orders, customers, "customer_id"))
    used = used.select(
        *ITEM_KEYS, E, *frozen, *ITEM_UPDATABLE,
        (F.col("__nc") * F.col("__ns") * F.col("__np")).alias("__uses_per_row"),
    )
    return _single_use_per_batch(used, ITEM_KEYS, "fact_order_item", weight="__uses_per_row")


def payment_rows(feed: Feed) -> DataFrame:
    """Payments a batch may load: those whose order is in the same extract."""
    orders = feed.raw_orders.select(
        E, "order_id", to_date(F.col("order_purchase_timestamp")).alias("purchase_date_id")
    )
    used = _with_order(feed.raw_payments, orders).select(
        *PAYMENT_KEYS, E, *PAYMENT_FROZEN, *PAYMENT_UPDATABLE
    )
    return _single_use_per_batch(used, PAYMENT_KEYS, "fact_payment")


def _finish(name: str, df: DataFrame) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def fold_items(feed: Feed, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Items after every extract: frozen columns from first use, four updatable from last.

    They hold their natural keys, or with ``dims`` the surrogate keys.
    """
    frozen = ITEM_FROZEN if dims is None else ITEM_FROZEN_SK
    return fold_update_columns(
        item_rows(feed, dims), list(ITEM_KEYS), list(frozen), list(ITEM_UPDATABLE), E, FIRST, LAST
    )


def build_fact_order_item(
    feed: Feed, dim_customer: DataFrame, dim_seller: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """The folded items with the dimensions' surrogate keys and their own."""
    dims = {CUSTOMER.name: dim_customer, SELLER.name: dim_seller, PRODUCT.name: dim_product}
    numbered = number_rows(fold_items(feed, dims), [FIRST, *ITEM_KEYS], "fact_id")
    return _finish("fact_order_item", numbered)


def fold_payments(feed: Feed) -> DataFrame:
    """Payments after every extract: purchase date from first use, three updatable columns from last."""
    return fold_update_columns(
        payment_rows(feed), list(PAYMENT_KEYS), list(PAYMENT_FROZEN), list(PAYMENT_UPDATABLE), E, FIRST, LAST
    )


def build_fact_payment(feed: Feed) -> DataFrame:
    """The folded payments with their own surrogate keys."""
    numbered = number_rows(fold_payments(feed), [FIRST, *PAYMENT_KEYS], "payment_id")
    return _finish("fact_payment", numbered)


@dataclass(frozen=True)
class FactSpec:
    """A fact: natural key, surrogate key, and the columns that keep their first or take their last value."""

    name: str
    keys: tuple[str, ...]
    sk: str
    frozen: tuple[str, ...]
    updatable: tuple[str, ...]


ITEM_FACT = FactSpec("fact_order_item", ITEM_KEYS, "fact_id", ITEM_FROZEN_SK, ITEM_UPDATABLE)
PAYMENT_FACT = FactSpec("fact_payment", PAYMENT_KEYS, "payment_id", PAYMENT_FROZEN, PAYMENT_UPDATABLE)


def merged_fact(spec: FactSpec, target: DataFrame, by_key: DataFrame, start: int) -> DataFrame:
    """Stored rows of a fact after the records of one or more extracts; see ``merged_dimension``."""
    first, last = F.element_at(BATCHES, 1), F.element_at(BATCHES, -1)
    values = [*[first[c].alias(c) for c in spec.frozen], *[last[c].alias(c) for c in spec.updatable]]
    folded = by_key.select(spec.sk, *spec.keys, *values)
    stored = update_existing(target, folded.filter(F.col(spec.sk) <= start), [spec.sk], spec.updatable)
    return _finish(spec.name, stored.unionByName(folded.filter(F.col(spec.sk) > start)))


def fact_states(spec: FactSpec, target: DataFrame, records: DataFrame, within: Sequence[str]) -> DataFrame:
    """A fact's stored rows, and those of every key after each of its records; see ``dimension_states``."""
    history = _history(target, records).repartition(*within)
    return running_update_columns(history, [*within, spec.sk], spec.frozen, E)


# --------------------------------------------------------------- the warehouse


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    fact_order_item: DataFrame
    fact_payment: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class RebuiltWarehouse:
    """The warehouse rebuilt from a whole feed, each table built on first use.

    The three keyed dimensions do not depend on each other, so they are built
    together from concurrent driver threads; the item fact waits for them.
    A report pays only for the tables it reads.
    """

    def __init__(self, feed: Feed):
        self.feed = feed
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def _dimensions(self) -> None:
        with self._lock:
            missing = [spec for spec in DIMENSIONS if spec.name not in self._built]
            if missing:
                with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                    futures = {spec.name: pool.submit(build_dimension, spec, self.feed) for spec in missing}
                    for name, f in futures.items():
                        self._built[name] = f.result()

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            df = build()
            with self._lock:
                self._built.setdefault(name, df)
        return self._built[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.feed))

    @property
    def dim_customer(self) -> DataFrame:
        self._dimensions()
        return self._built[CUSTOMER.name]

    @property
    def dim_seller(self) -> DataFrame:
        self._dimensions()
        return self._built[SELLER.name]

    @property
    def dim_product(self) -> DataFrame:
        self._dimensions()
        return self._built[PRODUCT.name]

    @property
    def fact_order_item(self) -> DataFrame:
        return self._get(
            "fact_order_item",
            lambda: build_fact_order_item(self.feed, self.dim_customer, self.dim_seller, self.dim_product),
        )

    @property
    def fact_payment(self) -> DataFrame:
        return self._get("fact_payment", lambda: build_fact_payment(self.feed))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_SCHEMAS}


def build_warehouse(feed: Feed) -> RebuiltWarehouse:
    """The warehouse as if every extract of the feed had been loaded in order."""
    return RebuiltWarehouse(feed)

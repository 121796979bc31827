"""Declared schemas, keys and constants of the retail warehouse.

Every table has one fixed schema; nothing is ever inferred. Source tables are
described in their file column order (the order a CSV extract carries them);
the feed adds ``extract_date`` to each row so that many load batches can live in
one dataset.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXTRACT = "extract_date"

MONEY = DecimalType(12, 2)


def _struct(*fields: tuple[str, object], required: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(n, t, n not in required) for n, t in fields])


# Source tables, in file column order (without extract_date).
SOURCE_SCHEMAS: dict[str, StructType] = {
    "raw_customers": _struct(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "raw_orders": _struct(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "raw_order_items": _struct(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "raw_products": _struct(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "raw_sellers": _struct(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "raw_payments": _struct(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "raw_reviews": _struct(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "raw_category_translation": _struct(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

# The lookup that every extract shares; it carries no extract_date.
LOOKUP_TABLES = ("raw_category_translation",)

# Tables that arrive once per monthly extract, in load order.
EXTRACT_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_sellers",
    "raw_payments",
    "raw_reviews",
)

SOURCE_TABLES = EXTRACT_TABLES + LOOKUP_TABLES


def feed_schema(table: str) -> StructType:
    """Schema of a source table as stored in the feed: file columns plus extract_date."""
    schema = SOURCE_SCHEMAS[table]
    if table in LOOKUP_TABLES:
        return schema
    return StructType(list(schema.fields) + [StructField(EXTRACT, DateType(), False)])


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _struct(
        ("date_id", DateType()),
        ("year", ShortType()),
        ("quarter", ShortType()),
        ("month", ShortType()),
        ("day", ShortType()),
        ("week", ShortType()),
        ("dow", ShortType()),
        required=("date_id", "year", "quarter", "month", "day", "week", "dow"),
    ),
    "dim_customer": _struct(
        ("customer_sk", IntegerType()),
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("zip_prefix", IntegerType()),
        ("city", StringType()),
        ("state", StringType()),
        required=("customer_sk", "customer_id"),
    ),
    "dim_seller": _struct(
        ("seller_sk", IntegerType()),
        ("seller_id", StringType()),
        ("zip_prefix", IntegerType()),
        ("city", StringType()),
        ("state", StringType()),
        required=("seller_sk", "seller_id"),
    ),
    "dim_product": _struct(
        ("product_sk", IntegerType()),
        ("product_id", StringType()),
        ("category_name", StringType()),
        ("category_name_en", StringType()),
        ("weight_g", IntegerType()),
        ("length_cm", IntegerType()),
        ("height_cm", IntegerType()),
        ("width_cm", IntegerType()),
        required=("product_sk", "product_id"),
    ),
    "fact_order_item": _struct(
        ("fact_id", LongType()),
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("customer_sk", IntegerType()),
        ("seller_sk", IntegerType()),
        ("product_sk", IntegerType()),
        ("purchase_date_id", DateType()),
        ("approved_date_id", DateType()),
        ("shipping_limit_date_id", DateType()),
        ("delivered_customer_date_id", DateType()),
        ("estimated_delivery_date_id", DateType()),
        ("order_status", StringType()),
        ("price", MONEY),
        ("freight_value", MONEY),
        required=("fact_id", "order_id", "order_item_id", "customer_sk", "seller_sk", "product_sk"),
    ),
    "fact_payment": _struct(
        ("payment_id", LongType()),
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
        ("purchase_date_id", DateType()),
        required=("payment_id", "order_id", "payment_sequential"),
    ),
}

# Warehouse tables in the order a load batch updates them: dimensions before facts.
WAREHOUSE_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "fact_order_item",
    "fact_payment",
)

# Natural keys of the source tables (the keys a staging batch must keep unique).
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
}

# The 27 valid Brazilian state codes (federative units), in the source's order.
BRAZIL_STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

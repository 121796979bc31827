"""A hand-sized two-batch feed with known answers, written as CSV extracts.

Every value here is made up for the tests. The first batch exercises NULLs,
an orphan item, an untranslated and a missing category, a zero price and
freight, a bad state code, a multi-line quoted review and a same-day late
delivery; the second batch re-sends a few rows with changes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from vitrine.schemas import EXTRACT_TABLES, SOURCE_SCHEMAS
from vitrine.sources.csv import read_extract_folders, read_typed_csv
from vitrine.sources.feed import Feed

FIRST = dt.date(2017, 3, 1)
SECOND = dt.date(2017, 4, 1)

FIRST_BATCH = {
    "raw_customers": [
        "c1,u1,01037,sao paulo,SP",
        "c2,u2,20000,,RJ",
        "c3,u3,30000,recife,sp",
        "c4,u4,40000,natal,",
    ],
    "raw_sellers": ["s1,1000,santos,SP", "s2,2000,lima,XX"],
    "raw_products": [
        "p1,casa,10,100,1,500,10,10,10",
        "p2,,,,,,,,",
        "p3,jogos,10,100,1,0,10,10,10",
    ],
    "raw_orders": [
        "o1,c1,delivered,2017-01-01 23:00:00,2017-01-02 08:00:00,2017-01-04 09:00:00,2017-01-10 14:00:00,2017-01-10 00:00:00",
        "o2,c2,delivered,2017-01-15 10:00:00,,,2017-01-18 09:00:00,2017-01-25 00:00:00",
        "o3,c3,delivered,2017-02-01 10:00:00,,,,2017-02-10 00:00:00",
        "o4,c4,canceled,2017-02-02 10:00:00,,,,2017-02-10 00:00:00",
    ],
    "raw_order_items": [
        "o1,1,p1,s1,2017-01-03 00:00:00,100.00,10.00",
        "o1,2,p3,s2,2017-01-03 00:00:00,50.00,0.00",
        "o2,1,p2,s1,2017-01-14 00:00:00,20.00,5.01",
        "o3,1,p1,s2,2017-02-03 00:00:00,30.00,",
        "o9,1,p1,s1,2017-03-01 00:00:00,0.00,1.00",
    ],
    "raw_payments": [
        "o1,1,credit_card,3,151.00",
        "o1,2,voucher,1,10.00",
        "o2,1,boleto,1,26.02",
        "o3,1,boleto,1,30.00",
        "o4,1,boleto,1,9.00",
    ],
    "raw_reviews": [
        'r1,o1,5,,"linha 1\nlinha ""2""",2017-01-11 00:00:00,2017-01-12 10:00:00',
    ],
}
TRANSLATION = ["casa,home"]

SECOND_BATCH = {
    "raw_customers": ["c1,u1,,campinas,", "c0,u0,5000,belem,PA"],
    "raw_sellers": ["s1,1000,santos,SP", "s2,2000,lima,XX"],
    "raw_products": ["p1,jogos,,,,,,,"],
    "raw_orders": ["o1,c1,canceled,2017-01-05 10:00:00,,,,"],
    "raw_order_items": ["o1,1,p1,s2,,,12.00", "o1,3,p2,s1,,5.00,1.00"],
    "raw_payments": ["o1,1,debit_card,1,12.00"],
    "raw_reviews": [],
}


def _write(path: str, header: list[str], lines: list[str]) -> None:
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-00000.csv", "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(line + "\n")


def write_extracts(root: str, batches: dict, translation: list[str] = TRANSLATION) -> None:
    """Write batches ({extract_date: {table: lines}}) as CSV extract folders under ``root``."""
    for e, tables in batches.items():
        for t in EXTRACT_TABLES:
            _write(f"{root}/{t}/extract_date={e.isoformat()}", SOURCE_SCHEMAS[t].fieldNames(), tables.get(t, []))
    _write(f"{root}/raw_category_translation", SOURCE_SCHEMAS["raw_category_translation"].fieldNames(), translation)


def feed_from_extracts(spark: SparkSession, root: str) -> Feed:
    tables = {t: read_extract_folders(spark, f"{root}/{t}", t) for t in EXTRACT_TABLES}
    tables["raw_category_translation"] = read_typed_csv(
        spark, f"{root}/raw_category_translation", SOURCE_SCHEMAS["raw_category_translation"], "lookup"
    )
    return Feed.from_tables(tables)


def handmade_feed(spark: SparkSession, root: str, second: bool = False, first_batch: dict | None = None) -> Feed:
    batches = {FIRST: first_batch or FIRST_BATCH}
    if second:
        batches[SECOND] = SECOND_BATCH
    write_extracts(root, batches)
    return feed_from_extracts(spark, root)

"""Strict CSV extracts: exact round trips of awkward text, and every malformed row rejected."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from vitrine.schemas import SOURCE_SCHEMAS
from vitrine.sources.csv import WRITE_OPTIONS, read_extract_folders, read_source_csv, read_typed_csv
from vitrine.sources.staging import Staging, load_extracts

REVIEW_COLUMNS = SOURCE_SCHEMAS["raw_reviews"].fieldNames()
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def _file(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_review_text_survives_a_write_and_read(spark, scratch):
    # Made-up review texts with the awkward characters a real export carries.
    texts = [
        'linha 1\r\nlinha "2", com vírgula',
        "",
        None,
        "  espaços nas pontas  ",
        "emoji 😀 e acentuação ção",
        "x" * 25_000,
    ]
    rows = [
        (f"r{i}", "o1", 5, None, t, dt.datetime(2021, 1, i + 1), None, dt.date(2021, 2, 1))
        for i, t in enumerate(texts)
    ]
    rows.append(rows[0])  # an identical repeated row stays twice
    schema = SOURCE_SCHEMAS["raw_reviews"].simpleString()[7:-1] + ",extract_date:date"
    df = spark.createDataFrame(rows, schema.replace(":", " "))
    df.write.options(**WRITE_OPTIONS).partitionBy("extract_date").csv(f"{scratch}/raw_reviews")
    back = read_extract_folders(spark, f"{scratch}/raw_reviews", "raw_reviews")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_header_names_are_ignored_and_columns_map_by_position(spark, scratch):
    path = _file(f"{scratch}/s.csv", "a,b,c,d\ns1,01037,santos,SP\n")
    row = read_source_csv(spark, path, "raw_sellers").first()
    assert (row.seller_id, row.seller_zip_code_prefix, row.seller_city, row.seller_state) == ("s1", 1037, "santos", "SP")


def test_quoted_empty_is_text_and_unquoted_empty_is_null(spark, scratch):
    path = _file(f"{scratch}/s.csv", 'h1,h2,h3,h4\ns1,1,"",\n')
    row = read_source_csv(spark, path, "raw_sellers").first()
    assert row.seller_city == "" and row.seller_state is None


@pytest.mark.parametrize(
    "line",
    [
        "o1,1,p1,s1,2017-01-03 00:00:00,1.00",  # short row
        "o1,1,p1,s1,2017-01-03 00:00:00,1.00,1.00,extra",  # long row
        "o1,one,p1,s1,2017-01-03 00:00:00,1.00,1.00",  # text in an int column
        'o1,1,p1,s1,2017-01-03 00:00:00,"1,5",1.00',  # decimal comma
        "o1,1,p1,s1,yesterday,1.00,1.00",  # unreadable time
        "o1,1,p1,s1,2017,1.00,1.00",  # only a year
        "o1,1,p1,s1,2017-03,1.00,1.00",  # only a month
        "o1,1,p1,s1,2017-03-04,1.00,1.00",  # no time of day
    ],
)
def test_malformed_rows_fail_the_read(spark, scratch, line):
    path = _file(f"{scratch}/i.csv", "h\n" + line + "\n")
    with pytest.raises(SPARK_ERRORS):
        read_source_csv(spark, path, "raw_order_items").write.mode("overwrite").parquet(f"{scratch}/out")


def test_malformed_row_fails_even_when_few_columns_are_read(spark, scratch):
    path = _file(f"{scratch}/i.csv", "h\no1,one,p1,s1,2017-01-03 00:00:00,1.00,1.00\n")
    with pytest.raises(SPARK_ERRORS):
        read_source_csv(spark, path, "raw_order_items").select("order_id").collect()


def test_missing_file_fails_before_staging_is_replaced(spark, scratch):
    from handmade import FIRST, FIRST_BATCH, write_extracts

    write_extracts(f"{scratch}/csv", {FIRST: FIRST_BATCH})
    staging = Staging(spark, f"{scratch}/staging")
    load_extracts(staging, f"{scratch}/csv", [FIRST])
    before = staging.row_counts()
    with pytest.raises(SPARK_ERRORS):
        load_extracts(staging, f"{scratch}/csv", [dt.date(2017, 9, 1)])
    assert staging.row_counts() == before


def test_typed_read_keeps_declared_types(spark, scratch):
    path = _file(f"{scratch}/p.csv", "h\no1,2,credit_card,3,151.00\n")
    df = read_typed_csv(spark, path, SOURCE_SCHEMAS["raw_payments"], "raw_payments")
    assert df.schema == SOURCE_SCHEMAS["raw_payments"]

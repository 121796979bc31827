"""The odd tables (NULL keys, repeats, conflicting rows): reports still measure, loads refuse."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from reference import assert_same_rows
from vitrine import queries
from vitrine.plans import warehouse as wh
from vitrine.plans.sql import reference_sql
from vitrine.sources.feed import Feed


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feed.from_parquet(spark, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["dq_uniqueness", "dq_validity", "dq_consistency", "dq_on_time_metric", "dq_lead_time_histogram",
     "check_duplicate_keys", "check_not_null", "merge_insert_missing", "surrogate_keys"],
)
def test_reports_measure_dirty_batches(spark, odd_dir, name):
    rows = getattr(queries, name)(spark, odd_dir).collect()
    assert rows


@pytest.mark.parametrize("name", ["warehouse_unloaded_rows", "dq_payment_gap_distribution", "review_score_by_delivery_delay", "extract_profile"])
def test_reports_on_dirty_batches_match_reference(spark, odd_dir, name):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), reference_sql()[name], odd_dir)


def test_uniqueness_counts_null_keys_as_surplus(spark, odd_dir, odd):
    got = {(r.extract_date, r.entity): r.duplicates for r in queries.dq_unique_keys(spark, odd_dir).collect()}
    nulls = odd.raw_orders.filter("order_id is null").groupBy("extract_date").count().collect()
    for r in nulls:
        assert got[(r.extract_date, "raw_orders.order_id")] >= r["count"]


def test_conflicting_batches_reject_the_dimension(odd):
    with pytest.raises(PySparkException):
        wh.build_dimension(wh.CUSTOMER, odd).collect()


def test_duplicate_report_flags_variants(spark, odd_dir):
    rows = queries.check_duplicate_keys(spark, odd_dir).collect()
    assert any(r.n_variants > 1 for r in rows)
    assert all(r.n_rows > 1 and r.key_1 is not None for r in rows)

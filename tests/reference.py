"""Compare Spark results with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from vitrine.schemas import SOURCE_TABLES


def duck_rows(sql: str, feed_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every source table registered as a view under its name."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    cur = con.execute(sql.replace("{feed}", feed_dir))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, feed_dir: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sql, feed_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize(spark_df.collect())
    want = normalize(expected)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)

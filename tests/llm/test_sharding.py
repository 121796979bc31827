"""Shards against their byte limit, with hot ids and texts above the limit."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from vitrine.llm import sharding


def test_only_oversized_buckets_split(spark):
    sizes = {0b000: 6, 0b001: 6, 0b010: 1, 0b100: 2, 0b111: 2}
    cells = spark.createDataFrame([("", c, n, 1) for c, n in sizes.items()], "shard string, cell long, bytes long, n long")
    got = {r.cell: (r.prefix, r.used) for r in sharding.split_buckets(cells, 3, 10).collect()}
    assert got == {0b000: (0b000, 3), 0b001: (0b001, 3), 0b010: (0b01, 2), 0b100: (1, 1), 0b111: (1, 1)}


def test_shards_equal_those_of_splitting_one_bucket_at_a_time(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 90)) for i in range(700)], "doc_id long, text string")
    hashes = docs.select("doc_id", F.length("text"), F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")).collect()
    want, todo = {}, [("", hashes)]
    while todo:
        prefix, rows = todo.pop()
        if sum(n for _, n, _ in rows) <= 2_000:
            want.update({i: prefix for i, _, _ in rows})
        else:
            todo += [(prefix + bit, [r for r in rows if r[2][len(prefix)] == bit]) for bit in "01"]
    assert {r.doc_id: r.shard for r in sharding.assign_shards(docs, limit=2_000).collect()} == want
    assert len({len(p) for p in want.values()}) > 1


def test_every_shard_fits_and_no_row_is_lost(spark):
    rows = [(i, "é" * (i % 50)) for i in range(400)]
    rows += [(7, "same row")] * 300 + [(9_001, "x" * 5_000), (None, "n" * 30), (5, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, shard string")
    got = sharding.assign_shards(docs, limit=1_000).collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in got) == sorted((str(i), len((t or "").encode())) for i, t in rows)
    total, count = defaultdict(int), defaultdict(int)
    for r in got:
        total[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert all(total[r.shard] == r.shard_bytes for r in got)
    assert [n for s, n in total.items() if n > 1_000] == [5_000]
    assert sharding.assign_shards(docs.filter(F.lit(False))).count() == 0
    assert {r.shard for r in sharding.assign_shards(docs.limit(3)).collect()} == {"all"}

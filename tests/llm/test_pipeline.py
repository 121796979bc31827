"""The corpus pipeline on the small documents table and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "12", "xx", "s", 2), (None, "the and of", "en", "s", 3)], docs.schema)
    docs = docs.unionByName(odd)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == odd.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert docs.filter("doc_id in (-1, -2)").count() == 0
    assert docs.filter(F.col("text").contains("@example")).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.filter("round_trip").count() == tokens.count() == sizes[-1]


def test_a_rejected_row_takes_no_other_row_with_its_id_along(spark, tmp_path):
    # Made-up texts; ids are missing or used twice.
    item = "which river runs through the old town and under all nine of its bridges"
    other = "the baker opens the shop at six and sells warm bread to the people of the street"
    third = "a long letter from the coast tells of storms and of the boats that came home late"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(n, t, "en", "s", 0) for n in (None, 7) for t in (None, item, other, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)

    def left(stage):
        return sorted((str(r.doc_id), str(r.text)) for r in stages[stage](spark, docs, str(tmp_path)).collect())

    every = {(str(r[0]), str(r[1])) for r in rows}
    assert left("language") == sorted(r for r in every if r[1] != "None")
    assert left("near_duplicates") == sorted(every)
    assert left("benchmarks") == sorted(r for r in every if r[1] != item)

"""Prepare a text corpus for training: five stages, each stored before the next one reads it.

Every stage takes (spark, docs, data folder) and returns the documents it
keeps, with all their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language, privacy, sentencepiece, simhash
from vitrine.llm.tables import row_key, stored, use_text_batches

# A text is rejected if its likeliest language has less than this mean probability.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    use_text_batches(spark)
    found = language.predict(docs.withColumn("__row", row_key()), language.fit(docs), id_col="__row")
    bad = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    # Stored first: the few rejected rows then need no shuffle of the texts.
    rejected = stored(found.filter(bad).select(F.col("doc_id").alias("__rejected")).distinct(), "rejected")
    return docs.join(rejected, row_key() == F.col("__rejected"), "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_text_batches(spark)
    return simhash.keep_one_per_group(docs, words=4, radius=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    use_text_batches(spark)
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text masked."""
    use_text_batches(spark)
    return privacy.remove_personal_data(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    use_text_batches(spark)
    return sentencepiece.encode_documents(docs, sentencepiece.read_model())


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

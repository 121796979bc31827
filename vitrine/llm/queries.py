"""Ready-to-run jobs over a data folder: one function per operator, taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    alignment,
    decontamination,
    language,
    licenses,
    privacy,
    sentencepiece,
    sharding,
    simhash,
    suffix_arrays,
    toxicity,
    warc,
    weighted_sampling,
)
from vitrine.llm.tables import stored, use_text_batches, work_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    use_text_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Weighted-sampling fingerprint of every document, of its edited text, and their likeness."""
    return weighted_sampling.fingerprint_with_edits(_documents(spark, root))


def converted_pages(archives: DataFrame) -> DataFrame:
    """Convert ARC files of pages to WARC files, read those back and describe every page's record.

    Each archived response names its page in the HTTP header X-Page-Id.
    """
    spark = archives.sparkSession
    records = warc.convert_arc(archives).filter(F.col("warc_type") == "response")
    page = F.expr("try_cast(nullif(regexp_extract({}, '(?i)X-Page-Id: *([0-9-]+)', 1), '') as bigint)".format("cast(http_header as string)"))
    path = work_path(spark, "warc")
    warc.write_warc(warc.mark_revisits(records, page), path)
    found = stored(
        warc.read_warc(spark, path, payloads=False).select(
            page.alias("page_id"), "payload_bytes", "payload_digest",
            F.col("warc_type").alias("record_type"), "record_id", F.col("refers_to").alias("original"),
        ),
        "records",
    )
    referred = found.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("refers_to")
    )
    return found.join(referred, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def held_out() -> Column:
    """A fifth of the documents by their id, which models don't learn from; a null id is held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_documents(spark, root), words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, root)
    found = language.predict(docs, language.fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat 100-byte strings from earlier in the corpus, and what is left."""
    return suffix_arrays.remove_repeats(_documents(spark, root)).drop("kept")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that would disclose it."""
    return privacy.find_personal_data(_documents(spark, root)).drop("row_key")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(_documents(spark, root))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return sentencepiece.encode_documents(_documents(spark, root), sentencepiece.read_model())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontamination.contaminated(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document under the default byte limit."""
    return sharding.assign_shards(_documents(spark, root))


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the documents is held out from learning."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    found = toxicity.score_texts(docs, toxicity.fit(docs, labels.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    found = alignment.align_documents(_documents(spark, root), *alignment.read_tokenizers(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")

"""Stream the extract tables into a landing zone, exactly once, by extract.

Each extract table is read with ``readStream`` under its declared schema (never
inferred). Every micro-batch is written under
``<landing>/<table>/extract_date=<E>/batch=<id>`` with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own files
instead of adding rows: the store holds each source row exactly once. Progress
lives in the query's checkpoint folder, so a stopped job resumes where it
stopped. Rows are never dropped for being late; an extract's folder simply
gains another batch.

After landing a micro-batch, an optional callback receives the table name and
the extract dates the batch touched, which is how downstream state (metrics,
warehouse loads) follows the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vitrine.schemas import EXTRACT, EXTRACT_TABLES, feed_schema

BATCH = "batch"
# Input of one micro-batch: many small files go together, and a large backlog goes in several steps.
BATCH_BYTES = 1 << 30

OnLanded = Callable[[str, list], None]


def source_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """A streaming read of a table's Parquet files in ``folder`` with its declared schema.

    ``file_glob`` picks the table's files when the folder holds other tables too.
    """
    reader = spark.readStream.schema(feed_schema(table)).option("maxBytesPerTrigger", batch_bytes)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def landing_schema(table: str) -> StructType:
    return StructType(list(feed_schema(table).fields) + [StructField(BATCH, IntegerType())])


def read_landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Every landed row of a table (the batch folder column dropped)."""
    path = f"{landing}/{table}"
    return (
        spark.read.schema(landing_schema(table))
        .option("basePath", path)
        .parquet(path)
        .drop(BATCH)
    )


def land_table(
    spark: SparkSession,
    source_folder: str,
    table: str,
    landing: str,
    checkpoints: str,
    on_landed: OnLanded | None = None,
    file_glob: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run the table's stream until the input available now is consumed."""

    def land(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EXTRACT, BATCH)
            .parquet(f"{landing}/{table}")
        )
        if on_landed is not None:
            # The touched extracts: one small row per extract date in the micro-batch.
            touched = [r[0] for r in batch.select(EXTRACT).distinct().collect()]
            on_landed(table, touched)

    query = (
        source_stream(spark, source_folder, table, file_glob, batch_bytes)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{checkpoints}/{table}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_source(spark: SparkSession, feed_root: str, table: str) -> tuple[str, str | None]:
    """(folder to stream, file pattern) of a table that is a folder of part files or a single file.

    Raises if the table is missing or has no file yet, as its stream would stay empty unnoticed.
    """
    path = f"{feed_root}/{table}.parquet"
    files = spark.read.schema(feed_schema(table)).parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"{path} holds no Parquet file")
    # A single file can't be streamed by its own path, only by its folder and name.
    single = len(files) == 1 and files[0].endswith(f"/{table}.parquet")
    return (feed_root, f"{table}.parquet") if single else (path, None)


def land_all(
    spark: SparkSession,
    feed_root: str,
    landing: str,
    checkpoints: str,
    tables: Iterable[str] = EXTRACT_TABLES,
    on_landed: OnLanded | None = None,
    together: bool = False,
) -> None:
    """Land every extract table's stream, one table after another or all ``together``.

    Together, ``on_landed`` is called from several threads, and must not read
    landed rows, as other tables may be writing theirs.
    """
    sources = {t: feed_source(spark, feed_root, t) for t in tables}

    def land(table: str) -> None:
        folder, glob = sources[table]
        land_table(spark, folder, table, landing, checkpoints, on_landed, file_glob=glob)

    with ThreadPoolExecutor(max_workers=len(sources) if together else 1) as pool:
        for f in [pool.submit(land, t) for t in sources]:
            f.result()


def landed_counts(spark: SparkSession, landing: str, tables: Iterable[str] = EXTRACT_TABLES) -> DataFrame:
    """Stored rows per (table_name, extract_date)."""
    parts = [
        read_landed(spark, landing, t).groupBy(EXTRACT).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), EXTRACT, "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", EXTRACT)

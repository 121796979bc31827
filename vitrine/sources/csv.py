"""Strict CSV extracts: read by column position into declared types, write reports.

The source files are UTF-8 CSV with one header row. Fields holding commas,
quotes or line breaks are quoted, with inner quotes doubled. An unquoted empty
field is NULL and a quoted empty field ``""`` is the empty string.

Reading is strict. Every column is first read as text (so the parser cannot
silently drop a decimal comma), then cast to its declared type; a value that
does not cast, a short or a long row fails the whole read. The check is a
filter over all columns, so column pruning downstream cannot skip it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from vitrine.functions.guards import fail_when
from vitrine.schemas import EXTRACT, SOURCE_SCHEMAS

# A NULL marker that never occurs in the data, so that a quoted "" stays an empty string.
_NULL_SENTINEL = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NULL_SENTINEL,
    "encoding": "UTF-8",
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Spaces are data: keep them (the writer trims them unless told not to).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read a CSV file (or folder of part files) by position into ``schema``.

    The header row is skipped without being checked. Raises on a missing path
    when the DataFrame is created, and at execution on any malformed row.
    """
    text = spark.read.schema(_text_schema(schema)).options(**READ_OPTIONS).csv(path)
    return _typed(text, schema, what)


def _typed(text: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Cast text columns to ``schema``, failing on any value that does not fit."""
    keep = [c for c in text.columns if c not in schema.fieldNames()]
    typed = [
        F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)
        for f in schema.fields
    ]
    bad_values = [
        F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        for f in schema.fields
        if not isinstance(f.dataType, StringType)
    ]
    # The cast fills up a partial time such as "2017"; a whole one is asked for.
    bad_values += [
        ~F.col(f.name).rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?$")
        for f in schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    ]
    if bad_values:
        broken = reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in bad_values])
        message = F.concat(
            F.lit(f"{what}: value does not fit its declared type in row: "),
            F.concat_ws(",", *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields]),
        )
        text = fail_when(text, broken, message)
    return text.select(*[c.alias(f.name) for c, f in zip(typed, schema.fields)], *keep)


def read_extract_folders(spark: SparkSession, table_root: str, table: str) -> DataFrame:
    """Read every extract of one table at once from ``<table_root>/extract_date=<E>/``.

    One scan over all extract folders; the folder name supplies extract_date.
    """
    schema = SOURCE_SCHEMAS[table]
    text_schema = StructType(list(_text_schema(schema).fields) + [StructField(EXTRACT, DateType())])
    text = (
        spark.read.schema(text_schema)
        .options(**READ_OPTIONS)
        .option("basePath", table_root)
        .csv(table_root)
    )
    return _typed(text, schema, table).withColumn(EXTRACT, F.col(EXTRACT))


def read_source_csv(spark: SparkSession, path: str, table: str, extract_date=None) -> DataFrame:
    """Read one source table's file; ``extract_date`` tags the rows with their extract."""
    df = read_typed_csv(spark, path, SOURCE_SCHEMAS[table], table)
    if extract_date is not None:
        df = df.withColumn(EXTRACT, F.lit(extract_date).cast("date"))
    return df


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing whatever the path held.

    ``single_file`` gathers a small report into one part file; large outputs
    keep their partitioning and are written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by ``write_csv``."""
    opts = dict(READ_OPTIONS)
    opts["nullValue"] = ""
    return spark.read.schema(schema).options(**opts).csv(path)

"""Quality reports saved as CSV files, plus the lead-time histogram table.

Six reports become six CSV outputs named after them (``completeness.csv`` and
so on), each with one header line, fields quoted only when they hold commas or
quotes, NULL as an empty field and no index column. Each output replaces any
earlier one of the same name. The five small reports are gathered into a single
part file; the per-order lead times keep their partitioning and are written in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.sources.csv import read_csv_report, write_csv

REPORT_FILES = {
    "completeness": "completeness.csv",
    "uniqueness": "uniqueness.csv",
    "validity": "validity.csv",
    "consistency": "consistency.csv",
    "timeliness_ontime": "timeliness_ontime.csv",
    "timeliness_leadtime": "timeliness_leadtime.csv",
}
LARGE_REPORTS = ("timeliness_leadtime",)


def export_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the six reports; returns (file_name, header, row_count) read back from the files."""
    rows = []
    spark = None
    for name, file_name in REPORT_FILES.items():
        df = reports[name]
        spark = df.sparkSession
        path = f"{out_dir}/{file_name}"
        write_csv(df, path, single_file=name not in LARGE_REPORTS)
        header = spark.read.text(path).first()
        written = read_csv_report(spark, path, df.schema).count()
        rows.append((file_name, None if header is None else header[0], written))
    return spark.createDataFrame(rows, "file_name string, header string, row_count bigint").orderBy("file_name")


def saved_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """The reports as ``export_reports`` wrote them, so that what follows does not compute them again."""
    return {
        name: read_csv_report(reports[name].sparkSession, f"{out_dir}/{file_name}", reports[name].schema)
        for name, file_name in REPORT_FILES.items()
    }


def save_histogram(hist: DataFrame, path: str) -> None:
    """Keep the lead-time histogram as a Parquet table (the chart, as data)."""
    hist.write.mode("overwrite").parquet(path)

"""Jobs over raw CSV exports: scanning, header checks, preprocessing and sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.operators import cleaning, labels
from flowforest.schema import CSV_IDENTIFIER_COLUMNS, CSV_LABEL_COL, EXPORT_PREFIX
from flowforest.sources import csv_files, csv_lines, export_files
from flowforest.sources.tables import read_table, shared_dir

CSV_LINES = "flow_csv_lines"


def csv_lines_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CSV_LINES)


def csv_scan(spark: SparkSession, root: str, malformed_dir: str | None = None) -> DataFrame:
    """All raw export files read as one typed flow table, columns matched by header name.

    Malformed lines are set aside as the table ``malformed_dir``, by default in a new shared folder.
    """
    rows, malformed = csv_lines.scan_lines(csv_lines_table(spark, root))
    malformed.write.parquet(malformed_dir or shared_dir(spark, "malformed_lines"))
    return rows


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    _, bad = csv_lines.scan_lines(csv_lines_table(spark, root))
    return bad


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: header and body shape problems."""
    return csv_lines.header_check(csv_lines_table(spark, root))


def trim_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Every export file's header names with outer white space removed."""
    return csv_lines.trim_column_names(csv_lines_table(spark, root))


def edition_of(file_name) -> F.Column:
    """Edition of an export file: the folder after 'exports/'."""
    prefix = EXPORT_PREFIX.replace("/", r"\/")
    return F.regexp_extract(file_name, rf"{prefix}([^/]+)/", 1)


def filter_scanned(rows: DataFrame) -> DataFrame:
    """Row-wise cleaning of scanned export rows: identifiers and line positions go,
    infinities become null, incomplete rows and excluded attempts go."""
    out = rows.withColumn("dataset", edition_of(F.col("file_name")))
    out = out.select("dataset", *[n for n in rows.columns if n not in ("file_name", "line_no")])
    return cleaning.row_filters(out, CSV_LABEL_COL, CSV_IDENTIFIER_COLUMNS)


def clean_scanned(rows: DataFrame) -> DataFrame:
    """``filter_scanned``, then equal rows kept once."""
    return filter_scanned(rows).dropDuplicates()


def preprocess_exports(lines: DataFrame, out_dir: str) -> DataFrame:
    """Scan, clean and encode raw export lines; write the processed table as
    headered CSV (replacing earlier output), the label dictionary and the
    malformed lines under ``out_dir``; return the processed table as read back."""
    spark = lines.sparkSession
    rows, malformed = csv_lines.scan_lines(lines)
    filtered = filter_scanned(rows)
    clean = filtered.dropDuplicates()
    # The dictionary is bounded by the number of classes: computed once, kept on the driver.
    found = labels.label_dictionary(filtered, CSV_LABEL_COL).select("dataset", CSV_LABEL_COL, "GT")
    kept = found.limit(labels.MAX_INLINE_LABELS + 1).collect()
    dictionary = found if len(kept) > labels.MAX_INLINE_LABELS else spark.createDataFrame(kept, found.schema)
    encoded = labels.encode_labels(clean, dictionary, CSV_LABEL_COL)
    table = os.path.join(out_dir, "processed")
    csv_files.write_csv_table(encoded, table)
    dictionary.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "label_dictionary"))
    malformed.write.mode("overwrite").parquet(os.path.join(out_dir, "malformed"))
    return csv_files.read_csv_table(spark, table)


def preprocess_folder(spark: SparkSession, export_root: str, out_dir: str) -> DataFrame:
    """Raw export files under ``export_root`` ('exports/<dataset>/*.csv') to the processed table in ``out_dir``."""
    return preprocess_exports(export_files.read_export_lines(spark, export_root), out_dir)


def preprocess_flows(spark: SparkSession, root: str) -> DataFrame:
    """Raw exports to the processed flow table, written to a shared folder and read back."""
    return preprocess_exports(csv_lines_table(spark, root), shared_dir(spark, "preprocess_flows"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """The processed table written twice as headered CSV into one folder, then read back."""
    processed = preprocess_flows(spark, root)
    path = shared_dir(spark, "csv_sink")
    csv_files.write_csv_table(processed, path)
    csv_files.write_csv_table(processed, path)
    return csv_files.read_csv_table(spark, path)

"""Incremental merge of newly arrived export files into the processed flow table.

The table is a folder of commits. Each commit holds the new distinct cleaned
rows it added (without class codes), the names of the files it merged and the
label dictionary of the whole table after it. A merge writes all of that into
a fresh commit folder and, last, a small 'committed' marker holding its
sequence number; readers ignore folders without a marker, so a failed merge
leaves nothing visible and is simply run again. Everything goes through Spark
readers and writers, so any filesystem the cluster writes to works. Rows are
stored sorted by edition, so a merge compares new rows only with the stored
rows of the editions it touches (other editions' row groups are skipped). One merge runs at a time per table. Class codes are not stored with the rows:
readers apply the latest dictionary, so when a new label appears every
edition is recoded by writing one small dictionary, never by rewriting rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.operators import labels
from flowforest.plans.csv_jobs import clean_scanned
from flowforest.schema import CSV_LABEL_COL, DATASET_COL
from flowforest.sources import csv_lines

COMMITS = "commits"
MARKER = "committed"


def _commit_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed commit folders in sequence order."""
    pattern = os.path.join(table_dir, COMMITS, "*", MARKER)
    try:
        marks = spark.read.text(pattern).select(F.col("value").cast("int").alias("seq"),
                                                F.col("_metadata.file_path").alias("path")).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    by_seq = sorted({(r["seq"], r["path"].rsplit("/" + MARKER + "/", 1)[0]) for r in marks})
    return [path for _, path in by_seq]


def _read_all(spark: SparkSession, dirs: list[str], part: str) -> DataFrame | None:
    paths = [os.path.join(d, part) for d in dirs]
    return spark.read.parquet(*paths) if paths else None


def _stored_rows(spark: SparkSession, dirs: list[str], columns: list[str], editions=None) -> DataFrame | None:
    """Committed rows, optionally only some editions: rows are stored sorted by
    edition, so the pushed-down filter skips other editions' row groups."""
    if not dirs:
        return None
    schema = spark.read.parquet(os.path.join(dirs[0], "candidates")).schema
    rows = spark.read.schema(schema).parquet(*[os.path.join(d, "rows") for d in dirs])
    if editions is not None:
        rows = rows.filter(F.col(DATASET_COL).isin(list(editions)))
    return rows.select(*columns)


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Names of every file merged so far."""
    return _read_all(spark, _commit_dirs(spark, table_dir), "files")


def merge_exports(lines: DataFrame, table_dir: str) -> str | None:
    """Merge the export files held in ``lines`` into the table; files merged
    before are skipped. Returns the new commit folder, or None when nothing new arrived."""
    spark = lines.sparkSession
    commits = _commit_dirs(spark, table_dir)
    done = _read_all(spark, commits, "files")
    if done is not None:
        lines = lines.join(done.select("file_name"), "file_name", "left_anti")
    files = lines.select("file_name").distinct()
    if files.limit(1).count() == 0:
        return None
    rows, malformed = csv_lines.scan_lines(lines)
    target = os.path.join(table_dir, COMMITS, uuid.uuid4().hex)
    # Cleaned rows are written first, so the comparison with stored rows joins two plain scans.
    clean_scanned(rows).write.parquet(os.path.join(target, "candidates"))
    fresh = spark.read.parquet(os.path.join(target, "candidates"))
    columns = fresh.columns
    editions = [r[0] for r in fresh.select(DATASET_COL).distinct().collect()]
    stored = _stored_rows(spark, commits, columns, editions)
    if stored is not None:
        fresh = fresh.join(stored, columns, "left_anti")
    fresh.sortWithinPartitions(DATASET_COL).write.parquet(os.path.join(target, "rows"))
    files.write.parquet(os.path.join(target, "files"))
    malformed.write.parquet(os.path.join(target, "malformed"))
    everything = _stored_rows(spark, commits + [target], columns)
    labels.label_dictionary(everything, CSV_LABEL_COL).write.parquet(os.path.join(target, "dictionary"))
    marker = spark.createDataFrame([(str(len(commits) + 1),)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(os.path.join(target, MARKER))
    return target


def read_processed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The processed table: every committed row with its class code from the latest dictionary."""
    commits = _commit_dirs(spark, table_dir)
    if not commits:
        raise FileNotFoundError(f"no commits under {table_dir}")
    columns = spark.read.parquet(os.path.join(commits[0], "candidates")).columns
    rows = _stored_rows(spark, commits, columns)
    dictionary = spark.read.parquet(os.path.join(commits[-1], "dictionary"))
    return labels.encode_labels(rows, dictionary, CSV_LABEL_COL)


def label_dictionary_of(spark: SparkSession, table_dir: str) -> DataFrame:
    commits = _commit_dirs(spark, table_dir)
    return spark.read.parquet(os.path.join(commits[-1], "dictionary")).select(DATASET_COL, CSV_LABEL_COL, "GT")

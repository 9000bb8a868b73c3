"""Raw CSV export files on storage, read as a table of numbered text lines.

Spark's text reader splits large files into blocks and packs small files
together, and it does not number lines. Each line gets a position tag right
after the scan (consecutive within a block); per block, the first tag and the
line count are aggregated, and a running sum of counts over a file's blocks
(a window over one row per block) gives each block's first line number. So
line numbers are exact without ever gathering a file into one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def read_export_lines(spark: SparkSession, root: str, pattern: str = "exports/*/*.csv") -> DataFrame:
    """(file_name, line_no, line) for every line of the files under ``root``
    matching ``pattern``; file_name is relative to ``root`` and line_no is 1-based."""
    base = _strip_scheme(root)
    raw = spark.read.text(f"{root.rstrip('/')}/{pattern}").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(blocks, ["_path", "_block"])
    path = F.regexp_replace(F.col("_path"), r"^file:(//)?", "")
    relative = F.when(path.startswith(base + "/"), F.substring(path, len(base) + 2, 1 << 30))
    return numbered.select(
        F.coalesce(relative, path).alias("file_name"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )

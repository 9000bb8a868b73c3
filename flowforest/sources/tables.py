"""Reading the flow tables from a folder of Parquet files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that write tables, models or streaming checkpoints put them here so
    that every executor sees the same files. The folder is not created; writers
    create it. Raises when the session names no shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return os.path.join(root, *parts, uuid.uuid4().hex)

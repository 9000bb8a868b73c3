"""Streaming jobs over flow records arriving as files in a landing folder.

Both jobs read the landing folder as a file stream (files are taken oldest
first, one or more per micro-batch) and write each micro-batch's changes into its own
folder of the output table, named by batch id. A batch replayed after a
restart rewrites the same folder, and the checkpoint records which batches
are committed, so a restart neither loses nor repeats rows. Readers fold the
change folders into the current table.

* ``start_clean_stream``: the cleaning of the batch job applied to everything
  received so far. Each batch is cleaned and deduplicated by itself; copies
  that arrived in different batches meet when the table is read, where the
  least record id wins. A flow may repeat at any time, so a stream that
  remembered flows could never forget one. This one keeps no state at all:
  its memory doesn't grow, and late rows are never dropped.
* ``start_hourly_counts``: distinct record ids per edition, hour of flow start
  and label; a late row updates its own window however late it arrives. Its
  state holds the record ids seen and the counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowforest.functions.columns import c
from flowforest.operators import cleaning
from flowforest.schema import DATASET_COL, ID_COL, LABEL_COL

BATCH_PREFIX = "batch="


def _writer(table_dir: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH_PREFIX}{batch_id:012d}"))

    return write


def _source(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_clean_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       schema: StructType, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start cleaning the landing folder's flow records into ``table_dir``."""
    arriving = _source(spark, landing_dir, schema, files_per_batch)
    writer = (arriving.writeStream.foreachBatch(_writer(table_dir, cleaning.clean_flow_table))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(os.path.join(table_dir, f"{BATCH_PREFIX}*"))


def read_clean_table(spark: SparkSession, table_dir: str, id_col: str = ID_COL) -> DataFrame:
    """The cleaned table so far: each distinct flow once with its least record id."""
    return cleaning.drop_duplicate_rows(_batches(spark, table_dir).drop("batch"), id_col)


def hour_of(ts_col: str = "ts"):
    """Start of the hour holding ``ts`` (kept in the column's own timestamp type)."""
    return F.window(c(ts_col), "1 hour").getField("start")


def hourly_counts_frame(stream: DataFrame, id_col: str = ID_COL) -> DataFrame:
    rows = stream.filter(F.col("ts").isNotNull()).dropDuplicates([id_col])
    return rows.groupBy(c(DATASET_COL), hour_of().alias("window_start"), c(LABEL_COL)).agg(
        F.count(F.lit(1)).alias("flows"))


def start_hourly_counts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        schema: StructType, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start counting distinct arriving flows per edition, hour and label into ``table_dir``."""
    counts = hourly_counts_frame(_source(spark, landing_dir, schema, files_per_batch))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_writer(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current count per edition, hour and label: the latest (largest) count written."""
    changes = _batches(spark, table_dir)
    return changes.groupBy(DATASET_COL, "window_start", LABEL_COL).agg(F.max("flows").alias("flows"))

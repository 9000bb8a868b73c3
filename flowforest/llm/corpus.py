"""What the text operators share: reading the corpus, stable folds, word and letter rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowforest.sources.tables import read_table

#: A word is a run of characters other than the space and the ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Text that a Python worker handles at once; a single longer text is handled alone.
SLICE_BYTES = 24_000_000

#: Ids sent to every executor at most, about 100 MB there; with more of them both sides are shuffled.
BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold_of(id_col: str, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1: CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_ids(rows: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """The rows whose id is in ``ids``, without moving long rows where the counted ids are few enough."""
    ids = ids.select(id_col).distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_semi")


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``_key``: the id, or for a row without one a number from 2**62 on that its text gives.

    So rows without an id can be joined, and count as one document only where their texts are equal.
    """
    by_text = F.shiftrightunsigned(F.xxhash64(text_col), 2) + F.lit(1 << 62)
    kind = "long" if isinstance(docs.schema[id_col].dataType, IntegralType) else "string"
    return docs.withColumn("_key", F.coalesce(F.col(id_col).cast(kind), by_text.cast(kind)))


def text_slices(batch: pa.RecordBatch, text_column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each slice holds at most ``most`` bytes of text, or one row."""
    texts = batch.column(text_column)
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held + size > most and row > start:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)

"""Reusable column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quote(name: str) -> str:
    """Back-quote a column name so names with spaces, dots or ticks resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    return F.col(quote(name))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def any_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def is_infinite(col: Column) -> Column:
    return col.isin(float("inf"), float("-inf"))


def hash_fraction_bucket(id_col: Column, seed: int) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<id>'), in [0, 2^32).

    A row's bucket depends only on its id and the seed, never on partitioning,
    so a split built on it is reproducible on any cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")

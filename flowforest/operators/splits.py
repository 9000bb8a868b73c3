"""Train/test splits, hold-out of whole classes, and ordered samples.

The random split hashes each row's id with a seed, so a row's side depends on
nothing but its id: it is the same on any partitioning, on a retried task and
on a re-read table. The class hold-out is two filters over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforest.functions.columns import c, hash_fraction_bucket
from flowforest.schema import CODE_COL, DATASET_COL, HOLDOUT_CODES, HOLDOUT_KEYWORD, ID_COL, SPLIT_SEED, TRAIN_RATIO

TWO_32 = 2 ** 32


def split_side(id_col: str = ID_COL, seed: int = SPLIT_SEED, ratio: float = TRAIN_RATIO):
    """Column with 'train' or 'test' for each row, from its hashed id."""
    bucket = hash_fraction_bucket(c(id_col), seed)
    return F.when(bucket < F.lit(ratio * TWO_32), F.lit("train")).otherwise(F.lit("test"))


def with_split_side(
    df: DataFrame, seed: int = SPLIT_SEED, ratio: float = TRAIN_RATIO, id_col: str = ID_COL,
    side_col: str = "side",
) -> DataFrame:
    return df.withColumn(side_col, split_side(id_col, seed, ratio))


def random_split(
    df: DataFrame, seed: int = SPLIT_SEED, ratio: float = TRAIN_RATIO, id_col: str = ID_COL
) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows whose hashed id falls below ``ratio`` train."""
    side = split_side(id_col, seed, ratio)
    return df.filter(side == "train"), df.filter(side == "test")


def isolate_classes(df: DataFrame, codes=HOLDOUT_CODES, code_col: str = CODE_COL) -> DataFrame:
    """Every row of the listed classes, every copy kept."""
    return df.filter(c(code_col).isin(list(codes)))


def holdout_remainder(df: DataFrame, codes=HOLDOUT_CODES, code_col: str = CODE_COL) -> DataFrame:
    """Every row not of the listed classes: the input minus the isolated rows."""
    return df.filter(~F.coalesce(c(code_col).isin(list(codes)), F.lit(False)))


def split_dataset(
    df: DataFrame,
    keyword: str | None = None,
    codes=HOLDOUT_CODES,
    seed: int = SPLIT_SEED,
    ratio: float = TRAIN_RATIO,
    id_col: str = ID_COL,
    code_col: str = CODE_COL,
) -> tuple[DataFrame, DataFrame]:
    """(train, test) chosen by keyword: the hold-out split for 'pbp' exactly,
    the random split for anything else, empty or missing."""
    if keyword == HOLDOUT_KEYWORD:
        return holdout_remainder(df, codes, code_col), isolate_classes(df, codes, code_col)
    return random_split(df, seed, ratio, id_col)


def split_mode_sides(
    df: DataFrame,
    keyword: str | None,
    codes=HOLDOUT_CODES,
    seed: int = SPLIT_SEED,
    ratio: float = TRAIN_RATIO,
    id_col: str = ID_COL,
    code_col: str = CODE_COL,
) -> DataFrame:
    """The rows of ``df`` tagged with the mode the keyword selects and each row's side."""
    if keyword == HOLDOUT_KEYWORD:
        side = F.when(F.coalesce(c(code_col).isin(list(codes)), F.lit(False)), "test").otherwise("train")
        mode = HOLDOUT_KEYWORD
    else:
        side = split_side(id_col, seed, ratio)
        mode = "random"
    return df.withColumn("mode", F.lit(mode)).withColumn("side", side)


def class_counts(
    df: DataFrame,
    codes=(7, 10, 11),
    code_col: str = CODE_COL,
    partition_col: str = DATASET_COL,
) -> DataFrame:
    """Per edition of ``df``, the rows of each listed code (0 when absent) and their total, in one aggregation."""
    counts = [F.count(F.when(c(code_col) == k, 1)).alias(f"n_{k}") for k in codes]
    total = F.count(F.when(c(code_col).isin(list(codes)), 1)).alias("isolated_total")
    return df.groupBy(c(partition_col)).agg(*counts, total)


def _nth_smallest(ids: DataFrame, n: int) -> tuple[int, int, int]:
    """The n-th smallest of more than ``n`` whole numbers, how many of its copies
    are among the first ``n``, and how many copies there are.

    Each pass counts the numbers by their leading bits and goes on with the one
    range that holds the n-th. So nothing is sorted, at most 65,537 counts reach
    the process that started the job, and 64-bit numbers take four passes at most.
    """
    (name,) = ids.columns
    low, high = ids.agg(F.min(c(name)), F.max(c(name))).first()
    while True:
        shift = max((high - low).bit_length() - 16, 0)
        inside = ids.filter(c(name).between(low, high))
        ranges = inside.groupBy(F.shiftright(c(name), shift).alias("prefix")).count().collect()
        for prefix, count in sorted(tuple(r) for r in ranges):
            if n <= count:
                break
            n -= count
        if shift == 0:
            return prefix, n, count
        low, high = max(low, prefix << shift), min(high, ((prefix + 1) << shift) - 1)


def smallest_by(df: DataFrame, n: int, id_col: str = ID_COL) -> DataFrame:
    """The ``n`` rows with the smallest ``id_col``, a whole number (all rows when fewer).

    A top-n sort would ship up to n rows from every partition to one task.
    Here the ids alone are written once and counted by ranges until the n-th is
    known; the rows are then a plain filter. Of rows that share the n-th id, any
    that fit are taken. Rows without an id have no place in the order and are left out.
    """
    df = df.filter(c(id_col).isNotNull())
    ids = df.select(c(id_col).cast("long").alias("id")).checkpoint()
    if ids.count() <= n:
        return df
    if n <= 0:
        return df.limit(0)
    cut, taken, copies = _nth_smallest(ids, n)
    if taken == copies:
        return df.filter(c(id_col) <= F.lit(cut))
    return df.filter(c(id_col) < F.lit(cut)).unionByName(df.filter(c(id_col) == F.lit(cut)).limit(taken))


def head_sample(df: DataFrame, n: int = 100_000, id_col: str = ID_COL) -> DataFrame:
    """The first ``n`` rows by id: a reproducible working set."""
    return smallest_by(df, n, id_col)

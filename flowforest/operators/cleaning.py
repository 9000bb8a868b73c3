"""Cleaning raw flow records into distinct, complete, finite flows.

The steps run in a fixed order, and the order matters: identifiers go first so
that flows differing only in an identifier count as duplicates, and a null in
an identifier never removes a row. Every step is a projection or filter except
deduplication, which is one partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.functions.columns import any_of, c, double_columns, is_infinite
from flowforest.schema import (
    ATTEMPTED_CLASSES,
    ATTEMPTED_SUFFIX,
    ID_COL,
    IDENTIFIER_COLUMNS,
    LABEL_COL,
)

#: Flows whose copies are found by a broadcast join, at most: a few megabytes.
HEAVY_FLOWS = 10_000


def drop_identifiers(df: DataFrame, columns: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Remove identifier and arrival columns; names the frame lacks are ignored."""
    return df.drop(*columns)


def infinity_to_null(df: DataFrame) -> DataFrame:
    """Turn +inf and -inf into null in every double column; NaN stays NaN."""
    doubles = set(double_columns(df))
    return df.select(
        [
            F.when(is_infinite(c(name)), F.lit(None)).otherwise(c(name)).alias(name)
            if name in doubles
            else c(name)
            for name in df.columns
        ]
    )


def incomplete_condition(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True where any of ``columns`` is null, NaN or infinite."""
    columns = df.columns if columns is None else columns
    doubles = set(double_columns(df))
    checks = []
    for name in columns:
        check = c(name).isNull()
        if name in doubles:
            check = check | F.isnan(c(name)) | is_infinite(c(name))
        checks.append(check)
    return any_of(checks)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a null or NaN in any column."""
    return df.dropna(how="any")


def attempted_condition(label: Column, classes: list[str] = ATTEMPTED_CLASSES) -> Column:
    """True where the label contains '<class> - Attempted' for one of ``classes``.

    The match is a case-sensitive substring test anywhere in the label; a null
    label is not an attempted attack.
    """
    hit = any_of([label.contains(name + ATTEMPTED_SUFFIX) for name in classes])
    return F.coalesce(hit, F.lit(False))


def exclude_attempted(
    df: DataFrame, label_col: str = LABEL_COL, classes: list[str] = ATTEMPTED_CLASSES
) -> DataFrame:
    """Remove flows labelled as failed attempts of the listed attack classes."""
    return df.filter(~attempted_condition(c(label_col), classes))


def drop_duplicate_rows(df: DataFrame, id_col: str | None = ID_COL) -> DataFrame:
    """Keep one row per set of rows equal in every column but ``id_col``.

    With an id column the kept row carries the group's least id. The
    aggregation is partial (map-side), so a group holding a large share of
    all rows still leaves each map task with one row for it.
    """
    if id_col is None or id_col not in df.columns:
        return df.dropDuplicates()
    keys = [name for name in df.columns if name != id_col]
    grouped = df.groupBy([c(k) for k in keys]).agg(F.min(c(id_col)).alias(id_col))
    return grouped.select([c(name) for name in df.columns])


def row_filters(
    df: DataFrame,
    label_col: str = LABEL_COL,
    identifiers: list[str] = IDENTIFIER_COLUMNS,
    classes: list[str] = ATTEMPTED_CLASSES,
) -> DataFrame:
    """The row-wise cleaning steps, before deduplication. Deduplication never
    removes the last row of a label, so this frame already has every label of
    the cleaned table: a label dictionary can be taken from it without the
    deduplicating shuffle."""
    out = drop_identifiers(df, identifiers)
    out = infinity_to_null(out)
    out = drop_incomplete_rows(out)
    return exclude_attempted(out, label_col, classes)


def clean_flow_table(
    df: DataFrame,
    id_col: str | None = ID_COL,
    label_col: str = LABEL_COL,
    identifiers: list[str] = IDENTIFIER_COLUMNS,
    classes: list[str] = ATTEMPTED_CLASSES,
) -> DataFrame:
    """All cleaning steps in order: identifiers, infinities, incomplete rows,
    attempted attacks, duplicates."""
    return drop_duplicate_rows(row_filters(df, label_col, identifiers, classes), id_col)


def bad_row_quarantine(
    df: DataFrame,
    id_col: str = ID_COL,
    label_col: str = LABEL_COL,
    keep_cols: list[str] = ("dataset",),
    identifiers: list[str] = IDENTIFIER_COLUMNS,
    classes: list[str] = ATTEMPTED_CLASSES,
) -> DataFrame:
    """Every input row that cleaning removes, with the first reason that applies.

    Reasons are 'incomplete' (a null, NaN or infinity in a kept column),
    'attempted' (an excluded attempted-attack label) and 'duplicate'. A
    duplicate carries the id of the kept row it equals; an exact repeat of a
    kept row names its own id. Row count plus the cleaned table's row count
    equals the input's.

    Each row gets a position tag right after the scan so that exactly one
    copy of a kept row stays. Flows that repeat are found with a partial
    aggregate and joined back on their values. A flow that holds more than one
    in ``HEAVY_FLOWS`` of all repeating rows would make one long task in a
    shuffled join; there can be only ``HEAVY_FLOWS`` such flows, so these are
    broadcast, and the rest is shuffled.
    """
    stripped = drop_identifiers(df, identifiers)
    value_cols = [name for name in stripped.columns if name != id_col]
    reason = (
        F.when(incomplete_condition(stripped, stripped.columns), F.lit("incomplete"))
        .when(attempted_condition(c(label_col), classes), F.lit("attempted"))
    )
    tagged = stripped.withColumn("_reason", reason).withColumn("_pos", F.monotonically_increasing_id())
    removed = tagged.filter(F.col("_reason").isNotNull()).select(
        c(id_col), *[c(k) for k in keep_cols], F.col("_reason").alias("reason"),
        F.lit(None).cast("bigint").alias("kept_record_id"),
    )
    candidates = tagged.filter(F.col("_reason").isNull())
    repeated = candidates.groupBy([c(k) for k in value_cols]).agg(
        F.min(F.struct(c(id_col).alias("id"), F.col("_pos").alias("pos"))).alias("_kept"),
        F.count(F.lit(1)).alias("_copies"),
    ).filter(F.col("_copies") > 1).checkpoint()
    rows = repeated.agg(F.sum("_copies")).first()[0] or 0
    is_heavy = F.col("_copies") * HEAVY_FLOWS > rows
    heavy, light = F.broadcast(repeated.filter(is_heavy)), repeated.filter(~is_heavy)
    others = candidates.join(heavy.select(*[c(k) for k in value_cols]), value_cols, "left_anti")
    for part in (candidates.join(heavy, value_cols), others.join(light, value_cols)):
        removed = removed.unionByName(part.filter(F.col("_pos") != F.col("_kept.pos")).select(
            c(id_col), *[c(k) for k in keep_cols], F.lit("duplicate").alias("reason"),
            F.col("_kept.id").cast("bigint").alias("kept_record_id"),
        ))
    return removed

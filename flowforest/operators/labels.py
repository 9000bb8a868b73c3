"""Label encoding: integer class codes by alphabetical rank within an edition.

A class code is the 0-based rank of a label among the distinct labels of its
edition, in code-point order (Spark compares strings by UTF-8 bytes, which is
code-point order). The label dictionary is small, bounded by the number of
classes, so it is collected once, checked against a size limit and applied
as a literal map lookup inside the generated code; beyond the limit it is
joined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.functions.columns import all_of, c
from flowforest.schema import CODE_COL, DATASET_COL, LABEL_COL

# Most labels a dictionary may hold and still be applied as a literal lookup.
MAX_INLINE_LABELS = 10_000


def label_dictionary(
    df: DataFrame,
    label_col: str = LABEL_COL,
    partition_cols: list[str] = (DATASET_COL,),
    code_col: str = CODE_COL,
) -> DataFrame:
    """One row per partition key and distinct label, with its class code."""
    partition_cols = list(partition_cols)
    distinct = df.select(*[c(p) for p in partition_cols], c(label_col)).distinct()
    order = Window.partitionBy(*[c(p) for p in partition_cols]).orderBy(c(label_col).asc())
    return distinct.withColumn(code_col, (F.dense_rank().over(order) - 1).cast("int"))


def encode_labels(
    df: DataFrame,
    dictionary: DataFrame | None = None,
    label_col: str = LABEL_COL,
    partition_cols: list[str] = (DATASET_COL,),
    code_col: str = CODE_COL,
    max_inline: int = MAX_INLINE_LABELS,
) -> DataFrame:
    """Add the integer class code of each row's label, keeping all other columns.

    ``dictionary`` defaults to the label dictionary of ``df`` itself. A
    dictionary of up to ``max_inline`` entries is collected once and applied
    as a literal map lookup: no join and no shuffle, the rows stay where they
    are. A larger one is joined.
    """
    partition_cols = list(partition_cols)
    if dictionary is None:
        dictionary = label_dictionary(df, label_col, partition_cols, code_col)
    keys = partition_cols + [label_col]
    rows = dictionary.select(*[c(k) for k in keys], c(code_col)).limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        return _encode_by_join(df, dictionary, keys, code_col)
    code = _lookup(rows, keys, [c(k) for k in keys])
    return df.withColumn(code_col, code.cast("int"))


def _lookup(rows, keys: list[str], cols: list):
    """Nested literal maps: partition key by partition key, then label to code."""
    if len(keys) == 1:
        pairs = []
        nulls = [r[-1] for r in rows if r[0] is None]
        for r in rows:
            if r[0] is not None:
                pairs += [F.lit(r[0]), F.lit(r[-1])]
        found = F.element_at(F.create_map(*pairs), cols[0]) if pairs else F.lit(None)
        if nulls:
            found = F.when(cols[0].isNull(), F.lit(nulls[0])).otherwise(found)
        return found
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r[1:])
    out = None
    for key, sub in groups.items():
        inner = _lookup(sub, keys[1:], cols[1:])
        test = cols[0].isNull() if key is None else cols[0] == F.lit(key)
        out = F.when(test, inner) if out is None else out.when(test, inner)
    return out if out is not None else F.lit(None)


def _encode_by_join(df: DataFrame, dictionary: DataFrame, keys: list[str], code_col: str) -> DataFrame:
    side = dictionary.select(*[c(k).alias(f"_d_{i}") for i, k in enumerate(keys)], c(code_col).alias("_d_code"))
    cond = all_of([c(k).eqNullSafe(F.col(f"_d_{i}")) for i, k in enumerate(keys)])
    joined = df.join(side, cond, "inner")
    return joined.select(*[c(n) for n in df.columns], F.col("_d_code").alias(code_col))


def decode_codes(
    df: DataFrame,
    dictionary: DataFrame,
    code,
    out_col: str,
    label_col: str = LABEL_COL,
    partition_cols: list[str] = (DATASET_COL,),
    code_col: str = CODE_COL,
    max_inline: int = MAX_INLINE_LABELS,
) -> DataFrame:
    """Add the label whose code equals the ``code`` expression (within the
    row's partition key); null when no label has it. Small dictionaries are
    applied as a literal lookup, larger ones joined."""
    keys = list(partition_cols) + [code_col]
    rows = dictionary.select(*[c(k) for k in keys], c(label_col)).limit(max_inline + 1).collect()
    key_cols = [c(k) for k in partition_cols] + [code.cast("int")]
    if len(rows) <= max_inline:
        return df.withColumn(out_col, _lookup(rows, keys, key_cols))
    side = dictionary.select(*[c(k).alias(f"_d_{i}") for i, k in enumerate(keys)], c(label_col).alias("_d_lab"))
    cond = all_of([col.eqNullSafe(F.col(f"_d_{i}")) for i, col in enumerate(key_cols)])
    out = df.join(side, cond, "left")
    return out.select(*[c(n) for n in df.columns], F.col("_d_lab").alias(out_col))


def class_distribution(
    encoded: DataFrame,
    label_col: str = LABEL_COL,
    partition_cols: list[str] = (DATASET_COL,),
    code_col: str = CODE_COL,
) -> DataFrame:
    """Rows per partition key and label, with the label's class code."""
    keys = list(partition_cols) + [label_col, code_col]
    return encoded.groupBy(*[c(k) for k in keys]).agg(F.count(F.lit(1)).alias("flows"))


def codes_by_name(
    dictionary: DataFrame,
    names: list[str],
    name_col: str = "class_name",
    label_col: str = LABEL_COL,
    partition_col: str = DATASET_COL,
    code_col: str = CODE_COL,
) -> DataFrame:
    """Resolve class names to their code in each edition; null where absent.

    ``names`` is a short list of class names; each edition of the dictionary
    gets one row per name, and the code is looked up by exact name.
    """
    editions = dictionary.select(c(partition_col)).distinct()
    pairs = editions.select(
        c(partition_col), F.explode(F.array(*[F.lit(n) for n in names])).alias(name_col)
    )
    looked = pairs.join(
        dictionary.select(c(partition_col), c(label_col).alias(name_col), c(code_col)),
        on=[partition_col, name_col],
        how="left",
    )
    return looked.select(partition_col, name_col, code_col)

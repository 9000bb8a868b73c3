"""Jobs over the flow record table: cleaning, encoding, splits and counts.

Each job takes a Spark session and the folder holding the tables, and returns a
DataFrame. Jobs that encode labels first collect the small label dictionary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.operators import cleaning, features, labels, splits
from flowforest.schema import (
    CODE_COL, DATASET_COL, FEATURES, HOLDOUT_CODES, HOLDOUT_KEYWORD, ID_COL, LABEL_COL, SPLIT_SEED, TRAIN_RATIO,
)
from flowforest.sources.tables import read_table, shared_dir

FLOW_RECORDS = "flow_records"


def flow_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLOW_RECORDS)


def drop_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Flow records without host, flow and arrival identifiers; ports stay."""
    return cleaning.drop_identifiers(flow_records(spark, root))


def infinity_to_null(spark: SparkSession, root: str) -> DataFrame:
    """As ``drop_identifiers``, with infinite rates turned into nulls."""
    return cleaning.infinity_to_null(drop_identifiers(spark, root))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """As ``infinity_to_null``, without rows holding a null or NaN."""
    return cleaning.drop_incomplete_rows(infinity_to_null(spark, root))


def exclude_attempted(spark: SparkSession, root: str) -> DataFrame:
    """As ``drop_incomplete_rows``, without excluded attempted-attack rows."""
    return cleaning.exclude_attempted(drop_incomplete_rows(spark, root))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """As ``exclude_attempted``, one row per distinct flow with its least record id."""
    return cleaning.drop_duplicate_rows(exclude_attempted(spark, root))


def clean_flows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, complete, finite flows without identifiers or excluded attempts."""
    return cleaning.clean_flow_table(flow_records(spark, root))


def bad_row_quarantine(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Every raw row cleaning removes, with its reason, written as the quarantine
    table ``table_dir`` (by default in a new shared folder) and read back."""
    path = table_dir or shared_dir(spark, "quarantine")
    cleaning.bad_row_quarantine(flow_records(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def _encoded(rows: DataFrame) -> DataFrame:
    filtered = cleaning.row_filters(rows)
    return labels.encode_labels(cleaning.drop_duplicate_rows(filtered), labels.label_dictionary(filtered))


def encoded_flows(spark: SparkSession, root: str) -> DataFrame:
    """Clean flows with the integer class code of their label within their edition."""
    return _encoded(flow_records(spark, root))


def write_encoded_flows(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Write the encoded flows as ``<table_dir>/flows`` with the label dictionary of
    each edition beside them as ``<table_dir>/labels``; read the flows back."""
    path = table_dir or shared_dir(spark, "encoded")
    label_dictionary(spark, root).write.parquet(os.path.join(path, "labels"))
    encoded_flows(spark, root).write.parquet(os.path.join(path, "flows"))
    return spark.read.parquet(os.path.join(path, "flows"))


def edition_flows(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Encoded clean flows of one edition. Codes are per edition, so the edition is
    filtered first and the filter reaches the Parquet scan."""
    return _encoded(flow_records(spark, root).filter(F.col(DATASET_COL) == dataset))


def original_flows(spark: SparkSession, root: str) -> DataFrame:
    """Encoded clean flows of the original edition."""
    return edition_flows(spark, root, "original")


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each edition's labels with their class codes."""
    filtered = cleaning.row_filters(flow_records(spark, root))
    return labels.label_dictionary(filtered).select(DATASET_COL, LABEL_COL, CODE_COL)


def clean_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean flows per edition and label, with the label's class code."""
    out = labels.class_distribution(encoded_flows(spark, root))
    return out.select(DATASET_COL, LABEL_COL, CODE_COL, "flows")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Record id, edition, the 22 features in table order and the class code."""
    return features.select_features(encoded_flows(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Record id, edition, class code and the 22 unscaled features as one array."""
    enc = encoded_flows(spark, root)
    return features.assemble_array(enc, FEATURES).select(ID_COL, DATASET_COL, CODE_COL, "features")


def random_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Each encoded flow with its side of the reproducible hash split."""
    enc = encoded_flows(spark, root)
    return splits.with_split_side(enc, seed, ratio).select(ID_COL, DATASET_COL, CODE_COL, "side")


def isolate_classes(spark: SparkSession, root: str, codes=HOLDOUT_CODES) -> DataFrame:
    """Test side of the novel-attack split: every flow of the held-out classes."""
    return splits.isolate_classes(encoded_flows(spark, root), codes)


def holdout_remainder(spark: SparkSession, root: str, codes=HOLDOUT_CODES) -> DataFrame:
    """Train side of the novel-attack split: every flow of the other classes."""
    return splits.holdout_remainder(encoded_flows(spark, root), codes)


def split_dataset(spark: SparkSession, root: str, keywords=(HOLDOUT_KEYWORD, None)) -> DataFrame:
    """Both split modes side by side: the hold-out split and the random split."""
    enc = encoded_flows(spark, root)
    parts = [splits.split_mode_sides(enc, k) for k in keywords]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mode", ID_COL, DATASET_COL, CODE_COL, "side")


def class_counts(spark: SparkSession, root: str, codes=(7, 10, 11)) -> DataFrame:
    """Held-out test rows per edition and code, zero when absent, and their total."""
    return splits.class_counts(encoded_flows(spark, root), codes)


def head_sample(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` encoded flows of the original edition by record id."""
    return splits.head_sample(original_flows(spark, root), n)


def split_class_coverage(spark: SparkSession, root: str, seed: int = SPLIT_SEED,
                         ratio: float = TRAIN_RATIO) -> DataFrame:
    """Train and test rows per edition and class under the random split."""
    enc = splits.with_split_side(encoded_flows(spark, root), seed, ratio)
    return enc.groupBy(DATASET_COL, CODE_COL, LABEL_COL).agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"),
    ).select(DATASET_COL, CODE_COL, LABEL_COL, "train_rows", "test_rows")


def majority_class_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, the most frequent class (ties: smallest code) and its share."""
    dist = labels.class_distribution(encoded_flows(spark, root))
    top = dist.groupBy(DATASET_COL).agg(
        F.max_by(F.struct(CODE_COL, LABEL_COL), F.struct(F.col("flows"), -F.col(CODE_COL))).alias("top"),
        F.max(F.struct(F.col("flows"), -F.col(CODE_COL))).getField("flows").alias("top_rows"),
        F.sum("flows").alias("rows"),
    )
    return top.select(
        DATASET_COL,
        F.col("top").getField(CODE_COL).alias("majority_gt"),
        F.col("top").getField(LABEL_COL).alias("majority_label"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("top_rows") / F.col("rows")).alias("share"),
    )


def dataset_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Clean flows per label in each edition and their difference."""
    clean = clean_flows(spark, root)
    out = clean.groupBy(LABEL_COL).agg(
        F.count(F.when(F.col(DATASET_COL) == "original", 1)).alias("original_flows"),
        F.count(F.when(F.col(DATASET_COL) == "improved", 1)).alias("improved_flows"),
    )
    return out.withColumn("difference", F.col("improved_flows") - F.col("original_flows"))


def unique_records(spark: SparkSession, root: str) -> DataFrame:
    """Flow records with each record id once (copies of a record id are equal rows)."""
    return flow_records(spark, root).dropDuplicates([ID_COL])


def late_flow_report(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per edition and capture day: flows, flows that arrived over an hour late, largest delay."""
    rows = unique_records(spark, root).filter(F.col("ts").isNotNull())
    # Both times lack a zone; their difference must not pass through the session's.
    delay = (F.col("ingested_at") - F.col("ts")).cast("interval second").cast("decimal(18,6)").cast("double")
    rows = rows.select(DATASET_COL, F.to_date("ts").alias("day"), ID_COL, delay.alias("delay"))
    return rows.groupBy(DATASET_COL, "day").agg(
        F.count(ID_COL).alias("flows"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_flows"),
        F.max("delay").alias("max_delay_seconds"),
    )


def attempted_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per edition and attack class: completed versus failed-attempt rows."""
    rows = unique_records(spark, root)
    classes = read_table(spark, root, "attack_classes").select("class_name")
    plain = rows.groupBy(DATASET_COL, F.col(LABEL_COL).alias("class_name")).agg(F.count(F.lit(1)).alias("n"))
    # Attempted labels are '<class> - Attempted'; strip the suffix to find the class.
    suffix = " - Attempted"
    attempted = rows.filter(F.col(LABEL_COL).endswith(suffix)).groupBy(
        DATASET_COL,
        F.expr(f"substring({LABEL_COL}, 1, length({LABEL_COL}) - {len(suffix)})").alias("class_name"),
    ).agg(F.count(F.lit(1)).alias("a"))
    editions = rows.select(DATASET_COL).distinct()
    names = [r["class_name"] for r in classes.collect()]
    grid = editions.select(DATASET_COL, F.explode(F.array(*[F.lit(n) for n in names])).alias("class_name"))
    out = grid.join(plain, [DATASET_COL, "class_name"], "left").join(attempted, [DATASET_COL, "class_name"], "left")
    p = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("a"), F.lit(0)).cast("bigint")
    return out.select(
        DATASET_COL, "class_name", p.alias("plain"), a.alias("attempted"),
        F.when(p + a > 0, a / (p + a)).alias("attempted_share"),
    )


def holdout_codes_by_name(spark: SparkSession, root: str, group: str = HOLDOUT_KEYWORD) -> DataFrame:
    """Codes the catalogue's hold-out classes receive in each edition; null where absent."""
    names = [
        r["class_name"]
        for r in read_table(spark, root, "attack_classes").filter(F.col("holdout_group") == group)
        .select("class_name").collect()
    ]
    return labels.codes_by_name(label_dictionary(spark, root), names)


def holdout_by_class_name(spark: SparkSession, root: str, group: str = HOLDOUT_KEYWORD) -> DataFrame:
    """Side of each encoded flow when the catalogue's hold-out classes, by exact name, are the test set.

    Codes shift when an edition lacks a label; names do not.
    """
    classes = read_table(spark, root, "attack_classes").filter(F.col("holdout_group") == group)
    names = [r["class_name"] for r in classes.select("class_name").collect()]
    side = F.when(F.col(LABEL_COL).isin(names), "test").otherwise("train")
    return encoded_flows(spark, root).select(ID_COL, DATASET_COL, LABEL_COL, CODE_COL, side.alias("side"))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Clean flows of one edition with equal features but different labels, one row per group."""
    rows = clean_flows(spark, root)
    pair = F.array_sort(F.collect_set(F.struct(LABEL_COL, ID_COL)))
    # Adding 0.0 makes -0.0 and 0.0 one key.
    keys = [(F.col(name) + F.lit(0)).alias(name) for name in FEATURES]
    found = rows.groupBy(DATASET_COL, *keys).agg(F.min(LABEL_COL).alias("low"), F.max(LABEL_COL).alias("high"), pair.alias("pairs"))
    ids = F.array_sort(F.transform("pairs", lambda p: p[ID_COL]))
    names = F.array_distinct(F.transform("pairs", lambda p: p[LABEL_COL]))
    conflicts = found.filter("low != high").select(DATASET_COL, names.alias("labels"), ids.alias("record_ids"))
    return conflicts.select(F.col("record_ids")[0].alias("first_record_id"), DATASET_COL, "labels", "record_ids")


def approx_distinct_flow_vectors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per edition and label: exact rows and an estimate of distinct flows (ids ignored).

    A HyperLogLog sketch over a 64-bit hash of each row's values, merged across
    tasks, sizes deduplication without running it.
    """
    rows = drop_identifiers(spark, root)
    values = [n for n in rows.columns if n != ID_COL]
    row_hash = F.xxhash64(*[F.col(n) for n in values])
    return rows.groupBy(DATASET_COL, LABEL_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(row_hash, rsd).alias("approx_distinct"),
    )


def split_threshold_candidates(spark: SparkSession, root: str, bins: int = 32,
                               accuracy: int = 10_000) -> DataFrame:
    """Per feature, the bins-1 quantile cut points a forest with ``bins`` bins considers.

    All features are sketched in one aggregation pass (one quantile sketch per
    column, merged across tasks); the result is unpivoted to long form.
    """
    clean = clean_flows(spark, root).filter(F.col(DATASET_COL) == "original")
    probs = [j / bins for j in range(1, bins)]
    sketches = clean.agg(*[
        F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f) for f in FEATURES
    ])
    stacked = sketches.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("cuts")) for f in FEATURES
    ])).alias("s"))
    return stacked.select(
        F.col("s.feature").alias("feature"), F.posexplode("s.cuts").alias("pos", "threshold")
    ).select("feature", (F.col("pos") + 1).cast("int").alias("bin"), "threshold")


def latest_saved_run(spark: SparkSession, root: str) -> DataFrame:
    """Per edition and split mode, the most recent saved run (ties: greatest run name)."""
    from flowforest.operators.runs import latest_saved_run as latest
    return latest(read_table(spark, root, "model_runs"))


def run_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Run keys (date suffix of run names) and whether they name more than one run."""
    from flowforest.operators.runs import run_key_collisions as collisions
    return collisions(read_table(spark, root, "model_runs"))

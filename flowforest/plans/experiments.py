"""Forest experiments on the clean encoded flows, one run per edition.

An experiment splits the rows (random hash split, or the class hold-out),
fits a forest (fixed hyperparameters or a grid search), saves the model and
its run manifest right after fitting, exports the test rows next to it,
scores and measures the test rows, picks exemplar rows and writes their
force table. Each run is a folder under ``run_root`` and is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforest.operators import exemplars, fitted_forest, forest, labels, metrics, runs, splits, training
from flowforest.plans import flow_jobs
from flowforest.schema import CODE_COL, DATASET_COL, FEATURES, HOLDOUT_CODES, HOLDOUT_KEYWORD, ID_COL, LABEL_COL
from flowforest.sources import csv_files
from flowforest.sources.tables import shared_dir

METRIC_COLUMNS = ["accuracy", "precision_0", "recall_0", "weighted_f1", "area_under_pr"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and continue
    from there, so a lost executor never forces the cleaning to run again and each
    later pass reads only the columns and classes it needs; without a checkpoint
    folder the rows are persisted instead."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        path = shared_dir(spark, "flows")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist()


def export_test_set(test: DataFrame, run_root: str, key: str, features: list[str] = FEATURES) -> DataFrame:
    """Write a run's test rows (id, features, class code) as headered CSV into
    'test_data-<key>' under ``run_root``; never overwrite; read them back."""
    path = os.path.join(run_root, f"test_data-{key}")
    rows = test.select(ID_COL, *features, CODE_COL)
    csv_files.write_csv_table(rows, path, replace=False)
    return csv_files.read_csv_table(test.sparkSession, path)


def save_run(model, run_root: str, dataset: str, manifest: dict, now: dt.datetime | None = None) -> tuple[str, str]:
    """Claim '<dataset>-dd-mm-YYYY-HHMM' under ``run_root`` and save the model and
    manifest there at once. Returns (run name, run folder)."""
    now = now or dt.datetime.now()
    name = runs.run_name(dataset, now)
    run_dir = os.path.join(run_root, name)
    spark = SparkSession.getActiveSession()
    runs.write_manifest(spark, run_dir, dict(manifest, run_name=name, run_key=runs.run_key(now),
                                             created_at=now.isoformat()))
    runs.save_model(model, run_dir)
    return name, run_dir


def _dictionary_rows(encoded: DataFrame, dataset: str) -> list[dict]:
    d = encoded.filter(F.col(DATASET_COL) == dataset).select(LABEL_COL, CODE_COL).distinct()
    return [{"label": r[LABEL_COL], "GT": r[CODE_COL]} for r in d.orderBy(CODE_COL).collect()]


def force_table_of(model, picked: DataFrame, rows: DataFrame) -> DataFrame:
    """Force table of exemplar rows under a fitted forest, each explained for its true class."""
    return fitted_forest.force_rows(rows.join(picked.select(ID_COL), ID_COL), model)


def save_in_free_minute(model, run_root: str, dataset: str, manifest: dict) -> tuple[str, str]:
    """Save the run under the present minute or, where that is taken, the next free one, so no fitted model is lost."""
    now = dt.datetime.now()
    while True:
        try:
            return save_run(model, run_root, dataset, manifest, now)
        except runs.RunExists:
            now += dt.timedelta(minutes=1)


def run_experiment(
    encoded: DataFrame,
    dataset: str,
    run_root: str,
    mode: str = "random",
    tuned: bool = False,
    num_trees: int = 100,
    max_depth: int = 30,
    num_trees_grid=(50, 100, 150),
    max_depth_grid=(10, 20, 30),
    parallelism: int = 5,
    seed: int = training.DEFAULT_SEED,
    split_seed: int = splits.SPLIT_SEED,
    ratio: float = splits.TRAIN_RATIO,
    exemplar_codes=(10, 11, 7),
    features: list[str] = FEATURES,
) -> dict:
    """One edition's experiment; returns its result row as a dict."""
    rows = encoded.filter(F.col(DATASET_COL) == dataset)
    keyword = HOLDOUT_KEYWORD if mode == HOLDOUT_KEYWORD else None
    train, test = splits.split_dataset(rows, keyword, HOLDOUT_CODES, split_seed, ratio)
    grid_points, best = None, None
    if tuned:
        model, grid_points, best = training.tune_forest(
            train, features, num_trees_grid, max_depth_grid, 0.75, parallelism, seed)
        trees, depth = best.num_trees, best.max_depth
    else:
        model = training.fit_forest(train, features, num_trees, max_depth, seed)
        trees, depth = num_trees, max_depth
    manifest = {
        "dataset": dataset, "split_mode": mode, "tuned": tuned, "num_trees": trees, "max_depth": depth,
        "seed": seed, "split_seed": split_seed if mode != HOLDOUT_KEYWORD else None, "train_ratio": ratio,
        "features": list(features), "label_dictionary": _dictionary_rows(encoded, dataset),
        "grid": [p.__dict__ for p in grid_points] if grid_points else None,
    }
    name, run_dir = save_in_free_minute(model, run_root, dataset, manifest)
    key = name[-runs.RUN_KEY_LENGTH:]
    exported = export_test_set(test, run_dir, key, features)
    scored = training.predict(model, exported).persist()
    report = metrics.metrics_report(scored).collect()[0].asDict()
    picked = exemplars.exemplar_rows(scored, exemplar_codes, correct_only=not tuned)
    if picked.limit(1).count():
        table = force_table_of(model, picked, exported)
        table.write.parquet(os.path.join(run_dir, "force_table"))
    counts = {f"n_{k}": 0 for k in (7, 10, 11)}
    for r in scored.filter(F.col(CODE_COL).isin(7, 10, 11)).groupBy(CODE_COL).count().collect():
        counts[f"n_{r[CODE_COL]}"] = r["count"]
    out = {"dataset": dataset, "run_name": name, "test_rows": scored.count(),
           "best_num_trees": trees, "best_max_depth": depth, **counts, **report}
    scored.unpersist()
    return out


def run_experiments(encoded: DataFrame, run_root: str, **kwargs) -> list[dict]:
    encoded = cut_lineage(encoded)
    return [run_experiment(encoded, d, run_root, **kwargs) for d in editions(encoded)]


def editions(encoded: DataFrame) -> list[str]:
    return [r[DATASET_COL] for r in encoded.select(DATASET_COL).distinct().orderBy(DATASET_COL).collect()]


RESULT_TYPES = {
    "dataset": T.StringType(), "test_rows": T.LongType(), "n_7": T.LongType(), "n_10": T.LongType(),
    "n_11": T.LongType(), "best_num_trees": T.IntegerType(), "best_max_depth": T.IntegerType(),
    **{m: T.DoubleType() for m in METRIC_COLUMNS},
}


def _results(spark: SparkSession, rows: list[dict], columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, RESULT_TYPES[c], True) for c in columns])
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)


def baseline_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: random 75/25 split, 100-tree depth-30 forest, five test metrics."""
    rows = run_experiments(flow_jobs.encoded_flows(spark, root), shared_dir(spark, "runs"))
    return _results(spark, rows, ["dataset", "test_rows", *METRIC_COLUMNS])


def baseline_holdout_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: classes 10, 11, 7 held out as the test set, forest trained on the rest."""
    rows = run_experiments(flow_jobs.encoded_flows(spark, root), shared_dir(spark, "runs"), mode=HOLDOUT_KEYWORD)
    return _results(spark, rows, ["dataset", "n_7", "n_10", "n_11", "test_rows", *METRIC_COLUMNS])


def tuned_experiment(spark: SparkSession, root: str) -> DataFrame:
    """As the baseline experiment, with tree count and depth chosen by grid search."""
    rows = run_experiments(flow_jobs.encoded_flows(spark, root), shared_dir(spark, "runs"), tuned=True)
    return _results(spark, rows, ["dataset", "test_rows", "best_num_trees", "best_max_depth", *METRIC_COLUMNS])


def tuned_holdout_experiment(spark: SparkSession, root: str) -> DataFrame:
    """As the hold-out experiment, with tree count and depth chosen by grid search."""
    rows = run_experiments(flow_jobs.encoded_flows(spark, root), shared_dir(spark, "runs"),
                           mode=HOLDOUT_KEYWORD, tuned=True)
    return _results(spark, rows, ["dataset", "n_7", "n_10", "n_11", "test_rows", *METRIC_COLUMNS,
                                  "best_num_trees", "best_max_depth"])


def _original_split(spark: SparkSession, root: str):
    rows = cut_lineage(flow_jobs.original_flows(spark, root))
    return splits.random_split(rows)


def fit_forest(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 30) -> DataFrame:
    """Forest fitted on the original edition's train rows, saved at once; its test-row scores."""
    train, test = _original_split(spark, root)
    model = training.fit_forest(train, FEATURES, num_trees, max_depth)
    save_run(model, shared_dir(spark, "runs"), "original",
             {"dataset": "original", "num_trees": num_trees, "max_depth": max_depth, "features": FEATURES})
    return training.predict(model, test)


def _tuned_original(spark: SparkSession, root: str):
    train, test = _original_split(spark, root)
    model, points, best = training.tune_forest(train, FEATURES)
    save_run(model, shared_dir(spark, "runs"), "original",
             {"dataset": "original", "num_trees": best.num_trees, "max_depth": best.max_depth,
              "features": FEATURES, "grid": [p.__dict__ for p in points]})
    return model, points, best, test


def tune_forest(spark: SparkSession, root: str) -> DataFrame:
    """Grid-searched forest refitted on the original edition's train rows; its test-row scores."""
    model, _, _, test = _tuned_original(spark, root)
    return training.predict(model, test)


def best_params(spark: SparkSession, root: str) -> DataFrame:
    """Each grid point's validation weighted F1 and which point won (the search
    of ``tune_forest``, without refitting the winner)."""
    train, _ = _original_split(spark, root)
    _, points, best = training.tune_forest(train, FEATURES, refit=False)
    schema = "num_trees int, max_depth int, validation_f1 double, is_best boolean"
    return spark.createDataFrame(
        [(p.num_trees, p.max_depth, p.validation_f1, p is best) for p in points], schema)


def model_save(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 30) -> DataFrame:
    """Fit a forest on the original edition's train rows and save it with its
    manifest right away, refusing names the run registry or the folder already holds."""
    registry = flow_jobs.read_table(spark, root, "model_runs")
    taken = {r["run_name"] for r in registry.select("run_name").distinct().collect()}
    train, _ = _original_split(spark, root)
    model = training.fit_forest(train, FEATURES, num_trees, max_depth)
    now = dt.datetime.now()
    while runs.run_name("original", now) in taken:
        now += dt.timedelta(minutes=1)
    name, run_dir = save_run(model, shared_dir(spark, "runs"), "original",
                             {"dataset": "original", "num_trees": num_trees, "max_depth": max_depth,
                              "features": FEATURES}, now)
    schema = "run_name string, run_key string, model_path string, num_trees int, max_depth int, n_features int"
    return spark.createDataFrame(
        [(name, name[-runs.RUN_KEY_LENGTH:], os.path.join(run_dir, "model"), num_trees, max_depth, len(FEATURES))],
        schema)


def test_set_export(spark: SparkSession, root: str) -> DataFrame:
    """The original edition's random-split test rows saved as 'test_data-<run key>' and read back."""
    _, test = splits.random_split(flow_jobs.original_flows(spark, root))
    return export_test_set(test, shared_dir(spark, "runs"), runs.run_key())


def sample_explain(spark: SparkSession, root: str, n: int = 100_000, num_trees: int = 20, max_depth: int = 5,
                   ratio: float = 0.70) -> DataFrame:
    """First ``n`` clean flows, seeded 70/30 split, default-size forest, and the
    Tree SHAP value of every feature for every class of every test row."""
    head = cut_lineage(flow_jobs.head_sample(spark, root, n))
    train, test = splits.random_split(head, splits.SPLIT_SEED, ratio)
    model = training.fit_forest(train, FEATURES, num_trees, max_depth)
    run_dir = shared_dir(spark, "sample_explain")
    path = os.path.join(run_dir, "forest")
    training.forest_of(model).write().save(path)
    nodes = forest.nodes_from_mllib(spark, path, "sample", FEATURES)
    flat = forest.load_forest(nodes, "sample", FEATURES)
    long = forest.shap_long(test, flat, with_values=False, with_output=True)
    return long.select(ID_COL, "class", "feature", "shap_value", "base_value", "probability")


def leave_one_class_out(spark: SparkSession, root: str, num_trees: int = 20, max_depth: int = 10,
                        parallelism: int = 5) -> DataFrame:
    """For each attack class of the catalogue present in the original edition,
    a forest trained without it, and the known classes its flows are assigned to."""
    from concurrent.futures import ThreadPoolExecutor

    rows = cut_lineage(flow_jobs.original_flows(spark, root))
    catalogue = flow_jobs.read_table(spark, root, "attack_classes").filter(F.col("family") != "benign")
    names = [r["class_name"] for r in catalogue.select("class_name").collect()]
    codes = labels.codes_by_name(labels.label_dictionary(rows), names).filter(F.col(CODE_COL).isNotNull())
    targets = [(r["class_name"], r[CODE_COL]) for r in codes.filter(F.col("dataset") == "original").collect()]

    def one(target):
        name, code = target
        model = training.fit_forest(rows.filter(F.col(CODE_COL) != code), FEATURES, num_trees, max_depth)
        scored = training.predict(model, rows.filter(F.col(CODE_COL) == code))
        return scored.groupBy(F.lit(name).alias("held_out_class"), CODE_COL, "prediction").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.array_max("probability")).alias("mean_confidence")
        ).collect()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [r for part in pool.map(one, targets) for r in part]
    schema = "held_out_class string, GT int, prediction double, rows bigint, mean_confidence double"
    out = spark.createDataFrame([tuple(r) for r in results], schema)
    out = labels.decode_codes(out, labels.label_dictionary(rows), F.col("prediction"), "predicted_label",
                              partition_cols=())
    return out.select("held_out_class", CODE_COL, "prediction", "predicted_label", "rows", "mean_confidence")


def rescore_saved_run(spark: SparkSession, run_root: str, run_name: str) -> DataFrame:
    """Reload a run that ``run_experiment`` saved under ``run_root``, its fitted model and its test set, and
    measure it again."""
    run_dir = os.path.join(run_root, run_name)
    test = csv_files.read_csv_table(spark, os.path.join(run_dir, f"test_data-{run_name[-runs.RUN_KEY_LENGTH:]}"))
    model = fitted_forest.load(spark, os.path.join(run_dir, "model"))
    return measured(training.predict(model, test), run_name)


def measured(scored: DataFrame, name: str) -> DataFrame:
    """One row: model name, run key, test rows and the five metrics of scored rows."""
    report = metrics.metrics_report(scored, with_rows=True)
    return report.select(F.lit(name).alias("model_name"), F.lit(name[-runs.RUN_KEY_LENGTH:]).alias("run_key"),
                         F.col("rows").alias("test_rows"), *METRIC_COLUMNS)

"""Jobs that turn a stored forest's predictions into alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.operators import forest, metrics
from flowforest.plans import csv_jobs, flow_jobs, scoring_jobs
from flowforest.schema import CODE_COL, CSV_COLUMNS, CSV_IDENTIFIER_COLUMNS, CSV_LABEL_COL, FEATURES, ID_COL, LABEL_COL
from flowforest.sources.tables import read_table

#: Typed columns of raw exports in the order of the features that they hold.
EXPORT_FEATURES = [name for name, _ in CSV_COLUMNS if name not in (*CSV_IDENTIFIER_COLUMNS, CSV_LABEL_COL)]


def class_names(spark: SparkSession, root: str) -> DataFrame:
    """``code`` and ``class_name`` of the catalogue's classes; a code is the name's place in code point order."""
    place = F.row_number().over(Window.orderBy("class_name")) - 1  # one row per class
    return read_table(spark, root, "attack_classes").select("class_name", place.alias("code"))


def score_new_exports(spark: SparkSession, root: str, model_name: str = scoring_jobs.SCORING_MODEL) -> DataFrame:
    """Every flow of the raw exports with its file, line, predicted class and confidence.

    Flows with a missing or infinite feature are listed too, without a prediction.
    """
    scanned = csv_jobs.csv_scan(spark, root)
    values = [F.col(name).cast("double") for name in EXPORT_FEATURES]
    usable = F.forall(F.array(*values), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = scanned.select("file_name", "line_no", usable.alias("usable"), *[F.when(usable, v).otherwise(0.0).alias(f) for v, f in zip(values, FEATURES, strict=True)])
    scored = forest.score(rows, scoring_jobs.stored_forest(spark, root, model_name), keep=["file_name", "line_no", "usable"])
    named = scored.join(class_names(spark, root), F.col("prediction") == F.col("code"), "left")
    results = {"prediction": F.col("prediction"), "predicted_label": F.col("class_name"), "confidence": F.array_max("probability")}
    return named.select("file_name", "line_no", *[F.when(F.col("usable"), value).alias(name) for name, value in results.items()])


def attack_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of one source, victim and attack as one incident: flows, ports, time span, and how many were right."""
    alerts = scoring_jobs.forest_predict(spark, root).where("prediction != 0").select(ID_COL, CODE_COL, "prediction")
    hosts = flow_jobs.unique_records(spark, root).select(ID_COL, "src_ip", "dst_ip", "dst_port", "ts")
    incidents = alerts.join(hosts, ID_COL).groupBy("src_ip", "dst_ip", "prediction").agg(
        F.count(F.lit(1)).alias("flows"), F.countDistinct("dst_port").alias("ports"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count(F.when(F.col(CODE_COL) == F.col("prediction"), 1)).alias("confirmed_flows"),
    )
    named = incidents.join(class_names(spark, root), F.col("prediction") == F.col("code"), "left")
    return named.select("src_ip", "dst_ip", F.col("class_name").alias("attack"), "flows", "ports", "first_ts", "last_ts", "confirmed_flows")


def unseen_attack_detection(spark: SparkSession, root: str, codes: tuple[int, ...] = scoring_jobs.HELD_OUT) -> DataFrame:
    """Per attack class that a forest never saw: how well its low confidence tells these flows from known ones."""
    flows = flow_jobs.original_flows(spark, root)
    scored = scoring_jobs.score_stored(spark, root, flows, scoring_jobs.HOLDOUT_MODEL, keep=[CODE_COL, LABEL_COL])
    group = F.when(F.col(CODE_COL).isin(list(codes)), F.struct(CODE_COL, LABEL_COL))
    found = metrics.separation(scored.select(F.round(F.array_max("probability"), 9).alias("confidence"), group.alias("unseen")), "confidence", "unseen")
    return found.select(f"unseen.{CODE_COL}", f"unseen.{LABEL_COL}", F.col("rows").alias("flows"), F.col("known_rows").alias("known_flows"), "auc")


def alert_thresholds(spark: SparkSession, root: str, budgets: tuple[int, ...] = (1, 10), benign: str = "BENIGN") -> DataFrame:
    """Per budget of false alarms in 1,000 benign flows and attack label: the lowest score to alert from, and what it catches.

    A flow's score is 1 minus its benign probability. Where no score keeps to the budget, the threshold is null and nothing alerts.
    """
    scored = scoring_jobs.score_stored(spark, root, flow_jobs.original_flows(spark, root), scoring_jobs.SCORING_MODEL, keep=[LABEL_COL])
    scored = scored.select(LABEL_COL, F.round(1 - F.col("probability")[0], 9).alias("score"))
    counts = scored.groupBy(LABEL_COL, "score").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    harmless = counts.groupBy("score").agg(F.sum(F.when(F.col(LABEL_COL) == benign, F.col("n")).otherwise(0)).alias("benign"))
    within = {b: F.col("benign_from") * 1000 <= F.col("benign_all") * b for b in budgets}
    cuts = metrics.running_sums(harmless, "score", ["benign"]).agg(
        *[F.struct(F.min(F.when(ok, F.col("score"))), F.max(F.when(ok, F.col("benign_from")))).alias(str(b)) for b, ok in within.items()]
    ).first()  # two numbers for each budget
    tried = [F.struct(F.lit(b).alias("budget"), F.lit(cuts[str(b)][0]).cast("double").alias("threshold"),
                      F.lit(cuts[str(b)][1] or 0).cast("long").alias("false_alarms")) for b in budgets]
    attacks = counts.where(F.col(LABEL_COL) != benign).select("*", F.inline(F.array(*tried)))
    caught = F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("n")).otherwise(0))
    found = attacks.groupBy("budget", LABEL_COL, "threshold", "false_alarms").agg(F.sum("n").alias("flows"), caught.alias("detected"))
    return found.select("budget", LABEL_COL, "threshold", "false_alarms", "flows", "detected")

"""Evaluation of scored flows.

Every figure derives from one grouped count of (true class, predicted class)
pairs, so each metric reads the scored rows once, with partial aggregation,
and the rest of the work happens on a table of at most classes x classes rows.
The definitions match MLlib's multiclass and binary evaluators:

* precision and recall of a class are null when the class never occurs as a
  true label (the evaluator raises there), and precision is 0 when a present
  class is never predicted;
* weighted F1 sums, over true classes, support/n * 2 tp / (support + predicted);
* the area under the precision-recall curve ranks rows by a score column,
  takes one point per distinct score, prepends (0, first precision) and sums
  trapezoids; with no positive rows it is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.functions.columns import c
from flowforest.schema import CODE_COL, PREDICTION_COL

#: Ranges into which continuous scores are cut for running sums.
RANGES = 200


def confusion_matrix(
    scored: DataFrame, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL
) -> DataFrame:
    """Rows per (true class, predicted class) pair that occurs."""
    return scored.groupBy(c(label_col).alias(label_col), c(prediction_col).alias(prediction_col)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def per_class_counts(
    scored: DataFrame, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL
) -> DataFrame:
    """support, predicted and tp of every class occurring as true or predicted class.

    Each confusion cell is emitted once for its true class and once for its
    predicted class and summed per class: no join is needed.
    """
    cells = confusion_matrix(scored, label_col, prediction_col)
    true_cls = c(label_col).cast("int")
    pred_cls = c(prediction_col).cast("int")
    as_true = F.struct(
        true_cls.alias("class"), F.col("rows").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
        F.when(true_cls == c(prediction_col), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
    )
    as_pred = F.struct(
        pred_cls.alias("class"), F.lit(0).cast("bigint").alias("support"), F.col("rows").alias("predicted"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    exploded = cells.select(F.explode(F.array(as_true, as_pred)).alias("x")).select("x.*")
    return exploded.groupBy("class").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"),
    )


def per_class_metrics(
    scored: DataFrame, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL
) -> DataFrame:
    """Precision, recall and F1 per class; null where the class is never true."""
    counts = per_class_counts(scored, label_col, prediction_col)
    present = F.col("support") > 0
    return counts.select(
        "class", "support", "predicted", "tp",
        F.when(present, F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0)))
        .alias("precision"),
        F.when(present, F.col("tp") / F.col("support")).alias("recall"),
        F.when(present, 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
    )


def accuracy(scored: DataFrame, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL) -> DataFrame:
    """One row: rows, and the share of rows whose prediction equals the true class."""
    hit = F.when(c(label_col) == c(prediction_col), 1).otherwise(0)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("_hits")
    ).select("rows", F.when(F.col("rows") > 0, F.col("_hits") / F.col("rows")).alias("accuracy"))


def precision_by_label(
    scored: DataFrame, label: int = 0, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL
) -> DataFrame:
    """One row: class, tp, predicted and precision of class ``label``."""
    is_true = c(label_col) == F.lit(label)
    is_pred = c(prediction_col) == F.lit(float(label))
    agg = scored.agg(
        F.count(F.when(is_true & is_pred, 1)).alias("tp"),
        F.count(F.when(is_pred, 1)).alias("predicted"),
        F.count(F.when(is_true, 1)).alias("_support"),
    )
    precision = F.when(
        F.col("_support") > 0,
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0)),
    )
    return agg.select(F.lit(label).cast("int").alias("class"), "tp", "predicted", precision.alias("precision"))


def recall_by_label(
    scored: DataFrame, label: int = 0, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL
) -> DataFrame:
    """One row: class, tp, support and recall of class ``label``."""
    is_true = c(label_col) == F.lit(label)
    is_pred = c(prediction_col) == F.lit(float(label))
    agg = scored.agg(
        F.count(F.when(is_true & is_pred, 1)).alias("tp"),
        F.count(F.when(is_true, 1)).alias("support"),
    )
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    return agg.select(F.lit(label).cast("int").alias("class"), "tp", "support", recall.alias("recall"))


def weighted_f1(scored: DataFrame, label_col: str = CODE_COL, prediction_col: str = PREDICTION_COL) -> DataFrame:
    """One row: F1 averaged over true classes, weighted by class share; null when empty."""
    return _weighted_f1_agg(per_class_counts(scored, label_col, prediction_col))


def _weighted_f1_agg(counts: DataFrame) -> DataFrame:
    term = F.when(
        F.col("support") > 0, F.col("support") * 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))
    ).otherwise(F.lit(0.0))
    agg = counts.agg(F.sum("support").alias("_n"), F.sum(term).alias("_s"))
    return agg.select(F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("weighted_f1"))


def pr_curve_terms(
    scored: DataFrame,
    label_col: str = CODE_COL,
    score_col: str = PREDICTION_COL,
    threshold: float = 0.5,
    weight_col: str | None = None,
) -> DataFrame:
    """Trapezoid areas of the precision-recall curve, one row per distinct score.

    Positives are rows whose label exceeds ``threshold``. Rows are first
    counted per distinct score (a small table), then running sums in
    descending score order give each point. With ``weight_col`` a row stands
    for that many rows.
    """
    weight = c(weight_col) if weight_col else F.lit(1)
    positive = (c(label_col) > F.lit(threshold)).cast("bigint")
    per_score = scored.groupBy(c(score_col).alias("score")).agg(
        F.sum(positive * weight).alias("pos"), F.sum(weight).alias("cnt")
    )
    if weight_col or score_col == PREDICTION_COL:  # class codes: a handful of distinct scores
        running, everything = Window.orderBy(F.col("score").desc()), Window.partitionBy(F.lit(1))
        pts = per_score.withColumns({
            "pos_from": F.sum("pos").over(running), "cnt_from": F.sum("cnt").over(running), "pos_all": F.sum("pos").over(everything),
        })
    else:
        pts = running_sums(per_score, "score", ["pos", "cnt"])
    tp, seen, positives = F.col("pos_from"), F.col("cnt_from"), F.col("pos_all")
    before = seen - F.col("cnt")
    # The first point is joined to (0, its own precision).
    previous = F.when(before > 0, (tp - F.col("pos")) / before).otherwise(tp / seen)
    area = F.when(positives > 0, F.col("pos") / positives * (tp / seen + previous) / 2.0)
    return pts.select("score", positives.alias("P"), area.alias("area"))


def running_sums(per_value: DataFrame, value_col: str, count_cols: list[str], ranges: int = RANGES) -> DataFrame:
    """Add to each count column n ``n_from``, its sum over this and all larger values, and ``n_all``, its sum over all.

    ``per_value`` has each value once. It is cut into ranges of about equally many
    values: sums of whole ranges come from a table with one row per range, and only
    the values of one range are sorted together.
    """
    per_value = per_value.checkpoint()
    shares = [i / ranges for i in range(1, ranges)]
    cuts = per_value.agg(F.percentile_approx(c(value_col), shares, 100 * ranges).alias("cuts")).first()["cuts"] or []
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>"), lambda cut: cut < c(value_col)))
    rows = per_value.withColumn("_range", place)
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(*[F.sum(c(n)).alias(f"_{n}") for n in count_cols])
    sums = sums.select(
        "_range", *[F.coalesce(F.sum(f"_{n}").over(above), F.lit(0)).alias(f"_{n}") for n in count_cols],
        *[F.sum(f"_{n}").over(Window.partitionBy(F.lit(1))).alias(f"{n}_all") for n in count_cols],
    )
    within = Window.partitionBy("_range").orderBy(c(value_col).desc())
    rows = rows.withColumns({f"{n}_from": F.sum(c(n)).over(within) for n in count_cols})
    rows = rows.join(F.broadcast(sums), "_range")  # one row per range
    return rows.withColumns({f"{n}_from": F.col(f"{n}_from") + F.col(f"_{n}") for n in count_cols}).drop("_range", *[f"_{n}" for n in count_cols])


def separation(scored: DataFrame, score_col: str, group_col: str) -> DataFrame:
    """How well low scores give away the rows of each group among the rows without one.

    One row per non-null ``group_col``: rows, known_rows (those without a group) and
    auc, the share of all pairs of one row of either kind in which the grouped row has
    the lower score. Equal scores count half; without known rows auc is null.
    """
    counts = scored.groupBy(c(score_col).alias("score"), c(group_col).alias("group")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = counts.groupBy("score").agg(F.sum(F.when(F.col("group").isNull(), F.col("n")).otherwise(0)).alias("known"))
    grouped = counts.where("group is not null").join(running_sums(known, "score", ["known"]), "score")
    wins = F.col("n") * (F.col("known_from") - F.col("known") / 2)
    out = grouped.groupBy("group").agg(F.sum("n").alias("rows"), F.max("known_all").alias("known_rows"), F.sum(wins).alias("_wins"))
    return out.select(F.col("group").alias(group_col), "rows", "known_rows", F.try_divide("_wins", F.col("rows").cast("double") * F.col("known_rows")).alias("auc"))


def _pr_area_agg(terms: DataFrame) -> DataFrame:
    agg = terms.agg(F.count(F.lit(1)).alias("_k"), F.max("P").alias("_P"), F.sum("area").alias("_a"))
    return agg.select(
        F.when(F.col("_k") == 0, F.lit(None).cast("double"))
        .when(F.col("_P") == 0, F.lit(0.0))
        .otherwise(F.col("_a"))
        .alias("area_under_pr")
    )


def area_under_pr(
    scored: DataFrame, label_col: str = CODE_COL, score_col: str = PREDICTION_COL, threshold: float = 0.5
) -> DataFrame:
    """One row: area under the precision-recall curve (null when empty)."""
    return _pr_area_agg(pr_curve_terms(scored, label_col, score_col, threshold))


def metrics_report(
    scored: DataFrame,
    label_col: str = CODE_COL,
    prediction_col: str = PREDICTION_COL,
    score_col: str | None = None,
    label: int = 0,
    with_rows: bool = False,
) -> DataFrame:
    """One row: accuracy, precision and recall of ``label``, weighted F1, PR area
    (and the scored row count first, with ``with_rows``).

    Without ``score_col`` the predicted code is the score; the curve then follows
    from the counts per class pair too, and the scored rows are read once.
    """
    counts = per_class_counts(scored, label_col, prediction_col)
    if score_col is None:
        cells = confusion_matrix(scored, label_col, prediction_col)
        terms = pr_curve_terms(cells, label_col, prediction_col, weight_col="rows")
    else:
        terms = pr_curve_terms(scored, label_col, score_col)
    cls = counts.select(
        F.lit("c").alias("kind"), "class", "support", "predicted", "tp",
        F.lit(None).cast("double").alias("area"), F.lit(None).cast("bigint").alias("P"),
    )
    pr = terms.select(
        F.lit("s").alias("kind"), F.lit(None).cast("int").alias("class"),
        F.lit(None).cast("bigint").alias("support"), F.lit(None).cast("bigint").alias("predicted"),
        F.lit(None).cast("bigint").alias("tp"), "area", "P",
    )
    both = cls.unionByName(pr)
    is_c = F.col("kind") == "c"
    is_lab = is_c & (F.col("class") == F.lit(label))
    f1_term = F.when(
        is_c & (F.col("support") > 0),
        F.col("support") * 2.0 * F.col("tp") / (F.col("support") + F.col("predicted")),
    )
    agg = both.agg(
        F.sum(F.when(is_c, F.col("support"))).alias("n"),
        F.sum(F.when(is_c, F.col("tp"))).alias("hits"),
        F.sum(F.when(is_lab, F.col("support"))).alias("lab_support"),
        F.sum(F.when(is_lab, F.col("predicted"))).alias("lab_pred"),
        F.sum(F.when(is_lab, F.col("tp"))).alias("lab_tp"),
        F.sum(f1_term).alias("f1_sum"),
        F.max("P").alias("P"),
        F.sum("area").alias("area"),
    )
    has_rows = F.coalesce(F.col("n"), F.lit(0)) > 0
    has_lab = has_rows & (F.coalesce(F.col("lab_support"), F.lit(0)) > 0)
    rows = [F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows")] if with_rows else []
    return agg.select(
        *rows,
        F.when(has_rows, F.col("hits") / F.col("n")).alias("accuracy"),
        F.when(
            has_lab,
            F.when(F.col("lab_pred") > 0, F.col("lab_tp") / F.col("lab_pred")).otherwise(F.lit(0.0)),
        ).alias(f"precision_{label}"),
        F.when(has_lab, F.col("lab_tp") / F.col("lab_support")).alias(f"recall_{label}"),
        F.when(has_rows, F.coalesce(F.col("f1_sum"), F.lit(0.0)) / F.col("n")).alias("weighted_f1"),
        F.when(has_rows, F.when(F.col("P") == 0, F.lit(0.0)).otherwise(F.col("area"))).alias("area_under_pr"),
    )


def restrict_to_classes(scored: DataFrame, codes=(7, 10, 11), label_col: str = CODE_COL) -> DataFrame:
    """Scored rows whose true class is one of ``codes``."""
    return scored.filter(c(label_col).isin(list(codes)))

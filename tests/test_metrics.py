"""Evaluation figures against hand-computed values and MLlib's evaluators."""

import random

import pytest

from flowforest.operators import metrics

MIXED = [(0, 0.0)] * 4 + [(0, 7.0), (7, 7.0), (7, 7.0), (7, 0.0), (10, 10.0), (10, 10.0), (10, 7.0), (11, 0.0)]
HOLDOUT = [(7, 0.0), (10, 0.0), (10, 4.0), (11, 0.0)]
NO_ATTACKS = [(0, 0.0), (0, 4.0)]


def scored(spark, rows):
    return spark.createDataFrame(rows, "GT int, prediction double")


@pytest.mark.parametrize("rows, expected", [
    (MIXED, (0.666667, 0.666667, 0.8, 0.645887, 0.880952)),
    (HOLDOUT, (0.0, None, None, 0.0, 1.0)),
    (NO_ATTACKS, (0.5, 1.0, 0.5, 0.666667, 0.0)),
])
def test_metrics_report_golden(spark, rows, expected):
    r = metrics.metrics_report(scored(spark, rows)).collect()[0]
    got = tuple(None if v is None else round(v, 6) for v in r)
    assert got == expected


def test_empty_input_gives_nulls(spark):
    r = metrics.metrics_report(scored(spark, [])).collect()[0]
    assert tuple(r) == (None, None, None, None, None)
    assert metrics.accuracy(scored(spark, [])).collect()[0]["rows"] == 0


def test_per_class_metrics_cover_true_and_predicted_classes(spark):
    got = {r["class"]: r for r in metrics.per_class_metrics(scored(spark, HOLDOUT)).collect()}
    assert set(got) == {0, 4, 7, 10, 11}
    assert got[0]["precision"] is None and got[0]["predicted"] == 3
    assert got[10]["precision"] == 0.0 and got[10]["recall"] == 0.0


def test_confusion_rows_sum_to_input(spark):
    cells = metrics.confusion_matrix(scored(spark, MIXED)).collect()
    assert sum(r["rows"] for r in cells) == len(MIXED)


def test_result_does_not_depend_on_partitioning(spark):
    a = metrics.metrics_report(scored(spark, MIXED).repartition(1)).collect()
    b = metrics.metrics_report(scored(spark, MIXED).repartition(7)).collect()
    assert a == b

"""Saved runs loaded again by name, importances of their features, and forests across editions."""

import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from flowforest.operators import forest
from flowforest.plans import experiments, flow_jobs


@pytest.fixture(scope="module")
def encoded(spark, data_root):
    return experiments.cut_lineage(flow_jobs.encoded_flows(spark, f"{data_root}/sf0.001"))


def test_weighted_f1_counts_unseen_labels_as_errors(spark):
    """Codes below zero stand for labels that the forest never saw."""
    from flowforest.operators import metrics

    rows = spark.createDataFrame([(0, 0.0)] * 5 + [(2, 2.0)] * 3 + [(-3, 2.0)] * 2, "GT int, prediction double")
    shifted = rows.select((F.col("GT") + 3).cast("double").alias("GT"), (F.col("prediction") + 3).alias("prediction"))
    wanted = MulticlassClassificationEvaluator(labelCol="GT", predictionCol="prediction", metricName="f1").evaluate(shifted)
    assert metrics.metrics_report(rows).first().weighted_f1 == pytest.approx(wanted)

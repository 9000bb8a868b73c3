"""Experiments on the smallest tables: runs, manifests, hold-out results and grid search."""

import datetime as dt
import os

import pytest
from flowforest.plans import experiments, flow_jobs


@pytest.fixture(scope="module")
def encoded(spark, data_root):
    return experiments.cut_lineage(flow_jobs.encoded_flows(spark, f"{data_root}/sf0.001"))


def test_saved_run_is_reloaded_with_the_same_metrics(spark, encoded, scratch):
    out = experiments.run_experiment(encoded, "original", scratch, num_trees=5, max_depth=5)
    again = experiments.rescore_saved_run(spark, scratch, out["run_name"]).first()
    assert again.model_name == out["run_name"] and again.test_rows == out["test_rows"]
    for name in experiments.METRIC_COLUMNS:
        assert again[name] == pytest.approx(out[name], abs=1e-12)


def test_later_passes_read_only_the_columns_they_need(spark):
    kept = experiments.cut_lineage(spark.range(10).selectExpr("id", "double(id) a", "string(id) b"))
    assert kept.inputFiles() and kept.count() == 10
    plan = kept.select("a")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<a:double>" in plan

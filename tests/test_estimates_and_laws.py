"""Jobs without an exact SQL statement: estimates within their bounds, and the laws of the explanations."""

import pytest
from pyspark.sql import functions as F

from flowforest.plans import experiments, flow_jobs
from flowforest.schema import FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    est = {(r.dataset, r.label): (r.rows, r.approx_distinct)
           for r in flow_jobs.approx_distinct_flow_vectors(spark, folder).collect()}
    rows = flow_jobs.drop_identifiers(spark, folder)
    values = [c for c in rows.columns if c != "record_id"]
    exact = rows.select(*values).distinct().groupBy("dataset", "label").count().collect()
    assert len(exact) == len(est)
    for r in exact:
        n_rows, approx = est[(r.dataset, r.label)]
        assert abs(approx - r["count"]) <= 0.05 * r["count"]
        assert n_rows >= r["count"]


def test_threshold_ranks_within_bound(spark, folder):
    cuts = flow_jobs.split_threshold_candidates(spark, folder).collect()
    clean = flow_jobs.clean_flows(spark, folder).filter(F.col("dataset") == "original")
    n = clean.count()
    assert len(cuts) == 22 * 31
    by_feature = {}
    for r in cuts:
        by_feature.setdefault(r.feature, []).append((r.bin, r.threshold))
    for feature, pairs in by_feature.items():
        pairs.sort()
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        col = F.col(feature).cast("double")
        aggs = clean.agg(*[F.count(F.when(col < t, 1)).alias(f"lt{j}") for j, t in pairs]
                         + [F.count(F.when(col <= t, 1)).alias(f"le{j}") for j, t in pairs]).collect()[0]
        for j, _ in pairs:
            lowest, highest = aggs[f"lt{j}"] + 1, aggs[f"le{j}"]
            target = j * n / 32
            assert lowest - 0.01 * n <= target <= highest + 0.01 * n


def test_sample_explanations_are_complete_and_additive(spark, data_root):
    out = experiments.sample_explain(spark, f"{data_root}/sf0.001")
    per = out.groupBy("record_id", "class").agg(
        F.sum("shap_value").alias("s"), F.first("base_value").alias("b"), F.first("probability").alias("p"),
        F.count(F.lit(1)).alias("k"))
    rows = per.collect()
    assert rows and all(r.k == len(FEATURES) for r in rows)
    for r in rows:
        assert r.b + r.s == pytest.approx(r.p, abs=1e-6)
    sums = per.groupBy("record_id").agg(F.sum("p").alias("t")).collect()
    assert all(r.t == pytest.approx(1.0, abs=1e-9) for r in sums)

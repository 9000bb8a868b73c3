"""Scoring and Tree SHAP against golden values, brute force and MLlib."""

import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowforest.functions.forest_kernel import predict_proba
from flowforest.functions.tree_shap import leaf_paths, shap_values
from flowforest.operators import forest

NODE_SCHEMA = ("model_name string, tree_id int, node_id int, feature string, threshold double, left_child int, "
               "right_child int, class_counts array<double>")

# Two trees over three features and three classes; tree 1 splits twice on one feature.
FIXED = [
    (0, 0, "a", 50.0, 1, 2, [60, 20, 20]), (0, 1, None, None, -1, -1, [0, 20, 0]),
    (0, 2, "b", 10.0, 3, 4, [60, 0, 20]), (0, 3, None, None, -1, -1, [54, 0, 6]),
    (0, 4, None, None, -1, -1, [6, 0, 14]),
    (1, 0, "b", 10.0, 1, 2, [60, 15, 25]), (1, 1, None, None, -1, -1, [45, 5, 0]),
    (1, 2, "b", 30.0, 3, 4, [15, 10, 25]), (1, 3, None, None, -1, -1, [10, 10, 5]),
    (1, 4, None, None, -1, -1, [5, 0, 20]),
]


def node_table(spark, rows, name="m"):
    return spark.createDataFrame(
        [(name, t, n, f, th, l, r, [float(x) for x in cc]) for t, n, f, th, l, r, cc in rows], NODE_SCHEMA)


def test_fixed_forest_golden_values(spark):
    nodes = node_table(spark, FIXED)
    flat = forest.load_forest(nodes, "m", ["a", "b", "c"])
    paths = leaf_paths(flat)
    assert np.allclose(paths.base, [0.6, 0.175, 0.225])
    x = np.array([[21, 25, 7], [443, 40, 7], [50, 10, 7.0]])
    phi = shap_values(paths, x, 3)
    assert np.allclose(phi[0, 0], [-0.21, 0.4, -0.19]) and np.allclose(phi[0, 1], [-0.19, 0.125, 0.065])
    assert np.allclose(phi[1, 0], [0.0525, -0.1, 0.0475]) and np.allclose(phi[1, 1], [-0.4025, -0.075, 0.4775])
    assert np.allclose(phi[2, 0], [-0.33, 0.4, -0.07]) and np.allclose(phi[2, 1], [0.18, -0.025, -0.155])
    assert np.allclose(phi[:, 2], 0.0)
    assert np.allclose(predict_proba(flat, x), [[0.2, 0.7, 0.1], [0.25, 0, 0.75], [0.45, 0.55, 0]])
    base = {r["class"]: r["base_value"] for r in forest.base_values(nodes).collect()}
    assert base == pytest.approx({0: 0.6, 1: 0.175, 2: 0.225})


def random_forest_rows(rng, n_trees=3, depth=4, n_features=4, n_classes=3):
    rows = []
    for t in range(n_trees):
        counter = itertools.count()

        def grow(level):
            node = next(counter)
            if level == depth or rng.random() < 0.2:
                rows.append([t, node, None, None, -1, -1, list(rng.integers(1, 20, n_classes).astype(float))])
                return node, np.array(rows[-1][6])
            entry = [t, node, f"f{rng.integers(n_features)}", float(rng.integers(0, 10)), None, None, None]
            rows.append(entry)
            left, lc = grow(level + 1)
            right, rc = grow(level + 1)
            entry[4], entry[5], entry[6] = left, right, list(lc + rc)
            return node, lc + rc

        grow(0)
    return rows


def brute_force(flat, x):
    """Shapley values by enumerating every feature subset of the conditional expectation game."""
    values = flat.leaf_values()
    cover = flat.counts.sum(axis=1)
    p = len(flat.features)

    def expect(node, subset):
        f = flat.feature[node]
        if f < 0:
            return values[node]
        if f in subset:
            nxt = flat.left[node] if x[f] <= flat.threshold[node] else flat.right[node]
            return expect(nxt, subset)
        l, r = flat.left[node], flat.right[node]
        return (cover[l] * expect(l, subset) + cover[r] * expect(r, subset)) / cover[node]

    def v(subset):
        return np.mean([expect(root, subset) for root in flat.roots], axis=0)

    phi = np.zeros((p, flat.num_classes))
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kernel_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    nodes = node_table(spark, random_forest_rows(rng))
    flat = forest.load_forest(nodes, "m", ["f0", "f1", "f2", "f3"])
    paths = leaf_paths(flat)
    x = rng.integers(0, 10, (6, 4)).astype(float)
    fast = shap_values(paths, x, 4)
    paths.table = None
    slow = shap_values(paths, x, 4)
    for r in range(len(x)):
        assert np.allclose(fast[r], brute_force(flat, x[r]), atol=1e-12)
    assert np.allclose(fast, slow, atol=1e-12)
    assert np.allclose(paths.base + fast.sum(axis=1), predict_proba(flat, x), atol=1e-12)


def test_spark_outputs_are_additive(spark):
    rng = np.random.default_rng(5)
    nodes = node_table(spark, random_forest_rows(rng))
    flat = forest.load_forest(nodes, "m", ["f0", "f1", "f2", "f3"])
    rows = spark.createDataFrame(
        [(i, *map(float, rng.integers(0, 10, 4)), int(rng.integers(0, 3))) for i in range(200)],
        "record_id long, f0 double, f1 double, f2 double, f3 double, GT int")
    scored = {r.record_id: r.probability for r in forest.score(rows, flat).collect()}
    long = forest.shap_long(rows, flat, with_output=True)
    sums = long.groupBy("record_id", "class").agg(F.sum("shap_value").alias("s"), F.first("base_value").alias("b"))
    for r in sums.collect():
        assert r.b + r.s == pytest.approx(scored[r.record_id][r["class"]], abs=1e-9)
    assert long.count() == 200 * 3 * 4
    wide = forest.shap_wide(rows, flat, 0).collect()
    assert len(wide) == 200 and wide[0].__fields__ == ["record_id", "f0", "f1", "f2", "f3"]


def test_unevaluable_split_answers_with_node_counts(spark):
    rows = [(0, 0, None, 5.0, 1, 2, [3, 1]), (0, 1, None, None, -1, -1, [3, 0]), (0, 2, None, None, -1, -1, [0, 1])]
    flat = forest.load_forest(node_table(spark, rows), "m", ["a"])
    assert np.allclose(predict_proba(flat, np.array([[1.0]])), [[0.75, 0.25]])


def test_groups_of_trees_give_the_same_scores(spark, monkeypatch):
    rng = np.random.default_rng(11)
    nodes = node_table(spark, random_forest_rows(rng, n_trees=4, depth=5))
    rows = spark.createDataFrame(
        [(i, *map(float, rng.integers(0, 10, 4)), 0) for i in range(120)],
        "record_id long, f0 double, f1 double, f2 double, f3 double, GT int")
    flat = forest.load_forest(nodes, "m", ["f0", "f1", "f2", "f3"])
    whole = {r.record_id: (r.prediction, r.probability) for r in forest.score(rows, flat).collect()}
    monkeypatch.setattr(forest, "GROUP_BYTES", 1)  # each tree is a group
    assert len(flat.groups(1)) == 4 and sum(len(g.feature) for g in flat.groups(1)) == len(flat.feature)
    parts = {r.record_id: (r.prediction, r.probability) for r in forest.score(rows, flat).collect()}
    assert whole.keys() == parts.keys()
    for k, (pred, prob) in whole.items():
        assert parts[k][0] == pred and np.allclose(parts[k][1], prob, atol=1e-12)


def test_broken_explanations_are_reported(spark):
    rng = np.random.default_rng(6)
    flat = forest.load_forest(node_table(spark, random_forest_rows(rng)), "m", ["f0", "f1", "f2", "f3"])
    rows = spark.createDataFrame([(i, *map(float, rng.integers(0, 10, 4))) for i in range(30)],
                                 "record_id long, f0 double, f1 double, f2 double, f3 double")
    explained = forest.explain(rows, flat)
    assert forest.additivity_breaks(explained, 4).count() == 0
    # Deliberately wrong: row 7's contributions to class 1 (entries 4 to 7) are moved.
    moved = F.transform("contributions", lambda v, i: F.when((F.col("record_id") == 7) & (i == 5), v + 0.01).otherwise(v))
    breaks = forest.additivity_breaks(explained.withColumn("contributions", moved), 4).collect()
    assert [(r.record_id, r["class"]) for r in breaks] == [(7, 1)]
    assert breaks[0].explained - breaks[0].probability == pytest.approx(0.01)


def test_tasks_compute_few_rows_at_once(monkeypatch):
    monkeypatch.setattr(forest, "STEP_ROWS", 4)
    seen = []

    def double(batch):
        seen.append(batch.num_rows)
        return 2.0 * batch.column(0).to_numpy()[:, None]

    batches = [pa.RecordBatch.from_pydict({"x": np.arange(first, first + 10.0)}) for first in (0, 10)]
    for _ in range(2):  # the second group of trees adds to the first
        batches = list(forest._adder(lambda: double, 0.5, "sums")(batches))
    assert max(seen) <= 4
    assert pa.Table.from_batches(batches).to_pydict() == {"x": list(range(20)), "sums": [[2.0 * i] for i in range(20)]}


def test_size_caps_fall_back_to_the_same_values(spark, monkeypatch):
    from flowforest.functions import tree_shap

    rng = np.random.default_rng(9)
    nodes = node_table(spark, random_forest_rows(rng))
    flat = forest.load_forest(nodes, "m", ["f0", "f1", "f2", "f3"])
    x = rng.integers(0, 10, (5, 4)).astype(float)
    full = shap_values(leaf_paths(flat), x, 4)
    monkeypatch.setattr(tree_shap, "MAX_TABLE_CELLS", 1)
    monkeypatch.setattr(tree_shap, "MAX_SPREAD_CELLS", 1)
    capped = leaf_paths(flat)
    assert capped.table is None
    assert np.allclose(shap_values(capped, x, 4), full, atol=1e-12)


@pytest.mark.parametrize("options", [{}, {"class_col": "GT", "keep": ["GT"], "with_output": True}])
def test_groups_of_trees_give_the_same_explanations(spark, monkeypatch, options):
    rng = np.random.default_rng(21)
    nodes = node_table(spark, random_forest_rows(rng, n_trees=5, depth=4))
    rows = spark.createDataFrame(
        [(i, *map(float, rng.integers(0, 10, 4)), int(rng.integers(0, 4))) for i in range(40)],  # class 3 is unseen
        "record_id long, f0 double, f1 double, f2 double, f3 double, GT int")
    flat = forest.load_forest(nodes, "m", ["f0", "f1", "f2", "f3"])
    whole = forest.shap_long(rows, flat, **options)
    monkeypatch.setattr(forest, "GROUP_BYTES", 1000)
    assert len(flat.groups(1000)) > 1
    split = forest.shap_long(rows, flat, **options)
    assert split.columns == whole.columns
    a, b = ({(r.record_id, r["class"], r.feature): r for r in df.collect()} for df in (whole, split))
    assert a.keys() == b.keys() and len(a) == 40 * 4 * (1 if options else 3)
    for k, r in a.items():
        for col in set(whole.columns) - {"feature"}:
            assert r[col] == pytest.approx(b[k][col], abs=1e-12)

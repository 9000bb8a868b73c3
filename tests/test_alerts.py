"""Alerts from stored forests, and how well confidence tells unseen attacks, against plain recomputation."""

import collections
import math
import random

import pytest

from flowforest.operators import metrics
from flowforest.plans import alert_jobs, csv_jobs


@pytest.mark.parametrize("ranges", [1, 3, 200])
def test_separation_equals_all_pairs(spark, monkeypatch, ranges):
    monkeypatch.setattr(metrics.running_sums, "__defaults__", (ranges,))
    draw = random.Random(4)
    rows = [(round(draw.random(), 1 if i % 2 else 3), draw.choice([None, None, "a", "b"])) for i in range(300)]
    known = [s for s, g in rows if g is None]
    found = {r.kind: r for r in metrics.separation(spark.createDataFrame(rows, "score double, kind string"), "score", "kind").collect()}
    for kind in "ab":
        own = [s for s, g in rows if g == kind]
        auc = sum((s < k) + (s == k) / 2 for s in own for k in known) / len(own) / len(known)
        assert (found[kind].rows, found[kind].known_rows, found[kind].auc) == (len(own), len(known), pytest.approx(auc))
    none = metrics.separation(spark.createDataFrame([(0.5, "a")], "score double, kind string"), "score", "kind").first()
    assert (none.rows, none.known_rows, none.auc) == (1, 0, None)


def test_pr_area_of_continuous_scores(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(2), round(draw.random(), 2)) for _ in range(400)]
    positives, area, before = sum(y for y, _ in rows), 0.0, None
    for score in sorted({s for _, s in rows}, reverse=True):
        seen = [y for y, s in rows if s >= score]
        recall, precision = sum(seen) / positives, sum(seen) / len(seen)
        last = before or (0.0, precision)
        area += (recall - last[0]) * (precision + last[1]) / 2
        before = (recall, precision)
    table = spark.createDataFrame(rows, "GT int, score double")
    assert metrics.area_under_pr(table, score_col="score").first()[0] == pytest.approx(area)


def test_unseen_attacks(spark, data_root):
    rows = alert_jobs.unseen_attack_detection(spark, f"{data_root}/sf0.001").collect()
    assert {r.GT for r in rows} <= {7, 10, 11} and all(0 <= r.auc <= 1 and r.flows > 0 for r in rows)
    assert len({r.known_flows for r in rows}) == 1


def test_every_scanned_row_is_listed_and_usable_ones_are_scored(spark, data_root):
    root = f"{data_root}/sf0.001"
    scanned = {(r.file_name, r.line_no): r for r in csv_jobs.csv_scan(spark, root).collect()}
    scored = {(r.file_name, r.line_no): r for r in alert_jobs.score_new_exports(spark, root).collect()}
    assert scanned.keys() == scored.keys()
    for place, r in scanned.items():
        usable = all(r[f] is not None and math.isfinite(r[f]) for f in alert_jobs.EXPORT_FEATURES)
        assert (scored[place].prediction is not None, scored[place].predicted_label is not None) == (usable, usable)
    names = sorted(r.class_name for r in spark.read.parquet(f"{root}/attack_classes.parquet").collect())
    assert all(r.predicted_label == names[int(r.prediction)] for r in scored.values() if r.prediction is not None)

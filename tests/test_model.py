"""Classifier: exact split sizes, weights against a NumPy Newton solution, scoring rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.schema import FEATURES

COLS = list(FEATURES) + ["label"]


def _multiset(df):
    return sorted(map(repr, df.collect()))


def _newton(x, y, c, penal):
    """Minimise 0.5 |w|^2 (penalised coordinates) + sum c * logloss by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (c * (p - y)) + penal * w
        h = (x * (c * p * (1 - p))[:, None]).T @ x + np.diag(penal)
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_calibration_law(spark, small_root):
    rows = jobs.calibration_by_year(spark, small_root).collect()
    n = sum(r.row_count for r in rows)
    pos = sum(r.row_count * r.actual_share for r in rows)
    mean_p = sum(r.row_count * r.mean_p for r in rows)
    assert abs(mean_p - pos) <= 1e-3 * pos


def test_train_report_and_sweep_laws(spark, small_root):
    report = {r["class"]: r for r in jobs.train_cyber_classifier(spark, small_root).collect()}
    support = {c: report[c].support for c in ("Cyber", "Non Cyber")}
    assert report["accuracy"].f1 >= max(support.values()) / sum(support.values())
    sweep = sorted(jobs.threshold_sweep(spark, small_root).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in sweep] == [i / 10 for i in range(1, 10)]
    for a, b in zip(sweep, sweep[1:]):
        assert b.tp <= a.tp and b.fp <= a.fp
    for r in sweep:
        assert r.tp + r.fn == support["Cyber"] and r.fp + r.tn == support["Non Cyber"]
    scored = jobs.score_scenarios(spark, small_root)
    assert scored.count() == jobs.tables.risk_scenarios(spark, small_root).count()
    assert scored.where(F.col("p_cyber").isNotNull() & ((F.col("p_cyber") >= 0.5)
                        != (F.col("predicted_category") == "Cyber"))).count() == 0

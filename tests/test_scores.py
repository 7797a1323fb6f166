"""Scores of unlabelled incidents, one by one and as a stream, and the report of a simple rule."""

import math
from collections import Counter

import pytest

from breachlens import jobs
from breachlens.schema import CATEGORICAL_FEATURES
from breachlens.session import new_run_dir
from breachlens.sources import tables


@pytest.fixture(scope="module")
def model(spark, small_root):
    path = new_run_dir(spark, "scores")
    assert jobs.save_classifier(spark, small_root, path, "2100-01-01")
    return path


def probability(weights, row):
    """The model's probability of one row, from its table of weights."""
    levels = sum(weights.get((f, row[f]), 0.0) for f in CATEGORICAL_FEATURES)
    return 1 / (1 + math.exp(-(weights["intercept", None] + weights["year", None] * row["year"] + levels)))


def test_report_of_the_majority_rule(spark, small_root):
    by_type = {}
    for r in jobs.label_features(spark, small_root).collect():
        by_type.setdefault(r.incident_type, []).append(r.label)
    pairs = Counter((y, float(2 * sum(own) >= len(own))) for own in by_type.values() for y in own)
    report = {r["class"]: r for r in jobs.classification_report(spark, small_root).collect()}
    for name, y in (("Cyber", 1.0), ("Non Cyber", 0.0)):
        assert report[name].support == pairs[y, 1.0] + pairs[y, 0.0]
        assert report[name].precision == pytest.approx(pairs[y, y] / (pairs[0.0, y] + pairs[1.0, y]))
        assert report[name].recall == pytest.approx(pairs[y, y] / report[name].support)
    assert report["accuracy"].f1 == pytest.approx((pairs[1.0, 1.0] + pairs[0.0, 0.0]) / sum(pairs.values()))

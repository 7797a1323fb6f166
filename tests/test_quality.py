"""Quality audits against reference SQL; approximate summaries against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.operators import quality as qa
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "label_variants": qa.LABEL_VARIANTS_SQL,
    "unmapped_label_audit": qa.UNMAPPED_LABEL_AUDIT_SQL,
    "duplicate_rows": qa.DUPLICATE_ROWS_SQL,
    "repeated_references": qa.REPEATED_REFERENCES_SQL,
    "late_arrivals": qa.LATE_ARRIVALS_SQL,
    "normalize_null_tokens": qa.NORMALIZE_NULL_TOKENS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), CASES[name], root)


def test_label_variants_example(spark):
    # Made-up labels for the test: three spellings of one sector, and two different sectors.
    rows = [("Health care",), ("health care",), ("Health care ",), ("Schools & colleges",),
            ("Schools and colleges",)]
    df = spark.createDataFrame(rows, "sector string")
    out = qa.label_variants(df, ["sector"]).collect()
    assert sorted(r.raw_value for r in out) == ["Health care", "Health care ", "health care"]
    assert {r.folded for r in out} == {"health care"}


def test_approx_distinct_within_five_percent(spark, mid_root):
    raw = jobs.tables.incident_reports(spark, mid_root)
    exact = {r.year: r.n for r in raw.where("year is not null and bi_reference is not null")
             .groupBy("year").agg(F.countDistinct("bi_reference").alias("n")).collect()}
    est = {r.year: r.references_est for r in jobs.approx_distinct_references(spark, mid_root).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_approx_top_types_bounds(spark, mid_root):
    view = jobs.inc.default_view(jobs.tables.incident_reports(spark, mid_root))
    n = view.count()
    exact = {r.incident_type: r.c for r in view.where("incident_type is not null")
             .groupBy("incident_type").agg(F.count("*").alias("c")).collect()}
    est = {r.incident_type: r.est_incidents for r in jobs.approx_top_types(spark, mid_root).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in est
        if c < 0.009 * n:
            assert t not in est
    for t, e in est.items():
        assert abs(e - exact[t]) <= 0.001 * n


def test_band_median_bounds(spark, mid_root):
    view = jobs._view(spark, mid_root).where("band_rank is not null")
    dist = {}
    for r in view.groupBy("sector", "band_rank").count().collect():
        dist.setdefault(r.sector, {})[r.band_rank] = r["count"]
    out = jobs.approx_band_median_by_sector(spark, mid_root).collect()
    assert {r.sector for r in out} == set(dist)
    for r in out:
        counts = dist[r.sector]
        total = sum(counts.values())
        assert r.banded_rows == total
        below = sum(c for k, c in counts.items() if k <= r.median_band_rank)
        above = sum(c for k, c in counts.items() if k >= r.median_band_rank)
        assert below >= 0.49 * total and above >= 0.49 * total


def test_sample_is_reproducible_and_sized(spark, mid_root):
    a = jobs.sample_incidents(spark, mid_root, 0.01, 7)
    b = jobs.sample_incidents(spark, mid_root, 0.01, 7)
    n = jobs._view(spark, mid_root).count()
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    assert abs(len(rows_a) - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_rows_without_copies_are_not_shuffled(spark, small_root):
    plan = jobs.duplicate_rows(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [_hash" in plan


def test_references_are_profiled_without_moving_whole_contents(spark, small_root):
    plan = jobs.repeated_references(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan and "named_struct(" not in plan and "struct(year" not in plan

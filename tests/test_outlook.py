"""Trend breaks against all ways to cut a series, late reports against SQL, changes between versions, and estimated references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.operators import changes, outlook
from breachlens.operators.incidents import clean_incidents
from breachlens.operators.saved_views import SAVED_VIEW_DISTINCT_REFERENCES_SQL
from breachlens.plans import current_dashboards, saved_dashboards
from breachlens.session import new_run_dir
from breachlens.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("seed", range(12))
def test_runs_are_the_best_of_all_cuts(seed):
    r = random.Random(seed)
    counts = np.array([r.choice([0, 5, 5, 6, 20]) if seed % 3 else 4 for _ in range(9)])
    penalty = r.choice([1.0, 10.0, 60.0])

    def total(starts):
        return sum(((counts[i:j] - counts[i:j].mean()) ** 2).sum() for i, j in zip(starts, [*starts[1:], 9])) + (len(starts) - 1) * penalty
    every = [(0, *cuts) for k in range(9) for cuts in combinations(range(1, 9), k)]
    least = min(map(total, every))
    assert tuple(outlook.best_runs(counts, penalty)) == next(s for s in every if total(s) <= least + 1e-9 * max(least, 1))


def test_quarters_of_each_sector_are_covered(spark, mid_root):
    rows = jobs.sector_trend_breaks(spark, mid_root).collect()
    view = jobs._view(spark, mid_root).where("year between 2017 and 2024 and month > 1")
    counts = {r.sector: r["count"] for r in view.groupBy("sector").count().collect()}
    for sector, count in counts.items():
        own = sorted((r for r in rows if r.sector == sector), key=lambda r: r.from_period)
        assert sum(r.quarters for r in own) == 32 and own[0].change_pct is None
        assert (str(own[0].from_period), str(own[-1].to_period)) == ("2017-02-01", "2024-11-01")
        assert sum(r.quarters * r.mean_incidents for r in own) == pytest.approx(count)
    assert {r.sector for r in rows} == set(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_reports_match_sql(spark, scale):
    assert_same(jobs.project_late_reports(spark, data_root(scale)), outlook.PROJECT_LATE_REPORTS_SQL, data_root(scale))


def test_changes_lead_from_one_version_to_the_other(spark):
    columns = ["a", "b"]
    old = spark.createDataFrame([("x", 1)] * 3 + [("x", None)] * 2 + [("gone", 2), ("same", 3)], "a string, b int")
    new = spark.createDataFrame([("x", 1)] + [("x", None)] * 5 + [(None, None), ("same", 3)], "a string, b int")
    found = changes.row_changes(old, new, columns)
    assert {tuple(r) for r in found.collect()} == {("x", 1, 3, 1), ("x", None, 2, 5), ("gone", 2, 1, 0), (None, None, 0, 1)}
    applied = changes.apply_changes(old, found, columns)
    assert sorted(map(repr, applied.collect())) == sorted(map(repr, new.collect()))
    assert changes.row_changes(new, new, columns).count() == 0


@pytest.mark.parametrize("bits", [64, changes.BITS])
def test_unchanged_rows_are_not_compared_in_full(spark, monkeypatch, bits):
    # Made-up versions: one content in 100 is corrected. With few bits, unchanged contents are sought too.
    monkeypatch.setattr(changes, "BITS", bits)
    old = spark.range(5000).selectExpr("cast(id AS string) AS a", "cast(id % 7 AS int) AS b")
    new = old.withColumn("b", F.when(F.col("a") % 100 == 0, -1).otherwise(F.col("b")))
    found = changes.row_changes(old, new, ["a", "b"])
    assert found.count() == 100 and found.where("b = -1 AND copies_before = 0 AND copies_after = 1").count() == 50
    assert changes.apply_changes(old, found, ["a", "b"]).exceptAll(new).count() == 0
    sought = changes._sought(old, found.select(changes._hash(["a", "b"]).alias("_hash")), ["a", "b"]).where("_sought").count()
    assert sought >= 50 and (bits == 64 or sought < 60)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimated_references_are_near(spark, scale):
    found = dict(jobs.saved_view_distinct_references(spark, data_root(scale)).collect())
    exact = {r[0]: r[1] for r in duckdb_rows(SAVED_VIEW_DISTINCT_REFERENCES_SQL, data_root(scale))[1]}
    assert found.keys() == exact.keys()
    assert all(abs(found[v] - n) <= max(1, 0.03 * n) for v, n in exact.items())


def test_replaced_files_leave_no_trace(spark, small_root):
    clean, views = clean_incidents(tables.incident_reports(spark, small_root)).cache(), tables.saved_views(spark, small_root)
    files = [r.source_file for r in clean.select("source_file").distinct().orderBy("source_file").collect()]
    early, late = clean.where(clean["source_file"].isin(files[::2])), clean.where(~clean["source_file"].isin(files[::2]))
    wrong = early.selectExpr("* except (year)", "2031 as year").unionByName(early.limit(50))
    state = new_run_dir(spark, "current")
    for delivered in (wrong, late, early, early):
        current_dashboards.update_totals(spark, delivered, state)
    totals = lambda: sorted(map(repr, current_dashboards.current_totals(spark, state).collect()))
    assert totals() == sorted(map(repr, saved_dashboards.counted_cells(clean).collect()))
    # A file that comes back empty, and a delivery that broke off before its list was written.
    current_dashboards.update_totals(spark, early.limit(0), state, early.select("source_file"))
    expected = sorted(map(repr, saved_dashboards.counted_cells(late).collect()))
    assert totals() == expected
    spark.createDataFrame([(1, 5, 5)], "n long, _delivery long, _load long").write.mode("append").partitionBy("_load").parquet(f"{state}/totals")
    assert totals() == expected
    panels = current_dashboards.deliver(spark, early, views, state, new_run_dir(spark, "panels"))
    assert_same(panels, saved_dashboards.SAVED_DASHBOARDS_SQL, small_root)
    clean.unpersist()  # later plans over the same table would read the stored rows

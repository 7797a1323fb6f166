"""Saved classifiers: found again for equal rows only, monitored on later rows, compared on held-out rows."""

import math

from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.session import new_run_dir
from breachlens.sources import tables


def test_monitoring_uses_the_saved_model_alone(spark, small_root, monkeypatch):
    path = new_run_dir(spark, "monitor-test")
    assert jobs.save_classifier(spark, small_root, path)
    monkeypatch.setattr(jobs.clf, "fit_classifier", None)
    rows = jobs.check_saved_classifier(spark, small_root, path).collect()
    later = tables.incident_reports(spark, small_root).where(
        "loaded_at >= timestamp'2023-01-01 00:00:00Z' and year is not null and incident_category in ('Cyber', 'Non Cyber')")
    assert sum(r.row_count for r in rows) == later.count() > 0
    assert sum(r.row_count * r.actual_share for r in rows) == round(later.where("incident_category = 'Cyber'").count(), 6)
    assert all(0 < r.mean_p < 1 and r.load_quarter.month in (1, 4, 7, 10) for r in rows)
    some = jobs.mon.quality_by_load_quarter(jobs.clf.load_model(spark, path), jobs._labelled_by_load(spark, small_root).where(
        "loaded_at >= timestamp'2023-01-01 00:00:00Z' and loaded_at < timestamp'2024-01-01 00:00:00Z'")).collect()
    assert {(r.load_quarter, r.row_count) for r in some} <= {(r.load_quarter, r.row_count) for r in rows}


def test_no_model_without_both_labels(spark, small_root):
    assert jobs.monitor_saved_model(spark, small_root, "1990-01-01").count() == 0


def test_a_changed_table_gets_new_weights(spark, small_root):
    first = jobs._model_kind(spark, small_root, "all_rows_classifier")
    jobs.classifier_coefficients(spark, small_root)
    home = jobs._saved_home(spark, first, "weights")
    assert home and home == jobs._saved_home(spark, first, "weights")
    changed = new_run_dir(spark, "changed-test")
    tables.incident_reports(spark, small_root).withColumn("year", F.col("year") + 1).write.parquet(f"{changed}/incident_reports.parquet")
    assert jobs._saved_home(spark, jobs._model_kind(spark, changed, "all_rows_classifier"), "weights") is None


def test_comparison_laws(spark, small_root):
    rows = {r.model: r for r in jobs.compare_classifiers(spark, small_root).collect()}
    best = min(rows.values(), key=lambda r: (r.log_loss, r.model))
    assert [r.model for r in rows.values() if r.selected] == [best.model]
    assert len({r.test_rows for r in rows.values()}) == 1
    train, test = (df.groupBy("label").agg(F.sum("weight").alias("n")).collect()
                   for df in jobs._assigned_rows(spark, jobs._model_home(spark, small_root)))
    share = {r.label: r.n / sum(x.n for x in train) for r in train}
    constant = -sum(r.n * math.log(share[r.label]) for r in test) / sum(r.n for r in test)
    assert rows["baseline"].log_loss < constant and rows["stronger"].log_loss < constant

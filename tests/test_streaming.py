"""Streams stopped and restarted half way end equal to the batch jobs over the same rows."""

from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.session import new_run_dir
from breachlens.sources import tables
from breachlens.streaming import extracts as sx
from breachlens.streaming import incidents as si


def _same(a, b):
    assert sorted(map(repr, map(tuple, a.collect()))) == sorted(map(repr, map(tuple, b.collect())))


def _land_in_two_runs(spark, root, start):
    raw = tables.incident_reports(spark, root)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    run = new_run_dir(spark, "stream-test")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    raw.where(F.unix_micros("loaded_at") < cut).write.parquet(landing, mode="append")
    start(landing, out, ckpt)
    raw.where(F.unix_micros("loaded_at") >= cut).write.parquet(landing, mode="append")
    start(landing, out, ckpt)
    # A restart with nothing new must not change anything.
    start(landing, out, ckpt)
    return out


def test_quarterly_counts_stream(spark, small_root):
    out = _land_in_two_runs(spark, small_root, lambda l, o, c: si.stream_quarterly_counts(spark, l, o, c))
    _same(si.quarterly_counts(spark, out), jobs.incidents_over_time(spark, small_root))


def test_kpi_stream(spark, small_root):
    out = _land_in_two_runs(spark, small_root, lambda l, o, c: si.stream_kpis(spark, l, o, c))
    _same(si.kpis(spark, out), jobs.dashboard_kpis(spark, small_root))


def test_top_types_stream(spark, small_root):
    out = _land_in_two_runs(spark, small_root, lambda l, o, c: si.stream_top_incident_types(spark, l, o, c))
    _same(si.top_incident_types(spark, out), jobs.top_incident_types(spark, small_root))


def test_ingest_stream_replaces_redelivered_file(spark, small_root):
    lines = tables.extract_lines(spark, small_root)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    run = new_run_dir(spark, "ingest-stream-test")
    landing, path, ckpt = f"{run}/landing", f"{run}/t", f"{run}/c"
    lines.where(F.col("file_name") == files[0]).write.parquet(landing, mode="append")
    sx.stream_ingest_extracts(spark, landing, path, ckpt)
    # Every file now, the first one delivered again.
    lines.write.parquet(landing, mode="append")
    sx.stream_ingest_extracts(spark, landing, path, ckpt, max_files_per_trigger=1)
    _same(jobs.ex.loaded_rows(spark, path), jobs.ex.ingest_extracts(lines))

"""Dashboard refresh panels equal the row-level reports; CSV files round-trip exactly."""

from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.operators import incidents as inc
from breachlens.operators import reports as rep
from breachlens.plans import dashboard as dash
from breachlens.plans import merge
from breachlens.session import new_run_dir
from breachlens.sources import csv_files, tables
from breachlens.sources import deliveries as dv


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_refresh_panels_equal_reports(spark, mid_root):
    clean = jobs._clean(spark, mid_root)
    view = inc.default_view(clean)
    p = dash.panels(dash.counted_cells(clean))
    _same(p["top_incident_types"], rep.top_incident_types(view))
    _same(p["kpis"], rep.headline_kpis(clean))
    _same(p["incidents_over_time"], rep.incidents_over_time(view))
    _same(p["category_counts"], rep.category_counts(view))
    _same(p["sector_category_matrix"], rep.sector_category_matrix(view))
    _same(p["top_type_share"], rep.top_type_share(view))
    _same(p["impact_by_category"], rep.impact_by_category(view))
    _same(p["impact_distribution"], rep.impact_distribution(view))
    _same(p["sector_drilldown"], rep.sector_drilldown(view))
    _same(p["drilldown_options"], rep.drilldown_options(view))


def test_refresh_writes_every_panel(spark, small_root):
    out = jobs.dashboard_refresh(spark, small_root, years=[2020, 2021], drill_sector="Health care")
    rows = {r.panel: r.rows for r in out.collect()}
    assert rows["kpis"] == 1 and rows["impact_distribution"] == 6
    kpi = spark.read.parquet([r.path for r in out.collect() if r.panel == "kpis"][0]).first()
    assert (kpi.year_min, kpi.year_max) == (2020, 2021)


def test_empty_selection(spark, small_root):
    clean = jobs._clean(spark, small_root)
    p = dash.panels(dash.counted_cells(clean), sectors=[])
    k = p["kpis"].first()
    assert (k.total_incidents, k.pct_cyber, k.pct_high_impact) == (0, 0.0, 0.0)
    assert k.year_min is not None
    assert p["impact_distribution"].count() == 0 and p["incidents_over_time"].count() == 0


def test_csv_round_trip_keeps_values(spark, small_root):
    raw = tables.incident_reports(spark, small_root).select(*jobs.inc.CLEAN_COLUMNS[:11])
    # Made-up awkward values for the test: spaces, quotes, commas, a line break, a token, Unicode.
    extra = spark.createDataFrame(
        [(" BI1 ", 2020, 'Qtr "1"', "a,b", "x\ny", "N/A", "Cyber ", "é – ü", "", "Health care ", None)],
        raw.schema)
    rows = raw.unionByName(extra)
    path = new_run_dir(spark, "csv-test")
    csv_files.write_incidents_csv(rows.repartition(3), path)
    back = csv_files.read_incidents_csv(spark, path)
    norm = [tuple(None if v == "" else v for v in r) for r in rows.collect()]
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, norm))


def test_merge_replaces_redelivered_releases(spark, small_root):
    raw = tables.incident_reports(spark, small_root)
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    order = spark.createDataFrame(list(enumerate(files + files[:3])), "delivery long, source_file string")
    delivered, path = raw.join(order, "source_file"), new_run_dir(spark, "merge-test")
    # The first delivery of the first file had other rows.
    delivered = delivered.withColumn("sector", F.when(F.col("delivery") > 0, F.col("sector")))
    merge.merge_deliveries(spark, delivered.where("delivery < 4"), path)
    _same(merge.merge_deliveries(spark, delivered, path), inc.clean_incidents(raw))
    # A restart with nothing new changes nothing.
    _same(merge.merge_deliveries(spark, delivered, path), inc.clean_incidents(raw))
    assert dv.ledger(spark, path, "source_file").count() == len(files) + 3


def test_clean_table_gathers_each_year(spark):
    path = new_run_dir(spark, "gathered_years")
    inc.write_clean_table(spark.range(0, 80, 1, 8).selectExpr("id", "CAST(2020 + id % 2 AS INT) AS year"), path)
    written = spark.read.parquet(path)
    assert written.count() == 80 and written.select("_metadata.file_path").distinct().count() == 2

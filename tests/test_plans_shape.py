"""Physical plans: filters reach the scan, no Python UDFs, no nested-loop or cartesian joins."""

import pytest

from breachlens import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = [
    "dashboard_kpis", "incidents_over_time", "incidents_over_time_dense", "category_counts",
    "sector_category_matrix", "top_incident_types", "top_type_trend", "top_type_share",
    "impact_by_category", "impact_distribution", "sector_drilldown_all", "saved_view_kpis",
    "saved_view_over_time", "saved_view_top_type_share", "saved_view_drilldown", "saved_view_impact",
    "label_variants", "repeated_references", "extract_rejects", "stratified_split", "feature_vocabulary",
]


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_nested_loops(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_default_view_filters_are_pushed_down(spark, small_root):
    plan = _plan(jobs.top_incident_types(spark, small_root))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(sector), IsNotNull(incident_category)" in plan


@pytest.mark.parametrize("name", ["top_type_trend", "sector_year_trend", "repeated_references", "incidents_over_time_dense"])
def test_report_reads_its_table_once(spark, small_root, name):
    assert _plan(getattr(jobs, name)(spark, small_root)).count("FileScan parquet") == 1


def test_projection_is_pruned(spark, small_root):
    plan = _plan(jobs.sector_category_matrix(spark, small_root))
    assert "ReadSchema: struct<year:int,incident_category:string,sector:string>" in plan

"""Dashboard panels against reference SQL, at two scales of the test tables."""

import pytest

from breachlens import jobs
from breachlens.operators import incidents as inc
from breachlens.operators import reports as rep
from tests.oracle import assert_same

CASES = {
    "filter_incidents": inc.FILTER_INCIDENTS_SQL,
    "high_impact_incidents": inc.HIGH_IMPACT_INCIDENTS_SQL,
    "dashboard_kpis": rep.DASHBOARD_KPIS_SQL,
    "kpis_by_year": rep.KPIS_BY_YEAR_SQL,
    "kpis_by_sector": rep.KPIS_BY_SECTOR_SQL,
    "quarterly_kpis": rep.QUARTERLY_KPIS_SQL,
    "incidents_over_time": rep.INCIDENTS_OVER_TIME_SQL,
    "incidents_over_time_dense": rep.INCIDENTS_OVER_TIME_DENSE_SQL,
    "sector_year_trend": rep.SECTOR_YEAR_TREND_SQL,
    "category_counts": rep.CATEGORY_COUNTS_SQL,
    "sector_category_counts": rep.SECTOR_CATEGORY_COUNTS_SQL,
    "sector_category_matrix": rep.SECTOR_CATEGORY_MATRIX_SQL,
    "facet_crosstab": rep.FACET_CROSSTAB_SQL,
    "type_label_purity": rep.TYPE_LABEL_PURITY_SQL,
    "impact_by_category": rep.IMPACT_BY_CATEGORY_SQL,
    "impact_distribution": rep.IMPACT_DISTRIBUTION_SQL,
    "top_incident_types": rep.TOP_INCIDENT_TYPES_SQL,
    "sector_drilldown": rep.SECTOR_DRILLDOWN_SQL,
    "sector_drilldown_all": rep.SECTOR_DRILLDOWN_ALL_SQL,
    "top_type_trend": rep.TOP_TYPE_TREND_SQL,
    "top_type_share": rep.TOP_TYPE_SHARE_SQL,
    "facet_values": rep.FACET_VALUES_SQL,
    "drilldown_options": rep.DRILLDOWN_OPTIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, mid_root, name):
    assert_same(getattr(jobs, name)(spark, mid_root), CASES[name], mid_root)


def test_clean_incidents_matches_sql(spark, small_root):
    assert_same(jobs.clean_incidents(spark, small_root), inc.CLEAN_INCIDENTS_SQL, small_root)


def test_incidents_over_time_in_period_order(spark, small_root):
    rows = jobs.incidents_over_time(spark, small_root).collect()
    keys = [(r.period, r.incident_category) for r in rows]
    assert keys == sorted(keys)

"""Saved-view batches against reference SQL, including views on odd rows."""

import pytest

from breachlens import jobs
from breachlens.operators import saved_views as sv
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "saved_view_kpis": sv.SAVED_VIEW_KPIS_SQL,
    "saved_view_over_time": sv.SAVED_VIEW_OVER_TIME_SQL,
    "saved_view_top_type_share": sv.SAVED_VIEW_TOP_TYPE_SHARE_SQL,
    "saved_view_drilldown": sv.SAVED_VIEW_DRILLDOWN_SQL,
    "saved_view_impact": sv.SAVED_VIEW_IMPACT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_saved_view_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), CASES[name], root)


def test_empty_and_null_lists(spark):
    rows = [
        # Made-up views for the test: all defaults, an empty sector list, a list with a repeat.
        (1, "all", None, None, None, None, None),
        (2, "none", None, [], None, None, None),
        (3, "repeat", [2021, 2021], None, ["Cyber"], 3, "Health care"),
    ]
    views = spark.createDataFrame(
        rows, "view_id bigint, view_name string, years array<int>, sectors array<string>, "
              "categories array<string>, top_n int, drill_sector string")
    clean = jobs._clean(spark, data_root("sf0.001"))
    view = clean.where("year is not null and sector is not null and incident_category is not null")
    kpis = {r.view_id: r for r in sv.saved_view_kpis(clean, view, views).collect()}
    assert kpis[1].total_incidents == view.count()
    assert kpis[2].total_incidents == 0 and kpis[2].pct_cyber == 0.0
    assert kpis[3].total_incidents == view.where("year = 2021 and incident_category = 'Cyber'").count()
    assert (kpis[3].year_min, kpis[3].year_max) == (2021, 2021)
    assert sv.saved_view_over_time(view, views).where("view_id = 2").count() == 0

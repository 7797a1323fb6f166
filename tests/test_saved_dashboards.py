"""Panels of all saved views against reference SQL."""

import pytest

from breachlens import jobs
from breachlens.plans.saved_dashboards import SAVED_DASHBOARDS_SQL
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panels_match_sql(spark, scale):
    root = data_root(scale)
    assert_same(jobs.refresh_saved_dashboards(spark, root), SAVED_DASHBOARDS_SQL, root)

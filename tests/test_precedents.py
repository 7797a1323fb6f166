"""Precedents of scenarios against SQL that compares every pair of rows."""

import pytest

from breachlens import jobs
from breachlens.operators.precedents import SCENARIO_PRECEDENTS_SQL
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_precedents_match_sql(spark, scale):
    assert_same(jobs.scenario_precedents(spark, data_root(scale)), SCENARIO_PRECEDENTS_SQL, data_root(scale))


def test_many_scenarios_are_not_sent_to_every_task(spark, small_root):
    plan = jobs.scenario_precedents(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_key_0" in plan and "BroadcastHashJoin [_key_0" not in plan

"""Drill-down cube, merged incidents, view facets and label spellings, on test tables and on made-up rows."""

import pytest
from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.operators import consolidation as con
from breachlens.operators import quality as qa
from breachlens.operators import saved_views as sv
from breachlens.schema import RAW_SCHEMA
from breachlens.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "incident_cube": con.INCIDENT_CUBE_SQL,
    "consolidate_incidents": con.CONSOLIDATE_INCIDENTS_SQL,
    "saved_view_facet_values": sv.SAVED_VIEW_FACET_VALUES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), CASES[name], root)


def test_labels_get_one_spelling(spark):
    # Made-up labels in several spellings.
    sectors = ["Legal", "legal", "legal", " Legal ", "Law", None]
    quarters = ["qtr 2", "Qtr 2 ", "qtr 2", "Qtr 5", None, "Qtr 1"]
    rows = [tuple({"sector": s, "quarter": q, "year": 2020}.get(c) for c in RAW_SCHEMA.names) for s, q in zip(sectors, quarters)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    found = con.harmonize_labels(raw, con.label_replacements(raw)).collect()
    assert sorted((r.sector or "", r.quarter or "", r.month) for r in found) == [
        ("", "Qtr 1", 2), ("Law", "", 1), ("legal", "Qtr 2", 5), ("legal", "Qtr 2", 5), ("legal", "Qtr 2", 5), ("legal", "Qtr 5", 1)]


def test_harmonized_labels_have_no_variants(spark, small_root):
    rows = jobs.harmonize_labels(spark, small_root)
    assert rows.count() == tables.incident_reports(spark, small_root).count()
    assert qa.label_variants(rows).count() == 0 and con.label_replacements(rows).where(F.col("column_name") != "subjects_band").count() == 0

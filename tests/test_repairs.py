"""Release files of different layouts, odd years, reproducible samples, and the exposure breakdowns."""

import datetime

import pytest

from breachlens import jobs
from breachlens.functions.cleaning import period_date
from breachlens.operators import approx, exposure
from breachlens.schema import COLUMN_HEADERS, CONTENT_COLUMNS
from breachlens.session import new_run_dir
from breachlens.sources import csv_files
from tests.oracle import assert_same


def test_each_csv_file_is_read_by_its_own_header(spark):
    # Made-up rows in two column orders, one with a missing-value token.
    path = new_run_dir(spark, "csv-orders")
    headers = [COLUMN_HEADERS[c] for c in CONTENT_COLUMNS]
    for order, sector in ((headers, "Legal"), (headers[::-1], "Health")):
        row = {h: "N/A" for h in headers} | {"Sector": sector, "Year": "2022", "Quarter": "Qtr 2", "BI Reference": "BI1"}
        spark.createDataFrame([tuple(row[h] for h in order)], order).write.mode("append").option("header", True).csv(path)
    rows = csv_files.load_published_csv(spark, path, new_run_dir(spark, "loaded")).collect()
    assert {(r.sector, r.year, r.bi_reference, r.incident_type, r.period) for r in rows} == {
        (s, 2022, "BI1", None, datetime.date(2022, 5, 1)) for s in ("Legal", "Health")}


def test_years_out_of_range_have_no_period(spark):
    rows = spark.createDataFrame([(99999999, 2), (-5, 2), (None, 2), (2020, 2)], "year int, month int")
    assert [r.p for r in rows.select(period_date().alias("p")).collect()] == [None, None, None, datetime.date(2020, 2, 1)]


def test_sample_does_not_depend_on_partitions(spark, mid_root):
    view = jobs._view(spark, mid_root)
    n = view.count()
    a, b = (sorted(map(repr, approx.sample_incidents(v).collect())) for v in (view, view.repartition(13)))
    assert a == b and abs(len(a) - n * 0.01) <= 5 * (n * 0.01 * 0.99) ** 0.5


@pytest.mark.parametrize("job,sql", [(jobs.data_type_exposure, exposure.DATA_TYPE_EXPOSURE_SQL),
                                     (jobs.time_to_report_by_sector, exposure.TIME_TO_REPORT_BY_SECTOR_SQL),
                                     (jobs.decision_outcomes_by_type, exposure.DECISION_OUTCOMES_BY_TYPE_SQL)])
def test_exposure_matches_sql(spark, mid_root, job, sql):
    assert_same(job(spark, mid_root), sql, mid_root)

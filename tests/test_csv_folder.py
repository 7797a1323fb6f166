"""Folders of published CSV files: read by several tasks, whatever the files are called, and shown as a dashboard."""

import csv
import random

import pytest

from breachlens import __main__ as command
from breachlens import jobs
from breachlens.plans.saved_dashboards import SAVED_DASHBOARDS_SQL
from breachlens.schema import COLUMN_HEADERS, CONTENT_COLUMNS, NULL_TOKENS
from breachlens.session import new_run_dir
from breachlens.sources import csv_files
from tests.oracle import assert_same

NAMES = ["incidents Q1 2023.csv", "100%.csv", "#2.csv", "a+b [1].csv", "é {x}.csv"]


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    """Made-up rows with every kind of awkward text, in files with different column orders and line ends."""
    folder, r = tmp_path_factory.mktemp("published csv"), random.Random(4)
    words = ["Legal", ' "quoted", text ', "two\nlines", "a\r\nb", "N/A", "naïve – ß", "x" * 300, "", " ", "#", '"', ",,"]
    rows = []
    for i, name in enumerate(NAMES):
        order = [COLUMN_HEADERS[c] for c in CONTENT_COLUMNS]
        r.shuffle(order)
        own = [{h: r.choice(words) for h in order} | {"Year": str(r.randint(2017, 2024))} for _ in range(400)]
        with open(folder / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, order, lineterminator="\r\n" if i % 2 else "\n")
            writer.writeheader()
            writer.writerows(own)
        rows += own
    return str(folder), rows


def test_large_files_are_read_by_several_tasks(spark, published):
    folder, rows = published
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = csv_files.numbered_lines(spark, folder)
        found = csv_files.read_incidents_csv(spark, folder).collect()
        parts = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts > 3 * len(NAMES)
    expected = [tuple(int(row[h]) if h == "Year" else row[h] or None for h in map(COLUMN_HEADERS.get, CONTENT_COLUMNS)) for row in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    for name in {r.file_name for r in lines.select("file_name").distinct().collect()}:
        with open(name.removeprefix("file:"), newline="", encoding="utf-8") as file:
            whole = file.read().split("\n")[:-1]
        own = lines.where(lines["file_name"] == name).orderBy("line_no").collect()
        assert [r.line_no for r in own] == list(range(1, len(whole) + 1)) and [r.line for r in own] == whole


def test_missing_value_tokens_become_null(spark, published):
    folder, rows = published
    found = csv_files.load_published_csv(spark, folder, new_run_dir(spark, "loaded")).collect()
    assert len(found) == len(rows)
    assert sum(r.sector is None for r in found) == sum(row["Sector"] in NULL_TOKENS for row in rows)


def test_dashboard_of_a_csv_folder(spark, small_root):
    raw = jobs.tables.incident_reports(spark, small_root)
    folder = new_run_dir(spark, "csv-dashboard")
    csv_files.write_incidents_csv(raw, folder)
    years, categories = [2019, 2020, 2021], ["Cyber", "Non Cyber"]
    found = jobs.dashboard_from_csv_folder(spark, folder, years, None, categories, 6, "Health care")
    view = f"(SELECT 0 AS view_id, {years} AS years, NULL::VARCHAR[] AS sectors, {categories} AS categories, 6 AS top_n, 'Health care' AS drill_sector)"
    panels = SAVED_DASHBOARDS_SQL.replace("saved_views s", f"{view} s")
    assert_same(found, f"SELECT panel, item, series, value FROM ({panels}) AS p", small_root)
    assert jobs.dashboard_from_csv_folder(spark, folder, []).count() == 5


def test_command_line_passes_choices(spark, small_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["filter_incidents", small_root, "--years", "2020", "--categories", "Cyber", "--out", str(tmp_path / "out")])
    rows = spark.read.parquet(str(tmp_path / "out"))
    assert {tuple(r) for r in rows.select("year", "incident_category").distinct().collect()} == {(2020, "Cyber")}
    for wrong in (["category_counts", small_root, "--years", "2020"], ["save_classifier", small_root], ["category_counts"], ["none", small_root]):
        with pytest.raises(SystemExit):
            command.parse(wrong)

"""Breakdowns by kind of data, reporting delay and regulator decision, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlens.operators.incidents import DEFAULT_VIEW_SQL

DATA_TYPE_EXPOSURE_SQL = f"""
SELECT year, incident_category, data_kind, count(*) AS incidents
FROM (SELECT year, incident_category, unnest(list_distinct(string_split(data_type, '; '))) AS data_kind
      FROM ({DEFAULT_VIEW_SQL}) AS v)
WHERE data_kind <> '' GROUP BY ALL
"""

TIME_TO_REPORT_BY_SECTOR_SQL = f"""
SELECT *, incidents / sum(incidents) OVER (PARTITION BY sector, year) AS share
FROM (SELECT sector, year, time_to_report, count(*) AS incidents
      FROM ({DEFAULT_VIEW_SQL}) AS v WHERE time_to_report IS NOT NULL GROUP BY ALL)
"""

DECISION_OUTCOMES_BY_TYPE_SQL = f"""
SELECT *, incidents / sum(incidents) OVER (PARTITION BY incident_type, subjects_band) AS share
FROM (SELECT incident_type, subjects_band, band_rank, decision_taken, count(*) AS incidents
      FROM ({DEFAULT_VIEW_SQL}) AS v
      WHERE incident_type IS NOT NULL AND decision_taken IS NOT NULL AND band_rank IS NOT NULL GROUP BY ALL)
"""


def data_type_exposure(view: DataFrame) -> DataFrame:
    """Incidents per year, category and kind of data; a row counts once for each kind that it lists."""
    # Long lists repeat often, so they are counted before they are split.
    lists = view.where("data_type is not null").groupBy("year", "incident_category", "data_type").agg(F.count("*").alias("n"))
    kinds = lists.select("year", "incident_category", "n", F.explode(F.array_distinct(F.split("data_type", "; "))).alias("data_kind"))
    return kinds.where("data_kind <> ''").groupBy("year", "incident_category", "data_kind").agg(F.sum("n").alias("incidents"))


def _with_share(rows: DataFrame, whole: list[str], part: list[str]) -> DataFrame:
    """Counts of rows by whole and part, and the share of each part in its whole."""
    counts = rows.groupBy(*whole, *part).agg(F.count("*").alias("incidents"))
    return counts.withColumn("share", F.col("incidents") / F.sum("incidents").over(Window.partitionBy(*whole)))


def time_to_report_by_sector(view: DataFrame) -> DataFrame:
    """Share of each reporting delay in its sector and year."""
    return _with_share(view.where("time_to_report is not null"), ["sector", "year"], ["time_to_report"])


def decision_outcomes_by_type(view: DataFrame) -> DataFrame:
    """Share of each decision among incidents of one type and impact band."""
    used = view.where("incident_type is not null and decision_taken is not null and band_rank is not null")
    return _with_share(used, ["incident_type", "subjects_band", "band_rank"], ["decision_taken"])

"""The clean incident table and the dashboard's row selections.

Cleaning is one projection over the landed rows: it adds the plotting month,
the period date and the impact band's rank, and nulls out unrecognised bands.
Nothing is deduplicated; every landed row is an incident.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.functions import band_rank, in_default_view, is_high_impact, period_date, quarter_month
from breachlens.functions.predicates import selection_predicate
from breachlens.schema import CLEAN_COLUMNS

# Reference SQL (DuckDB) for the cleaning rules, over the landed table.
CLEAN_INCIDENTS_SQL = """
SELECT bi_reference, year, quarter, data_subject_type, data_type, decision_taken,
       incident_category, incident_type,
       CASE WHEN subjects_band IN ('1 to 9', '10 to 99', '100 to 1k', '1k to 10k', '10k to 100k', 'Over 100k')
            THEN subjects_band END AS subjects_band,
       sector, time_to_report, source_file, loaded_at,
       CASE quarter WHEN 'Qtr 1' THEN 2 WHEN 'Qtr 2' THEN 5 WHEN 'Qtr 3' THEN 8 WHEN 'Qtr 4' THEN 11 ELSE 1 END AS month,
       make_date(year, CASE quarter WHEN 'Qtr 1' THEN 2 WHEN 'Qtr 2' THEN 5 WHEN 'Qtr 3' THEN 8
                                    WHEN 'Qtr 4' THEN 11 ELSE 1 END, 1) AS period,
       CASE subjects_band WHEN '1 to 9' THEN 1 WHEN '10 to 99' THEN 2 WHEN '100 to 1k' THEN 3
            WHEN '1k to 10k' THEN 4 WHEN '10k to 100k' THEN 5 WHEN 'Over 100k' THEN 6 END AS band_rank
FROM incident_reports
"""

# Reference SQL (DuckDB) for the default dashboard view over the cleaned rows.
DEFAULT_VIEW_SQL = f"""
SELECT * FROM ({CLEAN_INCIDENTS_SQL}) AS clean
WHERE year IS NOT NULL AND sector IS NOT NULL AND incident_category IS NOT NULL
"""

FILTER_INCIDENTS_SQL = f"""
SELECT * FROM ({CLEAN_INCIDENTS_SQL}) AS clean
WHERE year IN (2019, 2020, 2021) AND sector IS NOT NULL AND incident_category IN ('Cyber', 'Non Cyber')
"""

HIGH_IMPACT_INCIDENTS_SQL = f"""
SELECT * FROM ({DEFAULT_VIEW_SQL}) AS v WHERE band_rank >= 4
"""


def clean_incidents(raw: DataFrame, *carry: str) -> DataFrame:
    """Landed rows with month, period and band_rank, and the columns to carry along; unlisted bands become null."""
    rank = band_rank("subjects_band")
    month = quarter_month("quarter")
    return (
        raw.withColumns({"month": month, "band_rank": rank})
        .withColumn("period", period_date("year", "month"))
        .withColumn("subjects_band", F.when(F.col("band_rank").isNotNull(), F.col("subjects_band")))
        .select(*CLEAN_COLUMNS, *carry)
    )


def filter_incidents(clean: DataFrame, years: Iterable[int] | None = None,
                     sectors: Iterable[str] | None = None,
                     categories: Iterable[str] | None = None) -> DataFrame:
    """Rows matching the three dashboard filters; ``None`` means every listed value."""
    return clean.where(selection_predicate(years, sectors, categories))


def default_view(df: DataFrame) -> DataFrame:
    """Rows shown with every filter at its default (year, sector and category present)."""
    return df.where(in_default_view())


def high_impact(clean: DataFrame) -> DataFrame:
    """Rows whose band affected a thousand or more data subjects."""
    return clean.where(is_high_impact("band_rank"))


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Write the clean table with one folder per incident year.

    Year is the dashboard's main filter, so reads of a year selection prune to
    its folders. Rows are gathered by year before the write and a large year is
    spread over several tasks, so that no task has to sort many rows into folders.
    Release-level replacement is the merge plan's table.
    """
    clean.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(path)


def read_clean_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)

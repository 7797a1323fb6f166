"""Readers for the landed Parquet tables.

A table folder holds one ``<name>.parquet`` dataset per table. Readers select
columns by name so that added columns in newer landings do not break jobs,
and leave filtering to the caller so Catalyst can push it into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlens.schema import RAW_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """Landed incident rows: the 11 published fields plus release file and load time."""
    return read_table(spark, root, "incident_reports").select(*RAW_COLUMNS)


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw release files, one row per text line."""
    return read_table(spark, root, "extract_lines").select("file_name", "line_no", "line")


def risk_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Hypothetical incidents to score with the classifier."""
    return read_table(spark, root, "risk_scenarios")


def saved_views(spark: SparkSession, root: str) -> DataFrame:
    """Saved dashboard filter selections."""
    return read_table(spark, root, "saved_views")

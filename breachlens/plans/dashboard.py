"""Recompute every dashboard panel for one filter selection and write each panel's table.

The selection is scanned once and reduced to counted cells over the columns
the panels use (period, year, sector, category, type, band). The cells are
written as their own small table, which cuts the lineage, and every panel is
then computed from them with weighted counts, so the fact rows are read a
single time however many panels there are. If all years are chosen, the cells
cover the whole table, whose year range is one of the indicators.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.operators import reports as rep
from breachlens.operators.incidents import filter_incidents

CELL_COLUMNS = ("period", "year", "sector", "incident_category", "incident_type", "band_rank")


def counted_cells(rows: DataFrame) -> DataFrame:
    """Rows reduced to counts over the columns that panels use."""
    return rows.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("n"))


def panels(table_cells: DataFrame, years: Iterable[int] | None = None, sectors: Iterable[str] | None = None,
           categories: Iterable[str] | None = None, top_n: int = 5, drill_sector: str | None = None) -> dict[str, DataFrame]:
    """Every panel of the dashboard for one selection, from counted cells that include it.

    The year range follows the year filter alone: the chosen years, or the range of
    all cells when all are chosen.
    """
    cells = filter_incidents(table_cells, years, sectors, categories)
    return {
        "kpis": rep.headline_kpis(table_cells, years, sectors, categories, weight="n"),
        "incidents_over_time": rep.incidents_over_time(cells, weight="n"),
        "category_counts": rep.category_counts(cells, weight="n"),
        "sector_category_matrix": rep.sector_category_matrix(cells, weight="n"),
        "top_type_share": rep.top_type_share(cells, top_n, weight="n"),
        "impact_by_category": rep.impact_by_category(cells, weight="n"),
        "impact_distribution": rep.impact_distribution(cells, weight="n"),
        "top_incident_types": rep.top_k(cells, "incident_type", weight="n"),
        "sector_drilldown": rep.sector_drilldown(cells, drill_sector, weight="n"),
        "drilldown_options": rep.drilldown_options(cells),
    }


def refresh_dashboard(spark: SparkSession, clean: DataFrame, out_dir: str, years=None, sectors=None,
                      categories=None, top_n: int = 5, drill_sector: str | None = None) -> DataFrame:
    """Write every panel under ``out_dir/<panel>`` and return (panel, rows, path) for each."""
    rows = clean if years is None else filter_incidents(clean, years, sectors, categories)
    counted_cells(rows).write.parquet(f"{out_dir}/_cells")
    cells = spark.read.parquet(f"{out_dir}/_cells")
    written = []
    for name, df in panels(cells, years, sectors, categories, top_n, drill_sector).items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        written.append((name, path))
    summary = None
    for name, path in written:
        part = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("panel"), "rows", F.lit(path).alias("path"))
        summary = part if summary is None else summary.unionByName(part)
    return summary

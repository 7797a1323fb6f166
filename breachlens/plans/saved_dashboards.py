"""Recompute every panel of every saved dashboard view in one run.

The facts are read once and reduced to counted cells, which are stored. All
panels come from these cells and are written as one table with a folder per
panel, so an application can load a panel, or all panels of one view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.operators import saved_views as sv
from breachlens.operators.incidents import default_view
from breachlens.plans.dashboard import counted_cells

KPIS = ("total_incidents", "pct_cyber", "pct_high_impact", "year_min", "year_max")

_ANY_SECTOR_SQL = sv.SAVED_VIEW_DRILLDOWN_SQL.replace("(s.drill_sector IS NULL OR sel.sector = s.drill_sector)", "true")

SAVED_DASHBOARDS_SQL = " UNION ALL ".join([
    *[f"SELECT view_id, 'kpis' AS panel, '{k}' AS item, NULL AS series, CAST({k} AS DOUBLE) AS value FROM ({sv.SAVED_VIEW_KPIS_SQL}) AS t"
      for k in KPIS],
    f"SELECT view_id, 'over_time', CAST(period AS VARCHAR), incident_category, incidents FROM ({sv.SAVED_VIEW_OVER_TIME_SQL}) AS t",
    f"SELECT view_id, 'categories', incident_category, NULL, sum(incidents) FROM ({sv.SAVED_VIEW_OVER_TIME_SQL}) AS t GROUP BY ALL",
    f"SELECT * FROM (WITH {sv._SELECTED_SQL} SELECT view_id, 'sectors', sector, incident_category, count(*) FROM sel GROUP BY ALL) AS t",
    f"SELECT view_id, 'top_types', incident_type, NULL, incidents FROM ({_ANY_SECTOR_SQL}) AS t",
    f"SELECT view_id, 'type_share', CAST(period AS VARCHAR), incident_type, share FROM ({sv.SAVED_VIEW_TOP_TYPE_SHARE_SQL}) AS t",
    f"SELECT view_id, 'impact', subjects_band, incident_category, incidents FROM ({sv.SAVED_VIEW_IMPACT_SQL}) AS t",
    f"SELECT view_id, 'bands', subjects_band, NULL, sum(incidents) FROM ({sv.SAVED_VIEW_IMPACT_SQL}) AS t GROUP BY ALL",
    f"SELECT view_id, 'drilldown', incident_type, NULL, incidents FROM ({sv.SAVED_VIEW_DRILLDOWN_SQL}) AS t",
])


def _entries(panel: str, rows: DataFrame, item: str, series: str | None, value: str) -> DataFrame:
    return rows.select("view_id", F.lit(panel).alias("panel"), F.col(item).cast("string").alias("item"),
                       (F.col(series) if series else F.lit(None)).cast("string").alias("series"),
                       F.col(value).cast("double").alias("value"))


def _summed(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy("view_id", key).agg(F.sum("incidents").alias("incidents"))


def view_panels(cells: DataFrame, views: DataFrame) -> dict[str, DataFrame]:
    """Every panel of all views as (view_id, panel, item, series, value), from counted cells of the whole table.

    A view that selects nothing has its indicators only. Periods are written as YYYY-MM-DD.
    """
    rows = default_view(cells)
    kpis = sv.saved_view_kpis(cells, rows, views, weight="n").select("view_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).cast("double").alias("value")) for name in KPIS])))
    sectors = sv.saved_view_sector_categories(rows, views, weight="n")
    impact = sv.saved_view_impact(rows, views, weight="n")
    any_sector = views.withColumn("drill_sector", F.lit(None).cast("string"))
    return {
        "kpis": _entries("kpis", kpis, "name", None, "value"),
        "over_time": _entries("over_time", sv.saved_view_over_time(rows, views, weight="n"),
                              "period", "incident_category", "incidents"),
        "categories": _entries("categories", _summed(sectors, "incident_category"), "incident_category", None, "incidents"),
        "sectors": _entries("sectors", sectors, "sector", "incident_category", "incidents"),
        "top_types": _entries("top_types", sv.saved_view_drilldown(rows, any_sector, weight="n"),
                              "incident_type", None, "incidents"),
        "type_share": _entries("type_share", sv.saved_view_top_type_share(rows, views, weight="n"),
                               "period", "incident_type", "share"),
        "impact": _entries("impact", impact, "subjects_band", "incident_category", "incidents"),
        "bands": _entries("bands", _summed(impact, "subjects_band"), "subjects_band", None, "incidents"),
        "drilldown": _entries("drilldown", sv.saved_view_drilldown(rows, views, weight="n"),
                              "incident_type", None, "incidents"),
    }


def write_panels(spark: SparkSession, cells: DataFrame, views: DataFrame, out_dir: str) -> DataFrame:
    """Write the panels of all views under ``out_dir/panels``, from stored cells of the whole table, and return them."""
    entries = None
    for panel in view_panels(cells, views).values():
        entries = panel if entries is None else entries.unionByName(panel)
    entries.write.partitionBy("panel").parquet(f"{out_dir}/panels")
    return spark.read.schema(entries.schema).parquet(f"{out_dir}/panels").select(*entries.columns)


def refresh_saved_dashboards(spark: SparkSession, clean: DataFrame, views: DataFrame, out_dir: str) -> DataFrame:
    """Count the clean rows once, and write and return the panels of all views."""
    counted_cells(clean).write.parquet(f"{out_dir}/cells")
    return write_panels(spark, spark.read.parquet(f"{out_dir}/cells"), views, out_dir)

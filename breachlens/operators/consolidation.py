"""One spelling per label, one incident per reference, and counts for every drill-down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions import fold_label
from breachlens.operators.incidents import CLEAN_INCIDENTS_SQL, DEFAULT_VIEW_SQL, clean_incidents
from breachlens.operators.quality import KNOWN_LABELS, VARIANT_COLUMNS, _unpivot
from breachlens.schema import BANDS

CUBE_DIMENSIONS = ("year", "sector", "incident_category", "incident_type", "subjects_band")

INCIDENT_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(sector) = 0 THEN 'sector' END,
                 CASE WHEN grouping(incident_category) = 0 THEN 'incident_category' END,
                 CASE WHEN grouping(incident_type) = 0 THEN 'incident_type' END,
                 CASE WHEN grouping(subjects_band) = 0 THEN 'subjects_band' END) AS broken_down_by,
       year, sector, incident_category, incident_type, subjects_band, count(*) AS incidents
FROM ({DEFAULT_VIEW_SQL}) AS v GROUP BY CUBE (year, sector, incident_category, incident_type, subjects_band)
"""


def incident_cube(view: DataFrame) -> DataFrame:
    """Incidents for every combination of the dimensions and all subtotals.

    Rows are counted once; only the counts are repeated for the 32 ways to break them down.
    """
    cells = view.groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("n"))
    cube = cells.cube(*CUBE_DIMENSIONS).agg(F.sum("n").alias("incidents"), *[F.grouping(d).alias(f"_{d}") for d in CUBE_DIMENSIONS])
    names = F.concat_ws(",", *[F.when(F.col(f"_{d}") == 0, d) for d in CUBE_DIMENSIONS])
    return cube.select(names.alias("broken_down_by"), *CUBE_DIMENSIONS, "incidents")


# List column of a consolidated incident, and the column whose values it holds.
MERGED_VALUES = {
    "periods": "period", "sectors": "sector", "incident_categories": "incident_category", "incident_types": "incident_type",
    "data_subject_types": "data_subject_type", "data_kinds": "data_type", "decisions": "decision_taken",
    "report_delays": "time_to_report",
}

CONSOLIDATE_INCIDENTS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN bi_reference IS NULL THEN row_number() OVER () END AS own FROM ({CLEAN_INCIDENTS_SQL}) AS c),
g AS (SELECT bi_reference, count(*) AS row_count, max(band_rank) AS b,
             {", ".join(f"coalesce(list_sort(list(DISTINCT {c}) FILTER ({c} IS NOT NULL)), []) AS {n}" for n, c in MERGED_VALUES.items())}
      FROM r GROUP BY bi_reference, own)
SELECT bi_reference, row_count, periods, sectors, incident_categories, incident_types, data_subject_types,
       list_sort(list_distinct(list_filter(flatten(list_transform(data_kinds, lambda x: string_split(x, '; '))), lambda x: x <> '')))
       AS data_kinds, decisions, report_delays,
       ['1 to 9', '10 to 99', '100 to 1k', '1k to 10k', '10k to 100k', 'Over 100k'][b] AS largest_band
FROM g
"""


def consolidate_incidents(clean: DataFrame) -> DataFrame:
    """One row per reference with all distinct values of its rows; rows without a reference stay by themselves.

    Distinct values are gathered before rows are shuffled, so a reference with many rows costs no more than its labels.
    """
    known = clean.where(F.col("bi_reference").isNotNull()).groupBy("bi_reference").agg(
        F.count("*").alias("row_count"), F.max("band_rank").alias("_band"), *[F.collect_set(c).alias(n) for n, c in MERGED_VALUES.items()])
    alone = clean.where(F.col("bi_reference").isNull()).select(
        "bi_reference", F.lit(1).cast("long").alias("row_count"), F.col("band_rank").alias("_band"),
        *[F.array_compact(F.array(c)).alias(n) for n, c in MERGED_VALUES.items()])

    def values(name: str) -> Column:
        if name == "data_kinds":
            kinds = F.flatten(F.transform(name, lambda x: F.split(x, "; ")))
            return F.sort_array(F.array_distinct(F.filter(kinds, lambda x: x != ""))).alias(name)
        return F.sort_array(name).alias(name)
    return known.unionByName(alone).select(
        "bi_reference", "row_count", *[values(n) for n in MERGED_VALUES],
        F.get(F.array(*[F.lit(b) for b in BANDS]), F.col("_band") - 1).alias("largest_band"))


def label_replacements(raw: DataFrame) -> DataFrame:
    """Spellings to replace: column_name, old_value, new_value, row_count.

    Spellings that differ in case or outer space only are one label. Its spelling is the known one if there is such a
    label, else the most frequent one.
    """
    counts = (_unpivot(raw, VARIANT_COLUMNS).where(F.col("raw_value").isNotNull())
              .groupBy("column_name", F.col("raw_value").alias("old_value")).agg(F.count("*").alias("row_count"))
              .withColumn("folded", fold_label("old_value")))
    known = F.create_map(*[F.lit(x) for c, labels in KNOWN_LABELS.items() for label in labels for x in (f"{c}={label.lower()}", label)])
    usual = F.first("old_value").over(Window.partitionBy("column_name", "folded").orderBy(F.desc("row_count"), "old_value"))
    new = F.coalesce(F.try_element_at(known, F.concat_ws("=", "column_name", "folded")), usual)
    return counts.withColumn("new_value", new).where("old_value <> new_value").select("column_name", "old_value", "new_value", "row_count")


def harmonize_labels(raw: DataFrame, replacements: DataFrame) -> DataFrame:
    """Clean incident rows with each label in its one spelling.

    Read ``replacements`` from a written table: then Spark knows its size and broadcasts it only if it is small.
    """
    for column in VARIANT_COLUMNS:
        own = replacements.where(F.col("column_name") == column).select(F.col("old_value").alias("_old"), F.col("new_value").alias("_new"))
        raw = raw.join(own, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return clean_incidents(raw)

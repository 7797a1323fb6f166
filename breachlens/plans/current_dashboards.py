"""Keep all saved dashboards current while release files arrive, come back corrected, or arrive twice.

A delivery is reduced to counted cells for each of its files. These are added to the totals, and what the files' last
versions had counted is taken out again, so no other file is read. Cells, totals and the list of delivered files are one
numbered load, which counts once its list is written: a delivery that broke off has no effect and can be made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breachlens.plans.dashboard import CELL_COLUMNS
from breachlens.plans.saved_dashboards import write_panels
from breachlens.sources import deliveries as dv

CELLS, TOTALS, FILE = "cells", "totals", "source_file"
CELL_SCHEMA = (StructType().add("period", "date").add("year", "integer").add("sector", "string").add("incident_category", "string")
               .add("incident_type", "string").add("band_rank", "integer").add("n", "long"))


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """Counted cells over the latest version of every file delivered so far."""
    last = dv.last_delivery(spark, path, FILE)
    stored = StructType([*CELL_SCHEMA.fields]).add(dv.DELIVERY, "long").add(dv.LOAD, "long")
    return spark.read.schema(stored).parquet(f"{path}/{TOTALS}").where(F.col(dv.LOAD) == last).select(*CELL_SCHEMA.names)


def update_totals(spark: SparkSession, delivered: DataFrame, path: str, files: DataFrame | None = None) -> None:
    """Count the clean rows of some whole files in place of the files' earlier versions.

    ``files`` names the delivered files; it is needed only where a file came back without any row.
    """
    last = dv.last_delivery(spark, path, FILE)
    number = F.lit(last + 1).cast("long").alias(dv.DELIVERY)
    files = (delivered if files is None else files).select(FILE).distinct()
    cells = delivered.groupBy(FILE, *CELL_COLUMNS).agg(F.count("*").alias("n"))
    signed = cells.select(*CELL_SCHEMA.names)
    if last >= 0:
        by_file = StructType([*StructType().add(FILE, "string").fields, *CELL_SCHEMA.fields])
        replaced = dv.current_rows(spark, path, CELLS, FILE, by_file).join(files, FILE, "left_semi")
        signed = (signed.unionByName(current_totals(spark, path))
                  .unionByName(replaced.select(*CELL_COLUMNS, (-F.col("n")).alias("n"))))
    totals = signed.groupBy(*CELL_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    dv.add_load({CELLS: cells.select("*", number), TOTALS: totals.select("*", number)}, files.select(FILE, number), last + 1, path)


def deliver(spark: SparkSession, delivered: DataFrame, views: DataFrame, path: str, out_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Take in a delivery, write the panels of all views under ``out_dir`` and return them."""
    update_totals(spark, delivered, path, files)
    return write_panels(spark, current_totals(spark, path), views, out_dir)

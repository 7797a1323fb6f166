"""Keep the clean incident table current by merging release files as they are delivered.

Deliveries are numbered in order. A run takes all that came after the last merged one, in one job however many there
are, and a file that was delivered again replaces its earlier rows. The ledger records each merged file, so a restarted
run goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.operators.incidents import clean_incidents
from breachlens.sources import deliveries as dv

TABLE, FILE = "incidents", "source_file"


def merge_deliveries(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """Merge the raw rows whose ``delivery`` number is not merged yet, and return the current clean table."""
    last = dv.last_delivery(spark, path, FILE)
    new = delivered.where(F.col("delivery") > last).withColumn(dv.DELIVERY, F.col("delivery").cast("long"))
    clean = clean_incidents(new, dv.DELIVERY)
    dv.add_load({TABLE: clean}, new.select(FILE, dv.DELIVERY), last + 1, path)
    return dv.current_rows(spark, path, TABLE, FILE, clean.drop(dv.DELIVERY).schema)

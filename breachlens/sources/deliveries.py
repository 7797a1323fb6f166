"""Tables in which a file that is delivered again replaces all its earlier rows.

Rows are only ever added. A ledger notes every delivery of every file, and readers see the rows of each file's latest
delivery. So a file that comes back with fewer rows, or none, leaves no old row behind, and no file is deleted. A load
writes into folders named after its number, rows first and ledger last: a load that broke off is not seen, and doing it
again overwrites what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

DELIVERY, LOAD = "_delivery", "_load"


def _write(rows: DataFrame, load: int, path: str) -> None:
    (rows.withColumn(LOAD, F.lit(load).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD).parquet(path))


def add_load(rows: dict[str, DataFrame], files: DataFrame, load: int, path: str) -> None:
    """Add rows to the tables named in ``rows``, then note the files.

    Rows and files have a ``DELIVERY`` number; files has the file's name besides, also of those without a row.
    """
    for name, new in rows.items():
        _write(new, load, f"{path}/{name}")
    _write(files.distinct().coalesce(1), load, f"{path}/ledger")


def ledger(spark: SparkSession, path: str, file: str) -> DataFrame | None:
    """Every delivery of every file; None before the first load."""
    try:
        return spark.read.schema(f"{file} string, {DELIVERY} long, {LOAD} long").parquet(f"{path}/ledger")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_delivery(spark: SparkSession, path: str, file: str) -> int:
    """Number of the last delivery loaded; -1 if there is none."""
    known = ledger(spark, path, file)
    last = None if known is None else known.agg(F.max(DELIVERY)).first()[0]
    return -1 if last is None else last


def current_rows(spark: SparkSession, path: str, name: str, file: str, schema: StructType) -> DataFrame:
    """Rows of the latest delivery of each file."""
    latest = ledger(spark, path, file).groupBy(file).agg(F.max(DELIVERY).alias(DELIVERY))
    stored = StructType([*schema.fields]).add(DELIVERY, "long").add(LOAD, "long")
    return spark.read.schema(stored).parquet(f"{path}/{name}").join(latest, [file, DELIVERY]).select(*schema.names)

"""Headered CSV files of incident rows, written and read by header name.

Writing keeps values exactly: fields holding commas, quotes or line breaks are
quoted with quotes doubled, leading and trailing spaces are kept, a null is
an empty field and an empty string a quoted empty field. Reading binds every
column to the header of the same name in its own file, not to a position, so
files with reordered or extra columns load correctly, and casts to the declared
types (a year that is not a number becomes null).

A large file is read by several tasks, although a quoted field may span lines:
lines are numbered across tasks, and the records are found from the numbered
lines as in release files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.operators.incidents import clean_incidents
from breachlens.schema import COLUMN_HEADERS, CONTENT_COLUMNS, NULL_TOKENS
from breachlens.session import new_run_dir
from breachlens.sources import extracts as ex

# Number of parts of files up to which their line counts are sent to every task.
SMALL_TABLE_ROWS = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_incidents_csv(df: DataFrame, path: str) -> None:
    """Write the 11 content columns under their published headers, one file per partition."""
    out = df.select(*[F.col(c).alias(COLUMN_HEADERS[c]) for c in CONTENT_COLUMNS])
    out.write.options(**_CSV_OPTIONS).mode("errorifexists").csv(path)


def _plain(uri: Column) -> Column:
    """A path as it is written, from its form as an address, in which some characters are escaped."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files of a folder: file_name, line_no, line.

    The lines are stored once with the part of the file that they were read from and their place in it. A file's parts
    are then counted up, so that no task needs a whole file.
    """
    store = new_run_dir(spark, "csv_lines")
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_part"),
             F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line")).write.parquet(f"{store}/lines"))
    lines = spark.read.parquet(f"{store}/lines")
    before = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    (lines.groupBy("_file", "_part").agg(F.count("*").alias("_lines"), F.min("_place").alias("_first"))
     .select("_file", _plain(F.col("_file")).alias("file_name"), "_part", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
     .write.parquet(f"{store}/parts"))
    parts = spark.read.parquet(f"{store}/parts")
    small = F.broadcast(parts) if parts.count() <= SMALL_TABLE_ROWS else parts
    return lines.join(small, ["_file", "_part"]).select("file_name", (F.col("_place") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_incidents_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = ("",)) -> DataFrame:
    """Content columns of all headered CSV files of a folder, each column bound to its header in its own file.

    Values equal to one of ``null_tokens`` become null before they are cast.
    """
    return ex.content_rows(ex.parsed_records(numbered_lines(spark, path), null_tokens=null_tokens))


def load_published_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Load a folder of published CSV files into a new clean incident table, and return the table.

    Missing-value tokens become null. The table has the content columns with month, period and impact band.
    """
    raw = read_incidents_csv(spark, path, NULL_TOKENS)
    loaded = clean_incidents(raw.withColumns({"source_file": F.lit(None).cast("string"), "loaded_at": F.lit(None).cast("timestamp")}))
    loaded.drop("source_file", "loaded_at").write.parquet(table_path)
    return spark.read.parquet(table_path)

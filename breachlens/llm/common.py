"""Column expressions and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.session import new_run_dir

# In Java's expressions this is all but space, tab, line breaks, form feed and vertical tab.
WORD = r"\S+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The same rows, written once as a table under the session's shared folder and read back.

    Later steps read the table instead of computing the rows again, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

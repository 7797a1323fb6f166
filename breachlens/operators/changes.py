"""What changed between two versions of a table without a row key.

Rows are told apart by their content, and equal rows by their number alone. A corrected row is one content with fewer
copies and another with more.

Most rows are usually in both versions. Contents are first counted by a digest of two hashes, 128 bits in all, and only
rows that may have a digest whose number changed are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlens.model.split import expand_copies
from breachlens.schema import CONTENT_COLUMNS
from breachlens.session import new_run_dir

# Bits of the filter that is sent to every task, in words of 64: at most 2 million words, however many contents changed.
BITS = 1 << 27


def _hash(columns: Sequence[str], seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def _sought(rows: DataFrame, hashes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with ``_sought``, true where the hash of ``columns`` is among ``hashes``, and for a few other contents.

    Rows of equal content always get the same answer. The filter is stored first.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "sought_contents")
    (hashes.select(F.pmod("_hash", F.lit(BITS)).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
     .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 AS int))")).alias("_bits")).write.parquet(path))
    words = spark.read.schema("_word long, _bits long").parquet(path)
    placed = rows.withColumn("_bit", F.pmod(_hash(columns), F.lit(BITS))).withColumn("_word", F.shiftright("_bit", 6))
    return (placed.join(F.broadcast(words), "_word", "left")
            .withColumn("_sought", F.coalesce(F.getbit("_bits", (F.col("_bit") % 64).cast("int")) == 1, F.lit(False)))
            .select(*rows.columns, "_sought"))


def row_changes(old: DataFrame, new: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Contents whose number of copies differs, with ``copies_before`` and ``copies_after``. Nulls are equal."""
    def counted(rows: DataFrame, before: int) -> DataFrame:
        return rows.select(*columns, F.lit(before).alias("_before"), F.lit(1 - before).alias("_after"))
    both = counted(old, 1).unionByName(counted(new, 0))
    changed = (both.groupBy(_hash(columns).alias("_hash"), _hash(columns[::-1], 1).alias("_other")).agg(F.sum(F.col("_after") - F.col("_before")).alias("_more"))
               .where("_more != 0"))
    return (_sought(both, changed, columns).where("_sought").groupBy(*columns)
            .agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after")).where("copies_before != copies_after"))


def apply_changes(old: DataFrame, changes: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """The new version: the old one with its changes. Rows whose content did not change are taken as they are."""
    marked = _sought(old.select(*columns), changes.select(_hash(columns).alias("_hash")), columns)
    signed = marked.where("_sought").select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(
        changes.select(*columns, (F.col("copies_after") - F.col("copies_before")).alias("_n")))
    changed = expand_copies(signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0"), "_n")
    return marked.where("NOT _sought").select(*columns).unionByName(changed.select(*columns))

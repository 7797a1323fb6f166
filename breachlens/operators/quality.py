"""Data-quality audits of the landed incident rows.

These jobs surface what the exact-match cleaning rules leave behind: label
spellings that differ only in case or spacing, unrecognised labels, exact
copies, bulk references and late loads. All are aggregates with a map-side
partial phase; a hot reference or a large group of copies is pre-combined in
every task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlens.functions import content_digest, fold_label, null_if_token, utc_wall_clock
from breachlens.schema import BANDS, CATEGORICAL_FEATURES, CONTENT_COLUMNS, LABELS, QUARTER_MONTHS, RAW_COLUMNS
from breachlens.session import new_run_dir

# Repeated hashes up to which they are sent to every task (8 bytes each).
MOST_HASHES_SENT = 4_000_000

VARIANT_COLUMNS = (
    "sector", "incident_category", "incident_type", "quarter", "subjects_band", "time_to_report",
    "data_subject_type",
)


def _unpivot(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "raw_value"):
    """Long form (column name, value) of several string columns, one generator, no union."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])))


LABEL_VARIANTS_SQL = """
WITH u AS (
  SELECT 'sector' AS column_name, sector AS raw_value FROM incident_reports
  UNION ALL SELECT 'incident_category', incident_category FROM incident_reports
  UNION ALL SELECT 'incident_type', incident_type FROM incident_reports
  UNION ALL SELECT 'quarter', quarter FROM incident_reports
  UNION ALL SELECT 'subjects_band', subjects_band FROM incident_reports
  UNION ALL SELECT 'time_to_report', time_to_report FROM incident_reports
  UNION ALL SELECT 'data_subject_type', data_subject_type FROM incident_reports),
c AS (SELECT column_name, raw_value, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS folded,
             count(*) AS row_count
      FROM u WHERE raw_value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, folded, raw_value, row_count FROM c
WHERE (column_name, folded) IN (SELECT column_name, folded FROM c GROUP BY 1, 2 HAVING count(*) >= 2)
"""


def label_variants(raw: DataFrame, columns: Sequence[str] = VARIANT_COLUMNS) -> DataFrame:
    """Raw label values whose folded form (trimmed, lower-cased) is shared with another raw value."""
    counts = (_unpivot(raw, columns).where(F.col("raw_value").isNotNull())
              .groupBy("column_name", "raw_value").agg(F.count("*").alias("row_count"))
              .withColumn("folded", fold_label("raw_value")))
    spellings = F.count("*").over(Window.partitionBy("column_name", "folded"))
    return (counts.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2)
            .select("column_name", "folded", "raw_value", "row_count"))


UNMAPPED_LABEL_AUDIT_SQL = """
WITH u AS (
  SELECT 'quarter' AS column_name, quarter AS raw_value FROM incident_reports
  WHERE quarter IS NULL OR quarter NOT IN ('Qtr 1', 'Qtr 2', 'Qtr 3', 'Qtr 4')
  UNION ALL SELECT 'subjects_band', subjects_band FROM incident_reports
  WHERE subjects_band IS NULL
     OR subjects_band NOT IN ('1 to 9', '10 to 99', '100 to 1k', '1k to 10k', '10k to 100k', 'Over 100k')
  UNION ALL SELECT 'incident_category', incident_category FROM incident_reports
  WHERE incident_category IS NULL OR incident_category NOT IN ('Cyber', 'Non Cyber'))
SELECT column_name, raw_value, count(*) AS row_count FROM u GROUP BY 1, 2
"""

KNOWN_LABELS = {
    "quarter": tuple(QUARTER_MONTHS),
    "subjects_band": BANDS,
    "incident_category": LABELS,
}


def unmapped_label_audit(raw: DataFrame, known: dict[str, Sequence[str]] = KNOWN_LABELS) -> DataFrame:
    """Counts of raw values (null included) that the cleaning rules do not recognise."""
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 F.coalesce(F.col(c).isin(list(labels)), F.lit(False)).alias("_known"))
        for c, labels in known.items()]))
    return (raw.select(cells).where(~F.col("_known"))
            .groupBy("column_name", "raw_value").agg(F.count("*").alias("row_count")))


DUPLICATE_ROWS_SQL = """
SELECT bi_reference, year, quarter, data_subject_type, data_type, decision_taken, incident_category,
       incident_type, subjects_band, sector, time_to_report, source_file, loaded_at, count(*) AS copies
FROM incident_reports GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_rows(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Distinct row contents occurring at least twice (nulls equal to nulls), with their copies.

    Equal rows have equal hashes, so only rows whose hash repeats are compared in full. These hashes are stored first.
    """
    spark, path = raw.sparkSession, new_run_dir(raw.sparkSession, "repeated_hashes")
    hashed = raw.select(*columns, F.xxhash64(*columns).alias("_hash"))
    hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2).select("_hash").write.parquet(path)
    again = spark.read.schema("_hash long").parquet(path)
    small = F.broadcast(again) if again.count() <= MOST_HASHES_SENT else again
    return (hashed.join(small, "_hash", "left_semi").groupBy(*columns).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


REPEATED_REFERENCES_SQL = """
SELECT bi_reference, count(*) AS row_count,
       count(DISTINCT (bi_reference, year, quarter, data_subject_type, data_type, decision_taken,
                       incident_category, incident_type, subjects_band, sector, time_to_report)) AS distinct_rows,
       count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM incident_reports WHERE bi_reference IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def repeated_references(raw: DataFrame) -> DataFrame:
    """Profile of references carrying several rows: copies, distinct contents, files, load span.

    One pass serves both distinct counts: Spark deduplicates contents and files per
    reference before it counts them, so a bulk reference holding a large share of
    the table is spread over many tasks by its contents. Contents are told apart by a
    digest, which is much shorter than they are.
    """
    return (raw.where(F.col("bi_reference").isNotNull()).groupBy("bi_reference")
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct(content_digest(*CONTENT_COLUMNS[1:])).alias("distinct_rows"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("row_count") > 1))


LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT year * 4 + CAST(right(quarter, 1) AS INTEGER) - 1 AS iq,
         year(loaded_at AT TIME ZONE 'UTC') * 4 + quarter(loaded_at AT TIME ZONE 'UTC') - 1 AS lq,
         make_date(year(loaded_at AT TIME ZONE 'UTC'), (quarter(loaded_at AT TIME ZONE 'UTC') - 1) * 3 + 1, 1) AS load_quarter
  FROM incident_reports WHERE year IS NOT NULL AND quarter IN ('Qtr 1', 'Qtr 2', 'Qtr 3', 'Qtr 4'))
SELECT load_quarter, CAST(lq - iq AS INTEGER) AS lag_quarters, count(*) AS row_count FROM r GROUP BY 1, 2
"""


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (load quarter, quarters between incident quarter and load quarter), in UTC."""
    k = (F.when(F.col("quarter") == "Qtr 1", 1).when(F.col("quarter") == "Qtr 2", 2)
         .when(F.col("quarter") == "Qtr 3", 3).when(F.col("quarter") == "Qtr 4", 4))
    loaded = utc_wall_clock("loaded_at")
    incident_q = F.col("year") * 4 + k - 1
    load_q = F.year(loaded) * 4 + F.quarter(loaded) - 1
    load_start = F.make_date(F.year(loaded), (F.quarter(loaded) - 1) * 3 + 1, F.lit(1))
    return (raw.where(F.col("year").isNotNull() & k.isNotNull())
            .groupBy(load_start.alias("load_quarter"), (load_q - incident_q).cast("int").alias("lag_quarters"))
            .agg(F.count("*").alias("row_count")))


NORMALIZE_NULL_TOKENS_SQL = """
SELECT scenario_id,
""" + ",\n".join(
    f"       CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    f"'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE {c} END AS {c}"
    for c in CATEGORICAL_FEATURES) + """,
       year
FROM risk_scenarios
"""


def normalize_null_tokens(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Replace exact missing-value tokens with null in the given text columns."""
    return df.withColumns({c: null_if_token(c) for c in columns})

"""Column names, label domains and tokens shared by every job.

The values here define what the reports mean (which bands are "high impact",
which quarter labels are recognised, which text counts as missing), so they
are kept together and plain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Impact bands ("No. Data Subjects Affected"), smallest first; band_rank is the
# 1-based position in this tuple.
BANDS = ("1 to 9", "10 to 99", "100 to 1k", "1k to 10k", "10k to 100k", "Over 100k")

# Bands from this rank upwards affect a thousand or more data subjects.
HIGH_IMPACT_MIN_RANK = 4
HIGH_IMPACT_BANDS = BANDS[HIGH_IMPACT_MIN_RANK - 1:]

# Quarter labels and the middle month each is plotted at; anything else is January.
QUARTER_MONTHS = {"Qtr 1": 2, "Qtr 2": 5, "Qtr 3": 8, "Qtr 4": 11}
UNLISTED_QUARTER_MONTH = 1

# The two incident categories the classifier learns; 1.0 is the positive label.
CYBER = "Cyber"
NON_CYBER = "Non Cyber"
LABELS = (CYBER, NON_CYBER)

# Text read as missing in a CSV field: the empty string and the usual NA spellings.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Published CSV headers and the column name each one loads into, in file order.
HEADER_COLUMNS = {
    "BI Reference": "bi_reference",
    "Year": "year",
    "Quarter": "quarter",
    "Data Subject Type": "data_subject_type",
    "Data Type": "data_type",
    "Decision Taken": "decision_taken",
    "Incident Category": "incident_category",
    "Incident Type": "incident_type",
    "No. Data Subjects Affected": "subjects_band",
    "Sector": "sector",
    "Time Taken to Report": "time_to_report",
}
COLUMN_HEADERS = {column: header for header, column in HEADER_COLUMNS.items()}

CONTENT_COLUMNS = tuple(HEADER_COLUMNS.values())
LOAD_COLUMNS = ("source_file", "loaded_at")
RAW_COLUMNS = CONTENT_COLUMNS + LOAD_COLUMNS
DERIVED_COLUMNS = ("month", "period", "band_rank")
CLEAN_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Columns whose values must all be present for a row to enter the dashboard.
SELECTION_COLUMNS = ("year", "sector", "incident_category")

# Model inputs: six one-hot encoded labels plus the year as a raw number.
CATEGORICAL_FEATURES = (
    "sector", "data_subject_type", "data_type", "incident_type", "subjects_band", "time_to_report",
)
NUMERIC_FEATURES = ("year",)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

CONTENT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "year" else T.StringType()) for c in CONTENT_COLUMNS]
)
RAW_SCHEMA = T.StructType(
    CONTENT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

"""The classifier's solver: many levels, both ways to form its products, and explanations that add up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachlens import jobs
from breachlens.schema import CATEGORICAL_FEATURES
from breachlens.session import new_run_dir
from breachlens.sources import tables


def made_up(spark, rows, levels):
    """Made-up incidents with ``levels`` kinds of data, whose label depends on sector and kind."""
    h = lambda name: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000))
    columns = {f: F.concat(F.lit(f), (h(f) % (levels if f == "data_type" else 5)).cast("string")) for f in CATEGORICAL_FEATURES}
    columns["data_type"] = F.concat(F.lit("d"), F.pmod(F.xxhash64("id"), F.lit(levels)).cast("string"))
    odds = (h("sector") % 5 - 2) * 0.8 + F.pmod(F.xxhash64("id"), F.lit(levels)) % 3 - 1
    return spark.range(rows).select(*[c.alias(f) for f, c in columns.items()], (2017 + h("year") % 8).cast("int").alias("year"),
                                    (h("label") / 1000 < 1 / (1 + F.exp(-odds))).cast("double").alias("label"), F.lit(1).alias("weight"))


def test_no_explanation_without_both_labels(spark, small_root):
    root = new_run_dir(spark, "one-label")
    tables.incident_reports(spark, small_root).where("incident_category = 'Cyber'").write.parquet(f"{root}/incident_reports.parquet")
    tables.risk_scenarios(spark, small_root).write.parquet(f"{root}/risk_scenarios.parquet")
    assert jobs.explain_scenarios(spark, root).count() == 0


def test_training_rows_are_taken_without_shuffling_them(spark, small_root):
    rows, _ = jobs._fit_all_rows(spark, small_root)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.agg(F.sum("weight")).first()[0] == rows.count() == jobs.label_features(spark, small_root).count()

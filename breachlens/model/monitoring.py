"""Quality of a saved classifier on incidents loaded after it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.functions.cleaning import utc_wall_clock
from breachlens.model.classifier import Classifier, score

QUARTER_COLUMNS = "load_quarter date, row_count long, actual_share double, mean_p double, accuracy double"


def quality_by_load_quarter(model: Classifier, labelled: DataFrame) -> DataFrame:
    """Per quarter of ``loaded_at`` in UTC: rows, actual and predicted share of cyber incidents, and accuracy.

    Rows loaded later never change earlier quarters.
    """
    loaded = utc_wall_clock("loaded_at")
    right = (F.col("p_cyber") >= 0.5) == (F.col("label") == 1.0)
    return (score(model, labelled)
            .groupBy(F.make_date(F.year(loaded), (F.quarter(loaded) - 1) * 3 + 1, F.lit(1)).alias("load_quarter"))
            .agg(F.count("*").alias("row_count"), F.avg("label").alias("actual_share"), F.avg("p_cyber").alias("mean_p"),
                 F.avg(right.cast("double")).alias("accuracy")))

"""Streaming dashboard results over incident rows as they are loaded.

No watermark is set: a row loaded years after its quarter must still update
that quarter, and the state is bounded by the label domains (periods,
categories, types), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.functions import in_default_view, is_high_impact
from breachlens.model.classifier import Classifier, score
from breachlens.operators.incidents import clean_incidents
from breachlens.operators.reports import pct, top_k
from breachlens.schema import CYBER, FEATURES
from breachlens.streaming.common import (
    incident_stream,
    latest_batch,
    latest_per_key,
    log_batch,
    run_until_caught_up,
)


def stream_quarterly_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Running counts per (period, category) of default-view rows; changed counts are upserted."""
    rows = clean_incidents(incident_stream(spark, landing, max_files_per_trigger)).where(in_default_view())
    counts = rows.groupBy("period", "incident_category").agg(F.count("*").alias("incidents"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(log_batch(out)), checkpoint)


def quarterly_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["period", "incident_category"]).select(
        "period", "incident_category", "incidents")


def _kpi_row(batch: DataFrame) -> DataFrame:
    return batch.select("total_incidents", pct("_cyber", "total_incidents").alias("pct_cyber"),
                        pct("_high", "total_incidents").alias("pct_high_impact"), "year_min", "year_max")


def stream_kpis(spark: SparkSession, landing: str, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Headline indicators over all rows seen so far, one summary row logged per batch."""
    rows = clean_incidents(incident_stream(spark, landing, max_files_per_trigger))
    view = in_default_view()
    totals = rows.agg(
        F.count_if(view).alias("total_incidents"),
        F.count_if(view & (F.col("incident_category") == CYBER)).alias("_cyber"),
        F.count_if(view & is_high_impact("band_rank")).alias("_high"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
    )
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(log_batch(out, _kpi_row)), checkpoint)


def kpis(spark: SparkSession, out: str) -> DataFrame:
    return latest_batch(spark, out)


def stream_top_incident_types(spark: SparkSession, landing: str, out: str, checkpoint: str, k: int = 10,
                              max_files_per_trigger: int | None = None) -> None:
    """Per-type running counts in the state store; after each batch the current top k is published."""
    rows = clean_incidents(incident_stream(spark, landing, max_files_per_trigger)).where(
        in_default_view() & F.col("incident_type").isNotNull())
    counts = rows.groupBy("incident_type").agg(F.count("*").alias("n"))
    publish = log_batch(out, lambda batch: top_k(batch, "incident_type", k, weight="n"))
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def top_incident_types(spark: SparkSession, out: str) -> DataFrame:
    return latest_batch(spark, out).select("rank", "incident_type", "incidents")


def stream_score_incidents(spark: SparkSession, landing: str, model: Classifier, out: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score every arriving row with a fixed model and append the scores to a Parquet table."""
    rows = incident_stream(spark, landing, max_files_per_trigger).select("bi_reference", "source_file", "loaded_at", *FEATURES)
    scored = score(model, rows).select("bi_reference", "source_file", "loaded_at", "p_cyber",
                                       "predicted_category")
    run_until_caught_up(scored.writeStream.format("parquet").option("path", out).outputMode("append"),
                        checkpoint)


def scored_incidents(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)

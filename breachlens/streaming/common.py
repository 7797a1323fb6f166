"""Stream sources, idempotent result logs and the run-until-caught-up trigger.

Results are written from ``foreachBatch`` into a log partitioned by batch id
with dynamic partition overwrite: a batch replayed after a failure rewrites
exactly its own folder, so the log never double counts. Readers take, per
key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from breachlens.schema import RAW_SCHEMA

BATCH = "_batch"


def incident_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident rows as they land: Parquet files dropped in ``landing``.

    ``max_files_per_trigger`` caps the files per micro-batch; by default a
    batch takes everything that has landed.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def log_batch(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows to a log, idempotently per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        (rows.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The most recent logged row of every key."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH)


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the most recent logged batch."""
    log = spark.read.parquet(path)
    last = log.agg(F.max(BATCH)).scalar()
    return log.where(F.col(BATCH) == last).drop(BATCH)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))

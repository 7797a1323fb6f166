"""Continuous ingestion of release files.

Release files land whole as Parquet drops of their lines. Each micro-batch is
parsed exactly like the batch ingestion and is one numbered load of the
tables under ``path``. A release delivered again therefore replaces its
earlier rows and rejects, and a batch replayed after a stop rewrites its own
load, so restarts neither lose nor repeat rows. The checkpoint records which
drops have been processed; since it also numbers the loads, tables and
checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlens.sources import extracts as ex
from breachlens.streaming.common import run_until_caught_up

LINE_SCHEMA = "file_name string, line_no int, line string"


def stream_ingest_extracts(spark: SparkSession, landing: str, path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Equal (file_name, line_no) rows are copies of one line, e.g. a release delivered twice in a batch.
        ex.load_extracts(batch.dropDuplicates(["file_name", "line_no"]), batch_id, path)

    run_until_caught_up(lines.writeStream.foreachBatch(load), checkpoint)

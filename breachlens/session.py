"""Session settings and the shared working folder.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor). Only when a session has none, as in local runs and tests, is a new
private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "breachlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on, no web UI).

    Master and shuffle partitions are left as the cluster or ``spark-submit`` sets them unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a private one is created if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="breachlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"

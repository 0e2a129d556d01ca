"""Session settings and the shared working folder of jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution for
# runtime broadcast conversion, partition coalescing and skew-join splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sunledger", **conf) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    Extra keyword settings are passed with dots written as double
    underscores, e.g. ``spark__sql__shuffle__partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    # Remove checkpoint files once the DataFrames reading them are gone.
    settings.setdefault("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC above all)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write their tables.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh temporary folder,
    because there every executor runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a folder "
            "shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/sunledger/{job}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job reads the same intermediate result more than once;
    without this cut Spark would compute it -- decoding, de-duplication,
    shuffles -- once per use.  The checkpoint is a reliable one, so a lost
    executor only costs rereading its files.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

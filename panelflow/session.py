"""Session settings and the shared storage folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "panelflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret timestamps as UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder for tables, checkpoints and side outputs that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``.  Only a single-machine
    ``local`` session may fall back to a fresh temporary folder, because there the
    driver and the executors share one file system.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if conf_dir.startswith("file:"):
            conf_dir = conf_dir[len("file:"):]
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="panelflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:").rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A named folder below the shared root; ``fresh`` gives a new one per call."""
    path = os.path.join(shared_root(spark), name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the stored rows instead of re-running the whole lineage,
    and a lost executor costs a re-read rather than a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

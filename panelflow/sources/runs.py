"""Matrix store that replaces whole runs at once while other runs stay untouched.

Every write puts its rows in a new version folder that no reader looks at yet.  One small file,
added to the store's log in a single rename, then names that version as the current one of its runs.
A write that stops before that leaves the former rows in force, and a rerun gives the same table.
Keep one writer per run at a time.  Replaced versions stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "run bigint, version string, seq bigint"


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Published versions of every run; none for a store that nothing was published in."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def write_version(df: DataFrame, path: str, run_col: str = "fc_id") -> str:
    """Write ``df`` as a new version that readers do not see yet; returns its name."""
    version = f"v{uuid.uuid4().hex}"
    df.write.partitionBy(run_col).parquet(f"{path}/rows/version={version}")
    return version


def publish_version(spark: SparkSession, path: str, version: str, run_col: str = "fc_id") -> None:
    """Make a written version the current one of all runs in it."""
    last = _log(spark, path).agg(F.max("seq")).first()[0] or 0
    rows = spark.read.schema(f"{run_col} bigint").parquet(f"{path}/rows/version={version}")
    runs = rows.select(F.col(run_col).alias("run")).distinct()
    entry = runs.select("run", F.lit(version).alias("version"), F.lit(last + 1).cast("bigint").alias("seq"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/published")


def replace_runs(df: DataFrame, path: str, run_col: str = "fc_id") -> None:
    """Store ``df`` under ``path``, replacing exactly the runs present in ``df``.

    Every run written must carry at least one row (the migration matrix always
    holds its default row); a run with no rows is left as it was.
    """
    publish_version(df.sparkSession, path, write_version(df, path, run_col), run_col)


def read_runs(spark: SparkSession, path: str, schema: str, columns: list[str], run_col: str = "fc_id") -> DataFrame:
    """Current rows of all runs with their declared schema, columns in their usual order."""
    current = _log(spark, path).groupBy(F.col("run").alias(run_col)).agg(F.max_by("version", "seq").alias("version"))
    rows = spark.read.schema(f"{schema}, version string").parquet(f"{path}/rows")
    return rows.join(current, [run_col, "version"], "left_semi").select(*columns)

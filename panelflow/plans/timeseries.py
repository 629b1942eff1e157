"""Service-metric jobs: rollups, slices, gap filling, rolling features and incident scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.dates import MICROS_PER_MINUTE
from panelflow.operators import scoring as sc
from panelflow.operators import timeseries as ts
from panelflow.session import ensure_utc, materialize
from panelflow.sources.tables import read_table

METRICS = ts.METRICS
KEYS = ["entity"]

# Raw readings are cut into one-hour pieces when numbered by position.
READING_CHUNK_MICROS = 3600 * 1_000_000


def readings(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "metric_readings")


def metric_series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading time and distinct reading count per service."""
    rows = readings(spark, root).distinct()
    return rows.groupBy("entity").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def minute_average_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each metric per service and whole minute, with the reading count."""
    rows = readings(spark, root)
    return ts.minute_averages(rows, KEYS, "timestamp", METRICS, rows.count())


def trailing_day_slice(spark: SparkSession, root: str) -> DataFrame:
    """Each service's distinct readings from its last day and fifteen minutes, unchanged."""
    return ts.trailing_slice(readings(spark, root), KEYS, "timestamp").distinct()


def scale_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reading with the fixed per-metric scaler applied."""
    rows = readings(spark, root).distinct()
    rows = ts.nan_to_null(rows, METRICS)
    return sc.apply_scaler(rows, METRICS, sc.METRIC_CENTERS, sc.METRIC_SCALES).select(
        "entity", "timestamp", *METRICS
    )


def interpolate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Metric holes in each service's raw reading sequence filled by position."""
    rows = ts.nan_to_null(readings(spark, root), METRICS).select("entity", "timestamp", *METRICS)
    # Few readings share a time, so averaging before the shuffle would only fill memory.
    rows = ts.spread_rows(rows, ["entity", "timestamp"])
    per_time = materialize(rows.groupBy("entity", "timestamp").agg(*[F.avg(c).alias(c) for c in METRICS]))
    hour = F.floor(F.unix_micros("timestamp") / READING_CHUNK_MICROS)
    return ts.interpolate_linear(per_time, KEYS, "timestamp", METRICS, chunk=hour)


def filled_minutes(minutes: DataFrame) -> DataFrame:
    """Dense per-minute series per service from its minute averages, holes filled linearly.

    Returns ``entity``, ``idx`` (minutes since the service's first minute),
    ``minute`` and the metrics.
    """
    minutes = materialize(minutes.select("entity", "minute", *METRICS))
    bounds = minutes.groupBy("entity").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    n_rows = bounds.agg(F.sum((F.unix_micros("hi") - F.unix_micros("lo")) / MICROS_PER_MINUTE + 1)).first()[0]
    grid, known = (ts.spread_rows(df, ["entity", "minute"], int(n_rows or 0))
                   for df in (ts.minute_grid(bounds, KEYS, "lo", "hi"), minutes))
    dense = materialize(grid.join(known, on=["entity", "minute"], how="left"))
    chunk = F.floor(F.col("idx") / ts.GRID_CHUNK)
    return ts.interpolate_linear(dense, KEYS, "idx", METRICS, chunk=chunk, position=F.col("idx"))


def fill_metric_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense per-minute metrics per service over its whole span, holes filled linearly."""
    minutes = minute_average_metrics(spark, root)
    return filled_minutes(minutes).select("entity", "minute", *METRICS)


def day_features(filled: DataFrame) -> DataFrame:
    """Each metric with its one-day rolling mean and deviation, on every filled minute but a service's first."""
    # The time of a service's step 0 is the same on all its rows, so it serves as a second key.
    start = F.unix_micros("minute") - F.col("idx") * MICROS_PER_MINUTE
    rows = filled.select("entity", start.alias("_start"), "idx", *METRICS)
    feats = ts.rolling_features(rows, ["entity", "_start"], "idx", METRICS, sc.WINDOW_MINUTES).filter(F.col("idx") > 0)
    minute = F.timestamp_micros(F.col("_start") + F.col("idx") * MICROS_PER_MINUTE)
    return feats.select("entity", minute.alias("minute"), *sc.feature_columns(METRICS))


def rolling_day_features(spark: SparkSession, root: str) -> DataFrame:
    """One-day rolling mean and deviation of each scaled metric on every filled minute."""
    filled = materialize(filled_minutes(minute_average_metrics(spark, root)))
    return day_features(sc.apply_scaler(filled, METRICS, sc.METRIC_CENTERS, sc.METRIC_SCALES))


def score_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident probability per service from its last day of raw readings."""
    rows = ts.nan_to_null(readings(spark, root), METRICS)
    return sc.score_latest_window(rows, KEYS, "timestamp", METRICS).select("entity", "ts", "score")


def score_incidents_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Incident probability per service, readings averaged per whole minute first."""
    minutes = minute_average_metrics(spark, root).select("entity", F.col("minute").alias("timestamp"), *METRICS)
    return sc.score_latest_window(minutes, KEYS, "timestamp", METRICS).select("entity", "ts", "score")


def stored_model(spark: SparkSession, root: str) -> tuple[list[float], list[float], dict[str, float]]:
    """Centre and scale of each metric, and the weight of each feature, from their tables.

    Both tables hold one row per metric or feature.  A metric without a scaler row is an error.
    """
    scaler = {r["metric"]: r for r in read_table(spark, root, "metric_scaler").collect()}
    weights = {r["term"]: r["weight"] for r in read_table(spark, root, "incident_model").collect()}
    return [scaler[m]["center"] for m in METRICS], [scaler[m]["scale"] for m in METRICS], weights


def score_with_fitted_model(spark: SparkSession, root: str) -> DataFrame:
    """Incident probability per service under the stored scaler and incident model."""
    rows = ts.nan_to_null(readings(spark, root), METRICS)
    return sc.score_latest_window(rows, KEYS, "timestamp", METRICS, *stored_model(spark, root))


def backfill_incident_scores(spark: SparkSession, root: str) -> DataFrame:
    """Incident score of every service at every minute with data, as of that minute."""
    minutes = minute_average_metrics(spark, root)
    return sc.score_every_minute(minutes, METRICS)

"""Incident-model jobs: fit, compare and backtest on the history of all services."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators import incidents as inc
from panelflow.operators.scoring import INTERCEPT, contributions_every_minute, feature_columns, score_every_minute, score_latest_window
from panelflow.operators.timeseries import nan_to_null
from panelflow.plans.timeseries import METRICS, day_features, filled_minutes, minute_average_metrics, readings, stored_model
from panelflow.session import job_folder, materialize
from panelflow.sources.tables import read_table

SPLIT = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)


def labelled_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Filled minutes of all services, and their unscaled features with labels."""
    filled = materialize(filled_minutes(minute_average_metrics(spark, root)))
    rows = inc.label_minutes(day_features(filled), read_table(spark, root, "incident_reports"))
    return filled, materialize(rows.dropna(subset=feature_columns(METRICS)))


def fit_model(filled: DataFrame, rows: DataFrame, path: str) -> inc.IncidentModel:
    """Fit scaler and model, store both in the new folder ``path`` and load them back."""
    scaler = inc.fit_scaler(filled, METRICS)
    model = inc.IncidentModel(scaler, inc.fit_pipeline(inc.scale_features(rows, scaler), METRICS))
    model.save(rows.sparkSession, path)
    return inc.load_model(rows.sparkSession, path)


def fit_incident_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Refit the scaler and the incident model on all history; one row per term of the stored model.

    ``path`` is a folder to create for the model, by default a new one in the shared storage.
    """
    model = fit_model(*labelled_history(spark, root), path or job_folder(spark, "incident_model", fresh=True))
    rows = [(term, weight, *model.scaler.get(term, (None, None))) for term, weight in model.weights.items()]
    return spark.createDataFrame(rows, "term string, weight double, center double, scale double")


def score_with_saved_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Incident probability per service from its last day, by the scaler and pipeline stored in ``path``.

    Without a path a model is fitted to all history first.
    """
    if path is None:
        fit_incident_model(spark, root, path := job_folder(spark, "incident_model", fresh=True))
    model = inc.load_model(spark, path)
    centers, scales = zip(*(model.scaler[m] for m in METRICS))
    rows = nan_to_null(readings(spark, root), METRICS)
    return score_latest_window(rows, ["entity"], "timestamp", METRICS, centers, scales, model.pipeline)


def compare_incident_models(spark: SparkSession, root: str, split: dt.datetime = SPLIT) -> DataFrame:
    """Log loss and ranking on the days from ``split`` on: a model refitted on the days before it, and the stored one."""
    filled, rows = labelled_history(spark, root)
    earlier, later = rows.filter(F.col("minute") < F.lit(split)), rows.filter(F.col("minute") >= F.lit(split))
    centers, scales, weights = stored_model(spark, root)
    models = {"refit": None, "stored": (dict(zip(METRICS, zip(centers, scales))), weights)}
    if earlier.select("label").distinct().count() == 2:
        fitted = fit_model(filled.filter(F.col("minute") < F.lit(split)), earlier, job_folder(spark, "incident_model", fresh=True))
        models["refit"] = (fitted.scaler, fitted.weights)
    n_rows, n_incident = later.agg(F.count("label"), F.count_if(F.col("label") == 1)).first()
    out = []
    for name, model in models.items():
        found = inc.measure_model(inc.scale_features(later, model[0]), model[1]) if model else {"log_loss": None, "auc": None}
        out.append((name, n_rows, n_incident, found["log_loss"], found["auc"]))
    return spark.createDataFrame(out, "model string, n_rows bigint, n_incident bigint, log_loss double, auc double")


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Probable incidents of every service: start, end, peak and the metric behind the peak."""
    return inc.episodes(contributions_every_minute(minute_average_metrics(spark, root), METRICS), METRICS, INTERCEPT)


def backtest_incident_model(spark: SparkSession, root: str) -> DataFrame:
    """Incidents caught, delay and false alarms per alert threshold when the stored model scores every minute of history."""
    scores = materialize(score_every_minute(minute_average_metrics(spark, root), METRICS, *stored_model(spark, root)))
    return inc.count_alerts(scores, read_table(spark, root, "incident_reports"))

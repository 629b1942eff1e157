"""Incident model: fitting against a direct minimisation, storing, and counts against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from panelflow.operators import incidents as inc
from panelflow.operators import scoring as sc
from panelflow.plans import incidents as jobs
from panelflow.plans import timeseries
from panelflow.sources.tables import read_table
from tests.conftest import data_dir

METRICS = ["a", "b"]
TERMS = sc.feature_columns(METRICS)
NOON = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up features whose labels follow a noisy line; some features are missing."""
    draw = np.random.default_rng(4)
    x = draw.normal(size=(800, 6)) * [1, 5, 0.1, 1, 2, 1]
    y = (x @ [1, 0.3, 4, 0, -1, 0.5] + draw.normal(size=800) > 2).astype(float)
    rows = [(*map(float, row), float(label)) for row, label in zip(x, y)]
    rows += [(None, *rows[0][1:]), (*rows[1][:3], None, *rows[1][4:])]
    return spark.createDataFrame(rows, ", ".join(f"{t} double" for t in [*TERMS, "label"])).cache(), x, y


def objective(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    s = w[0] + x @ w[1:]
    return float(np.mean(np.logaddexp(0, s) - y * s) + 0.0005 * (w[1:] ** 2).sum())


def least_objective(x: np.ndarray, y: np.ndarray) -> float:
    """Newton's method on the same objective."""
    ones, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    ridge = np.diag([0, *[0.001] * x.shape[1]])
    for _ in range(60):
        p = 1 / (1 + np.exp(-ones @ w))
        w = w - np.linalg.solve((ones.T * (p * (1 - p))) @ ones / len(x) + ridge, ones.T @ (p - y) / len(x) + ridge @ w)
    return objective(w, x, y)


def test_weights_minimise_the_objective(labelled):
    df, x, y = labelled
    weights = inc.IncidentModel({}, inc.fit_pipeline(df, METRICS)).weights
    assert list(weights) == ["intercept", *TERMS]
    assert objective(np.array(list(weights.values())), x, y) < least_objective(x, y) + 1e-9


def test_saved_pipeline_scores_like_its_weights(spark, labelled, tmp_path):
    df, _, _ = labelled
    scaler = {"a": (1.5, 2.0), "b": (0.0, 1.0)}
    fitted = inc.IncidentModel(scaler, inc.fit_pipeline(df, METRICS))
    fitted.save(spark, str(tmp_path / "model"))
    loaded = inc.load_model(spark, str(tmp_path / "model"))
    assert loaded.scaler == scaler and loaded.weights == fitted.weights
    by_pipeline = [r["score"] for r in sc.score_rows(df, loaded.pipeline).collect()]
    by_weights = [r["score"] for r in sc.score_rows(df, loaded.weights).collect()]
    assert by_pipeline[-2:] == by_weights[-2:] == [None, None]
    np.testing.assert_allclose(by_pipeline[:-2], by_weights[:-2], rtol=1e-12, atol=1e-15)


def test_history_without_incidents_gives_a_finite_model(labelled):
    df, x, _ = labelled
    weights = np.array(list(inc.IncidentModel({}, inc.fit_pipeline(df.withColumn("label", df["label"] * 0), METRICS)).weights.values()))
    assert np.isfinite(weights).all() and objective(weights, x, np.zeros(len(x))) < 1e-5


def test_measures_match_all_pairs(spark):
    rows = [(1.0, 2.0), (1.0, 0.0), (0.0, 0.0), (0.0, -1.0), (0.0, 3.0), (1.0, 0.0)]
    found = inc.measure_model(spark.createDataFrame(rows, "label double, a double"), {"intercept": 0.5, "a": 1.0})
    pairs = [(a > b) + (a == b) / 2 for y, a in rows for z, b in rows if y > z]
    assert math.isclose(found["auc"], sum(pairs) / len(pairs))
    assert math.isclose(found["log_loss"], np.mean([np.logaddexp(0, a + 0.5) - y * (a + 0.5) for y, a in rows]))
    alike = inc.measure_model(spark.createDataFrame(rows[2:5], "label double, a double"), {"a": 1.0})
    assert alike["auc"] is None and alike["log_loss"] > 0


def brute_force(scores: list, reports: list) -> list[tuple]:
    out, reports = [], {r[0]: r for r in reports}.values()
    for step in range(1, 20):
        held = {r[0]: [(m, s) for e, m, s in scores if r[3] and e == r[1] and r[2] <= m < r[3]] for r in reports}
        first = {r[0]: min((m for m, s in held[r[0]] if s >= step / 20), default=None) for r in reports}
        delays = [(first[r[0]] - r[2]).total_seconds() / 60 for r in reports if first[r[0]]]
        alerts = [(e, m) for e, m, s in scores if s >= step / 20]
        inside = [x for x in alerts if any(r[3] and x[0] == r[1] and r[2] <= x[1] < r[3] for r in reports)]
        out.append((step / 20, sum(map(bool, held.values())), len(delays), round(float(np.mean(delays)), 9) if delays else None, len(alerts), len(alerts) - len(inside)))
    return out


def test_alert_counts_match_brute_force(spark):
    """Invented scores and reports: overlapping, repeated, open, between two minutes, and without scores."""
    draw = np.random.default_rng(8)
    scores = [(e, NOON + dt.timedelta(minutes=k), float(s)) for e in "xy" for k, s in enumerate(draw.choice([0.02, 0.05, 0.35, 0.5, 0.81, 0.99], 90))]
    spans = [("x", 0.5, 20), ("x", 10, 30.5), ("x", 10.2, 10.8), ("y", 5, 5), ("y", 60, None), ("z", 0, 50), ("y", 80, 500), ("y", 3, 4), ("y", 9, 2)]
    at = lambda m: None if m is None else NOON + dt.timedelta(minutes=m)
    reports = [(k, e, at(a), at(b)) for k, (e, a, b) in enumerate(spans)]
    df = inc.count_alerts(spark.createDataFrame(scores, "entity string, minute timestamp, score double"),
                          spark.createDataFrame(reports + reports[:2], "incident_id long, entity string, started_at timestamp, ended_at timestamp"))
    got = [(*r[:3], r[3] and round(r[3], 9), *r[4:]) for r in df.orderBy("threshold").collect()]
    assert got == brute_force(scores, reports)
    assert inc.count_alerts(df.limit(0).selectExpr("'x' entity", "now() minute", "0.5D score"), read_table(spark, data_dir("odd"), "incident_reports")).filter(
        "n_incidents + n_caught + n_alerts + n_false = 0 and mean_delay is null").count() == 19


def test_backfill_with_stored_model_ends_in_the_current_score(spark):
    """The newest minute of every service scores as the one-off scorer does."""
    folder = data_dir("odd")
    centers, scales, weights = timeseries.stored_model(spark, folder)
    minutes = timeseries.minute_average_metrics(spark, folder)
    every = sc.score_every_minute(minutes, timeseries.METRICS, centers, scales, weights)
    last = {r["entity"]: r["score"] for r in every.groupBy("entity").agg({"minute": "max", "score": "count"}).join(every, "entity").where("minute = `max(minute)`").collect()}
    now = sc.score_latest_window(minutes.withColumnRenamed("minute", "timestamp"), ["entity"], "timestamp", timeseries.METRICS, centers, scales, weights).collect()
    ends = {r["entity"]: r["score"] for r in now if r["score"] is not None}
    both = last.keys() & ends.keys()
    assert len(both) > 3
    np.testing.assert_allclose([last[k] for k in both], [ends[k] for k in both], rtol=1e-7)


def test_jobs_agree_on_history(spark, tmp_path):
    folder, path = data_dir("sf0.01"), str(tmp_path / "model")
    terms = {r["term"]: r for r in jobs.fit_incident_model(spark, folder, path).collect()}
    assert list(terms) == ["intercept", *sc.feature_columns(timeseries.METRICS)]
    assert [t for t, r in terms.items() if r["scale"] is not None] == timeseries.METRICS
    filled, rows = jobs.labelled_history(spark, folder)
    stats = filled.selectExpr("avg(cpu_load)", "stddev_pop(cpu_load)").first()
    assert math.isclose(stats[0], terms["cpu_load"]["center"]) and math.isclose(stats[1], terms["cpu_load"]["scale"])
    cols = sc.feature_columns(timeseries.METRICS)
    scaled = inc.scale_features(rows, inc.load_model(spark, path).scaler).select("label", *cols).toPandas().to_numpy(float)
    got = objective(np.array([r["weight"] for r in terms.values()]), scaled[:, 1:], scaled[:, 0])
    assert got < least_objective(scaled[:, 1:], scaled[:, 0]) + 1e-9
    scores = jobs.score_with_saved_model(spark, folder, path).collect()
    assert scores and all(r["score"] is None or 0 <= r["score"] <= 1 for r in scores)
    refit, stored = sorted(jobs.compare_incident_models(spark, folder).collect())
    assert refit[:3] == ("refit", *stored[1:3]) and stored["log_loss"] > 0


def test_episodes_cover_every_alert(spark):
    folder = data_dir("sf0.01")
    alerts = timeseries.backfill_incident_scores(spark, folder).where("score >= 0.5").orderBy("entity", "minute").collect()
    want = []
    for r in alerts:
        if want and want[-1][0]["entity"] == r["entity"] and r["minute"] - want[-1][-1]["minute"] <= dt.timedelta(minutes=15):
            want[-1].append(r)
        else:
            want.append([r])
    got = jobs.incident_episodes(spark, folder).orderBy("entity", "started_at").collect()
    assert [r[:4] for r in got] == [(x[0]["entity"], x[0]["minute"], x[-1]["minute"], len(x)) for x in want] and got
    for r, x in zip(got, want):
        assert r["peak_score"] == pytest.approx(max(a["score"] for a in x)) and r["top_metric"] in timeseries.METRICS


def test_episodes_of_invented_minutes(spark):
    """Alerts 15 minutes apart belong together, 16 apart do not; the earliest peak and the first metric win ties."""
    rows = [("x", NOON + dt.timedelta(minutes=m), a, b) for m, a, b in [(0, 2.0, 2.0), (15, 3.0, 1.0), (20, -9.0, 0.0), (31, 1.0, 4.0), (33, None, 9.0)]]
    got = inc.episodes(spark.createDataFrame(rows, "entity string, minute timestamp, a double, b double"), METRICS, -3.0).orderBy("started_at").collect()
    assert [(r["n_alerts"], r["top_metric"], r["peak_at"] == r["started_at"]) for r in got] == [(2, "a", True), (1, "b", True)]

"""Service-metric jobs against reference SQL, and the gap filler against pandas on small series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelflow.operators import scoring as sc
from panelflow.operators import timeseries as ts
from panelflow.plans import timeseries as jobs
from panelflow.plans import timeseries_sql as ref
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("metric_series_bounds", ref.METRIC_SERIES_BOUNDS_SQL),
    ("minute_average_metrics", ref.MINUTE_AVERAGE_METRICS_SQL),
    ("trailing_day_slice", ref.TRAILING_DAY_SLICE_SQL),
    ("scale_metrics", ref.SCALE_METRICS_SQL),
    ("interpolate_readings", ref.INTERPOLATE_READINGS_SQL),
    ("fill_metric_gaps", ref.FILL_METRIC_GAPS_SQL),
    ("rolling_day_features", ref.ROLLING_DAY_FEATURES_SQL),
    ("score_incidents", ref.SCORE_INCIDENTS_SQL),
    ("score_incidents_by_minute", ref.SCORE_INCIDENTS_BY_MINUTE_SQL),
    ("score_with_fitted_model", ref.SCORE_WITH_FITTED_MODEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)


def test_backfill_matches_rescoring_every_minute(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.backfill_incident_scores(spark, folder), ref.BACKFILL_INCIDENT_SCORES_SQL, folder)


def test_interpolation_across_chunks_matches_pandas(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key in ("a", "b"):
        vals = rng.normal(size=400)
        vals[rng.random(400) < 0.4] = np.nan
        vals[:5] = np.nan
        vals[-7:] = np.nan
        for i, v in enumerate(vals):
            rows.append((key, i, None if np.isnan(v) else float(v)))
    rows.append(("c", 0, None))
    rows.append(("c", 1, None))
    df = spark.createDataFrame(rows, "k string, i long, v double")
    got = ts.interpolate_linear(df, ["k"], "i", ["v"], chunk=F.floor(F.col("i") / 37)).toPandas()
    got = got.sort_values(["k", "i"]).reset_index(drop=True)
    want = pd.DataFrame(rows, columns=["k", "i", "v"]).sort_values(["k", "i"]).reset_index(drop=True)
    want["v"] = want.groupby("k")["v"].transform(
        lambda s: s.interpolate(method="linear", limit_direction="both") if s.notna().any() else s
    )
    assert np.allclose(got["v"].to_numpy(dtype=float), want["v"].to_numpy(dtype=float), equal_nan=True)


def test_fixture_series(spark):
    base = dt.datetime(2026, 2, 1)
    rows = [("s", base + dt.timedelta(minutes=i), v) for i, v in enumerate([None, 1.0, None, None, 7.0, None])]
    df = spark.createDataFrame(rows, "e string, t timestamp, v double")
    out = ts.interpolate_linear(df, ["e"], "t", ["v"]).orderBy("t").collect()
    assert [r["v"] for r in out] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]
    grid = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate([1, 3, 5])], "e string, idx long, v double")
    feats = ts.rolling_features(grid, ["e"], "idx", ["v"], 1440).orderBy("idx").collect()
    assert [r["v_mean"] for r in feats] == [1.0, 2.0, 3.0]
    assert feats[0]["v_std"] is None
    assert abs(feats[1]["v_std"] - 1.414214) < 1e-6 and abs(feats[2]["v_std"] - 2.0) < 1e-12


def test_tasks_grow_with_the_rows_not_the_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(ts, "ROWS_PER_TASK", 50)
    rows = spark.range(1000).select(F.lit("s").alias("k"), F.col("id").alias("i"), F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("v"))
    assert ts.spread_rows(rows, ["i"]).rdd.getNumPartitions() == 20
    filled = ts.interpolate_linear(rows, ["k"], "i", ["v"], chunk=F.floor(F.col("i") / 10), position=F.col("i"))
    assert filled.filter("i BETWEEN 1 AND 998 AND abs(v - i) < 1e-9").count() == 998


def test_rolling_features_equal_pandas_over_gaps_and_chunks(spark):
    """Steps with holes in a series of several chunks, some values missing."""
    rng = np.random.default_rng(4)
    steps = np.flatnonzero(rng.random(90) < 0.8)
    values = np.where(rng.random(len(steps)) < 0.3, np.nan, rng.normal(size=len(steps)) + 50)
    rows = [("a", int(i), None if np.isnan(v) else float(v)) for i, v in zip(steps, values)]
    got = ts.rolling_features(spark.createDataFrame(rows, "k string, i long, v double"), ["k"], "i", ["v"], 12).toPandas().sort_values("i")
    frames = [values[(steps > i - 12) & (steps <= i)] for i in steps]
    frames = [pd.Series(f).dropna() for f in frames]
    assert got["i"].tolist() == steps.tolist()
    assert np.allclose(got["v_mean"].astype(float), [f.mean() for f in frames], equal_nan=True)
    assert np.allclose(got["v_std"].astype(float), [f.std() for f in frames], equal_nan=True)


def test_grid_tasks_grow_with_the_minutes(spark, monkeypatch):
    monkeypatch.setattr(ts, "ROWS_PER_TASK", ts.GRID_CHUNK)
    start = dt.datetime(2026, 2, 1)
    bounds = spark.createDataFrame([("s", start, start + dt.timedelta(days=20))], "k string, lo timestamp, hi timestamp")
    grid = ts.minute_grid(bounds, ["k"], "lo", "hi")
    assert grid.rdd.getNumPartitions() == 21
    assert grid.count() == 20 * 1440 + 1


def test_readings_are_averaged_in_tasks_that_grow_with_them(spark, monkeypatch):
    monkeypatch.setattr(ts, "ROWS_PER_TASK", 10)
    start = dt.datetime(2026, 2, 1)
    rows = [("s", start + dt.timedelta(seconds=i // 2), float(i), None, 1.0, 2.0) for i in range(1000)]
    made = spark.createDataFrame(rows, "entity string, timestamp timestamp, " + ", ".join(f"{c} double" for c in ts.METRICS))
    tasks = []
    monkeypatch.setattr(jobs, "readings", lambda *_: made)
    monkeypatch.setattr(jobs, "materialize", lambda df: tasks.append(df.rdd.getNumPartitions()) or df)
    found = jobs.interpolate_readings(spark, "").agg(F.count("*"), F.sum("cpu_load"), F.count("latency_ms")).first()
    assert tasks == [100]
    assert tuple(found) == (500, 249750.0, 0)


def test_last_window_deals_out_whole_series_once(spark):
    """Made-up readings with holes, one off the minute grid: their fill is exact and takes few shuffles."""
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("a", start + dt.timedelta(seconds=s), v) for s, v in ((0, 1.0), (60, None), (90, 50.0), (180, 4.0), (330, None))]
    df = spark.createDataFrame(rows, "e string, t timestamp, v double")
    found = sc.latest_features(df, ["e"], "t", ["v"], [0.0], [1.0])
    row = found.first()
    assert (row["v"], row["v_mean"], row["ts"].minute) == (4.0, 3.0, 5)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 1

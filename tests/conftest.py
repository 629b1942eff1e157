"""Shared fixtures: one local Spark session, the test-data folders and a row comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from panelflow.session import build_session

os.environ.setdefault("TZ", "UTC")

OWN_TABLES = (
    "risk_metrics", "cred_detail", "applications", "product_map", "support_map", "day_type_plan",
    "calib_results", "metric_readings", "scoring_requests", "band_increments", "track_waypoints",
    "segment_states", "documents", "metric_scaler", "incident_model",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or the ``odd`` copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="panelflow-tests-")
    session = build_session(
        "local[4]", app_name="panelflow-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)) or (hasattr(v, "dtype") and "float" in str(v.dtype)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.6g}")
    return (x is None, str(x))


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, folder: str) -> None:
    got = normalized_rows(df.collect())
    want = normalized_rows(duckdb_rows(sql, folder))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_frames_equal(got_df, want_df) -> None:
    """Two DataFrames hold the same rows (as multisets), floats compared with a tolerance."""
    got = normalized_rows(got_df.collect())
    want = normalized_rows(want_df.collect())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), f"{a} != {b}"

"""Reference SQL (DuckDB dialect) for the service-metric jobs, over views named after the raw tables.

The per-metric parts are written once and repeated for each metric column.
"""

from __future__ import annotations

METRICS = ["cpu_load", "latency_ms", "error_rate", "queue_depth"]
CENTERS = {"cpu_load": 40, "latency_ms": 80, "error_rate": 0.01, "queue_depth": 5}
SCALES = {"cpu_load": 20, "latency_ms": 60, "error_rate": 0.02, "queue_depth": 8}


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _list(template: str, sep: str = ",\n  ", metrics: list[str] = METRICS) -> str:
    return sep.join(template.format(m=m, c=CENTERS.get(m), s=SCALES.get(m)) for m in metrics)


def _fill(src: str, part: str, pos: str, metrics: list[str] = METRICS) -> str:
    """Linear fill by ``pos`` within ``part``; edges take the nearest value."""
    known = _list(
        f"last_value(CASE WHEN {{m}} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER up AS {{m}}_pp,\n"
        f"  last_value({{m}} IGNORE NULLS) OVER up AS {{m}}_pv,\n"
        f"  first_value(CASE WHEN {{m}} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER down AS {{m}}_np,\n"
        f"  first_value({{m}} IGNORE NULLS) OVER down AS {{m}}_nv", metrics=metrics
    )
    filled = _list(
        f"CASE WHEN {{m}} IS NOT NULL THEN {{m}}\n"
        f"       WHEN {{m}}_pp IS NOT NULL AND {{m}}_np IS NOT NULL\n"
        f"         THEN {{m}}_pv + ({{m}}_nv - {{m}}_pv) * ({pos} - {{m}}_pp) / ({{m}}_np - {{m}}_pp)\n"
        f"       ELSE coalesce({{m}}_pv, {{m}}_nv) END AS {{m}}", metrics=metrics
    )
    return f"""(
  SELECT * EXCLUDE ({", ".join(metrics)}), {filled}
  FROM (
    SELECT *, {known}
    FROM {src}
    WINDOW up AS (PARTITION BY {part} ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY {part} ORDER BY {pos} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
  ) k
)"""


METRIC_SERIES_BOUNDS_SQL = """
SELECT entity, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS n_readings
FROM (SELECT DISTINCT * FROM metric_readings) r
GROUP BY entity
"""

_MINUTES = f"""
minutes AS (
  SELECT entity, date_trunc('minute', "timestamp") AS minute,
         {_list("avg(" + _clean("{m}") + ") AS {m}")},
         count(*) AS n_readings
  FROM (SELECT DISTINCT * FROM metric_readings) r
  GROUP BY entity, date_trunc('minute', "timestamp")
)"""

MINUTE_AVERAGE_METRICS_SQL = "WITH " + _MINUTES + "\nSELECT * FROM minutes"

TRAILING_DAY_SLICE_SQL = """
SELECT DISTINCT r.*
FROM metric_readings r
JOIN (SELECT entity, max("timestamp") AS t FROM metric_readings GROUP BY entity) m USING (entity)
WHERE r."timestamp" >= m.t - INTERVAL 1 DAY - INTERVAL 15 MINUTE
"""

SCALE_METRICS_SQL = f"""
SELECT entity, "timestamp", {_list("(" + _clean("{m}") + " - {c}) / {s} AS {m}")}
FROM (SELECT DISTINCT * FROM metric_readings) r
"""

INTERPOLATE_READINGS_SQL = f"""
WITH per_time AS (
  SELECT entity, "timestamp", {_list("avg(" + _clean("{m}") + ") AS {m}")}
  FROM metric_readings GROUP BY entity, "timestamp"
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY "timestamp") - 1 AS pos FROM per_time
)
SELECT entity, "timestamp", {", ".join(METRICS)}
FROM {_fill("numbered", "entity", "pos")} f
"""

_GRID = _MINUTES + """,
bounds AS (SELECT entity, min(minute) AS lo, max(minute) AS hi FROM minutes GROUP BY entity),
grid AS (
  SELECT b.entity, g.idx, b.lo + g.idx * INTERVAL 1 MINUTE AS minute
  FROM bounds b,
       LATERAL (SELECT unnest(generate_series(0, CAST((epoch_us(b.hi) - epoch_us(b.lo)) / 60000000 AS BIGINT))) AS idx) g
),
dense AS (
  SELECT g.entity, g.idx, g.minute, """ + _list("m.{m}") + """
  FROM grid g LEFT JOIN minutes m ON m.entity = g.entity AND m.minute = g.minute
),
filled AS """ + _fill("dense", "entity", "idx")

FILL_METRIC_GAPS_SQL = "WITH " + _GRID + f"\nSELECT entity, minute, {', '.join(METRICS)} FROM filled"

ROLLING_DAY_FEATURES_SQL = "WITH " + _GRID + f""",
scaled AS (SELECT entity, idx, minute, {_list("({m} - {c}) / {s} AS {m}")} FROM filled)
SELECT entity, minute,
  {_list("{m}, avg({m}) OVER w AS {m}_mean, stddev_samp({m}) OVER w AS {m}_std")}
FROM scaled
WINDOW w AS (PARTITION BY entity ORDER BY idx RANGE BETWEEN 1439 PRECEDING AND CURRENT ROW)
QUALIFY idx > 0
"""


def score_sql(source: str, key: str, ts: str, metrics: list[str], scaled: str, linear: str) -> str:
    cols = ", ".join(metrics)
    avg = ",\n  ".join(f"avg({m}) AS {m}" for m in metrics)
    grid_cols = ", ".join(f"o.{m}" for m in metrics)
    feats = ",\n  ".join(
        f"arg_max({m}, idx) AS {m}, avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std" for m in metrics
    )
    fill = _fill("dense", key, "idx", metrics)
    return f"""
WITH r AS (SELECT {key}, {ts} AS t, {avg} FROM {source} GROUP BY {key}, {ts}),
newest AS (SELECT {key}, max(t) AS tmax FROM r GROUP BY {key}),
sliced AS (
  SELECT r.* FROM r JOIN newest n USING ({key})
  WHERE epoch_us(r.t) >= epoch_us(n.tmax) - {1455 * 60_000_000}
),
bounds AS (
  SELECT s.{key}, min(s.t) AS t0,
         CAST(floor((epoch_us(any_value(n.tmax)) - epoch_us(min(s.t))) / 60000000) AS BIGINT) AS k
  FROM sliced s JOIN newest n USING ({key}) GROUP BY s.{key}
),
on_grid AS (
  SELECT s.{key}, CAST((epoch_us(s.t) - epoch_us(b.t0)) / 60000000 AS BIGINT) AS idx, {", ".join("s." + m for m in metrics)}
  FROM sliced s JOIN bounds b USING ({key})
  WHERE (epoch_us(s.t) - epoch_us(b.t0)) % 60000000 = 0
),
dense AS (
  SELECT b.{key}, b.t0, b.k, g.idx, {grid_cols}
  FROM bounds b, LATERAL (SELECT unnest(generate_series(0, b.k)) AS idx) g
  LEFT JOIN on_grid o ON o.{key} = b.{key} AND o.idx = g.idx
  WHERE b.k >= 1
),
filled AS {fill},
scaled AS (SELECT {key}, t0, k, idx, {scaled} FROM filled),
feats AS (
  SELECT {key}, t0, k, {feats}
  FROM scaled WHERE idx > k - 1440 GROUP BY {key}, t0, k
)
SELECT {key}, t0 + k * INTERVAL 1 MINUTE AS ts, 1.0 / (1.0 + exp(-({linear}))) AS score
FROM feats
"""


_LINEAR = "-3 + " + " + ".join(f"0.5 * {m} + 1.0 * {m}_mean + 0.8 * {m}_std" for m in METRICS)
_SCALED = ", ".join(f"({m} - {CENTERS[m]}) / {SCALES[m]} AS {m}" for m in METRICS)

_CLEAN_READINGS = (
    "(SELECT entity, \"timestamp\", " + ", ".join(_clean(m) + f" AS {m}" for m in METRICS) + " FROM metric_readings)"
)
SCORE_INCIDENTS_SQL = score_sql(_CLEAN_READINGS, "entity", '"timestamp"', METRICS, _SCALED, _LINEAR)

# The same scorer with its scaler and weights looked up in the stored model's tables.
SCORE_WITH_FITTED_MODEL_SQL = score_sql(
    _CLEAN_READINGS, "entity", '"timestamp"', METRICS,
    ", ".join(
        f"({m} - (SELECT center FROM metric_scaler WHERE metric = '{m}'))"
        f" / (SELECT scale FROM metric_scaler WHERE metric = '{m}') AS {m}" for m in METRICS
    ),
    "(SELECT weight FROM incident_model WHERE term = 'intercept') + " + " + ".join(
        f"(SELECT weight FROM incident_model WHERE term = '{m}{part}') * {m}{part}"
        for m in METRICS for part in ("", "_mean", "_std")
    ),
)

SCORE_INCIDENTS_BY_MINUTE_SQL = (
    "WITH " + _MINUTES.strip() + ",\nsrc AS (SELECT entity, minute, "
    + ", ".join(METRICS) + " FROM minutes)\n"
    + score_sql("src", "entity", "minute", METRICS, _SCALED, _LINEAR).replace("WITH r AS", ", r AS", 1)
)

# Brute force: every data minute re-runs the scorer on its own slice of the minute table.
BACKFILL_INCIDENT_SCORES_SQL = (
    "SELECT split_part(sk, '@', 1) AS entity, ts AS minute, score FROM (\nWITH " + _MINUTES.strip() + """,
asks AS (SELECT entity, minute AS m FROM minutes),
src AS (
  SELECT a.entity || '@' || CAST(epoch_us(a.m) AS VARCHAR) AS sk, x.minute, """ + ", ".join("x." + m for m in METRICS) + """
  FROM asks a JOIN minutes x ON x.entity = a.entity AND x.minute <= a.m
   AND x.minute >= a.m - INTERVAL 1455 MINUTE
)
""" + score_sql("src", "sk", "minute", METRICS, _SCALED, _LINEAR).replace("WITH r AS", ", r AS", 1)
    + ") scored WHERE score IS NOT NULL"
)

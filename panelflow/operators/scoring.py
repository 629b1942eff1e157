"""Incident scoring: fixed scaler, logistic model and the last-window scorer.

The scorer follows the single-series routine step by step, for every series at
once: slice the last day and fifteen minutes, lay a one-minute grid from the
earliest kept reading, take readings that fall exactly on the grid, fill the
rest linearly, scale, and score the last grid step from its value and the mean
and sample deviation of the last day.  Every slice holds at most 1,456 grid
steps, so the per-series work is bounded whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.dates import MICROS_PER_MINUTE
from panelflow.operators.timeseries import interpolate_linear, mean_and_deviation

# Fixed scaler of the four service metrics (cpu_load, latency_ms, error_rate,
# queue_depth): centres and scales.
METRIC_CENTERS = (40.0, 80.0, 0.01, 5.0)
METRIC_SCALES = (20.0, 60.0, 0.02, 8.0)

# Logistic incident model: weights of a metric's scaled value, its one-day mean
# and its one-day deviation, and the intercept.
FEATURE_PARTS = ("", "_mean", "_std")
FEATURE_WEIGHTS = (0.5, 1.0, 0.8)
INTERCEPT = -3.0

# Slice kept before the newest reading, and the rolling window, in minutes.
LOOKBACK_MINUTES = 24 * 60 + 15
WINDOW_MINUTES = 24 * 60

# Minutes of a service's history that are scored together.
PIECE_MINUTES = 4 * 24 * 60


def apply_scaler(df: DataFrame, cols: Sequence[str], centers: Sequence[float], scales: Sequence[float]) -> DataFrame:
    """``(x - center) / scale`` for each column; NULL stays NULL."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, centers, scales)})


def logistic(linear: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))


def feature_columns(cols: Sequence[str]) -> list[str]:
    """Names of each metric's value, mean and deviation."""
    return [c + part for c in cols for part in FEATURE_PARTS]


def model_weights(cols: Sequence[str], weights: Sequence[float] = FEATURE_WEIGHTS,
                  intercept: float = INTERCEPT) -> dict[str, float]:
    """One weight per feature column when every metric's value, mean and deviation weigh the same."""
    return {"intercept": intercept,
            **{c + part: w for c in cols for part, w in zip(FEATURE_PARTS, weights)}}


def linear_score(weights: Mapping[str, float]) -> Column:
    """Intercept plus weight times feature, over all feature columns that ``weights`` names."""
    linear = F.lit(weights.get("intercept", 0.0))
    for term, weight in weights.items():
        if term != "intercept":
            linear = linear + F.lit(weight) * F.col(term)
    return linear


def score_rows(features: DataFrame, model: Mapping[str, float] | PipelineModel) -> DataFrame:
    """``features`` with the incident probability in ``score``.

    ``model`` is a fitted pipeline that ends in a binary classifier, or one weight per feature column and
    ``intercept``.  NULL when any feature in use is NULL.
    """
    if isinstance(model, PipelineModel):
        incident = vector_to_array("probability")[1]
        return model.transform(features).select(*features.columns, F.nanvl(incident, F.lit(None).cast("double")).alias("score"))
    return features.withColumn("score", logistic(linear_score(model)))


def score_latest_window(readings: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                        centers: Sequence[float] = METRIC_CENTERS, scales: Sequence[float] = METRIC_SCALES,
                        model: Mapping[str, float] | PipelineModel | None = None,
                        lookback_minutes: int = LOOKBACK_MINUTES, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Score the last grid step of every series; returns ``keys``, ``ts`` and ``score``.

    Without a ``model`` the fixed weights apply.
    """
    features = latest_features(readings, keys, ts, cols, centers, scales, lookback_minutes, window_minutes)
    return score_rows(features, model_weights(cols) if model is None else model).select(*keys, "ts", "score")


def latest_features(readings: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                    centers: Sequence[float] = METRIC_CENTERS, scales: Sequence[float] = METRIC_SCALES,
                    lookback_minutes: int = LOOKBACK_MINUTES, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Scaled value, one-day mean and deviation of each metric at the last grid step of every series.

    Only each series' last day and fifteen minutes reach the averaging shuffle.  ``readings`` must already have NaN as NULL.  Readings sharing a key and time
    are averaged first.  Series with fewer than two grid steps give no row.
    """
    keys = list(keys)
    cols = list(cols)
    newest = readings.groupBy(*keys).agg(F.max(ts).alias("_T"))
    recent = readings.join(newest, on=keys, how="inner").filter(
        F.unix_micros(F.col(ts)) >= F.unix_micros(F.col("_T")) - F.lit(lookback_minutes * MICROS_PER_MINUTE)
    )
    sliced = recent.groupBy(*keys, ts, "_T").agg(*[F.avg(c).alias(c) for c in cols])
    # From here on every step works on whole series, so their rows are dealt out only once.
    series = Window.partitionBy(*keys)
    sliced = sliced.withColumn("_t0", F.min(ts).over(series))

    def since(c: str) -> Column:
        return F.unix_micros(c) - F.unix_micros("_t0")

    on_grid = sliced.filter(since(ts) % MICROS_PER_MINUTE == 0).select(
        *keys, "_t0", F.floor(since("_T") / MICROS_PER_MINUTE).cast("long").alias("_K"),
        (since(ts) / MICROS_PER_MINUTE).cast("long").alias("_at"), *cols
    ).filter(F.col("_K") >= 1)
    # Each reading's step is followed by the empty ones up to the next reading.
    following = F.lead("_at").over(series.orderBy("_at"))
    on_grid = on_grid.withColumn("_until", F.coalesce(following - 1, F.col("_K")))
    grid = on_grid.select("*", F.explode(F.sequence("_at", "_until")).alias("_idx"))
    grid = grid.withColumns({c: F.when(F.col("_idx") == F.col("_at"), F.col(c)) for c in cols})
    filled = interpolate_linear(grid, keys, "_idx", cols, position=F.col("_idx"))
    scaled = apply_scaler(filled, cols, centers, scales)
    last = scaled.filter(F.col("_idx") > F.col("_K") - window_minutes)
    aggs = []
    for c in cols:
        aggs += [
            F.max_by(F.col(c), F.col("_idx")).alias(c),
            F.avg(c).alias(f"{c}_mean"),
            F.stddev_samp(c).alias(f"{c}_std"),
        ]
    feats = last.groupBy(*keys, "_t0", "_K").agg(*aggs)
    out_ts = F.timestamp_micros(F.unix_micros("_t0") + F.col("_K") * MICROS_PER_MINUTE)
    return feats.withColumn("ts", out_ts).drop("_t0", "_K")


def score_every_minute(minutes: DataFrame, cols: Sequence[str], centers: Sequence[float] = METRIC_CENTERS,
                       scales: Sequence[float] = METRIC_SCALES, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Incident score of each ``(entity, minute)`` holding data as if the scorer ran at that minute.

    ``weights`` holds one weight per feature column and ``intercept``; by default the fixed ones.  Minutes
    without a defined score give no row.
    """
    weights = model_weights(cols) if weights is None else weights
    linear = sum((F.col(c) for c in cols), F.lit(weights.get("intercept", 0.0)))
    parts = contributions_every_minute(minutes, cols, centers, scales, weights)
    return parts.select("entity", "minute", logistic(linear).alias("score")).filter(F.col("score").isNotNull())


def contributions_every_minute(minutes: DataFrame, cols: Sequence[str], centers: Sequence[float] = METRIC_CENTERS,
                               scales: Sequence[float] = METRIC_SCALES, weights: Mapping[str, float] | None = None,
                               lookback_minutes: int = LOOKBACK_MINUTES, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """What each metric adds to the score of each ``(entity, minute)`` holding data, in columns named as the metrics.

    For minute ``m`` the scorer sees the data minutes in ``[m - lookback, m]``,
    grids them from the first of them, fills the holes and takes the value at
    ``m`` with the mean and deviation over the last ``window`` grid minutes.
    So each piece of a service's history needs only its own minutes and those of
    one lookback before it, and pieces are scored in parallel.  Inside a piece
    the as-of fill equals one linear fill between the first and the last known
    value of the slice and is constant outside them, so every window sum
    follows from running sums.  A metric without a value so far adds NULL.
    """
    cols = list(cols)
    weights = model_weights(cols) if weights is None else weights

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        at = rows["at"].to_numpy() - rows["at"].min()
        first = at[np.searchsorted(at, at - lookback_minutes)]
        asked = (rows["at"] // PIECE_MINUTES == rows["_piece"]).to_numpy() & (at > first)
        m, first = at[asked], first[asked]
        start = np.maximum(first, m - (window_minutes - 1))
        out = rows.loc[asked, ["entity", "at"]]
        for c, center, scale in zip(cols, centers, scales):
            used = {part: weights[c + part] for part in FEATURE_PARTS if c + part in weights}
            values = (rows[c].to_numpy(dtype=float) - center) / scale
            known = ~np.isnan(values)
            if not used or not known.any():
                out[c] = np.nan if used else 0.0
                continue
            middle = values[known].mean()
            places, y = at[known], values[known] - middle
            filled = np.interp(np.arange(at[-1] + 1), places, y)
            oldest = np.minimum(np.searchsorted(places, first), len(places) - 1)
            newest = np.maximum(np.searchsorted(places, m, side="right") - 1, 0)
            defined = (places[oldest] <= m) & (places[newest] >= first)
            lead = np.maximum(places[oldest] - start, 0)
            trail = m - np.maximum(places[newest], start - 1)
            low, high = np.maximum(start, places[oldest]), places[newest] + 1
            sums = []
            for power in (1, 2):
                total = np.r_[0.0, np.cumsum(filled**power)]
                between = np.where(high > low, total[high] - total[low], 0.0)
                sums.append(lead * y[oldest] ** power + between + trail * y[newest] ** power)
            mean, deviation = mean_and_deviation(m - start + 1, *sums, middle)
            found = dict(zip(FEATURE_PARTS, (y[newest] + middle, mean, deviation)))
            out[c] = np.where(defined, sum(weight * found[part] for part, weight in used.items()), np.nan)
        return out

    at = F.floor(F.unix_micros("minute") / MICROS_PER_MINUTE).cast("long")
    piece = F.explode(F.sequence(F.floor(F.col("at") / PIECE_MINUTES), F.floor((F.col("at") + lookback_minutes) / PIECE_MINUTES)))
    rows = minutes.select("entity", at.alias("at"), *cols).withColumn("_piece", piece)
    parts = rows.groupBy("entity", "_piece").applyInPandas(score, "entity string, at long, " + ", ".join(f"`{c}` double" for c in cols))
    return parts.select("entity", F.timestamp_micros(F.col("at") * MICROS_PER_MINUTE).alias("minute"), *cols)

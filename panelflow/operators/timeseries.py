"""Metric series: minute rollups, trailing slices, minute grids, gap filling and rolling features.

Series are long tables keyed by entity columns and a time column.  Per-series
steps that need order (positions, interpolation, running sums) are done in
chunks: each series is cut into bounded pieces (an hour of readings, a day of
grid minutes) that are processed in parallel, and a small per-chunk summary
carries offsets and boundary values between neighbouring chunks.  No series,
however hot, is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.dates import MICROS_PER_MINUTE

METRICS = ["cpu_load", "latency_ms", "error_rate", "queue_depth"]

# Grid minutes per chunk when a series is processed piecewise.
GRID_CHUNK = 1440

# Rows that a task sorts or averages at a time.
ROWS_PER_TASK = 250_000


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NaN by NULL so averages and comparisons treat it as missing."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def minute_of(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def minute_averages(readings: DataFrame, keys: Sequence[str] = ("entity",), ts: str = "timestamp",
                    cols: Sequence[str] = METRICS, n_rows: int = 0) -> DataFrame:
    """Mean of each metric per key and whole minute, over distinct readings, with the reading count.

    Exact repeated rows count once and NaN counts as missing.  The rows are
    shuffled once, on key and minute: the de-duplication and the average then run
    in the same stage, and a hot key is spread over its minutes.  ``n_rows``, the
    number of readings where it is known, sets the number of tasks.
    """
    keys = list(keys)
    rows = spread_rows(readings.withColumn("minute", minute_of(ts)), [*keys, "minute"], n_rows).distinct()
    rows = nan_to_null(rows, cols)
    return rows.groupBy(*keys, "minute").agg(
        *[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n_readings")
    )


def trailing_slice(df: DataFrame, keys: Sequence[str], ts: str, lookback: str = "1 day 15 minutes") -> DataFrame:
    """Rows at or after each series' newest time minus ``lookback``.

    The newest time per series comes from a grouped aggregate joined back, not a
    window, so a hot series does not land in one task.
    """
    keys = list(keys)
    newest = df.groupBy(*keys).agg(F.max(ts).alias("_newest"))
    out = df.join(newest, on=keys, how="inner")
    return out.filter(F.col(ts) >= F.col("_newest") - F.expr(f"INTERVAL {lookback}")).drop("_newest")


def spread_rows(df: DataFrame, by: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Rows dealt by the columns ``by`` over as many tasks as keep each at about ``ROWS_PER_TASK``.

    So what a task sorts does not grow with the table.  Without ``n_rows`` the rows are counted.
    """
    spark = df.sparkSession
    n = -(-(df.count() if n_rows is None else n_rows) // ROWS_PER_TASK)
    if n <= spark.sparkContext.defaultParallelism:
        return df.repartition(*by)
    return df.repartition(max(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), *by)


def _known(v: str, pos: str) -> Column:
    return F.when(F.col(v).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(v).alias("v")))


def _with_neighbours(base: DataFrame, keys: Sequence[str], cols: Sequence[str], numbered: bool) -> DataFrame:
    """Rows with their position in the whole series and the nearest known values in the pieces before and after theirs.

    ``numbered``: positions count from 0 in every piece, so each piece is moved up by the rows before it.
    """
    part = [*keys, "_chunk"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.max(_known(c, "_lpos")).alias(f"_last_{c}"))
        aggs.append(F.min(_known(c, "_lpos")).alias(f"_first_{c}"))
    summary = base.groupBy(*part).agg(*aggs)
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    if numbered:
        summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
    else:
        summary = summary.withColumn("_offset", F.lit(0).cast("long"))

    def shift(s: str) -> Column:
        return F.when(F.col(s).isNotNull(), F.struct((F.col(s)["p"] + F.col("_offset")).alias("p"),
                                                     F.col(s)["v"].alias("v")))

    carried = []
    for c in cols:
        summary = summary.withColumn(f"_last_{c}", shift(f"_last_{c}")).withColumn(
            f"_first_{c}", shift(f"_first_{c}"))
        carried += [
            F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_cprev_{c}"),
            F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_cnext_{c}"),
        ]
    summary = summary.select(*part, "_offset", *carried)
    return base.join(summary, on=part, how="inner").withColumn("_pos", F.col("_lpos") + F.col("_offset"))


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                       chunk: Column | None = None, position: Column | None = None) -> DataFrame:
    """Fill NULLs linearly by position; edges take the nearest known value; all-NULL stays NULL.

    ``position`` gives each row's position (for a regular grid, its step index);
    without it rows are numbered 0, 1, 2 ... by ``order`` within each series.
    ``chunk`` cuts each series into ordered pieces (it must not decrease along
    ``order``); each piece is filled in parallel and a per-piece summary supplies
    row offsets and the nearest known values on either side.  The rows are counted
    first, so ``df`` should then be stored.  Without ``chunk`` every series is one piece.  Known values are kept unchanged.
    """
    keys = list(keys)
    cols = list(cols)
    base, part = df, keys
    if chunk is not None:
        part = [*keys, "_chunk"]
        base = spread_rows(df.withColumn("_chunk", chunk), part)
    w_up = Window.partitionBy(*part).orderBy(F.col(order).asc())
    if position is None:
        base = base.withColumn("_lpos", (F.row_number().over(w_up) - 1).cast("long"))
    else:
        base = base.withColumn("_lpos", position.cast("long"))
    if chunk is not None:
        out = _with_neighbours(base, keys, cols, numbered=position is None)
    else:
        none = F.lit(None)
        out = base.withColumns({"_pos": F.col("_lpos"), **{f"_c{side}_{c}": none for c in cols for side in ("prev", "next")}})
    run_up = w_up.rowsBetween(Window.unboundedPreceding, 0)
    run_down = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    # One window for each direction, so rows are sorted twice however many columns there are.
    out = out.withColumns({f"_prev_{c}": F.last(_known(c, "_pos"), ignorenulls=True).over(run_up) for c in cols})
    out = out.withColumns({f"_next_{c}": F.last(_known(c, "_pos"), ignorenulls=True).over(run_down) for c in cols})
    fills = {}
    for c in cols:
        p, n = F.coalesce(f"_prev_{c}", f"_cprev_{c}"), F.coalesce(f"_next_{c}", f"_cnext_{c}")
        slope = (n["v"] - p["v"]) * (F.col("_pos") - p["p"]) / (n["p"] - p["p"])
        fills[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNotNull() & n.isNotNull(), p["v"] + slope)
            .when(p.isNotNull(), p["v"])
            .otherwise(n["v"])
        )
    out = out.withColumns(fills)
    helper = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helper)


def minute_grid(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Every whole-minute step from ``lo`` to ``hi`` (inclusive, anchored at ``lo``) per series.

    Emits ``idx`` (minutes since ``lo``) and ``minute``.  Long spans are exploded
    a day at a time: day blocks are spread over tasks first, then each block is
    expanded into its minutes.  The blocks are counted first, as their own size
    says nothing of the rows that they become.
    """
    keys = list(keys)
    lo_us = F.unix_micros(F.col(lo))
    n = F.floor((F.unix_micros(F.col(hi)) - lo_us) / MICROS_PER_MINUTE).cast("long")
    spans = bounds.select(*keys, lo_us.alias("_lo"), n.alias("_n")).filter(F.col("_n") >= 0)
    blocks = spans.select(
        *keys, "_lo", "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_n") / GRID_CHUNK).cast("long"))).alias("_b"),
    )
    blocks = blocks.repartition(max(1, -(-blocks.count() * GRID_CHUNK // ROWS_PER_TASK)), *keys, "_b")
    first = F.col("_b") * GRID_CHUNK
    last = F.least(F.col("_n"), first + GRID_CHUNK - 1)
    steps = blocks.select(*keys, "_lo", F.explode(F.sequence(first, last)).alias("idx"))
    return steps.select(
        *keys, "idx", F.timestamp_micros(F.col("_lo") + F.col("idx") * MICROS_PER_MINUTE).alias("minute")
    )


def rolling_features(grid: DataFrame, keys: Sequence[str], idx: str, cols: Sequence[str],
                     width: int = 1440) -> DataFrame:
    """Rolling mean and sample deviation of each column over the last ``width`` grid steps.

    The frame for step ``t`` is ``(t - width, t]``; partial frames at the start
    count, NULLs are left out, and the deviation of one value is NULL.  Each
    column is followed by its ``_mean`` and ``_std``.

    Sliding frames cost rows times width, so this uses sums instead.  Steps are
    cut into chunks of ``width``, and each chunk is worked out from its own rows
    and those of the chunk before, as differences of running sums over the two.
    Values are centred on the mean of these rows first, and variances below the
    rounding floor of the sums are taken as zero.
    """
    keys = list(keys)
    cols = list(cols)

    def roll(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(idx)
        steps = rows[idx].to_numpy()
        first = np.searchsorted(steps, steps - width, side="right")
        own = steps // width == rows["_chunk"].iloc[0]
        out = rows.loc[own, [*keys, idx]]
        for c in cols:
            values = rows[c].to_numpy(dtype=float)
            known = ~np.isnan(values)
            center = values[known].mean() if known.any() else 0.0
            y = np.where(known, values - center, 0.0)
            n, s1, s2 = (np.diff(np.r_[0, np.cumsum(v)][np.stack([first, np.arange(len(steps)) + 1])], axis=0)[0] for v in (known, y, y * y))
            out[c], out[f"{c}_mean"], out[f"{c}_std"] = (v[own] for v in (values, *mean_and_deviation(n, s1, s2, center)))
        return out

    numbers = ", ".join(f"`{c + part}` double" for c in cols for part in ("", "_mean", "_std"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grid.select(*keys, idx).schema)
    chunk = F.floor(F.col(idx) / width).cast("long")
    rows = spread_rows(grid.select(*keys, idx, *cols, F.explode(F.array(chunk, chunk + 1)).alias("_chunk")), [*keys, "_chunk"])
    return rows.groupBy(*keys, "_chunk").applyInPandas(roll, f"{kinds}, {numbers}")


def mean_and_deviation(n: np.ndarray, s1: np.ndarray, s2: np.ndarray, center: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of ``n`` values from the sums of their distances to ``center`` and of the squares; NaN where undefined.

    Variances below the rounding floor of the sums are taken as zero.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(n > 0, s1 / n + center, np.nan)
        variance = (s2 - s1 * s1 / n) / (n - 1)
        variance = np.where(variance > 1e-12 * s2 / n, variance, 0.0)
        return mean, np.where(n > 1, np.sqrt(variance), np.nan)

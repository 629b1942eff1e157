"""Coverage audits: expected key combinations or month ends that a table lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.dates import utc_date


def count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per observed key combination; NULLs form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def missing_combinations(expected: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct expected keys that no observed row equals in every key column.

    NULL never equals anything, so an expected key holding a NULL is always
    reported.  The observed side is reduced to its distinct keys first; partial
    aggregation collapses hot keys before the shuffle, so a key holding a large
    share of the rows costs no more than any other.
    """
    seen = observed.select(*keys).distinct()
    return expected.select(*keys).distinct().join(seen, on=list(keys), how="left_anti")


def missing_month_ends(snapshots: DataFrame, id_col: str = "cred_sid", ts_col: str = "gregor_dt") -> DataFrame:
    """Month ends absent from each id's history between its first and last month-end snapshot.

    Only rows dated on the last day of their month (UTC) count.  Each id's
    distinct month ends are ordered, and every gap between consecutive ones is
    expanded into the month ends it skips, so the work grows with the missing
    months rather than with the span of every id.
    """
    d = utc_date(ts_col)
    ends = snapshots.select(F.col(id_col), d.alias("month_end")).filter(
        F.col("month_end") == F.last_day("month_end")
    ).distinct()
    w = Window.partitionBy(id_col).orderBy("month_end")
    gaps = ends.select(
        id_col, F.lag("month_end").over(w).alias("prev_end"), "month_end"
    ).filter(F.col("prev_end").isNotNull())
    months = F.months_between(F.trunc("month_end", "month"), F.trunc("prev_end", "month")).cast("int")
    gaps = gaps.withColumn("n_missing", months - 1).filter(F.col("n_missing") > 0)
    k = F.explode(F.sequence(F.lit(1), F.col("n_missing")))
    return gaps.select(id_col, "prev_end", k.alias("k")).select(
        id_col, F.last_day(F.add_months(F.trunc("prev_end", "month"), F.col("k"))).alias("month_end")
    )


def carry_coefficients(plan: DataFrame, results: DataFrame, keys: Sequence[str], month: str = "month_begin") -> DataFrame:
    """Each planned key with the newest coefficient of its own month or, failing that, of the latest earlier one.

    Within a month the newest calculation wins, then the largest id.  NULL keys match nothing.  Results are
    reduced to one row per key and month first, so a popular key joins few rows.
    """
    usable = results.filter(F.col("coef").isNotNull() & ~F.isnan("coef"))
    newest = usable.groupBy(*keys, month).agg(F.max_by(F.struct("coef", "calib_id"), F.struct("calc_ts", "calib_id")).alias("_own"))
    newest = newest.select(*keys, F.struct(F.col(month).alias("source_month"), "_own.coef", "_own.calib_id").alias("_found"))
    wanted = plan.select(month, *keys).distinct()
    met = wanted.join(newest, list(keys), "left")
    before = F.when(F.col("_found.source_month") <= F.col(month), F.col("_found"))
    best = met.groupBy(month, *keys).agg(F.max(before).alias("_best"))
    return best.select(month, *keys, "_best.coef", "_best.source_month", "_best.calib_id")

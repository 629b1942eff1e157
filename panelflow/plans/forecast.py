"""Jobs that put migration matrices to use: portfolio forecast, default curves and backtest."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators import forecast as fc
from panelflow.operators import migration as mig
from panelflow.plans.migration import END, N_MOBS, START, build_panel, kept_flows, store_matrix_run
from panelflow.session import job_folder, materialize

FORECAST_MONTHS = 12
CURVE_MONTHS = 36


def forecast_portfolio(spark: SparkSession, root: str | None, start: dt.date = START, end: dt.date = END,
                       n_mobs: int = N_MOBS, months: int = FORECAST_MONTHS) -> DataFrame:
    """Balance by rating and segment at ``end`` and at each of the next month ends, if migration goes on as in the window."""
    panel = build_panel(spark, root, start, end, n_mobs)
    cells = mig.keep_positive(mig.pool_transitions(kept_flows(mig.transition_flows(panel), start, end)))
    by = ["sub_product_type_code", "mob"]
    shares = materialize(fc.migration_shares(cells, by))
    now = mig.filter_product(panel.withColumnRenamed("product_type_code", "product_oo")).filter(
        (F.col("snapshot_dt") == F.lit(end)) & (F.col("days") < mig.DELINQUENCY_LIMIT))
    balances = now.groupBy(F.col("segment").alias("sub_product_type_code"), "mob", "rating").agg(F.sum("ost").cast("double").alias("ost"))
    out = []
    for month in range(months + 1):
        if month:
            balances = fc.move_balances(balances.withColumn("mob", F.least(F.col("mob") + 1, F.lit(n_mobs))), shares, by)
        # A few thousand rows at most: one per segment, age and rating.
        balances = materialize(balances)
        out.append(balances.withColumn("month_end", F.last_day(F.add_months(F.lit(end), month))))
    rows = functools.reduce(DataFrame.unionByName, out)
    return rows.groupBy("month_end", "sub_product_type_code", "rating").agg(F.sum("ost").alias("ost")).filter("ost <> 0")


def default_curves(spark: SparkSession, root: str | None, start: dt.date = START, end: dt.date = END,
                   n_mobs: int = N_MOBS, months: int = CURVE_MONTHS) -> DataFrame:
    """Share of balance in default after 1 to ``months`` months, per segment and rating at the start.

    Default is one more rating, which nothing leaves.
    """
    panel = build_panel(spark, root, start, end, n_mobs)
    in_default = F.col("days") >= mig.DELINQUENCY_LIMIT
    flows = mig.transition_flows(panel.withColumn("rating", F.when(in_default, mig.DEFAULT_RATING).otherwise(F.col("rating"))))
    flows = mig.filter_product(mig.exclude_periods(flows, start, end))
    by = ["sub_product_type_code"]
    shares = materialize(fc.migration_shares(flows.filter(~F.col("rating_ttc_1").eqNullSafe(mig.DEFAULT_RATING)), by))
    # Where one unit of each origin's balance is, month by month.
    balances = shares.select(*by, "rating_ttc_1", F.col("rating_ttc_1").alias("rating")).distinct().withColumn("ost", F.lit(1.0))
    out = []
    for month in range(1, months + 1):
        balances = materialize(fc.move_balances(balances, shares, by))
        out.append(balances.withColumn("months", F.lit(month)))
    share = F.coalesce(F.sum(F.when(F.col("rating") == mig.DEFAULT_RATING, F.col("ost"))), F.lit(0.0))
    return functools.reduce(DataFrame.unionByName, out).groupBy(*by, "rating_ttc_1", "months").agg(share.alias("default_share"))


def backtest_migration_matrix(spark: SparkSession, root: str | None, path: str | None = None, start: dt.date = START,
                              end: dt.date = dt.date(2023, 12, 31), until: dt.date = END, n_mobs: int = N_MOBS,
                              run_id: int = 2023) -> DataFrame:
    """Store the matrix of ``start`` to ``end`` as one run and compare what it predicts with the flows after ``end``.

    ``path`` is the matrix table, by default one in the shared storage; its other runs stay as they are.
    """
    path = path or job_folder(spark, "matrix_store/backtest_migration_matrix")
    stored = store_matrix_run(spark, root, path, start, end, n_mobs, run_id)
    later = end + dt.timedelta(days=1)
    flows = mig.filter_product(mig.transition_flows(build_panel(spark, root, later, until, n_mobs)))
    return fc.expected_flows(materialize(flows.filter(F.col("delinquency_days_2") < mig.DELINQUENCY_LIMIT)), stored)

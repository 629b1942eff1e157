"""Migration-matrix jobs over a folder of the raw loan tables.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame.  Jobs that store a matrix write it to the run store below the
session's shared folder (``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.dates import register_functions, utc_date
from panelflow.operators import migration as mig
from panelflow.session import ensure_utc, job_folder, materialize
from panelflow.sources.runs import read_runs, replace_runs
from panelflow.sources.tables import read_table

# Default job parameters.
START = dt.date(2022, 1, 1)
END = dt.date(2024, 12, 31)
N_MOBS = 12
RUN_ID = 1
# Creation time stamped on stored runs unless the caller gives one.
CREATED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

LOAN_TABLES = ("risk_metrics", "cred_detail", "applications", "product_map", "support_map")


def load_loan_tables(spark: SparkSession, root: str | None) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {name: read_table(spark, root, name) for name in LOAN_TABLES}


def _panel(t: dict, start, end, n_mobs: int, grain: str = "product") -> DataFrame:
    return mig.loan_panel(
        t["risk_metrics"], t["cred_detail"], t["applications"], t["product_map"], t["support_map"],
        start, end, n_mobs, grain,
    )


def build_panel(spark: SparkSession, root: str | None, start=START, end=END, n_mobs: int = N_MOBS,
                grain: str = "product") -> DataFrame:
    """Stored loan panel over ``[start, end]``."""
    return materialize(_panel(load_loan_tables(spark, root), start, end, n_mobs, grain))


def build_flows(spark: SparkSession, root: str, start=START, end=END, n_mobs: int = N_MOBS,
                grain: str = "product") -> DataFrame:
    """Month-to-month transition flows of the loan panel over ``[start, end]``."""
    panel = build_panel(spark, root, start, end, n_mobs, grain)
    product_col = "product_type_code" if grain == "product" else "segment"
    return mig.transition_flows(panel, product_col)


def kept_flows(flows: DataFrame, start=START, end=END) -> DataFrame:
    """Flows that the original matrix pools: consumer product, below the delinquency limit, outside the blackouts."""
    return mig.filter_product(mig.exclude_periods(mig.filter_delinquency(flows, end), start, end))


def _runs_frame(spark: SparkSession, runs: list[tuple[int, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(runs, "fc_id BIGINT, create_dt TIMESTAMP")


def matrix(spark: SparkSession, root: str, start=START, end=END, n_mobs: int = N_MOBS,
           run_id: int = RUN_ID, created_at: dt.datetime = CREATED_AT) -> DataFrame:
    """Original migration matrix: consumer product, three blackouts, product labelled 1."""
    kept = kept_flows(build_flows(spark, root, start, end, n_mobs), start, end)
    kept = kept.withColumn("fc_id", F.lit(run_id).cast("bigint"))
    runs = _runs_frame(spark, [(run_id, created_at)])
    return mig.matrix_from_flows(kept, runs, n_mobs, "constant", None)


def matrix_by_segment(spark: SparkSession, root: str, start=START, end=END, n_mobs: int = N_MOBS,
                      run_id: int = RUN_ID, created_at: dt.datetime = CREATED_AT) -> DataFrame:
    """Edited variant: sub-product grain, no product filter, two blackout dates, product = segment."""
    flows = build_flows(spark, root, start, end, n_mobs, "sub_product")
    kept = mig.filter_delinquency(flows, end)
    kept = mig.exclude_periods(kept, start, end, mig.BLACKOUT_DATES, ())
    kept = kept.withColumn("fc_id", F.lit(run_id).cast("bigint"))
    runs = _runs_frame(spark, [(run_id, created_at)])
    return mig.matrix_from_flows(kept, runs, n_mobs, "segment", 0)


def store_matrix(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replace the runs held in ``rows`` in the store at ``path`` and return the stored runs."""
    replace_runs(rows, path)
    return read_runs(spark, path, mig.MATRIX_SCHEMA, mig.MATRIX_COLUMNS)


def _stored_run(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    return read_runs(spark, path, mig.MATRIX_SCHEMA, mig.MATRIX_COLUMNS).filter(F.col("fc_id") == run_id)


def store_matrix_run(spark: SparkSession, root: str | None, path: str, start=START, end=END, n_mobs: int = N_MOBS,
                     run_id: int = RUN_ID, created_at: dt.datetime = CREATED_AT) -> DataFrame:
    """Compute the original matrix, store it as run ``run_id`` of the table at ``path`` and return the stored run."""
    replace_runs(matrix(spark, root, start, end, n_mobs, run_id, created_at), path)
    return _stored_run(spark, path, run_id)


# ---------------------------------------------------------------- jobs


def loan_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly loan panel over the default window."""
    t = load_loan_tables(spark, root)
    panel = _panel(t, START, END, N_MOBS)
    return panel.select(
        "cred_sid", "snapshot_dt", "rating", "product_type_code", "segment", "cred_issue_dt",
        "mob", "days", "ost",
    )


def loan_panel_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, loans and balance kept by each join stage of the loan panel."""
    t = load_loan_tables(spark, root)
    scoped = mig.filter_snapshots(t["risk_metrics"], START, END)
    apps = mig.lookup_sub_product(t["applications"], t["product_map"], t["support_map"])
    return mig.join_stages(scoped, mig.within_dates(t["cred_detail"], START, END), apps)


def application_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sub-product, support flag and segment code of every application row."""
    t = load_loan_tables(spark, root)
    return mig.lookup_sub_product(t["applications"], t["product_map"], t["support_map"])


def distinct_sub_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mapped sub-products that applications use."""
    t = load_loan_tables(spark, root)
    return mig.distinct_sub_products(t["applications"], t["product_map"])


DETAIL_ATTRIBUTES_SQL = """
SELECT cred_sid,
       snapshot_dt,
       f_last_day(cred_issue_dt) AS issue_month_end,
       f_months_between(snapshot_dt, cred_issue_dt) AS months_raw,
       CAST(least(f_months_between(snapshot_dt, cred_issue_dt), {n_mobs}) AS INT) AS mob,
       CAST(least(coalesce(debt_ovr_days_cnt, 0), 1261) AS INT) AS days,
       CAST(coalesce(debt_due_rub_amt, 0) + coalesce(debt_ovr_rub_amt, 0) AS DECIMAL(38,2)) AS ost
FROM {view}
"""


def detail_attributes(spark: SparkSession, root: str, n_mobs: int = N_MOBS) -> DataFrame:
    """Issue month end, months on book, capped delinquency and balance per balance row.

    Written in SQL with the registered helpers ``f_last_day`` and ``f_months_between``.
    """
    t = load_loan_tables(spark, root)
    register_functions(spark)
    view = "panelflow_detail_rows"
    t["cred_detail"].withColumn("snapshot_dt", utc_date("gregor_dt")).createOrReplaceTempView(view)
    return spark.sql(DETAIL_ATTRIBUTES_SQL.format(n_mobs=int(n_mobs), view=view))


def transition_flows(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month transition flows over the default window."""
    return build_flows(spark, root)


def period_share(spark: SparkSession, root: str) -> DataFrame:
    """Per-origin-month shares of the kept flows."""
    flows = mig.filter_delinquency(build_flows(spark, root), END)
    return mig.period_share(flows, RUN_ID, CREATED_AT)


def pool_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Pooled cells behind the original matrix, before shares."""
    return mig.pool_transitions(kept_flows(build_flows(spark, root)))


def migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Original matrix for run 1, stored under its run id; returns the stored run."""
    return store_matrix_run(spark, root, job_folder(spark, "matrix_store/migration_matrix"))


def migration_matrix_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Edited matrix for run 1, stored under its run id; returns the stored run."""
    path = job_folder(spark, "matrix_store/migration_matrix_by_segment")
    store_matrix(spark, matrix_by_segment(spark, root), path)
    return _stored_run(spark, path, RUN_ID)


def history_runs(first_end: dt.date, last_end: dt.date) -> list[tuple[int, dt.date, dt.date]]:
    """(run id, window start, window end) for each month end from ``first_end`` to ``last_end``."""
    out = []
    y, m = first_end.year, first_end.month
    while (y, m) <= (last_end.year, last_end.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        end = dt.date(ny, nm, 1) - dt.timedelta(days=1)
        sy, sm = (y, m - 11) if m > 11 else (y - 1, m + 1)
        out.append((y * 100 + m, dt.date(sy, sm, 1), end))
        y, m = ny, nm
    return out


def matrix_history(spark: SparkSession, root: str, first_end=dt.date(2022, 12, 31),
                   last_end=dt.date(2024, 12, 31), n_mobs: int = N_MOBS,
                   created_at: dt.datetime = CREATED_AT) -> DataFrame:
    """One original matrix per window end month, each over the trailing twelve months.

    The panel and its flows are built once over the union of all windows.  Each
    flow then joins every run whose window holds both of its dates, found by
    expanding the few month ends between its destination month and eleven months
    after its origin month, so all runs are pooled and normalised in one pass.
    """
    runs = history_runs(first_end, last_end)
    flows = build_flows(spark, root, runs[0][1], runs[-1][2], n_mobs, "product")
    kept = mig.filter_product(mig.exclude_periods(
        flows.filter(F.col("delinquency_days_2") < mig.DELINQUENCY_LIMIT),
        runs[0][1], runs[-1][2], mig.BLACKOUT_DATES, mig.BLACKOUT_RANGES,
    ))
    first_month = F.lit(dt.date(first_end.year, first_end.month, 1))
    last_month = F.lit(dt.date(last_end.year, last_end.month, 1))
    lo = F.greatest(F.trunc("dat2", "month"), first_month)
    hi = F.least(F.add_months(F.trunc("dat1", "month"), 11), last_month)
    run_month = F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    kept = (
        kept.filter(lo <= hi)
        .select("*", run_month.alias("run_month"))
        .withColumn("fc_id", (F.year("run_month") * 100 + F.month("run_month")).cast("bigint"))
        .drop("run_month")
    )
    run_frame = _runs_frame(spark, [(run_id, created_at) for run_id, _, _ in runs])
    return mig.matrix_from_flows(kept, run_frame, n_mobs, "constant", None)


def migration_matrix_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly history of matrices, each run stored under its own id; returns the stored runs."""
    path = job_folder(spark, "matrix_store/migration_matrix_history")
    rows = matrix_history(spark, root)
    replace_runs(rows, path)
    run_ids = [r[0] for r in history_runs(dt.date(2022, 12, 31), dt.date(2024, 12, 31))]
    stored = read_runs(spark, path, mig.MATRIX_SCHEMA, mig.MATRIX_COLUMNS)
    return stored.filter(F.col("fc_id").isin(run_ids))


def replace_run(spark: SparkSession, root: str) -> DataFrame:
    """Store run 1 and run 2, then rewrite run 1 over a longer window; returns the whole store."""
    path = job_folder(spark, "matrix_store/replace_run", fresh=True)
    replace_runs(matrix(spark, root, end=dt.date(2023, 12, 31), run_id=1), path)
    # Both runs cover the same window in the end, so its matrix is computed once.
    longer = materialize(matrix(spark, root, end=dt.date(2024, 12, 31), run_id=2))
    replace_runs(longer, path)
    replace_runs(longer.withColumn("fc_id", F.lit(1).cast("bigint")), path)
    return read_runs(spark, path, mig.MATRIX_SCHEMA, mig.MATRIX_COLUMNS)

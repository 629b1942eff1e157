"""Portfolio forecast, default curves and matrix backtest against reference SQL, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from panelflow.operators import forecast as fc
from panelflow.plans import forecast as jobs
from panelflow.plans import migration
from panelflow.plans import migration_sql as ref
from panelflow.sources.runs import read_runs
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_reference_sql_and_keeps_totals(spark, scale):
    got = jobs.forecast_portfolio(spark, data_dir(scale)).cache()
    assert_same_rows(got, ref.FORECAST_PORTFOLIO_SQL, data_dir(scale))
    totals = got.groupBy("sub_product_type_code", "month_end").sum("ost").groupBy("sub_product_type_code").agg({"sum(ost)": "min", "*": "count"}).collect()
    peak = {r[0]: r[1] for r in got.groupBy("sub_product_type_code", "month_end").sum("ost").groupBy("sub_product_type_code").max("sum(ost)").collect()}
    for segment, *rest in totals:
        assert sorted(rest)[0] == 13 and max(rest) == pytest.approx(peak[segment], rel=1e-9)


def test_default_curves_match_reference_sql(spark):
    """Read from views of the session's catalog instead of a folder."""
    for name in migration.LOAN_TABLES:
        migration.read_table(spark, data_dir("sf0.01"), name).createOrReplaceTempView(name)
    got = jobs.default_curves(spark, None).cache()
    assert_same_rows(got, ref.DEFAULT_CURVES_SQL, data_dir("sf0.01"))
    rows = got.orderBy("sub_product_type_code", "rating_ttc_1", "months").collect()
    for a, b in zip(rows, rows[1:]):
        assert 0 <= a["default_share"] <= 1 + 1e-9 and (a[:2] != b[:2] or a["default_share"] <= b["default_share"] + 1e-12)
    spark.sql("SELECT cred_sid FROM risk_metrics").createOrReplaceTempView("risk_metrics")
    with pytest.raises(AnalysisException):
        migration.loan_panel(spark, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_matches_reference_sql_and_keeps_other_runs(spark, scale, tmp_path):
    path = str(tmp_path / "matrices")
    migration.store_matrix_run(spark, data_dir("sf0.001"), path, end=dt.date(2022, 12, 31), run_id=7)
    got = jobs.backtest_migration_matrix(spark, data_dir(scale), path).cache()
    assert_same_rows(got, ref.BACKTEST_MIGRATION_MATRIX_SQL, data_dir(scale))
    for r in got.groupBy("dat2", "sub_product_type_code").sum("actual_ost", "expected_ost").collect():
        assert float(r[2]) == pytest.approx(r[3], rel=1e-9)
    stored = read_runs(spark, path, migration.mig.MATRIX_SCHEMA, migration.mig.MATRIX_COLUMNS)
    assert {r[0] for r in stored.select("fc_id").distinct().collect()} == {7, 2023}


def test_balances_spread_or_stay(spark):
    shares = spark.createDataFrame([(None, 1, 2, 0.25), (None, 1, None, 0.75), (0, 1, 3, 1.0)], "s int, rating_ttc_1 int, rating_ttc_2 int, share double")
    balances = spark.createDataFrame([(None, 1, 8.0), (None, 2, 1.0), (0, None, 5.0), (0, 1, 4.0), (0, 3, 1.0)], "s int, rating int, ost double")
    got = {(r["s"], r["rating"]): r["ost"] for r in fc.move_balances(balances, shares, ["s"]).collect()}
    assert got == {(None, 2): 3.0, (None, None): 6.0, (0, None): 5.0, (0, 3): 5.0}

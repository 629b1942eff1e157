"""Plan shape: filters reach the scan, columns are pruned, and Python runs only where intended."""

from __future__ import annotations

import pytest

from panelflow.operators import migration as mig
from panelflow.plans import coverage, migration, timeseries
from panelflow.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_is_pushed_to_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    risk = read_table(spark, data_dir("sf0.001"), "risk_metrics")
    plan = plan_of(mig.filter_snapshots(risk, "2022-01-01", "2024-12-31").select("cred_sid"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(ctl_src_code" in scan and "GreaterThanOrEqual(gregor_dt" in scan
    assert "cred_pd_ttc_ord" not in scan


@pytest.mark.parametrize("job", [
    migration.loan_panel, migration.detail_attributes, coverage.coverage_audit, coverage.symbol_counts,
    timeseries.minute_average_metrics, timeseries.score_incidents,
    
])
def test_no_python_outside_the_solvers(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)

"""Migration jobs against their reference SQL, plus properties of the matrix and run store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.plans import migration as jobs
from panelflow.plans import migration_sql as ref
from panelflow.sources.runs import publish_version, read_runs, replace_runs, write_version
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("loan_panel", ref.LOAN_PANEL_SQL),
    ("application_segments", ref.APPLICATION_SEGMENTS_SQL),
    ("distinct_sub_products", ref.DISTINCT_SUB_PRODUCTS_SQL),
    ("detail_attributes", ref.DETAIL_ATTRIBUTES_SQL),
    ("transition_flows", ref.TRANSITION_FLOWS_SQL),
    ("period_share", ref.PERIOD_SHARE_SQL),
    ("pool_transitions", ref.POOL_TRANSITIONS_SQL),
    ("migration_matrix", ref.MIGRATION_MATRIX_SQL),
    ("migration_matrix_by_segment", ref.MIGRATION_MATRIX_BY_SEGMENT_SQL),
    ("loan_panel_quality", ref.LOAN_PANEL_QUALITY_SQL),
    ("replace_run", ref.REPLACE_RUN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)


def test_history_runs_equal_single_runs(spark):
    folder = data_dir("sf0.01")
    hist = jobs.matrix_history(spark, folder, dt.date(2023, 6, 30), dt.date(2023, 8, 31))
    for run_id, start, end in jobs.history_runs(dt.date(2023, 6, 30), dt.date(2023, 8, 31)):
        single = jobs.matrix(spark, folder, start=start, end=end, run_id=run_id)
        got = hist.filter(F.col("fc_id") == run_id)
        assert got.exceptAll(single).count() == 0 and single.exceptAll(got).count() == 0


def test_shares_sum_to_one(spark):
    m = jobs.matrix(spark, data_dir("sf0.01"))
    sums = m.groupBy("product_oo", "rating_ttc_1", "delinquency_days_2", "mob", "sub_product_type_code").agg(
        F.sum("part").alias("s")
    )
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_replace_run_keeps_other_runs_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.001")
    path = str(tmp_path / "store")
    run2 = jobs.matrix(spark, folder, end=dt.date(2024, 12, 31), run_id=2)
    jobs.replace_runs(jobs.matrix(spark, folder, end=dt.date(2023, 6, 30), run_id=1), path)
    jobs.replace_runs(run2, path)
    before = jobs.read_runs(spark, path, jobs.mig.MATRIX_SCHEMA, jobs.mig.MATRIX_COLUMNS)
    run2_before = before.filter("fc_id = 2").collect()
    new1 = jobs.matrix(spark, folder, end=dt.date(2024, 12, 31), run_id=1)
    jobs.replace_runs(new1, path)
    jobs.replace_runs(new1, path)
    after = jobs.read_runs(spark, path, jobs.mig.MATRIX_SCHEMA, jobs.mig.MATRIX_COLUMNS)
    assert sorted(after.filter("fc_id = 2").collect()) == sorted(run2_before)
    assert sorted(after.filter("fc_id = 1").collect()) == sorted(new1.collect())


def test_stopped_write_leaves_the_former_run(spark, tmp_path):
    path, schema = str(tmp_path / "store"), "fc_id bigint, part double"

    def rows():
        return sorted(tuple(r) for r in read_runs(spark, path, schema, ["fc_id", "part"]).collect())

    replace_runs(spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 0.3)], schema), path)
    version = write_version(spark.createDataFrame([(1, 0.9)], schema), path)
    assert rows() == [(1, 0.1), (1, 0.2), (2, 0.3)]
    publish_version(spark, path, version)
    assert rows() == [(1, 0.9), (2, 0.3)]


def test_empty_window_still_has_default_row(spark):
    m = jobs.matrix(spark, data_dir("sf0.001"), start=dt.date(1990, 1, 1), end=dt.date(1990, 12, 31))
    rows = m.collect()
    assert len(rows) == 1 and rows[0]["rating_ttc_1"] == 26 and rows[0]["sub_product_type_code"] is None

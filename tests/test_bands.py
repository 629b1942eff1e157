"""Band jobs against reference SQL, plus laws of calibration and the wide layout round trip."""

from __future__ import annotations

import pytest
from panelflow.plans import coverage as cov_jobs
from tests.conftest import assert_same_rows, data_dir


COVERAGE_CASES = [
    ("coverage_audit", cov_jobs.COVERAGE_AUDIT_SQL),
    ("complete_calibration", cov_jobs.COMPLETE_CALIBRATION_SQL),
    ("calib_key_counts", cov_jobs.CALIB_KEY_COUNTS_SQL),
    ("snapshot_coverage_audit", cov_jobs.SNAPSHOT_COVERAGE_AUDIT_SQL),
    ("symbol_counts", cov_jobs.SYMBOL_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", COVERAGE_CASES, ids=[c[0] for c in COVERAGE_CASES])
def test_coverage_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(cov_jobs, name)(spark, folder), sql, folder)

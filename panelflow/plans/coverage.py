"""Coverage and text jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.functions.text import count_symbol
from panelflow.operators import coverage as cov
from panelflow.session import ensure_utc
from panelflow.sources.tables import read_table

CALIB_KEYS = ["month_begin", "nm_day_type_day", "sub_product_type_code", "report_type_day"]

# Symbol counted per document by default.
SYMBOL = "G"


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Planned calibration keys that no calibration result covers."""
    plan = read_table(spark, root, "day_type_plan")
    results = read_table(spark, root, "calib_results")
    return cov.missing_combinations(plan, results, CALIB_KEYS)


def complete_calibration(spark: SparkSession, root: str | None) -> DataFrame:
    """A coefficient for every planned calibration key: its own newest one, or that of the latest earlier month."""
    plan, results = read_table(spark, root, "day_type_plan"), read_table(spark, root, "calib_results")
    found = cov.carry_coefficients(plan, results, CALIB_KEYS[1:])
    return found.select(*CALIB_KEYS, "coef", "source_month", "calib_id")


def calib_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Calibration result rows per observed key combination."""
    return cov.count_by_keys(read_table(spark, root, "calib_results"), CALIB_KEYS)


def snapshot_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Month ends missing from each loan's rating history, which break month-to-month pairs."""
    ensure_utc(spark)
    return cov.missing_month_ends(read_table(spark, root, "risk_metrics"))


def symbol_counts(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """Occurrences of ``symbol`` in every document's text."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", count_symbol("text", symbol).alias("n"))


COVERAGE_AUDIT_SQL = """
SELECT DISTINCT p.month_begin, p.nm_day_type_day, p.sub_product_type_code, p.report_type_day
FROM day_type_plan p
WHERE NOT EXISTS (
  SELECT 1 FROM calib_results c
  WHERE c.month_begin = p.month_begin AND c.nm_day_type_day = p.nm_day_type_day
    AND c.sub_product_type_code = p.sub_product_type_code AND c.report_type_day = p.report_type_day
)
"""

COMPLETE_CALIBRATION_SQL = """
WITH plan AS (SELECT DISTINCT * FROM day_type_plan)
SELECT DISTINCT ON (p.month_begin, p.nm_day_type_day, p.sub_product_type_code, p.report_type_day)
       p.month_begin, p.nm_day_type_day, p.sub_product_type_code, p.report_type_day, c.coef, c.month_begin AS source_month, c.calib_id
FROM plan p
LEFT JOIN calib_results c ON c.nm_day_type_day = p.nm_day_type_day AND c.sub_product_type_code = p.sub_product_type_code
 AND c.report_type_day = p.report_type_day AND c.month_begin <= p.month_begin AND c.coef IS NOT NULL AND NOT isnan(c.coef)
ORDER BY p.month_begin, p.nm_day_type_day, p.sub_product_type_code, p.report_type_day,
         c.month_begin DESC NULLS LAST, c.calc_ts DESC, c.calib_id DESC
"""

CALIB_KEY_COUNTS_SQL = """
SELECT month_begin, nm_day_type_day, sub_product_type_code, report_type_day, count(*) AS cnt
FROM calib_results
GROUP BY month_begin, nm_day_type_day, sub_product_type_code, report_type_day
"""

SNAPSHOT_COVERAGE_AUDIT_SQL = """
WITH ends AS (
  SELECT DISTINCT cred_sid, CAST(timezone('UTC', gregor_dt) AS DATE) AS d
  FROM risk_metrics
  WHERE CAST(timezone('UTC', gregor_dt) AS DATE) = last_day(CAST(timezone('UTC', gregor_dt) AS DATE))
),
span AS (SELECT cred_sid, min(d) AS lo, max(d) AS hi FROM ends GROUP BY cred_sid),
expected AS (
  SELECT cred_sid, CAST(last_day(m) AS DATE) AS month_end
  FROM span, LATERAL (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                    INTERVAL 1 MONTH)) AS m)
)
SELECT e.cred_sid, e.month_end FROM expected e
LEFT JOIN ends o ON o.cred_sid = e.cred_sid AND o.d = e.month_end
WHERE o.cred_sid IS NULL
"""

SYMBOL_COUNTS_SQL = """
SELECT doc_id, CAST((length(text) - length(replace(text, 'G', ''))) AS BIGINT) AS n FROM documents
"""

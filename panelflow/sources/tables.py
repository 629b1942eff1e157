"""Declared schemas of the raw tables and readers that enforce them.

Reading with a declared schema keeps column types stable whatever the files hold,
and lets Parquet push filters and column pruning down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "risk_metrics": "cred_sid BIGINT, gregor_dt TIMESTAMP, cred_pd_ttc_ord INT, ctl_src_code STRING",
    "cred_detail": (
        "cred_sid BIGINT, gregor_dt TIMESTAMP, appl_num STRING, product_type_code STRING, "
        "cred_issue_dt DATE, debt_ovr_days_cnt INT, debt_due_rub_amt DECIMAL(18,2), "
        "debt_ovr_rub_amt DECIMAL(18,2)"
    ),
    "applications": "app_id BIGINT, product STRING",
    "product_map": "product STRING, sub_product STRING",
    "support_map": "sub_product STRING, flag_gov_support BOOLEAN",
    "day_type_plan": (
        "month_begin DATE, nm_day_type_day STRING, sub_product_type_code INT, report_type_day STRING"
    ),
    "calib_results": (
        "calib_id BIGINT, month_begin DATE, nm_day_type_day STRING, sub_product_type_code INT, "
        "report_type_day STRING, coef DOUBLE, n_obs INT, calc_ts TIMESTAMP"
    ),
    "metric_readings": (
        "entity STRING, timestamp TIMESTAMP, ingested_at TIMESTAMP, source_host STRING, "
        "cpu_load DOUBLE, latency_ms DOUBLE, error_rate DOUBLE, queue_depth DOUBLE"
    ),
    "metric_scaler": "metric STRING, center DOUBLE, scale DOUBLE",
    "incident_model": "term STRING, weight DOUBLE",
    "incident_reports": "incident_id BIGINT, entity STRING, started_at TIMESTAMP, ended_at TIMESTAMP",
    "scoring_requests": "request_id BIGINT, entity STRING, received_at TIMESTAMP, payload STRING",
    "band_increments": "series_id BIGINT, step INT, increment DOUBLE",
    "track_waypoints": "track_id BIGINT, dim INT, seq INT, t DOUBLE, x DOUBLE",
    "segment_states": (
        "segment_id BIGINT, x0 DOUBLE, v0 DOUBLE, a0 DOUBLE, x1 DOUBLE, v1 DOUBLE, a1 DOUBLE, "
        "duration DOUBLE"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# Lookup tables whose size does not grow with the data; they may be broadcast
# after a row-count check.
LOOKUP_ROW_LIMIT = 100_000


def table_path(root: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    path = os.path.join(root, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in root else os.path.join(root, name)


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """One raw table with its declared schema.

    ``root`` is the folder that holds the tables.  None reads the catalog table or view called
    ``name`` instead; a column that it lacks is an error.
    """
    if root is None:
        table = spark.read.table(name)
        declared = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else table.schema
        return table.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in declared])
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the limit the frame is returned unchanged and the planner picks a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

"""Reference SQL (DuckDB dialect) for the migration jobs, over views named after the raw tables.

Each constant states, as one plain SQL query, what the matching job in
``panelflow.plans.migration`` returns with its default parameters.  Tests run
both and compare the rows.
"""

_SEGMENT_OF_APPS = """
apps AS (
  SELECT CAST(ap.app_id AS VARCHAR) AS appl_num, pm.sub_product, sm.flag_gov_support,
         CASE WHEN pm.sub_product = 'ИЖС' THEN 0
              WHEN sm.flag_gov_support THEN 1
              WHEN NOT sm.flag_gov_support THEN 2 END AS segment
  FROM applications ap
  LEFT JOIN product_map pm ON ap.product = pm.product
  LEFT JOIN support_map sm ON pm.sub_product = sm.sub_product
)"""

_PANEL_ROWS = """
scoped AS (
  SELECT cred_sid, CAST(timezone('UTC', gregor_dt) AS DATE) AS snapshot_dt, cred_pd_ttc_ord AS rating
  FROM risk_metrics
  WHERE ctl_src_code = 'СВ ПВР'
    AND CAST(timezone('UTC', gregor_dt) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
),
detail AS (
  SELECT cred_sid, CAST(timezone('UTC', gregor_dt) AS DATE) AS snapshot_dt, appl_num,
         product_type_code, cred_issue_dt, debt_ovr_days_cnt,
         coalesce(debt_due_rub_amt, 0) + coalesce(debt_ovr_rub_amt, 0) AS ost
  FROM cred_detail
),""" + _SEGMENT_OF_APPS + """,
panel_rows AS (
  SELECT s.cred_sid, s.snapshot_dt, s.rating, d.product_type_code, a.sub_product,
         a.flag_gov_support, a.segment, d.cred_issue_dt,
         CAST(CASE WHEN d.cred_issue_dt IS NULL THEN {n_mobs}
                   ELSE least((year(s.snapshot_dt) * 12 + month(s.snapshot_dt))
                              - (year(d.cred_issue_dt) * 12 + month(d.cred_issue_dt)), {n_mobs})
              END AS INTEGER) AS mob,
         CAST(least(coalesce(d.debt_ovr_days_cnt, 0), 1261) AS INTEGER) AS days,
         d.ost
  FROM scoped s
  JOIN detail d ON s.cred_sid = d.cred_sid AND s.snapshot_dt = d.snapshot_dt
  JOIN apps a ON d.appl_num = a.appl_num
)"""

_PANEL = _PANEL_ROWS + """,
panel AS (
  SELECT cred_sid, snapshot_dt, rating, product_type_code, segment, cred_issue_dt, mob, days,
         CAST(sum(ost) AS DECIMAL(38,2)) AS ost
  FROM panel_rows
  GROUP BY cred_sid, snapshot_dt, rating, product_type_code, segment, cred_issue_dt, mob, days
)"""

_FLOWS = _PANEL + """,
flows AS (
  SELECT r1.snapshot_dt AS dat1, r2.snapshot_dt AS dat2, r1.product_type_code AS product_oo,
         r1.rating AS rating_ttc_1, r2.rating AS rating_ttc_2, r2.mob, r2.days AS delinquency_days_2,
         r1.segment AS sub_product_type_code, CAST(sum(r2.ost) AS DECIMAL(38,2)) AS ost
  FROM panel r1
  JOIN panel r2 ON r1.cred_sid = r2.cred_sid
               AND r2.snapshot_dt = last_day(r1.snapshot_dt + INTERVAL 1 DAY)
  GROUP BY ALL
)"""

_KEPT = _FLOWS + """,
kept AS (
  SELECT * FROM flows
  WHERE dat2 <= DATE '{end}' AND delinquency_days_2 < 93
    AND dat2 BETWEEN DATE '{start}' AND DATE '{end}'
    AND dat2 NOT IN (DATE '2021-12-31', DATE '2022-04-30')
    AND NOT (dat2 BETWEEN DATE '2023-01-01' AND DATE '2023-01-09')
    AND product_oo = 'ПК'
)"""

_DEFAULTS = dict(start="2022-01-01", end="2024-12-31", n_mobs=12)

LOAN_PANEL_SQL = ("WITH " + _PANEL + "\nSELECT * FROM panel").format(**_DEFAULTS)

APPLICATION_SEGMENTS_SQL = """
SELECT ap.app_id, ap.product, pm.sub_product, sm.flag_gov_support,
       CAST(CASE WHEN pm.sub_product = 'ИЖС' THEN 0
                 WHEN sm.flag_gov_support THEN 1
                 WHEN NOT sm.flag_gov_support THEN 2 END AS INTEGER) AS sub_product_type_code
FROM applications ap
LEFT JOIN product_map pm ON ap.product = pm.product
LEFT JOIN support_map sm ON pm.sub_product = sm.sub_product
"""

DISTINCT_SUB_PRODUCTS_SQL = """
SELECT DISTINCT pm.sub_product
FROM applications ap LEFT JOIN product_map pm ON ap.product = pm.product
"""

DETAIL_ATTRIBUTES_SQL = """
SELECT cred_sid, CAST(timezone('UTC', gregor_dt) AS DATE) AS snapshot_dt,
       last_day(cred_issue_dt) AS issue_month_end,
       CAST((year(timezone('UTC', gregor_dt)) * 12 + month(timezone('UTC', gregor_dt)))
            - (year(cred_issue_dt) * 12 + month(cred_issue_dt)) AS INTEGER) AS months_raw,
       CAST(CASE WHEN cred_issue_dt IS NULL THEN 12
                 ELSE least((year(timezone('UTC', gregor_dt)) * 12 + month(timezone('UTC', gregor_dt)))
                            - (year(cred_issue_dt) * 12 + month(cred_issue_dt)), 12) END AS INTEGER) AS mob,
       CAST(least(coalesce(debt_ovr_days_cnt, 0), 1261) AS INTEGER) AS days,
       CAST(coalesce(debt_due_rub_amt, 0) + coalesce(debt_ovr_rub_amt, 0) AS DECIMAL(38,2)) AS ost
FROM cred_detail
"""

TRANSITION_FLOWS_SQL = ("WITH " + _FLOWS + "\nSELECT * FROM flows").format(**_DEFAULTS)

PERIOD_SHARE_SQL = ("WITH " + _FLOWS + """,
kept AS (SELECT * FROM flows WHERE dat2 <= DATE '{end}' AND delinquency_days_2 < 93),
shared AS (
  SELECT *, CAST(sum(ost) OVER (PARTITION BY dat1, product_oo, rating_ttc_1, delinquency_days_2, mob)
                 AS DECIMAL(38,2)) AS ost_all
  FROM kept
)
SELECT dat1, dat2, product_oo, rating_ttc_1, rating_ttc_2, 0 AS flag_new, mob, delinquency_days_2,
       ost, ost_all, CAST(ost AS DOUBLE) / (CAST(ost_all AS DOUBLE) + 0.0001) AS part,
       CAST(1 AS BIGINT) AS fc_id, DATE '2025-01-01' AS create_dt, sub_product_type_code
FROM shared""").format(**_DEFAULTS)

POOL_TRANSITIONS_SQL = ("WITH " + _KEPT + """
SELECT rating_ttc_1, rating_ttc_2, mob, delinquency_days_2, sub_product_type_code,
       CAST(sum(ost) AS DECIMAL(38,2)) AS ost, count(DISTINCT dat1) AS n_periods
FROM kept
GROUP BY rating_ttc_1, rating_ttc_2, mob, delinquency_days_2, sub_product_type_code""").format(**_DEFAULTS)

_MATRIX_TAIL = """,
cells AS (
  SELECT rating_ttc_1, rating_ttc_2, mob, delinquency_days_2, sub_product_type_code,
         CAST(sum(ost) AS DECIMAL(38,2)) AS ost
  FROM kept
  GROUP BY rating_ttc_1, rating_ttc_2, mob, delinquency_days_2, sub_product_type_code
  HAVING sum(ost) > 0
)
SELECT DISTINCT * FROM (
  SELECT CAST({product_oo} AS INTEGER) AS product_oo, rating_ttc_1, rating_ttc_2, mob, delinquency_days_2, ost,
         CAST(ost AS DOUBLE) / CAST(sum(ost) OVER (
             PARTITION BY {product_oo}, rating_ttc_1, delinquency_days_2, mob, sub_product_type_code) AS DOUBLE) AS part,
         CAST({run_id} AS BIGINT) AS fc_id, TIMESTAMP '2025-01-01 00:00:00' AS create_dt, sub_product_type_code
  FROM cells
  UNION ALL
  SELECT 1, 26, 26, {n_mobs}, 1261, CAST(1000 AS DECIMAL(38,2)), 1.0, CAST({run_id} AS BIGINT),
         TIMESTAMP '2025-01-01 00:00:00', CAST({default_segment} AS INTEGER)
) m"""

MIGRATION_MATRIX_SQL = ("WITH " + _KEPT + _MATRIX_TAIL).format(
    product_oo="1", run_id=1, default_segment="NULL", **_DEFAULTS
)

_PANEL_BY_SUB_PRODUCT = _PANEL_ROWS + """,
panel AS (
  SELECT cred_sid, snapshot_dt, rating, sub_product, flag_gov_support, segment, cred_issue_dt, mob, days,
         CAST(sum(ost) AS DECIMAL(38,2)) AS ost
  FROM panel_rows
  GROUP BY cred_sid, snapshot_dt, rating, sub_product, flag_gov_support, segment, cred_issue_dt, mob, days
),
flows AS (
  SELECT r1.snapshot_dt AS dat1, r2.snapshot_dt AS dat2, r1.segment AS product_oo,
         r1.rating AS rating_ttc_1, r2.rating AS rating_ttc_2, r2.mob, r2.days AS delinquency_days_2,
         r1.segment AS sub_product_type_code, CAST(sum(r2.ost) AS DECIMAL(38,2)) AS ost
  FROM panel r1
  JOIN panel r2 ON r1.cred_sid = r2.cred_sid
               AND r2.snapshot_dt = last_day(r1.snapshot_dt + INTERVAL 1 DAY)
  GROUP BY ALL
),
kept AS (
  SELECT * FROM flows
  WHERE dat2 <= DATE '{end}' AND delinquency_days_2 < 93
    AND dat2 BETWEEN DATE '{start}' AND DATE '{end}'
    AND dat2 NOT IN (DATE '2021-12-31', DATE '2022-04-30')
)"""

MIGRATION_MATRIX_BY_SEGMENT_SQL = ("WITH " + _PANEL_BY_SUB_PRODUCT + _MATRIX_TAIL).format(
    product_oo="sub_product_type_code", run_id=1, default_segment="0", **_DEFAULTS
)

LOAN_PANEL_QUALITY_SQL = ("WITH " + _PANEL_ROWS + """,
with_detail AS (
  SELECT s.cred_sid, d.ost FROM scoped s
  JOIN detail d ON s.cred_sid = d.cred_sid AND s.snapshot_dt = d.snapshot_dt
)
SELECT 'scoped' AS stage, count(*) AS n_rows, count(DISTINCT cred_sid) AS loans,
       CAST(NULL AS DECIMAL(38,2)) AS ost FROM scoped
UNION ALL
SELECT 'with_detail', count(*), count(DISTINCT cred_sid), CAST(sum(ost) AS DECIMAL(38,2)) FROM with_detail
UNION ALL
SELECT 'with_application', count(*), count(DISTINCT cred_sid), CAST(sum(ost) AS DECIMAL(38,2)) FROM panel_rows
UNION ALL
SELECT 'with_segment', count(*), count(DISTINCT cred_sid), CAST(sum(ost) AS DECIMAL(38,2))
FROM panel_rows WHERE segment IS NOT NULL""").format(**_DEFAULTS)


def migration_matrix_sql(start: str, end: str, run_id: int, n_mobs: int = 12) -> str:
    """Reference SQL of the original matrix for one window and run id."""
    return ("WITH " + _KEPT + _MATRIX_TAIL).format(
        product_oo="1", run_id=run_id, default_segment="NULL", start=start, end=end, n_mobs=n_mobs
    )


REPLACE_RUN_SQL = (
    "SELECT * FROM (" + migration_matrix_sql("2022-01-01", "2024-12-31", 1) + ") r1 UNION ALL SELECT * FROM ("
    + migration_matrix_sql("2022-01-01", "2024-12-31", 2) + ") r2"
)


def _monthly(first: str, step: str, months: int) -> str:
    """CTEs m0, m1 ...: the first state and each month's state from the one before."""
    return ",\n".join([f"m0 AS MATERIALIZED ({first})", *(
        f"m{k} AS MATERIALIZED ({step.replace('@before', f'm{k - 1}')})" for k in range(1, months + 1))])


_SHARES = """,
pooled AS (
  SELECT sub_product_type_code AS segment, mob, rating_ttc_1, rating_ttc_2, sum(ost) AS ost
  FROM (SELECT sub_product_type_code, mob, delinquency_days_2, rating_ttc_1, rating_ttc_2, sum(ost) AS ost
        FROM kept GROUP BY ALL HAVING sum(ost) > 0) c
  GROUP BY ALL
),
shares AS MATERIALIZED (
  SELECT *, CAST(ost AS DOUBLE) / CAST(sum(ost) OVER (PARTITION BY segment, mob, rating_ttc_1) AS DOUBLE) AS share FROM pooled
),
"""

FORECAST_PORTFOLIO_SQL = ("WITH " + _KEPT + _SHARES + _monthly(
    """SELECT segment, mob, rating, CAST(sum(ost) AS DOUBLE) AS ost FROM panel
  WHERE snapshot_dt = DATE '{end}' AND product_type_code = 'ПК' AND days < 93 GROUP BY ALL""",
    """SELECT b.segment, b.mob, CASE WHEN s.share IS NULL THEN b.rating ELSE s.rating_ttc_2 END AS rating,
         sum(b.ost * coalesce(s.share, 1)) AS ost
  FROM (SELECT segment, least(mob + 1, {n_mobs}) AS mob, rating, ost FROM @before) b
  LEFT JOIN shares s ON s.segment IS NOT DISTINCT FROM b.segment AND s.mob IS NOT DISTINCT FROM b.mob
                    AND s.rating_ttc_1 IS NOT DISTINCT FROM b.rating
  GROUP BY ALL""", 12) + "\n" + "\nUNION ALL\n".join(
    f"SELECT last_day(DATE '{{end}}' + INTERVAL {k} MONTH) AS month_end, segment, rating, sum(ost) AS ost FROM m{k} GROUP BY ALL HAVING sum(ost) <> 0"
    for k in range(13))).format(**_DEFAULTS)

DEFAULT_CURVES_SQL = ("WITH " + _PANEL + """,
states AS (SELECT *, CASE WHEN days >= 93 THEN 26 ELSE rating END AS state FROM panel),
pooled AS (
  SELECT r1.segment, r1.state AS origin, r2.state AS destination, sum(r2.ost) AS ost
  FROM states r1 JOIN states r2 ON r1.cred_sid = r2.cred_sid AND r2.snapshot_dt = last_day(r1.snapshot_dt + INTERVAL 1 DAY)
  WHERE r1.product_type_code = 'ПК' AND r1.state IS DISTINCT FROM 26
    AND r2.snapshot_dt BETWEEN DATE '{start}' AND DATE '{end}'
    AND r2.snapshot_dt NOT IN (DATE '2021-12-31', DATE '2022-04-30')
    AND NOT (r2.snapshot_dt BETWEEN DATE '2023-01-01' AND DATE '2023-01-09')
  GROUP BY ALL HAVING sum(r2.ost) > 0
),
shares AS MATERIALIZED (
  SELECT *, CAST(ost AS DOUBLE) / CAST(sum(ost) OVER (PARTITION BY segment, origin) AS DOUBLE) AS share FROM pooled
),
""" + _monthly(
    "SELECT DISTINCT segment, origin AS first_state, origin AS state, CAST(1 AS DOUBLE) AS amount FROM shares",
    """SELECT b.segment, b.first_state, CASE WHEN s.share IS NULL THEN b.state ELSE s.destination END AS state,
         sum(b.amount * coalesce(s.share, 1)) AS amount
  FROM @before b LEFT JOIN shares s ON s.segment IS NOT DISTINCT FROM b.segment AND s.origin IS NOT DISTINCT FROM b.state
  GROUP BY ALL""", 36) + "\n" + "\nUNION ALL\n".join(
    f"SELECT segment, first_state, {k} AS months, coalesce(sum(amount) FILTER (state = 26), 0) AS default_share FROM m{k} GROUP BY ALL"
    for k in range(1, 37))).format(**_DEFAULTS)

BACKTEST_MIGRATION_MATRIX_SQL = (
    "WITH matrix AS (" + migration_matrix_sql("2022-01-01", "2023-12-31", 2023) + "),\n"
    + _FLOWS.format(start="2024-01-01", end="2024-12-31", n_mobs=12) + """,
observed AS (SELECT * FROM flows WHERE product_oo = 'ПК' AND delinquency_days_2 < 93),
origins AS (
  SELECT dat2, sub_product_type_code, mob, delinquency_days_2, rating_ttc_1, sum(ost) AS total,
         EXISTS (SELECT 1 FROM matrix m WHERE m.sub_product_type_code IS NOT DISTINCT FROM o.sub_product_type_code
                 AND m.mob IS NOT DISTINCT FROM o.mob AND m.delinquency_days_2 = o.delinquency_days_2
                 AND m.rating_ttc_1 IS NOT DISTINCT FROM o.rating_ttc_1) AS covered
  FROM observed o GROUP BY ALL
)
SELECT dat2, sub_product_type_code, rating_ttc_2, sum(actual) AS actual_ost, sum(expected) AS expected_ost, sum(uncovered) AS uncovered_ost
FROM (
  SELECT o.dat2, o.sub_product_type_code, o.rating_ttc_2, CASE WHEN g.covered THEN o.ost ELSE 0 END AS actual,
         0.0 AS expected, CASE WHEN g.covered THEN 0 ELSE o.ost END AS uncovered
  FROM observed o JOIN origins g ON g.dat2 = o.dat2 AND g.sub_product_type_code IS NOT DISTINCT FROM o.sub_product_type_code
   AND g.mob IS NOT DISTINCT FROM o.mob AND g.delinquency_days_2 = o.delinquency_days_2 AND g.rating_ttc_1 IS NOT DISTINCT FROM o.rating_ttc_1
  UNION ALL
  SELECT g.dat2, g.sub_product_type_code, m.rating_ttc_2, 0, m.part * CAST(g.total AS DOUBLE), 0
  FROM origins g JOIN matrix m ON m.sub_product_type_code IS NOT DISTINCT FROM g.sub_product_type_code
   AND m.mob IS NOT DISTINCT FROM g.mob AND m.delinquency_days_2 = g.delinquency_days_2 AND m.rating_ttc_1 IS NOT DISTINCT FROM g.rating_ttc_1
) u
GROUP BY ALL"""
)

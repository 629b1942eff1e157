"""Rating migration: loan panel, month-to-month pairs, pooled cells and shares.

The panel joins rating snapshots to balance rows and applications, then sums the
balance per loan, snapshot and attributes.  Pairing links each panel row to the
next month-end snapshot of the same loan, and pooling sums the destination
balance per rating transition over a window of months.  Shares turn pooled
balances into transition probabilities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.dates import (
    DELINQUENCY_CAP,
    cap_delinquency,
    months_between_calendar,
    months_on_book,
    next_month_end,
    outstanding_balance,
    utc_date,
)
from panelflow.sources.tables import bounded_broadcast

# Source system and product type the original matrix is built for, and the
# sub-product that defines segment 0 (individual house building).
MAIN_SOURCE = "СВ ПВР"
CONSUMER_PRODUCT = "ПК"
HOUSE_BUILDING = "ИЖС"

# Destination delinquency at which a transition leaves the matrix.
DELINQUENCY_LIMIT = 93

# Destination dates excluded from pooling: two month ends, and a January 2023
# holiday range used by the original matrix only.
BLACKOUT_DATES = (dt.date(2021, 12, 31), dt.date(2022, 4, 30))
BLACKOUT_RANGES = ((dt.date(2023, 1, 1), dt.date(2023, 1, 9)),)

# The absorbing default state appended to every matrix: rating 26 to 26 with
# capped delinquency, a nominal balance of 1000 and share 1.
DEFAULT_RATING = 26
DEFAULT_BALANCE = 1000
DEFAULT_SHARE = 1.0

MATRIX_COLUMNS = [
    "product_oo", "rating_ttc_1", "rating_ttc_2", "mob", "delinquency_days_2",
    "ost", "part", "fc_id", "create_dt", "sub_product_type_code",
]
MATRIX_SCHEMA = (
    "product_oo INT, rating_ttc_1 INT, rating_ttc_2 INT, mob INT, delinquency_days_2 INT, "
    "ost DECIMAL(38,2), part DOUBLE, fc_id BIGINT, create_dt TIMESTAMP, sub_product_type_code INT"
)


def _to_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def classify_sub_product(sub_product, flag) -> Column:
    """Segment code: 0 for house building, else 1 when state supported, 2 when not, else NULL."""
    sub_product = F.col(sub_product) if isinstance(sub_product, str) else sub_product
    flag = F.col(flag) if isinstance(flag, str) else flag
    return (
        F.when(sub_product == F.lit(HOUSE_BUILDING), F.lit(0))
        .when(flag, F.lit(1))
        .when(~flag, F.lit(2))
        .cast("int")
    )


def lookup_sub_product(apps: DataFrame, product_map: DataFrame, support_map: DataFrame) -> DataFrame:
    """Attach sub-product, support flag and segment code to every application row.

    Both lookups are left joins on exact text, so every application row is kept;
    the lookup tables are broadcast after a size check.
    """
    pm = bounded_broadcast(product_map.select("product", "sub_product"))
    sm = bounded_broadcast(support_map.select("sub_product", "flag_gov_support"))
    out = apps.join(pm, on="product", how="left").join(sm, on="sub_product", how="left")
    return out.select(
        "app_id", "product", "sub_product", "flag_gov_support",
        classify_sub_product("sub_product", "flag_gov_support").alias("sub_product_type_code"),
    )


def distinct_sub_products(apps: DataFrame, product_map: DataFrame) -> DataFrame:
    """Distinct mapped sub-products in use, with one NULL row if some application maps to nothing."""
    pm = bounded_broadcast(product_map.select("product", "sub_product"))
    return apps.select("product").join(pm, on="product", how="left").select("sub_product").distinct()


def within_dates(snapshots: DataFrame, start, end) -> DataFrame:
    """Rows whose raw timestamp lies in the UTC days ``[start, end]``, a test that Parquet can skip row groups by."""
    lo = dt.datetime.combine(_to_date(start), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(_to_date(end) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return snapshots.filter((F.col("gregor_dt") >= F.lit(lo)) & (F.col("gregor_dt") < F.lit(hi)))


def filter_snapshots(risk: DataFrame, start, end, source_code: str = MAIN_SOURCE) -> DataFrame:
    """Risk rows of one source system whose UTC snapshot date lies in ``[start, end]``."""
    out = within_dates(risk.filter(F.col("ctl_src_code") == F.lit(source_code)), start, end)
    return out.withColumn("snapshot_dt", utc_date("gregor_dt"))


def join_snapshot_detail(risk: DataFrame, detail: DataFrame) -> DataFrame:
    """Inner join of rating snapshots to balance rows on loan id and UTC snapshot date."""
    r = risk.select("cred_sid", "snapshot_dt", F.col("cred_pd_ttc_ord").alias("rating"))
    d = detail.select(
        "cred_sid", utc_date("gregor_dt").alias("snapshot_dt"), "appl_num", "product_type_code",
        "cred_issue_dt", "debt_ovr_days_cnt", "debt_due_rub_amt", "debt_ovr_rub_amt",
    )
    return r.join(d, on=["cred_sid", "snapshot_dt"], how="inner")


def join_application(loans: DataFrame, app_segments: DataFrame) -> DataFrame:
    """Inner join of balance rows to applications: the text number equals the id written as text."""
    apps = app_segments.select(
        F.col("app_id").cast("string").alias("appl_num"), "sub_product", "flag_gov_support",
        F.col("sub_product_type_code").alias("segment"),
    )
    return loans.join(apps, on="appl_num", how="inner")


def join_stages(scoped: DataFrame, detail: DataFrame, app_segments: DataFrame) -> DataFrame:
    """Rows, loans and balance left after each join of the loan panel, one row per ``stage``.

    Each side is counted per join key first, so the joins carry counts instead of row pairs and every
    table is read once.  ``scoped`` rows have no balance; neither has a stage without rows.
    """
    per_app = app_segments.groupBy(F.col("app_id").cast("string").alias("appl_num")).agg(
        F.count(F.lit(1)).alias("with_application"), F.count("sub_product_type_code").alias("with_segment"))
    day = ["cred_sid", "snapshot_dt"]
    balances = detail.select(
        "cred_sid", utc_date("gregor_dt").alias("snapshot_dt"), "appl_num",
        outstanding_balance("debt_due_rub_amt", "debt_ovr_rub_amt").alias("ost"),
    ).groupBy(*day, "appl_num").agg(F.count(F.lit(1)).alias("n"), F.sum("ost").cast("decimal(38,2)").alias("ost"))
    balances = balances.join(per_app, "appl_num", "left").withColumn("with_detail", F.lit(1).cast("long"))
    joined = ["with_detail", "with_application", "with_segment"]
    balances = balances.groupBy(*day).agg(
        *[F.sum(F.col("n") * F.col(s)).alias(s) for s in joined],
        *[F.sum(F.col("ost") * F.col(s)).cast("decimal(38,2)").alias(f"{s}_ost") for s in joined])
    loans = scoped.groupBy(*day).agg(F.count(F.lit(1)).alias("scoped")).join(balances, day, "left").groupBy("cred_sid").agg(
        F.sum("scoped").alias("scoped"), *[F.sum(F.col("scoped") * F.col(s)).alias(s) for s in joined],
        *[F.sum(F.col("scoped") * F.col(f"{s}_ost")).cast("decimal(38,2)").alias(f"{s}_ost") for s in joined])
    stages = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(s, F.lit(0)).alias("n_rows"),
                 (F.col(f"{s}_ost") if s in joined else F.lit(None).cast("decimal(38,2)")).alias("ost"))
        for s in ("scoped", *joined)])
    # An added empty loan keeps all four stages when no row is left.
    rows = loans.select("cred_sid", F.inline(stages)).unionByName(
        scoped.sparkSession.range(1).select(F.lit(None).alias("cred_sid"), F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.lit(0).cast("long").alias("n_rows"), F.lit(None).cast("decimal(38,2)").alias("ost"))
            for s in ("scoped", *joined)]))))
    return rows.groupBy("stage").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.when(F.col("n_rows") > 0, F.col("cred_sid"))).alias("loans"),
        F.sum(F.when(F.col("n_rows") > 0, F.col("ost"))).cast("decimal(38,2)").alias("ost"))


def panel_rows(risk, detail, apps, product_map, support_map, start, end,
               n_mobs: int, source_code: str = MAIN_SOURCE) -> DataFrame:
    """Joined snapshot rows before aggregation, with months on book, capped days and balance."""
    scoped = filter_snapshots(risk, start, end, source_code)
    joined = join_snapshot_detail(scoped, within_dates(detail, start, end))
    joined = join_application(joined, lookup_sub_product(apps, product_map, support_map))
    return joined.select(
        "cred_sid", "snapshot_dt", "rating", "product_type_code", "sub_product",
        "flag_gov_support", "segment", "cred_issue_dt",
        months_on_book("snapshot_dt", "cred_issue_dt", n_mobs).alias("mob"),
        cap_delinquency("debt_ovr_days_cnt").alias("days"),
        outstanding_balance("debt_due_rub_amt", "debt_ovr_rub_amt").alias("ost"),
    )


PANEL_GRAINS = {
    "product": ["product_type_code", "segment"],
    "sub_product": ["sub_product", "flag_gov_support", "segment"],
}


def snapshot_exposure(rows: DataFrame, grain: str = "product") -> DataFrame:
    """Sum the balance per loan, snapshot, rating, issue date, age, delinquency and grain columns.

    ``grain='product'`` keeps product type and segment; ``grain='sub_product'``
    keeps the sub-product name, support flag and the segment derived from them.
    """
    keys = ["cred_sid", "snapshot_dt", "rating", *PANEL_GRAINS[grain], "cred_issue_dt", "mob", "days"]
    return rows.groupBy(*keys).agg(F.sum("ost").cast("decimal(38,2)").alias("ost"))


def loan_panel(risk, detail, apps, product_map, support_map, start, end, n_mobs: int = 12,
               grain: str = "product", source_code: str = MAIN_SOURCE) -> DataFrame:
    """Monthly loan panel: balance per loan, snapshot and attributes."""
    rows = panel_rows(risk, detail, apps, product_map, support_map, start, end, n_mobs, source_code)
    return snapshot_exposure(rows, grain)


def transition_flows(panel: DataFrame, product_col: str = "product_type_code") -> DataFrame:
    """Pair each panel row with the next month-end snapshot of its loan and sum destination balance.

    A month-end row pairs with the following month end and a mid-month row with
    its own month end; a missing month gives no pair.  Product and segment come
    from the origin row, rating age, delinquency and balance from the destination.
    Both sides are pre-aggregated on their own output keys before the join, so the
    join carries one row per origin group and destination group.
    """
    origin = (
        panel.select(
            "cred_sid", F.col("snapshot_dt").alias("dat1"),
            next_month_end("snapshot_dt").alias("dat2"),
            F.col(product_col).alias("product_oo"), F.col("rating").alias("rating_ttc_1"),
            F.col("segment").alias("sub_product_type_code"),
        )
        .groupBy("cred_sid", "dat1", "dat2", "product_oo", "rating_ttc_1", "sub_product_type_code")
        .agg(F.count(F.lit(1)).alias("n_origin"))
    )
    destination = (
        panel.select(
            "cred_sid", F.col("snapshot_dt").alias("dat2"), F.col("rating").alias("rating_ttc_2"),
            "mob", F.col("days").alias("delinquency_days_2"), "ost",
        )
        .groupBy("cred_sid", "dat2", "rating_ttc_2", "mob", "delinquency_days_2")
        .agg(F.sum("ost").alias("ost"))
    )
    pairs = origin.join(destination, on=["cred_sid", "dat2"], how="inner")
    keys = ["dat1", "dat2", "product_oo", "rating_ttc_1", "rating_ttc_2", "mob",
            "delinquency_days_2", "sub_product_type_code"]
    return pairs.groupBy(*keys).agg(
        F.sum(F.col("ost") * F.col("n_origin")).cast("decimal(38,2)").alias("ost")
    )


def filter_delinquency(flows: DataFrame, end, limit: int = DELINQUENCY_LIMIT) -> DataFrame:
    """Transitions ending by ``end`` whose destination delinquency is below ``limit``."""
    return flows.filter((F.col("dat2") <= F.lit(_to_date(end))) & (F.col("delinquency_days_2") < limit))


def exclude_periods(flows: DataFrame, start, end, dates: Iterable = BLACKOUT_DATES,
                    ranges: Iterable[Sequence] = BLACKOUT_RANGES) -> DataFrame:
    """Destination dates within ``[start, end]``, less blackout dates and inclusive blackout ranges."""
    cond = F.col("dat2").between(F.lit(_to_date(start)), F.lit(_to_date(end)))
    dates = [_to_date(d) for d in dates]
    if dates:
        cond = cond & ~F.col("dat2").isin(*[F.lit(d) for d in dates])
    for lo, hi in ranges:
        cond = cond & ~F.col("dat2").between(F.lit(_to_date(lo)), F.lit(_to_date(hi)))
    return flows.filter(cond)


def filter_product(flows: DataFrame, product: str = CONSUMER_PRODUCT) -> DataFrame:
    """Flows whose origin product type is exactly ``product``."""
    return flows.filter(F.col("product_oo") == F.lit(product))


def period_share(flows: DataFrame, run_id: int, created_at: dt.datetime, eps: float = 0.0001) -> DataFrame:
    """Each flow's share of balance per origin month, product, origin rating, delinquency and age.

    Segment is deliberately left out of the share group; ``eps`` keeps the share
    defined for zero totals.
    """
    w = Window.partitionBy("dat1", "product_oo", "rating_ttc_1", "delinquency_days_2", "mob")
    ost_all = F.sum("ost").over(w).cast("decimal(38,2)")
    out = flows.withColumn("ost_all", ost_all)
    return out.select(
        "dat1", "dat2", "product_oo", "rating_ttc_1", "rating_ttc_2",
        F.lit(0).alias("flag_new"), "mob", "delinquency_days_2", "ost", "ost_all",
        (F.col("ost").cast("double") / (F.col("ost_all").cast("double") + F.lit(eps))).alias("part"),
        F.lit(run_id).cast("bigint").alias("fc_id"),
        F.lit(created_at).cast("timestamp").cast("date").alias("create_dt"),
        "sub_product_type_code",
    )


CELL_KEYS = ["rating_ttc_1", "rating_ttc_2", "mob", "delinquency_days_2", "sub_product_type_code"]


def pool_transitions(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum flows across origin months into matrix cells, counting contributing months."""
    return flows.groupBy(*by, *CELL_KEYS).agg(
        F.sum("ost").cast("decimal(38,2)").alias("ost"),
        F.countDistinct("dat1").alias("n_periods"),
    )


def keep_positive(cells: DataFrame) -> DataFrame:
    """Drop pooled cells whose balance is not above zero."""
    return cells.filter(F.col("ost") > 0)


def normalize_shares(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Transition probability: balance over the total of its share group."""
    total = F.sum("ost").over(Window.partitionBy(*by))
    return cells.withColumn("part", F.col("ost").cast("double") / total.cast("double"))


def default_state_rows(runs: DataFrame, n_mobs: int, segment: int | None) -> DataFrame:
    """The absorbing default row for every run in ``runs`` (columns ``fc_id``, ``create_dt``)."""
    return runs.select(
        F.lit(1).cast("int").alias("product_oo"),
        F.lit(DEFAULT_RATING).cast("int").alias("rating_ttc_1"),
        F.lit(DEFAULT_RATING).cast("int").alias("rating_ttc_2"),
        F.lit(n_mobs).cast("int").alias("mob"),
        F.lit(DELINQUENCY_CAP).cast("int").alias("delinquency_days_2"),
        F.lit(DEFAULT_BALANCE).cast("decimal(38,2)").alias("ost"),
        F.lit(DEFAULT_SHARE).cast("double").alias("part"),
        F.col("fc_id").cast("bigint").alias("fc_id"),
        F.col("create_dt").cast("timestamp").alias("create_dt"),
        F.lit(segment).cast("int").alias("sub_product_type_code"),
    )


def append_default_state(matrix: DataFrame, runs: DataFrame, n_mobs: int, segment: int | None) -> DataFrame:
    """Distinct union of the matrix with one default row per run; present even for empty input."""
    rows = matrix.select(*MATRIX_COLUMNS).unionByName(default_state_rows(runs, n_mobs, segment))
    return rows.distinct()


def matrix_from_flows(flows: DataFrame, runs: DataFrame, n_mobs: int, product_oo: str,
                      default_segment: int | None) -> DataFrame:
    """Pool kept flows into cells, drop non-positive cells, normalise shares and add the default row.

    ``flows`` carry the run id in ``fc_id``; ``runs`` lists each run once with its
    ``fc_id`` and ``create_dt``, so several runs are pooled and normalised in one
    pass.  ``product_oo='constant'`` labels every cell product 1; ``'segment'``
    uses the segment code.
    """
    cells = keep_positive(pool_transitions(flows, ["fc_id"])).drop("n_periods")
    if product_oo == "constant":
        cells = cells.withColumn("product_oo", F.lit(1).cast("int"))
    else:
        cells = cells.withColumn("product_oo", F.col("sub_product_type_code").cast("int"))
    share_keys = ["fc_id", "product_oo", "rating_ttc_1", "delinquency_days_2", "mob", "sub_product_type_code"]
    cells = normalize_shares(cells, share_keys)
    # One row per run: its size is fixed by the job parameters.
    cells = cells.join(F.broadcast(runs.select("fc_id", "create_dt")), on="fc_id", how="inner")
    return append_default_state(cells, runs, n_mobs, default_segment)

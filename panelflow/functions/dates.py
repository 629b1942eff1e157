"""Date and balance helpers of the loan panel, as Spark column expressions.

The same helpers are registered as SQL functions (``f_last_day``,
``f_months_between``) so analysts can call them from ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Days past due are capped at this value.
DELINQUENCY_CAP = 1261


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def month_index(d) -> Column:
    """Months since year 0 of a date: year * 12 + month."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def months_between_calendar(later, earlier) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month (may be negative)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def months_on_book(snapshot, issued, cap: int) -> Column:
    """Months on book capped above at ``cap``; a NULL issue date gives the cap."""
    return F.least(months_between_calendar(snapshot, issued), F.lit(cap)).cast("int")


def next_month_end(d) -> Column:
    """Month end of the following day: a month end maps to the next month end."""
    return F.last_day(F.date_add(_col(d), 1))


def cap_delinquency(days, cap: int = DELINQUENCY_CAP) -> Column:
    """Days past due with NULL as 0, capped above."""
    return F.least(F.coalesce(_col(days), F.lit(0)), F.lit(cap)).cast("int")


def outstanding_balance(due, overdue) -> Column:
    """Due plus overdue amount, each NULL counting as 0."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (F.coalesce(_col(due), zero) + F.coalesce(_col(overdue), zero)).cast("decimal(38,2)")


def parse_utc(text) -> Column:
    """Parse ISO timestamp text as UTC wall-clock time without shifting it.

    Accepts a date alone (midnight), or a date and time separated by a space or
    ``T``, with optional fractional seconds and an optional trailing ``Z``.
    Anything else gives NULL.
    """
    s = _col(text)
    pattern = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?Z?$"
    body = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    body = F.when(F.length(body) == 10, F.concat(body, F.lit(" 00:00:00"))).otherwise(body)
    cast = F.concat(body, F.lit("Z")).try_cast("timestamp")
    return F.when(s.rlike(pattern), cast)


def register_functions(spark: SparkSession) -> None:
    """Make the panel's date helpers callable from SQL in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION f_last_day(d DATE) RETURNS DATE RETURN last_day(d)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION f_months_between(later DATE, earlier DATE) "
        "RETURNS INT RETURN CAST((year(later) * 12 + month(later)) - "
        "(year(earlier) * 12 + month(earlier)) AS INT)"
    )

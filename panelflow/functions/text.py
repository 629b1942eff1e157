"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_symbol(text, symbol: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``symbol`` in ``text``, by code points.

    Removing every occurrence and comparing lengths stays in generated code; NULL
    text gives NULL and empty text gives 0.
    """
    if not symbol:
        raise ValueError("symbol must not be empty")
    text = F.col(text) if isinstance(text, str) else text
    removed = F.replace(text, F.lit(symbol), F.lit(""))
    return ((F.length(text) - F.length(removed)) / F.lit(len(symbol))).cast("bigint")

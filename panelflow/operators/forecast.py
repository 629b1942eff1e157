"""What a migration matrix predicts: balances moved forward month by month, and expected against real flows.

NULL segments, ages and ratings are values like any other, so all joins here are null-safe.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.operators.migration import keep_positive, normalize_shares

CELL = ["sub_product_type_code", "mob", "delinquency_days_2", "rating_ttc_1"]


def join_alike(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, NULL being equal to NULL; they come from ``left``."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    alike = functools.reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(right, alike, how).drop(*[f"_{k}" for k in keys])


def migration_shares(flows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of each origin rating's balance that goes to each destination; sums at or below zero are dropped."""
    summed = keep_positive(flows.groupBy(*by, "rating_ttc_1", "rating_ttc_2").agg(F.sum("ost").alias("ost")))
    return normalize_shares(summed, [*by, "rating_ttc_1"]).withColumnRenamed("part", "share").drop("ost")


def move_balances(balances: DataFrame, shares: DataFrame, by: Sequence[str]) -> DataFrame:
    """One month on: every balance spreads over ratings by its shares, or keeps its ``rating`` where it has none."""
    shares = shares.select(*by, F.col("rating_ttc_1").alias("rating"), F.col("rating_ttc_2").alias("_to"), F.col("share").alias("_share"))
    moved = join_alike(balances, shares, [*by, "rating"], "left")
    moved = moved.withColumn("rating", F.when(F.col("_share").isNotNull(), F.col("_to")).otherwise(F.col("rating")))
    amount = F.sum(F.col("ost") * F.coalesce("_share", F.lit(1.0)))
    return moved.groupBy(*[k for k in balances.columns if k != "ost"]).agg(amount.alias("ost"))


def expected_flows(observed: DataFrame, matrix: DataFrame) -> DataFrame:
    """Real balances per date, segment and destination rating beside those that a matrix predicts.

    ``observed`` holds flows with ``dat2``.  Balances of origins that the matrix has no row for count as
    ``uncovered_ost`` instead, so ``actual_ost`` and ``expected_ost`` have equal totals.
    """
    origins = observed.groupBy("dat2", *CELL).agg(F.sum("ost").cast("double").alias("total"))
    predicted = join_alike(origins, matrix.select(*CELL, "rating_ttc_2", "part"), CELL).withColumn("expected", F.col("part") * F.col("total"))
    known = matrix.select(*CELL).distinct().withColumn("covered", F.lit(True))
    real = join_alike(observed, known, CELL, "left")
    real = real.withColumn("actual", F.when(F.col("covered"), F.col("ost"))).withColumn("uncovered", F.when(F.col("covered").isNull(), F.col("ost")))
    keys = ["dat2", "sub_product_type_code", "rating_ttc_2"]
    both = real.select(*keys, "actual", "uncovered").unionByName(predicted.select(*keys, "expected"), allowMissingColumns=True)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(f"{name}_ost")

    return both.groupBy(*keys).agg(total("actual", "decimal(38,2)"), total("expected", "double"), total("uncovered", "decimal(38,2)"))

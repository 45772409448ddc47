"""Match refunds with the trips they pay back.

A refund repeats a trip with the amount negated. Trips and refunds are therefore
grouped once by the trip's other columns and the size of the amount: a group with both
is a trip that was paid back. Neither side is joined or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.plans import trips as T

AMOUNT = "total_amount"


def settle_refunds(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Trips, refunds and revenue per pickup month, before and after refunds.

    Every bronze row with an amount below 0 is a refund, whatever rules it fails; equal
    rows are one. NULLs equal each other, and so do NaNs. Revenue is rounded half up to
    2 decimals and is 0 in months that have refunds only.
    """
    refunds = bronze.filter(F.col(AMOUNT) < 0).select(*T.CORE, F.lit(False).alias("is_trip"))
    sides = gold.select(*T.CORE, F.lit(True).alias("is_trip")).unionByName(refunds)
    others = [c for c in T.CORE if c != AMOUNT]
    matched = sides.groupBy(*others, F.abs(AMOUNT).alias(AMOUNT)).agg(
        F.bool_or("is_trip").alias("trip"), F.bool_or(~F.col("is_trip")).alias("refund")
    )
    trip, refund = F.col("trip"), F.col("refund")

    def revenue(of: Column) -> Column:
        return F.coalesce(F.round(F.sum(F.when(of, F.col(AMOUNT))), 2), F.lit(0.0))

    return (
        T.with_pickup_month(matched)
        .groupBy("pickup_month")
        .agg(
            F.count_if(trip).alias("n_trips"),
            F.count_if(trip & refund).alias("n_refunded"),
            F.count_if(refund & ~trip).alias("n_unmatched"),
            revenue(trip).alias("revenue"),
            revenue(trip & ~refund).alias("net_revenue"),
        )
        .orderBy(F.asc_nulls_first("pickup_month"))
    )

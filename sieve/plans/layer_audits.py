"""Checks of stored trip layers against each other, trip by trip and month by month.

Each layer's rows are marked with its name, stacked and grouped once: what a trip or a
month counts in one layer is compared with the others in the same pass. Layers are
never joined, so a trip with many copies is combined before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.rules import Rule
from sieve.operators.conform import SOURCE_FILE
from sieve.operators.flagging import IS_VALID
from sieve.plans import trips as T
from sieve.plans.layers import TripLake


def _stacked(layers: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows of all layers with ``layer`` and ``columns``; missing ones are NULL."""
    sides = [df.select(F.lit(name).alias("layer"), *[c for c in columns if c in df.columns]) for name, df in layers.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)


def _rows_in(layer: str) -> Column:
    return F.count_if(F.col("layer") == layer).alias(layer)


def audit_layers(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, gold: DataFrame, rules: list[Rule] | None = None
) -> DataFrame:
    """``check_name, n`` (violations) and ``passed`` for seven checks of stored layers.

    Silver must hold every distinct valid trip of bronze once and nothing else, gold
    the same trips as silver, and quarantine every invalid row of bronze as often as
    bronze does, per batch. A trip is a combination of the core columns; NULLs equal
    each other, and so do NaNs.
    """
    flagged = T.flagged(bronze.select(*T.BRONZE_COLUMNS), rules)
    # Valid rows are compared as trips, without their batch; invalid ones per batch.
    judged = flagged.select(
        F.when(F.col(IS_VALID), F.lit("valid")).otherwise(F.lit("invalid")).alias("layer"),
        *T.CORE,
        F.when(~F.col(IS_VALID), F.col(SOURCE_FILE)).alias(SOURCE_FILE),
    )
    stored = _stacked({"silver": silver, "gold": gold, "quarantine": quarantine}, [*T.CORE, SOURCE_FILE])
    rows = judged.unionByName(stored).withColumn("by_batch", F.col("layer").isin("invalid", "quarantine"))
    names = ["valid", "silver", "gold", "invalid", "quarantine"]
    counted = rows.groupBy(*T.CORE, SOURCE_FILE, "by_batch").agg(*map(_rows_in, names))
    valid, in_silver, in_gold = (F.col(c) > 0 for c in ("valid", "silver", "gold"))
    beyond = F.col("quarantine") - F.col("invalid")
    checks = {
        "silver_missing": F.count_if(valid & ~in_silver),
        "silver_extra": F.count_if(in_silver & ~valid),
        "silver_repeated": F.sum(F.greatest(F.col("silver") - 1, F.lit(0))),
        "quarantine_missing": F.sum(F.greatest(-beyond, F.lit(0))),
        "quarantine_extra": F.sum(F.greatest(beyond, F.lit(0))),
        "gold_missing": F.count_if(in_silver & ~in_gold),
        "gold_extra": F.count_if(in_gold & ~in_silver),
    }
    row = counted.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(name) for name, n in checks.items()])
    results = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n")) for name in checks])
    return row.select(F.inline(results)).withColumn("passed", F.col("n") == 0)


def reconcile_months(bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per pickup month: ingested - quarantined - duplicates = clean, from stored layers.

    Every count comes from its own layer, and duplicates from the valid rows of bronze,
    so a month does not balance if any layer lost or gained rows of it.
    """
    valid = T.valid(T.flagged(bronze.select(*T.BRONZE_COLUMNS), rules))
    repeats = valid.groupBy(*T.CORE).agg((F.count(F.lit(1)) - 1).alias("repeats"))
    none = F.lit(0).cast("long")
    layers = {"n_ingested": bronze, "n_quarantined": quarantine, "n_clean": silver}
    counted = (
        T.with_pickup_month(_stacked(layers, T.CORE))
        .groupBy("pickup_month")
        .agg(*map(_rows_in, layers))
        .withColumn("n_duplicates", none)
    )
    removed = (
        T.with_pickup_month(repeats)
        .groupBy("pickup_month")
        .agg(F.sum("repeats").alias("n_duplicates"))
        .withColumns({name: none for name in layers})
    )
    order = ["n_ingested", "n_quarantined", "n_duplicates", "n_clean"]
    left = F.col("n_ingested") - F.col("n_quarantined") - F.col("n_duplicates")
    return (
        counted.unionByName(removed)
        .groupBy("pickup_month")
        .agg(*[F.sum(c).alias(c) for c in order])
        .withColumn("balanced", left == F.col("n_clean"))
        .orderBy(F.asc_nulls_first("pickup_month"))
    )


def reconcile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance of every pickup month after a stored run of the quality gate."""
    lake = TripLake.fresh(spark, "trips")
    lake.ingest_bronze(data_dir)
    lake.quality_gate()
    return reconcile_months(*(lake.store.read(name) for name in ("bronze", "quarantine", "silver")))


RECONCILE_BY_MONTH_SQL = T.TRIP_LAYERS_SQL + """
, months AS (
  SELECT date_trunc('month', pickup_ts) AS pickup_month, count(*) AS n_ingested,
    count(*) FILTER (WHERE NOT is_valid) AS n_quarantined,
    count(*) FILTER (WHERE is_valid) AS n_valid
  FROM flagged GROUP BY 1
), clean AS (
  SELECT pickup_month, count(*) AS n_clean FROM silver GROUP BY 1
)
SELECT m.pickup_month, m.n_ingested, m.n_quarantined, m.n_valid - coalesce(c.n_clean, 0) AS n_duplicates,
  coalesce(c.n_clean, 0) AS n_clean,
  m.n_ingested - m.n_quarantined - (m.n_valid - coalesce(c.n_clean, 0)) = coalesce(c.n_clean, 0) AS balanced
FROM months m LEFT JOIN clean c ON m.pickup_month IS NOT DISTINCT FROM c.pickup_month
ORDER BY 1 NULLS FIRST
"""

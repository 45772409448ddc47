"""Refreshes with settings of their own, and what a refresh changed in gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.plans import trips as T
from sieve.plans.layers import GOLD_VIEW, TripLake
from sieve.plans.quality_reports import read_history

REPLACED_LAYERS = ["bronze", "flagged", "quarantine", "silver", "gold"]


def refresh_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of a refresh from February on, for at most 100 a trip and four passengers.

    The period rule follows the months, so older pickups in these batches are
    quarantined.
    """
    lake = TripLake.fresh(spark, "trips", read_history(spark, data_dir))
    lake.refresh(data_dir, T.MONTHS[1:], max_total=100.0, max_passengers=4)
    return spark.table(f"{lake.namespace}.{GOLD_VIEW}")


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips that only one of two gold versions holds, as ``removed`` or ``added``.

    NULLs equal each other, and so do NaNs.
    """
    sides = before.select(F.lit("removed").alias("change"), *T.CORE).unionByName(
        after.select(F.lit("added").alias("change"), *T.CORE)
    )
    return (
        sides.groupBy(*T.CORE)
        .agg(F.min("change").alias("change"), F.max("change").alias("other"))
        .filter("change = other")
        .select("change", *T.CORE)
    )


def gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moving a four-month refresh on by one month changes in gold.

    The changes are stored before the outdated versions of all layers go.
    """
    lake = TripLake.fresh(spark, "trips", read_history(spark, data_dir))
    lake.refresh(data_dir, T.MONTHS[:-1])
    before = lake.store.read("gold")
    lake.refresh(data_dir, T.MONTHS[1:])
    changes = lake.store.overwrite(changed_trips(before, lake.store.read("gold")), "gold_changes")
    for layer in REPLACED_LAYERS:
        lake.store.remove_old_versions(layer)
    return changes

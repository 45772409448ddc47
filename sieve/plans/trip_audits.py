"""Audits of trips: what a gate run stored, zones before and after cleaning, amounts."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.operators import scoring
from sieve.operators.conform import SOURCE_FILE, Field
from sieve.operators.flagging import IS_VALID
from sieve.operators.suggestions import suggest_rules as suggest
from sieve.plans import trips as T
from sieve.plans.layers import TripLake
from sieve.session import prepare_session
from sieve.sources.batches import batch_paths
from sieve.sources.drift import value_drift
from sieve.sources.profiles import profile_files

COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]
AMOUNT_CONTRACT = [Field(name, name, "double") for name in ["total_amount", *COMPONENTS]]
CENT = "0.01"
# Every column that all batches deliver.
DELIVERED_CONTRACT = [
    *T.ZONE_CONTRACT,
    Field("DOLocationID", "dropoff_zone", "long"),
    Field("trip_distance", "trip_distance", "double"),
    Field("RatecodeID", "rate_code", "double"),
    Field("payment_type", "payment_type", "long"),
    Field("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    *[Field(name, name, "double") for name in COMPONENTS],
]


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of a stored gate run, with the rows that the run wrote.

    All figures were counted while the run wrote its tables.
    """
    lake = TripLake.fresh(spark, "trips")
    lake.ingest_bronze(data_dir)
    lake.quality_gate()
    report = lake.reports[-1]
    return lake.store.read("history").select(
        "rule",
        "dimension",
        "failed_records",
        "total_records",
        "failed_pct",
        F.lit(report.quarantined).cast("long").alias("n_quarantined"),
        F.lit(report.valid_before_dedup).cast("long").alias("n_valid"),
        F.lit(report.silver_rows).cast("long").alias("n_clean"),
    )


def zone_trusted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's share of raw rows and of trusted trips.

    A trip whose copies name different zones counts for the smallest of them.
    """
    prepare_session(spark)
    flagged = T.flagged(T.bronze(spark, data_dir, contract=T.ZONE_CONTRACT))
    none = F.lit(0).cast("long")
    raw = flagged.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("n_raw")).withColumn("n_trusted", none)
    trips = flagged.filter(IS_VALID).groupBy(*T.CORE).agg(F.min("pickup_zone").alias("pickup_zone"))
    trusted = trips.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("n_trusted")).withColumn("n_raw", none)
    zones = raw.unionByName(trusted).groupBy("pickup_zone").agg(
        F.sum("n_raw").alias("n_raw"), F.sum("n_trusted").alias("n_trusted")
    )
    # One row per zone: the totals are summed over this small report.
    everything = Window.partitionBy()
    return (
        zones.withColumn("all_raw", F.sum("n_raw").over(everything))
        .withColumn("all_trusted", F.sum("n_trusted").over(everything))
        .withColumn("share_raw_pct", scoring.percent("n_raw", "all_raw", 4))
        .withColumn("share_trusted_pct", scoring.percent("n_trusted", "all_trusted", 4))
        .drop("all_raw", "all_trusted")
    )


def amount_consistency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch whose total is over a cent off the sum of its components.

    Amounts are compared as decimal numbers. A missing component counts as 0, a
    missing total is not compared, and what is no number differs.
    """
    prepare_session(spark)
    rows = T.bronze(spark, data_dir, contract=AMOUNT_CONTRACT)
    amounts = ["total_amount", *COMPONENTS]
    exact = {name: F.col(name).try_cast("decimal(28,10)") for name in amounts}
    no_number = reduce(or_, (F.col(name).isNotNull() & exact[name].isNull() for name in amounts))
    parts = reduce(add, (F.coalesce(exact[name], F.lit(0)) for name in COMPONENTS))
    apart = F.abs(exact["total_amount"] - parts) > F.lit(CENT).cast("decimal(4,2)")
    return rows.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("total_amount").isNull()).alias("n_null_total"),
        F.count_if(F.col("total_amount").isNotNull() & (no_number | F.coalesce(apart, F.lit(False)))).alias("n_differs"),
    )


AMOUNT_CONSISTENCY_BY_SOURCE_SQL = " UNION ALL ".join(
    f"""
SELECT '{T.BATCH_NAMING.file_name(month)}' AS _source_file, count(*) AS n_rows,
    count(*) FILTER (total_amount IS NULL) AS n_null_total,
    count(*) FILTER (abs(total_amount::DECIMAL(28,10) - ({" + ".join(
        f"coalesce({name}::DECIMAL(28,10), 0)" for name in COMPONENTS)})) > 0.01) AS n_differs
FROM yellow_trips_{month.replace("-", "_")} HAVING count(*) > 0
"""
    for month in T.MONTHS
)


def profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every batch as delivered, to choose quality rules and limits by."""
    prepare_session(spark)
    return profile_files(spark, batch_paths(data_dir, T.BATCH_NAMING, T.MONTHS))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules and limits that the delivered trips themselves suggest, for every column."""
    prepare_session(spark)
    return suggest(T.bronze(spark, data_dir, contract=DELIVERED_CONTRACT))


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's delivered values moved from the month before."""
    prepare_session(spark)
    return value_drift(spark, batch_paths(data_dir, T.BATCH_NAMING, T.MONTHS))


# The numeric columns that every batch delivers.
NUMERIC_COLUMNS = [
    "vendorid", "passenger_count", "trip_distance", "ratecodeid", "pulocationid", "dolocationid", "payment_type",
    "total_amount", *COMPONENTS,
]


def _drift_sql(earlier: str, later: str, column: str) -> str:
    tables = [f"yellow_trips_{month.replace('-', '_')}" for month in (earlier, later)]
    return f"""
SELECT '{tables[1]}.parquet' AS _source_file, '{column}' AS column_name,
  round(max(abs(l / nullif(ln, 0) - e / nullif(en, 0))) FILTER (v IS NOT NULL), 6) AS distance,
  round(100.0 * max(l_null) / max(l_all) - 100.0 * max(e_null) / max(e_all), 4) AS null_change
FROM (
  SELECT v, sum(l) FILTER (v IS NOT NULL) OVER (ORDER BY v NULLS LAST) AS l,
    sum(e) FILTER (v IS NOT NULL) OVER (ORDER BY v NULLS LAST) AS e,
    sum(l) FILTER (v IS NOT NULL) OVER () AS ln, sum(e) FILTER (v IS NOT NULL) OVER () AS en, sum(l) OVER () AS l_all,
    sum(e) OVER () AS e_all, coalesce(sum(l) FILTER (v IS NULL) OVER (), 0) AS l_null,
    coalesce(sum(e) FILTER (v IS NULL) OVER (), 0) AS e_null
  FROM (SELECT v, sum(l)::DOUBLE AS l, sum(e)::DOUBLE AS e FROM (
    SELECT {column}::DOUBLE AS v, 1 AS l, 0 AS e FROM {tables[1]}
    UNION ALL SELECT {column}::DOUBLE, 0, 1 FROM {tables[0]}) GROUP BY v)
)"""


BATCH_VALUE_DRIFT_SQL = " UNION ALL ".join(
    _drift_sql(earlier, later, column) for earlier, later in zip(T.MONTHS, T.MONTHS[1:]) for column in NUMERIC_COLUMNS
)

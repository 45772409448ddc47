"""How cleaning changes the metrics: raw bronze against trusted gold.

Each job takes the folder that holds the monthly batches and returns a lazy
DataFrame. Raw metrics aggregate bronze as ingested (invalid rows and copies
included); trusted metrics aggregate gold. A comparison keeps one row per
trusted key, left-joining the raw aggregate, so keys with no trusted rows
(out-of-period months, the NULL month) drop out.

Every aggregate is a hash aggregation with partial results per task, so a
month or hour holding most of the rows is combined before the exchange.
Filters on the pickup range reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.timecols import hour_of, month_start
from sieve.operators.metrics import compare, filter_month, filter_period, grouped_mean, grouped_total
from sieve.operators.scoring import percent
from sieve.plans import trips as T
from sieve.session import prepare_session


class TripLayers:
    """Bronze, flagged, silver and gold over the batches in a folder.

    Each layer is built on first use, so a report over bronze alone never
    pays for planning the rule evaluation or the deduplication.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def bronze(self) -> DataFrame:
        return T.bronze(self.spark, self.data_dir)

    @cached_property
    def flagged(self) -> DataFrame:
        return T.flagged(self.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        return T.silver(self.flagged)

    @cached_property
    def gold(self) -> DataFrame:
        return T.gold(self.silver)


def trip_layers(spark: SparkSession, data_dir: str) -> TripLayers:
    return TripLayers(spark, data_dir)


def monthly_raw_of(bronze: DataFrame) -> DataFrame:
    """Raw average amount (2 decimals) and trip count per pickup month."""
    return grouped_mean(
        bronze, month_start("pickup_ts").alias("pickup_month"), "total_amount", 2, "avg_raw", "n_raw"
    ).orderBy(F.asc_nulls_first("pickup_month"))


def monthly_trusted_of(gold: DataFrame) -> DataFrame:
    """Trusted average amount (2 decimals) and trip count per pickup month."""
    return grouped_mean(gold, F.col("pickup_month"), "total_amount", 2, "avg_trusted", "n_trusted").orderBy(
        "pickup_month"
    )


def hourly_raw_of(bronze: DataFrame, start: str = T.ANALYSIS_MONTH_START, end: str = T.ANALYSIS_MONTH_END) -> DataFrame:
    """Raw average passengers (3 decimals) per pickup hour within [start, end)."""
    in_range = filter_period(bronze, "pickup_ts", start, end)
    return grouped_mean(in_range, hour_of("pickup_ts").alias("pickup_hour"), "passenger_count", 3, "avg_raw").orderBy(
        "pickup_hour"
    )


def hourly_trusted_of(gold: DataFrame, month: str = T.ANALYSIS_MONTH_START) -> DataFrame:
    """Trusted average passengers (3 decimals) per pickup hour of one month."""
    return grouped_mean(
        filter_month(gold, "pickup_month", month), F.col("pickup_hour"), "passenger_count", 3, "avg_trusted"
    ).orderBy("pickup_hour")


def monthly_revenue_of(gold: DataFrame) -> DataFrame:
    """Trusted revenue (2 decimals) and trips per pickup month."""
    return grouped_total(gold, F.col("pickup_month"), "total_amount", 2, "revenue", "trips").orderBy("pickup_month")


def compare_monthly_amount_of(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Average amount per month, raw against trusted, with counts and change."""
    return compare(
        monthly_trusted_of(gold),
        monthly_raw_of(bronze),
        "pickup_month",
        "avg_trusted",
        "avg_raw",
        ["pickup_month", "avg_raw", "avg_trusted", "delta_pct", "n_raw", "n_trusted"],
    )


def compare_monthly_revenue_of(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Revenue per month, raw against trusted, with the change."""
    raw = grouped_total(bronze, month_start("pickup_ts").alias("pickup_month"), "total_amount", 2, "revenue_raw")
    trusted = grouped_total(gold, F.col("pickup_month"), "total_amount", 2, "revenue_trusted")
    return compare(
        trusted,
        raw,
        "pickup_month",
        "revenue_trusted",
        "revenue_raw",
        ["pickup_month", "revenue_raw", "revenue_trusted", "delta_pct"],
    )


def compare_hourly_passengers_of(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Average passengers per hour of May, raw against trusted."""
    return compare(
        hourly_trusted_of(gold),
        hourly_raw_of(bronze),
        "pickup_hour",
        "avg_trusted",
        "avg_raw",
        ["pickup_hour", "avg_raw", "avg_trusted"],
        delta_digits=None,
    )


# One pass for both sides ------------------------------------------------------
#
# Every trip rule reads only the five trip columns, which are also the
# deduplication key. Grouping bronze once on that key with a copy count
# therefore yields both sides of a comparison: raw metrics weight each trip
# by its copies (invalid trips included), trusted metrics take each valid
# trip once. One scan and one row-level exchange replace a second scan, and
# the per-month (or per-hour) aggregation emits both sides together, so no
# join is needed.


def trip_copies(bronze: DataFrame) -> DataFrame:
    """Distinct trips with ``copies`` and their validity."""
    keyed = bronze.groupBy(*T.CORE).agg(F.count(F.lit(1)).alias("copies"))
    return T.flagged(keyed).select(*T.CORE, "copies", "is_valid")


def _raw_mean(value: str):
    weighted = F.sum(F.col("copies") * F.col(value))
    present = F.sum(F.when(F.col(value).isNotNull(), F.col("copies")))
    return F.try_divide(weighted, present)


def _trusted(value):
    return F.when(F.col("is_valid"), value)


def compare_monthly_amount_one_pass(bronze: DataFrame) -> DataFrame:
    """``compare_monthly_amount_of`` computed from bronze in one pass."""
    both = trip_copies(bronze).groupBy(month_start("pickup_ts").alias("pickup_month")).agg(
        F.round(_raw_mean("total_amount"), 2).alias("avg_raw"),
        F.sum("copies").alias("n_raw"),
        F.round(F.avg(_trusted(F.col("total_amount"))), 2).alias("avg_trusted"),
        F.count_if(F.col("is_valid")).alias("n_trusted"),
    )
    return (
        both.filter(F.col("n_trusted") > 0)
        .withColumn("delta_pct", percent(F.col("avg_trusted") - F.col("avg_raw"), "avg_raw", 2))
        .select("pickup_month", "avg_raw", "avg_trusted", "delta_pct", "n_raw", "n_trusted")
        .orderBy("pickup_month")
    )


def compare_monthly_revenue_one_pass(bronze: DataFrame) -> DataFrame:
    """``compare_monthly_revenue_of`` computed from bronze in one pass."""
    both = trip_copies(bronze).groupBy(month_start("pickup_ts").alias("pickup_month")).agg(
        F.round(F.sum(F.col("copies") * F.col("total_amount")), 2).alias("revenue_raw"),
        F.round(F.sum(_trusted(F.col("total_amount"))), 2).alias("revenue_trusted"),
        F.count_if(F.col("is_valid")).alias("n_trusted"),
    )
    return (
        both.filter(F.col("n_trusted") > 0)
        .withColumn("delta_pct", percent(F.col("revenue_trusted") - F.col("revenue_raw"), "revenue_raw", 2))
        .select("pickup_month", "revenue_raw", "revenue_trusted", "delta_pct")
        .orderBy("pickup_month")
    )


def compare_hourly_passengers_one_pass(
    bronze: DataFrame, start: str = T.ANALYSIS_MONTH_START, end: str = T.ANALYSIS_MONTH_END
) -> DataFrame:
    """``compare_hourly_passengers_of`` computed from bronze in one pass.

    The month of the trusted side and the pickup range of the raw side select
    the same rows, so the range filter goes into the scan for both.
    """
    both = trip_copies(filter_period(bronze, "pickup_ts", start, end)).groupBy(
        hour_of("pickup_ts").alias("pickup_hour")
    ).agg(
        F.round(_raw_mean("passenger_count"), 3).alias("avg_raw"),
        F.round(F.avg(_trusted(F.col("passenger_count"))), 3).alias("avg_trusted"),
        F.count_if(F.col("is_valid")).alias("n_trusted"),
    )
    return both.filter(F.col("n_trusted") > 0).select("pickup_hour", "avg_raw", "avg_trusted").orderBy("pickup_hour")


# Jobs over the batches in a folder -------------------------------------------


def monthly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw average amount and trips per pickup month, before any cleaning."""
    return monthly_raw_of(trip_layers(spark, data_dir).bronze)


def monthly_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted average amount and trips per pickup month, on gold."""
    return monthly_trusted_of(trip_layers(spark, data_dir).gold)


def hourly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw average passengers per pickup hour in May."""
    return hourly_raw_of(trip_layers(spark, data_dir).bronze)


def hourly_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted average passengers per pickup hour in May, on gold."""
    # The month is cut out before the gate, so only its row groups are read.
    month = filter_period(
        trip_layers(spark, data_dir).bronze, "pickup_ts", T.ANALYSIS_MONTH_START, T.ANALYSIS_MONTH_END
    )
    return hourly_trusted_of(T.gold(T.silver(T.flagged(month))))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted revenue and trips per pickup month, on gold."""
    return monthly_revenue_of(trip_layers(spark, data_dir).gold)


def compare_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount per month, raw against trusted, with both counts and the change."""
    return compare_monthly_amount_one_pass(trip_layers(spark, data_dir).bronze)


def compare_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month, raw against trusted, with the change."""
    return compare_monthly_revenue_one_pass(trip_layers(spark, data_dir).bronze)


def compare_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average passengers per hour of May, raw against trusted."""
    return compare_hourly_passengers_one_pass(trip_layers(spark, data_dir).bronze)


# Reference SQL (DuckDB) of the same reports, over the batch tables. ----------

MONTHLY_RAW_SQL = T.TRIP_LAYERS_SQL + """
SELECT date_trunc('month', pickup_ts) AS pickup_month, round(avg(total_amount), 2) AS avg_raw,
  count(*) AS n_raw
FROM bronze GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_TRUSTED_SQL = T.TRIP_LAYERS_SQL + """
SELECT pickup_month, round(avg(total_amount), 2) AS avg_trusted, count(*) AS n_trusted
FROM silver GROUP BY 1 ORDER BY 1
"""

HOURLY_RAW_SQL = T.TRIP_LAYERS_SQL + """
SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, round(avg(passenger_count), 3) AS avg_raw
FROM bronze
WHERE pickup_ts >= TIMESTAMP '2023-05-01 00:00:00' AND pickup_ts < TIMESTAMP '2023-06-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

HOURLY_TRUSTED_SQL = T.TRIP_LAYERS_SQL + """
SELECT pickup_hour, round(avg(passenger_count), 3) AS avg_trusted
FROM silver WHERE pickup_month = TIMESTAMP '2023-05-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_SQL = T.TRIP_LAYERS_SQL + """
SELECT pickup_month, round(sum(total_amount), 2) AS revenue, count(*) AS trips
FROM silver GROUP BY 1 ORDER BY 1
"""

COMPARE_MONTHLY_AMOUNT_SQL = T.TRIP_LAYERS_SQL + """
, raw AS (
  SELECT date_trunc('month', pickup_ts) AS pickup_month, round(avg(total_amount), 2) AS avg_raw,
    count(*) AS n_raw
  FROM bronze GROUP BY 1
), trusted AS (
  SELECT pickup_month, round(avg(total_amount), 2) AS avg_trusted, count(*) AS n_trusted
  FROM silver GROUP BY 1
)
SELECT t.pickup_month, r.avg_raw, t.avg_trusted,
  round(CASE WHEN r.avg_raw <> 0 THEN 100.0 * (t.avg_trusted - r.avg_raw) / r.avg_raw END, 2) AS delta_pct,
  r.n_raw, t.n_trusted
FROM trusted t LEFT JOIN raw r ON t.pickup_month = r.pickup_month
ORDER BY 1
"""

COMPARE_MONTHLY_REVENUE_SQL = T.TRIP_LAYERS_SQL + """
, raw AS (
  SELECT date_trunc('month', pickup_ts) AS pickup_month, round(sum(total_amount), 2) AS revenue_raw
  FROM bronze GROUP BY 1
), trusted AS (
  SELECT pickup_month, round(sum(total_amount), 2) AS revenue_trusted FROM silver GROUP BY 1
)
SELECT t.pickup_month, r.revenue_raw, t.revenue_trusted,
  round(CASE WHEN r.revenue_raw <> 0 THEN 100.0 * (t.revenue_trusted - r.revenue_raw) / r.revenue_raw END, 2)
    AS delta_pct
FROM trusted t LEFT JOIN raw r ON t.pickup_month = r.pickup_month
ORDER BY 1
"""

COMPARE_HOURLY_PASSENGERS_SQL = T.TRIP_LAYERS_SQL + """
, raw AS (
  SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, round(avg(passenger_count), 3) AS avg_raw
  FROM bronze
  WHERE pickup_ts >= TIMESTAMP '2023-05-01 00:00:00' AND pickup_ts < TIMESTAMP '2023-06-01 00:00:00'
  GROUP BY 1
), trusted AS (
  SELECT pickup_hour, round(avg(passenger_count), 3) AS avg_trusted
  FROM silver WHERE pickup_month = TIMESTAMP '2023-05-01 00:00:00' GROUP BY 1
)
SELECT t.pickup_hour, r.avg_raw, t.avg_trusted
FROM trusted t LEFT JOIN raw r ON t.pickup_hour = r.pickup_hour
ORDER BY 1
"""

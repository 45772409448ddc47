"""The taxi-trip configuration: schema contract, the eleven rules, the layers.

Bronze is every row of every monthly batch, conformed to five columns with
lineage. Flagged adds the trip duration, one verdict per rule, the failed
rule names and validity. Quarantine holds every invalid row with its
reasons. Silver is the distinct valid trips with month, hour and minutes.
Gold is silver's eight consumer columns.

The builders here are lazy: they return DataFrames, and Spark fuses the
whole chain from the Parquet scan to the final aggregate into one plan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import rules as R
from sieve.functions.rules import Rule
from sieve.functions.timecols import month_start
from sieve.operators.conform import INGESTION_TS, SOURCE_FILE, Field, conform_scan, union_batches
from sieve.operators.flagging import FAILED_RULES, IS_VALID, evaluate
from sieve.operators.metrics import add_duration, time_features
from sieve.session import run_start
from sieve.sources.batches import BatchNaming, batch_paths, scan_batches

# Source column, conformed name and type of the five trip columns kept on ingest.
TRIP_CONTRACT = [
    Field("VendorID", "vendor_id", "long"),
    Field("passenger_count", "passenger_count", "double"),
    Field("total_amount", "total_amount", "double"),
    Field("tpep_pickup_datetime", "pickup_ts", "timestamp"),
    Field("tpep_dropoff_datetime", "dropoff_ts", "timestamp"),
]
CORE = [f.target for f in TRIP_CONTRACT]
LINEAGE = [SOURCE_FILE, INGESTION_TS]
BRONZE_COLUMNS = CORE + LINEAGE
DURATION = "_trip_duration_sec"
QUARANTINE_COLUMNS = CORE + [FAILED_RULES] + LINEAGE
SILVER_COLUMNS = CORE + ["pickup_month", "pickup_hour", "trip_duration_min"]
GOLD_COLUMNS = SILVER_COLUMNS
DEDUP_KEYS = CORE

# Monthly batch files are named yellow_trips_YYYY_MM.parquet.
BATCH_NAMING = BatchNaming("yellow_trips_")
MONTHS = ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"]

# Business thresholds of the quality rules.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2023-06-01 00:00:00"
MAX_TOTAL_AMOUNT = 1000.0
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6
MAX_TRIP_HOURS = 24
KNOWN_VENDORS = [1, 2, 6, 7]

ANALYSIS_MONTH_START = "2023-05-01 00:00:00"
ANALYSIS_MONTH_END = "2023-06-01 00:00:00"


# Name and quality dimension of the eleven trip rules, in reporting order.
RULE_DIMENSIONS = [
    ("pickup_not_null", "completeness"),
    ("dropoff_not_null", "completeness"),
    ("total_amount_not_null", "completeness"),
    ("passenger_count_not_null", "completeness"),
    ("total_amount_positive", "validity"),
    ("total_amount_within_cap", "accuracy"),
    ("passenger_count_in_range", "validity"),
    ("dropoff_after_pickup", "consistency"),
    ("trip_duration_within_24h", "validity"),
    ("pickup_within_period", "timeliness"),
    ("vendor_id_valid", "validity"),
]
RULE_NAMES = [name for name, _ in RULE_DIMENSIONS]
FLAGGED_COLUMNS = (
    BRONZE_COLUMNS + [DURATION] + [f"{R.FLAG_PREFIX}{n}" for n in RULE_NAMES] + [FAILED_RULES, IS_VALID]
)


def trip_rules(
    period_start: str = PERIOD_START,
    period_end: str = PERIOD_END,
    max_total: float = MAX_TOTAL_AMOUNT,
    min_passengers: float = MIN_PASSENGERS,
    max_passengers: float = MAX_PASSENGERS,
    max_hours: float = MAX_TRIP_HOURS,
    vendors: Sequence[int] = tuple(KNOWN_VENDORS),
) -> list[Rule]:
    """The eleven trip rules in their reporting order.

    Rules hold Spark columns, so they are built on demand, once a session
    exists, rather than at import.
    """
    dim = dict(RULE_DIMENSIONS)
    return [
        R.not_null("pickup_not_null", "pickup_ts", dim["pickup_not_null"]),
        R.not_null("dropoff_not_null", "dropoff_ts", dim["dropoff_not_null"]),
        R.not_null("total_amount_not_null", "total_amount", dim["total_amount_not_null"]),
        R.not_null("passenger_count_not_null", "passenger_count", dim["passenger_count_not_null"]),
        R.greater_than("total_amount_positive", "total_amount", 0, dim["total_amount_positive"]),
        R.at_most("total_amount_within_cap", "total_amount", max_total, dim["total_amount_within_cap"]),
        R.in_range(
            "passenger_count_in_range", "passenger_count", min_passengers, max_passengers,
            dim["passenger_count_in_range"],
        ),
        R.after("dropoff_after_pickup", "dropoff_ts", "pickup_ts", dim["dropoff_after_pickup"]),
        R.duration_within(
            "trip_duration_within_24h", "pickup_ts", "dropoff_ts", max_hours,
            dim["trip_duration_within_24h"], seconds=DURATION,
        ),
        R.in_period("pickup_within_period", "pickup_ts", period_start, period_end, dim["pickup_within_period"]),
        R.one_of("vendor_id_valid", "vendor_id", vendors, dim["vendor_id_valid"]),
    ]


def month_runs(months: Sequence[str]) -> list[tuple[str, str]]:
    """Start and end of every unbroken run of ``YYYY-MM`` months."""
    numbers = sorted({int(m[:4]) * 12 + int(m[5:]) - 1 for m in months})
    starts = [n for n in numbers if n - 1 not in numbers]
    ends = [n + 1 for n in numbers if n + 1 not in numbers]
    first_day = "{:04d}-{:02d}-01 00:00:00".format
    return [(first_day(a // 12, a % 12 + 1), first_day(b // 12, b % 12 + 1)) for a, b in zip(starts, ends)]


def rules_for(months: Sequence[str], **limits: object) -> list[Rule]:
    """The trip rules with a period of exactly these ``YYYY-MM`` batch months."""
    name = "pickup_within_period"
    rules = trip_rules(**limits)
    periods = [R.in_period(name, "pickup_ts", start, end) for start, end in month_runs(months)]
    chosen = reduce(or_, (period.predicate for period in periods))
    return [replace(rule, predicate=chosen) if rule.name == name else rule for rule in rules]


def rule_by_name(name: str, rules: Sequence[Rule] | None = None) -> Rule:
    for r in rules or trip_rules():
        if r.name == name:
            return r
    raise KeyError(name)


def bronze(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] = MONTHS,
    ingestion_ts: _dt.datetime | None = None,
    paths: Sequence[str] | None = None,
    contract: Sequence[Field] = tuple(TRIP_CONTRACT),
) -> DataFrame:
    """Every row of the monthly batches in ``folder``, conformed, with lineage.

    Each distinct physical schema gets its own scan and cast; the conformed
    scans are stacked by name. Repeated and re-delivered rows are all kept.
    A wider ``contract`` keeps more source columns (after the five trip
    columns and before the lineage).
    """
    paths = list(paths) if paths is not None else batch_paths(folder, BATCH_NAMING, months)
    ts = ingestion_ts or run_start()
    scans = scan_batches(spark, paths)
    # Every conformed scan already has the contract's columns, then the lineage.
    return union_batches([conform_scan(s, contract, ts) for s, _ in scans])


# The trip contract widened with the pickup zone, for reports by zone.
ZONE_CONTRACT = TRIP_CONTRACT + [Field("PULocationID", "pickup_zone", "long")]


def flagged(bronze_df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Bronze plus duration, one verdict per rule, reasons and validity."""
    return evaluate(add_duration(bronze_df, "pickup_ts", "dropoff_ts", DURATION), rules or trip_rules())


def quarantine(flagged_df: DataFrame) -> DataFrame:
    """Every invalid row, copies kept, with reasons and lineage."""
    return flagged_df.filter(~F.col(IS_VALID)).select(*QUARANTINE_COLUMNS)


def valid(flagged_df: DataFrame) -> DataFrame:
    """Valid rows with the five core columns, copies kept."""
    return flagged_df.filter(F.col(IS_VALID)).select(*CORE)


def silver(flagged_df: DataFrame) -> DataFrame:
    """Distinct valid trips with their month, hour and minutes.

    Deduplication shuffles only the five key columns; the three derived
    columns depend on the keys alone and are computed after the exchange.
    """
    return silver_of_valid(valid(flagged_df))


def silver_of_valid(valid_df: DataFrame) -> DataFrame:
    """Deduplicate valid core rows and add the derived silver columns."""
    distinct = valid_df.select(*CORE).distinct()
    return time_features(distinct, "pickup_ts", "dropoff_ts").select(*SILVER_COLUMNS)


def gold(silver_df: DataFrame) -> DataFrame:
    """The eight consumer columns."""
    return silver_df.select(*GOLD_COLUMNS)


GOLD_PARTITIONS = ["pickup_month"]


def gold_layout(gold_df: DataFrame) -> DataFrame:
    """Cluster gold by month and pickup time before it is stored.

    Range partitioning on the month and then the trip columns gives each
    write task a contiguous slice of one or two months, so a month folder
    holds few files instead of one per task. Gold has no repeated trips, so
    no range can be hot. Sorting within each task keeps pickup times ordered
    in the files, which makes Parquet row-group statistics selective for
    time-range filters.
    """
    order = GOLD_PARTITIONS + ["pickup_ts", "dropoff_ts", "vendor_id", "passenger_count", "total_amount"]
    return gold_df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", month_start("pickup_ts"))


# Reference SQL (DuckDB dialect) for the same layers, over the batch tables
# registered as views under their own names. It states the layers' meaning
# independently of the DataFrame code, for tests that compare the two. The
# January batch stores zoned timestamps, which are turned into UTC
# wall-clock values; the other batches store zone-less ones.
def _bronze_branch(table: str, zoned: bool, extra: str = "") -> str:
    def ts(c: str) -> str:
        return f"timezone('UTC', {c})" if zoned else f"CAST({c} AS TIMESTAMP)"

    return (
        f"SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(passenger_count AS DOUBLE) AS passenger_count, "
        f"CAST(total_amount AS DOUBLE) AS total_amount, {ts('tpep_pickup_datetime')} AS pickup_ts, "
        f"{ts('tpep_dropoff_datetime')} AS dropoff_ts, {extra}'{table}.parquet' AS _source_file FROM {table}"
    )


def bronze_sql(extra: str = "") -> str:
    """The bronze branches over the five batch tables; ``extra`` adds columns."""
    return "\n  UNION ALL ".join(
        _bronze_branch(BATCH_NAMING.file_name(m)[: -len(".parquet")], zoned=(m == "2023-01"), extra=extra)
        for m in MONTHS
    )


BRONZE_SQL = bronze_sql()

FLAGGED_SQL = """
SELECT *,
  (pickup_ts IS NOT NULL) IS FALSE AS f_pickup_not_null,
  (dropoff_ts IS NOT NULL) IS FALSE AS f_dropoff_not_null,
  (total_amount IS NOT NULL) IS FALSE AS f_total_amount_not_null,
  (passenger_count IS NOT NULL) IS FALSE AS f_passenger_count_not_null,
  (total_amount > 0) IS FALSE AS f_total_amount_positive,
  (total_amount <= 1000.0) IS FALSE AS f_total_amount_within_cap,
  (passenger_count BETWEEN 1 AND 6) IS FALSE AS f_passenger_count_in_range,
  (dropoff_ts > pickup_ts) IS FALSE AS f_dropoff_after_pickup,
  (dur > 0 AND dur <= 86400) IS FALSE AS f_trip_duration_within_24h,
  (pickup_ts >= TIMESTAMP '2023-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2023-06-01 00:00:00') IS FALSE
    AS f_pickup_within_period,
  (vendor_id IN (1, 2, 6, 7)) IS FALSE AS f_vendor_id_valid
FROM (
  SELECT *, CAST(floor(epoch(dropoff_ts)) AS BIGINT) - CAST(floor(epoch(pickup_ts)) AS BIGINT) AS dur
  FROM bronze
) AS b
"""

VALIDITY_SQL = "NOT (" + " OR ".join(f"f_{name}" for name in RULE_NAMES) + ")"

REASONS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN f_{name} THEN '{name}' END" for name in RULE_NAMES)
    + "], lambda x: x IS NOT NULL)"
)

SILVER_SQL = f"""
SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
  date_trunc('month', pickup_ts) AS pickup_month,
  CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
  round((CAST(floor(epoch(dropoff_ts)) AS BIGINT) - CAST(floor(epoch(pickup_ts)) AS BIGINT)) / 60.0, 2)
    AS trip_duration_min
FROM (SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
      FROM flagged WHERE {VALIDITY_SQL}) AS v
"""

# The layers as one WITH list: bronze, flagged (with f_<rule> failure flags
# and is_valid), quarantine (with reasons) and silver.
TRIP_LAYERS_SQL = f"""WITH bronze AS (
  {BRONZE_SQL}
), flagged AS (
  SELECT *, {VALIDITY_SQL} AS is_valid FROM ({FLAGGED_SQL}) AS f
), quarantine AS (
  SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, {REASONS_SQL} AS dq_failed_rules,
    _source_file
  FROM flagged WHERE NOT is_valid
), silver AS ({SILVER_SQL})
"""

"""Quality reports over the trip layers, as jobs over a folder of batches.

Every job takes the folder holding the monthly batch files (and, for the
history reports, the stored quality history ``dq_history.parquet``) and
returns a lazy DataFrame. Counts over all rules come from one aggregation;
breakdowns by file or month aggregate partially on each task; duplicate
reports are hash aggregations on the five trip columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.timecols import month_start
from sieve.operators import dedup, history, reconcile, scoring
from sieve.operators.flagging import FAILED_RULES, IS_VALID, failing_rows
from sieve.operators.metrics import add_duration, preview
from sieve.operators.conform import SOURCE_FILE
from sieve.plans import trips as T
from sieve.plans.trip_reports import trip_copies, trip_layers
from sieve.session import prepare_session
from sieve.sources import batches

RULE_FAILURE_COLUMNS = T.CORE + [SOURCE_FILE]


def history_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/dq_history.parquet"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality history as stored, in its canonical column order."""
    return spark.read.parquet(history_path(data_dir)).select(*history.HISTORY_COLUMNS)


# Verdicts and scorecards -------------------------------------------------------


def flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with its duration, verdicts, failed rules and validity."""
    flagged = trip_layers(spark, data_dir).flagged
    return flagged.select(*T.FLAGGED_COLUMNS)


def quarantine_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few quarantined rows: amount, passengers and failure reasons."""
    flagged = trip_layers(spark, data_dir).flagged
    return preview(T.quarantine(flagged).select("total_amount", "passenger_count", FAILED_RULES), n)


def silver_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few silver rows, all eight columns."""
    return preview(trip_layers(spark, data_dir).silver, n)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule: dimension, failed rows, all rows, percentage."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.scorecard(flagged, T.trip_rules())


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of failures per rule, any failure and all rows."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.rule_failure_counts(flagged, T.trip_rules())


def any_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing at least one rule and their share of all rows."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.any_failure_rate(flagged)


def worst_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules ranked by failure percentage, worst first."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.worst_rules(scoring.scorecard(flagged, T.trip_rules()))


def rule_failures_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard per source batch file."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.scorecard_by(flagged, T.trip_rules(), [SOURCE_FILE])


def rule_failures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per rule per pickup month, zero counts included."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.scorecard_by(T.with_pickup_month(flagged), T.trip_rules(), ["pickup_month"], digits=None)


def rule_failures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard per vendor code, to show which provider's records are dirtiest.

    One vendor holds most rows; the grouping still aggregates partially on
    every task, so that vendor costs one row per task in the exchange.
    """
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.scorecard_by(flagged, T.trip_rules(), ["vendor_id"])


def zone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, quarantined rows and their share per pickup zone, busiest first.

    Bronze is read with the trip contract widened by the pickup zone. One
    zone holds a large share of all trips; the grouping aggregates partially
    on every task, so that zone costs one row per task in the exchange.
    """
    prepare_session(spark)
    flagged = T.flagged(T.bronze(spark, data_dir, contract=T.ZONE_CONTRACT))
    return (
        flagged.groupBy("pickup_zone")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col(IS_VALID)).alias("n_quarantined"))
        .withColumn("quarantined_pct", scoring.percent("n_quarantined", "n_rows", 2))
        .orderBy(F.desc("n_rows"), F.asc_nulls_first("pickup_zone"))
    )


def failure_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per combination of failed rules."""
    flagged = trip_layers(spark, data_dir).flagged
    return scoring.reason_combinations(T.quarantine(flagged))


# Duplicates and lineage --------------------------------------------------------


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows before and after deduplication and the number removed."""
    flagged = trip_layers(spark, data_dir).flagged
    return dedup.duplicate_report(T.valid(flagged), T.DEDUP_KEYS)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips occurring more than once, with their number of copies."""
    flagged = trip_layers(spark, data_dir).flagged
    return dedup.duplicate_groups(T.valid(flagged), T.DEDUP_KEYS)


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered by more than one batch file, valid or not."""
    bronze = trip_layers(spark, data_dir).bronze
    return dedup.cross_source_duplicates(bronze, T.DEDUP_KEYS, SOURCE_FILE)


def approx_distinct_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct valid trips per pickup month, without exact dedup."""
    flagged = trip_layers(spark, data_dir).flagged
    return dedup.approx_distinct(T.with_pickup_month(T.valid(flagged)), "pickup_month", T.DEDUP_KEYS)


def late_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup month is not the month of the batch that delivered them.

    The filter runs before the grouping, so only late rows are aggregated.
    """
    bronze = trip_layers(spark, data_dir).bronze
    batch_month = T.BATCH_NAMING.batch_month(F.col(SOURCE_FILE))
    pickup_month = month_start("pickup_ts")
    late = bronze.select(
        SOURCE_FILE, batch_month.alias("batch_month"), pickup_month.alias("pickup_month")
    ).filter(
        F.col("pickup_month").isNull()
        | ~F.col("batch_month").eqNullSafe(F.date_format("pickup_month", "yyyy-MM"))
    )
    return (
        late.groupBy(SOURCE_FILE, "batch_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(SOURCE_FILE, F.asc_nulls_first("pickup_month"))
    )


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per source batch file."""
    bronze = trip_layers(spark, data_dir).bronze
    return bronze.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n")).orderBy(SOURCE_FILE)


# Layers and reconciliation -----------------------------------------------------


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each layer of one run.

    Bronze, flagged and quarantine are the same rows seen before and after
    the verdicts, so one aggregation over the flagged rows counts all three;
    silver and gold are the same distinct trips, counted once after the
    deduplicating exchange. Two scans instead of five. (Stored layers are
    each counted from their own table by ``TripLake.layer_counts``.)
    """
    layers = trip_layers(spark, data_dir)
    rows = layers.flagged.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col(IS_VALID)).alias("quarantined")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("bronze").alias("layer"), F.col("rows").alias("n")),
                F.struct(F.lit("flagged").alias("layer"), F.col("rows").alias("n")),
                F.struct(F.lit("quarantine").alias("layer"), F.col("quarantined").alias("n")),
            )
        )
    )
    clean = layers.silver.agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(
            F.array(
                F.struct(F.lit("silver").alias("layer"), F.col("n").alias("n")),
                F.struct(F.lit("gold").alias("layer"), F.col("n").alias("n")),
            )
        )
    )
    return rows.unionByName(clean)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested - quarantined - removed duplicates = clean, checked."""
    layers = trip_layers(spark, data_dir)
    removed = dedup.duplicate_report(T.valid(layers.flagged), T.DEDUP_KEYS)
    return reconcile.reconcile(layers.bronze, T.quarantine(layers.flagged), removed, layers.silver)


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, quarantined rows and trusted trips per pickup day.

    Computed in one pass: bronze grouped once on the trip columns with a copy
    count (validity depends on those columns only), then per day. NULL
    pickups form one NULL day. Ordered by day, NULL first.
    """
    trips = trip_copies(trip_layers(spark, data_dir).bronze)
    return (
        trips.groupBy(F.to_date("pickup_ts").alias("pickup_day"))
        .agg(
            F.sum("copies").alias("n_raw"),
            F.coalesce(F.sum(F.when(~F.col(IS_VALID), F.col("copies"))), F.lit(0)).cast("long").alias("n_quarantined"),
            F.count_if(F.col(IS_VALID)).alias("n_trusted"),
        )
        .withColumn("quarantined_pct", scoring.percent("n_quarantined", "n_raw", 2))
        .orderBy(F.asc_nulls_first("pickup_day"))
    )


# History -----------------------------------------------------------------------


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, newest run first, then worst rule first."""
    prepare_session(spark)
    return history.quality_history(read_history(spark, data_dir))


def history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run of the stored history: rows, rules, evaluated rows, worst rule."""
    prepare_session(spark)
    return history.history_runs(read_history(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's failure percentages against the latest earlier run."""
    flagged = trip_layers(spark, data_dir).flagged
    card = scoring.scorecard(flagged, T.trip_rules())
    return history.quality_trend(card, read_history(spark, data_dir))


# Batch files -------------------------------------------------------------------


def batch_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch file's stored columns and types, and what each feeds."""
    prepare_session(spark)
    paths = batches.batch_paths(data_dir, T.BATCH_NAMING, T.MONTHS)
    feeds = {f.source: f.target for f in T.TRIP_CONTRACT}
    return batches.batch_schema_report(spark, paths, feeds)


EXPECTED_MONTHS = T.MONTHS + ["2023-06"]


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batch files and sizes; expected months without a file flagged."""
    return batches.landing_inventory(spark, data_dir, T.BATCH_NAMING, EXPECTED_MONTHS)


# One query per rule: the bronze rows that fail it --------------------------------


def rule_failures(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    """Bronze rows whose verdict for one rule is FALSE, copies included.

    Only that rule's predicate is evaluated; Catalyst prunes the rest.
    """
    bronze = trip_layers(spark, data_dir).bronze
    rule = T.rule_by_name(rule_name)
    return failing_rows(add_duration(bronze, "pickup_ts", "dropoff_ts", T.DURATION), rule, RULE_FAILURE_COLUMNS)


def pickup_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing pickup_not_null: NULL pickup time."""
    return rule_failures(spark, data_dir, "pickup_not_null")


def dropoff_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing dropoff_not_null: NULL dropoff time."""
    return rule_failures(spark, data_dir, "dropoff_not_null")


def total_amount_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing total_amount_not_null: NULL amount."""
    return rule_failures(spark, data_dir, "total_amount_not_null")


def passenger_count_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing passenger_count_not_null: NULL passenger count."""
    return rule_failures(spark, data_dir, "passenger_count_not_null")


def total_amount_positive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing total_amount_positive: amount at or below zero."""
    return rule_failures(spark, data_dir, "total_amount_positive")


def total_amount_within_cap_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing total_amount_within_cap: amount above the cap (or NaN)."""
    return rule_failures(spark, data_dir, "total_amount_within_cap")


def passenger_count_in_range_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing passenger_count_in_range: passengers outside 1 to 6 (or NaN)."""
    return rule_failures(spark, data_dir, "passenger_count_in_range")


def dropoff_after_pickup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing dropoff_after_pickup: dropoff not after pickup."""
    return rule_failures(spark, data_dir, "dropoff_after_pickup")


def trip_duration_within_24h_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing trip_duration_within_24h: duration not in (0, 24 h]."""
    return rule_failures(spark, data_dir, "trip_duration_within_24h")


def pickup_within_period_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing pickup_within_period: pickup outside the period."""
    return rule_failures(spark, data_dir, "pickup_within_period")


def vendor_id_valid_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing vendor_id_valid: unknown vendor code."""
    return rule_failures(spark, data_dir, "vendor_id_valid")


# Reference SQL (DuckDB) of the same reports, over the batch tables. ----------

_FAIL_COUNTS = ",\n  ".join(f"count(*) FILTER (WHERE f_{n}) AS {n}" for n in T.RULE_NAMES)
_RULE_ROWS = ",\n    ".join(f"('{n}', '{d}', {i})" for i, (n, d) in enumerate(T.RULE_DIMENSIONS))
_LONG_FORM = "\n  UNION ALL ".join(
    f"SELECT {{keys}}'{n}' AS rule, count(*) FILTER (WHERE f_{n}) AS failed_records, "
    f"count(*) AS total_records FROM flagged{{group}}"
    for n in T.RULE_NAMES
)


def _long_form(keys: str = "") -> str:
    return _LONG_FORM.format(keys=f"{keys}, " if keys else "", group=f" GROUP BY {keys}" if keys else "")


SCORECARD_SQL = T.TRIP_LAYERS_SQL + f"""
, rules(rule, dimension, pos) AS (VALUES
    {_RULE_ROWS}
), counts AS ({_long_form()})
SELECT c.rule, r.dimension, c.failed_records, c.total_records,
  round(CASE WHEN c.total_records > 0 THEN 100.0 * CAST(c.failed_records AS DOUBLE) / c.total_records END, 4)
    AS failed_pct
FROM counts c JOIN rules r ON c.rule = r.rule
ORDER BY r.pos
"""

RULE_FAILURE_COUNTS_SQL = T.TRIP_LAYERS_SQL + f"""
SELECT
  {_FAIL_COUNTS},
  count(*) FILTER (WHERE NOT is_valid) AS any_failure,
  count(*) AS total_records
FROM flagged
"""

ANY_FAILURE_RATE_SQL = T.TRIP_LAYERS_SQL + """
SELECT failed_records, total_records,
  round(CASE WHEN total_records > 0 THEN 100.0 * CAST(failed_records AS DOUBLE) / total_records END, 2)
    AS failed_pct
FROM (SELECT count(*) FILTER (WHERE NOT is_valid) AS failed_records, count(*) AS total_records FROM flagged)
"""

WORST_RULES_SQL = SCORECARD_SQL.replace(
    "SELECT c.rule, r.dimension",
    "SELECT CAST(row_number() OVER (ORDER BY failed_pct DESC NULLS LAST, rule) AS INTEGER) AS rank, rule, failed_pct "
    "FROM (SELECT c.rule, r.dimension",
).replace("ORDER BY r.pos", ") ORDER BY rank")

RULE_FAILURES_BY_SOURCE_SQL = T.TRIP_LAYERS_SQL + f"""
SELECT _source_file, rule, failed_records, total_records,
  round(100.0 * CAST(failed_records AS DOUBLE) / total_records, 4) AS failed_pct
FROM ({_long_form("_source_file")})
"""

RULE_FAILURES_BY_VENDOR_SQL = T.TRIP_LAYERS_SQL + f"""
SELECT vendor_id, rule, failed_records, total_records,
  round(100.0 * CAST(failed_records AS DOUBLE) / total_records, 4) AS failed_pct
FROM ({_long_form("vendor_id")})
"""

ZONE_QUALITY_SQL = T.TRIP_LAYERS_SQL.replace(
    T.BRONZE_SQL, T.bronze_sql("CAST(PULocationID AS BIGINT) AS pickup_zone, ")
) + """
SELECT pickup_zone, count(*) AS n_rows, count(*) FILTER (WHERE NOT is_valid) AS n_quarantined,
  round(100.0 * CAST(count(*) FILTER (WHERE NOT is_valid) AS DOUBLE) / count(*), 2) AS quarantined_pct
FROM flagged GROUP BY 1 ORDER BY n_rows DESC, pickup_zone NULLS FIRST
"""

RULE_FAILURES_BY_MONTH_SQL = T.TRIP_LAYERS_SQL.replace(
    "SELECT *, CAST(floor(epoch(dropoff_ts))", "SELECT *, date_trunc('month', pickup_ts) AS pickup_month, CAST(floor(epoch(dropoff_ts))"
) + f"""
SELECT pickup_month, rule, failed_records, total_records
FROM ({_long_form("pickup_month")})
"""

FAILURE_REASON_COMBINATIONS_SQL = T.TRIP_LAYERS_SQL + """
SELECT reasons, n_rules, n_rows, round(100.0 * CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (), 2) AS share_pct
FROM (
  SELECT array_to_string(dq_failed_rules, ',') AS reasons, CAST(len(dq_failed_rules) AS INTEGER) AS n_rules,
    count(*) AS n_rows
  FROM quarantine GROUP BY 1, 2
)
ORDER BY n_rows DESC, reasons
"""

DUPLICATE_REPORT_SQL = T.TRIP_LAYERS_SQL + """
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_before, count(*) AS n_after,
  CAST(coalesce(sum(copies), 0) AS BIGINT) - count(*) AS n_removed
FROM (
  SELECT count(*) AS copies FROM flagged WHERE is_valid
  GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
)
"""

DUPLICATE_GROUPS_SQL = T.TRIP_LAYERS_SQL + """
SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, count(*) AS copies
FROM flagged WHERE is_valid
GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
HAVING count(*) > 1
"""

CROSS_BATCH_DUPLICATES_SQL = T.TRIP_LAYERS_SQL + """
SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
  CAST(count(DISTINCT _source_file) AS INTEGER) AS n_files,
  list_sort(list_distinct(list(_source_file))) AS files, count(*) AS n_rows
FROM bronze
GROUP BY vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
HAVING count(DISTINCT _source_file) >= 2
"""

LATE_ROWS_BY_SOURCE_SQL = T.TRIP_LAYERS_SQL + """
SELECT _source_file, batch_month, pickup_month, count(*) AS n
FROM (
  SELECT _source_file,
    regexp_extract(_source_file, '^yellow_trips_(\\d{4})_(\\d{2})\\.parquet$', 1) || '-' ||
    regexp_extract(_source_file, '^yellow_trips_(\\d{4})_(\\d{2})\\.parquet$', 2) AS batch_month,
    date_trunc('month', pickup_ts) AS pickup_month
  FROM bronze
)
WHERE pickup_month IS NULL OR strftime(pickup_month, '%Y-%m') <> batch_month
GROUP BY 1, 2, 3
ORDER BY 1, 3 NULLS FIRST
"""

ROWS_PER_SOURCE_FILE_SQL = T.TRIP_LAYERS_SQL + """
SELECT _source_file, count(*) AS n FROM bronze GROUP BY 1 ORDER BY 1
"""

LAYER_COUNTS_SQL = T.TRIP_LAYERS_SQL + """
SELECT 'bronze' AS layer, count(*) AS n FROM bronze
UNION ALL SELECT 'flagged', count(*) FROM flagged
UNION ALL SELECT 'quarantine', count(*) FROM quarantine
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM silver
"""

RECONCILE_LAYERS_SQL = T.TRIP_LAYERS_SQL + """
SELECT n_ingested, n_quarantined, n_duplicates, n_clean,
  n_ingested - n_quarantined - n_duplicates = n_clean AS balanced
FROM (
  SELECT (SELECT count(*) FROM bronze) AS n_ingested,
    (SELECT count(*) FROM quarantine) AS n_quarantined,
    (SELECT count(*) FROM flagged WHERE is_valid) - (SELECT count(*) FROM silver) AS n_duplicates,
    (SELECT count(*) FROM silver) AS n_clean
)
"""

DAILY_QUALITY_SQL = T.TRIP_LAYERS_SQL + """
, days AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_day, count(*) AS n_raw,
    count(*) FILTER (WHERE NOT is_valid) AS n_quarantined
  FROM flagged GROUP BY 1
), trusted AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_day, count(*) AS n_trusted FROM silver GROUP BY 1
)
SELECT d.pickup_day, d.n_raw, d.n_quarantined, coalesce(t.n_trusted, 0) AS n_trusted,
  round(100.0 * CAST(d.n_quarantined AS DOUBLE) / d.n_raw, 2) AS quarantined_pct
FROM days d LEFT JOIN trusted t ON d.pickup_day IS NOT DISTINCT FROM t.pickup_day
ORDER BY 1 NULLS FIRST
"""

HISTORY_RUNS_SQL = """
WITH h AS (SELECT timezone('UTC', run_ts) AS run_ts, rule, failed_pct, total_records FROM dq_history),
worst AS (
  SELECT run_ts, rule AS worst_rule, failed_pct AS worst_failed_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY failed_pct DESC, rule) AS pos
        FROM h WHERE failed_pct IS NOT NULL)
  WHERE pos = 1
)
SELECT r.run_ts, r.n_rows, r.n_rules, r.total_records, w.worst_rule, w.worst_failed_pct
FROM (SELECT run_ts, count(*) AS n_rows, count(DISTINCT rule) AS n_rules, max(total_records) AS total_records
      FROM h GROUP BY 1) r
LEFT JOIN worst w ON r.run_ts = w.run_ts
ORDER BY 1
"""

QUALITY_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY run_ts DESC, failed_pct DESC NULLS LAST, rule, dimension NULLS FIRST,
    failed_records NULLS FIRST, total_records NULLS FIRST) AS position,
  timezone('UTC', run_ts) AS run_ts, rule, dimension, failed_records, total_records, failed_pct
FROM dq_history
ORDER BY position
"""

QUALITY_TREND_SQL = SCORECARD_SQL.replace(
    "SELECT c.rule, r.dimension",
    "SELECT s.rule, s.failed_pct, p.prev_run_ts, p.prev_failed_pct, "
    "round(s.failed_pct - p.prev_failed_pct, 4) AS change_pct "
    "FROM (SELECT c.rule, r.dimension",
).replace(
    "ORDER BY r.pos",
    ") s LEFT JOIN (SELECT rule, max(timezone('UTC', run_ts)) AS prev_run_ts, "
    "arg_max(failed_pct, run_ts) AS prev_failed_pct FROM dq_history GROUP BY rule) p ON s.rule = p.rule "
    "ORDER BY s.rule",
)


def rule_failures_sql(rule_name: str) -> str:
    """Reference SQL for the bronze rows failing one rule."""
    return T.TRIP_LAYERS_SQL + f"""
SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, _source_file
FROM flagged WHERE f_{rule_name}
"""

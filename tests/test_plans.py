"""Plan shapes the row hash cannot see: pushdown, pruning, no Python."""

from __future__ import annotations

from sieve.plans import quality_reports as Q
from sieve.plans import trip_reports as TR
from sieve.plans import trips as T
from sieve.sources.batches import batch_paths, scan_batches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, small_dir):
    for job in (Q.scorecard, Q.flag_rules, TR.compare_monthly_amount, Q.cross_batch_duplicates):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scorecard_scans_each_schema_group_once(spark, small_dir):
    plan = _plan(Q.scorecard(spark, small_dir))
    groups = len(scan_batches(spark, batch_paths(small_dir, T.BATCH_NAMING, T.MONTHS)))
    assert plan.count("FileScan parquet") == groups


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(TR.monthly_raw(spark, small_dir))
    assert "trip_distance" not in plan and "fare_amount" not in plan


def test_pickup_range_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")  # plans cut long filters off
    try:
        plan = _plan(TR.hourly_raw(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = plan.count("FileScan parquet")
    assert scans == plan.count("GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01")
    assert scans == plan.count("LessThan(tpep_pickup_datetime,2023-06-01")


def test_null_rule_is_pushed_into_the_scan(spark, small_dir):
    plan = _plan(Q.pickup_not_null_failures(spark, small_dir))
    assert "IsNull(tpep_pickup_datetime)" in plan

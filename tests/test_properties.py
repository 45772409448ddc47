"""Properties that hold whatever the data: partitions, idempotence, estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.operators import dedup, scoring
from sieve.plans import quality_reports as Q
from sieve.plans import trip_reports as TR
from sieve.plans import trips as T
from sieve.sources.batches import batch_paths, scan_batches


def test_valid_and_quarantined_rows_partition_bronze(spark, small_dir):
    flagged = T.flagged(T.bronze(spark, small_dir))
    total = flagged.count()
    assert T.quarantine(flagged).count() + T.valid(flagged).count() == total
    assert flagged.filter(F.col("is_valid").isNull()).count() == 0


def test_dedup_is_idempotent(spark, small_dir):
    silver = T.silver(T.flagged(T.bronze(spark, small_dir)))
    once = silver.count()
    assert dedup.deduplicate(silver, T.DEDUP_KEYS).count() == once


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    bronze = T.bronze(spark, small_dir)
    rules = T.trip_rules()
    one = scoring.scorecard(T.flagged(bronze.coalesce(1)), rules).collect()
    many = scoring.scorecard(T.flagged(bronze.repartition(13, "pickup_ts")), rules).collect()
    assert sorted(one) == sorted(many)
    silver_one = T.silver(T.flagged(bronze.coalesce(1)))
    silver_many = T.silver(T.flagged(bronze.repartition(7)))
    assert silver_one.exceptAll(silver_many).count() == 0 and silver_many.exceptAll(silver_one).count() == 0


def test_duplicate_groups_account_for_removed_rows(spark, small_dir):
    groups = Q.duplicate_groups(spark, small_dir)
    extra = groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("x")).first().x
    assert extra == Q.duplicate_report(spark, small_dir).first().n_removed


def test_by_source_sums_to_the_scorecard(spark, small_dir):
    by_file = Q.rule_failures_by_source(spark, small_dir).groupBy("rule").agg(F.sum("failed_records").alias("n"))
    card = Q.scorecard(spark, small_dir).select("rule", F.col("failed_records").alias("n"))
    assert sorted(by_file.collect()) == sorted(card.collect())


def test_approximate_distinct_is_within_five_percent(spark, mid_dir):
    approx = {r.pickup_month: r.approx_trips for r in Q.approx_distinct_valid_trips(spark, mid_dir).collect()}
    silver = T.silver(T.flagged(T.bronze(spark, mid_dir)))
    exact = {r.pickup_month: r.n for r in silver.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_previews_are_bounded_and_real(spark, small_dir):
    preview = Q.quarantine_preview(spark, small_dir).collect()
    assert len(preview) == 10
    assert all(len(r.dq_failed_rules) > 0 for r in preview)
    silver_rows = Q.silver_preview(spark, small_dir).collect()
    assert len(silver_rows) == 5
    silver = T.silver(T.flagged(T.bronze(spark, small_dir)))
    assert spark.createDataFrame(silver_rows, silver.schema).exceptAll(silver).count() == 0


def test_one_pass_comparisons_equal_the_two_sided_ones(spark, small_dir):
    layers = TR.trip_layers(spark, small_dir)
    pairs = [
        (TR.compare_monthly_amount_one_pass, TR.compare_monthly_amount_of),
        (TR.compare_monthly_revenue_one_pass, TR.compare_monthly_revenue_of),
        (TR.compare_hourly_passengers_one_pass, TR.compare_hourly_passengers_of),
    ]
    for one_pass, two_sided in pairs:
        assert one_pass(layers.bronze).collect() == two_sided(layers.bronze, layers.gold).collect()


def test_one_pass_comparison_scans_once_without_a_join(spark, small_dir):
    plan = TR.compare_monthly_amount(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    groups = len(scan_batches(spark, batch_paths(small_dir, T.BATCH_NAMING, T.MONTHS)))
    assert plan.count("FileScan parquet") == groups
    assert "Join" not in plan

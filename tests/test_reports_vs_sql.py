"""Every report with reference SQL equals that SQL run by DuckDB.

The SQL is written independently of the DataFrame code, from the meaning of
each report. Both run over the same batch tables; results are compared as
bags of rows, and in order where the report defines one.
"""

from __future__ import annotations

import os

import pytest

from sieve.plans import layer_audits as LA
from sieve.plans import layers as L
from sieve.plans import quality_reports as Q
from sieve.plans import rule_effects as RE
from sieve.plans import table_gates as G
from sieve.plans import trip_audits as A
from sieve.plans import trip_reports as TR
from tests.conftest import duck_connection
from tests.helpers import as_bag, as_list

ORDERED = "ordered"

CASES = [
    ("compare_monthly_amount", TR.compare_monthly_amount, TR.COMPARE_MONTHLY_AMOUNT_SQL, ORDERED),
    ("compare_monthly_revenue", TR.compare_monthly_revenue, TR.COMPARE_MONTHLY_REVENUE_SQL, ORDERED),
    ("compare_hourly_passengers", TR.compare_hourly_passengers, TR.COMPARE_HOURLY_PASSENGERS_SQL, ORDERED),
    ("monthly_raw", TR.monthly_raw, TR.MONTHLY_RAW_SQL, ORDERED),
    ("monthly_trusted", TR.monthly_trusted, TR.MONTHLY_TRUSTED_SQL, ORDERED),
    ("hourly_raw", TR.hourly_raw, TR.HOURLY_RAW_SQL, ORDERED),
    ("hourly_trusted", TR.hourly_trusted, TR.HOURLY_TRUSTED_SQL, ORDERED),
    ("monthly_revenue", TR.monthly_revenue, TR.MONTHLY_REVENUE_SQL, ORDERED),
    ("scorecard", Q.scorecard, Q.SCORECARD_SQL, None),
    ("rule_failure_counts", Q.rule_failure_counts, Q.RULE_FAILURE_COUNTS_SQL, None),
    ("any_failure_rate", Q.any_failure_rate, Q.ANY_FAILURE_RATE_SQL, None),
    ("worst_rules", Q.worst_rules, Q.WORST_RULES_SQL, ORDERED),
    ("rule_failures_by_source", Q.rule_failures_by_source, Q.RULE_FAILURES_BY_SOURCE_SQL, None),
    ("rule_failures_by_month", Q.rule_failures_by_month, Q.RULE_FAILURES_BY_MONTH_SQL, None),
    ("rule_failures_by_vendor", Q.rule_failures_by_vendor, Q.RULE_FAILURES_BY_VENDOR_SQL, None),
    ("zone_quality", Q.zone_quality, Q.ZONE_QUALITY_SQL, ORDERED),
    ("failure_reason_combinations", Q.failure_reason_combinations, Q.FAILURE_REASON_COMBINATIONS_SQL, ORDERED),
    ("duplicate_report", Q.duplicate_report, Q.DUPLICATE_REPORT_SQL, None),
    ("duplicate_groups", Q.duplicate_groups, Q.DUPLICATE_GROUPS_SQL, None),
    ("cross_batch_duplicates", Q.cross_batch_duplicates, Q.CROSS_BATCH_DUPLICATES_SQL, None),
    ("late_rows_by_source", Q.late_rows_by_source, Q.LATE_ROWS_BY_SOURCE_SQL, ORDERED),
    ("rows_per_source_file", Q.rows_per_source_file, Q.ROWS_PER_SOURCE_FILE_SQL, ORDERED),
    ("layer_counts", Q.layer_counts, Q.LAYER_COUNTS_SQL, None),
    ("reconcile_layers", Q.reconcile_layers, Q.RECONCILE_LAYERS_SQL, None),
    ("reconcile_by_month", LA.reconcile_by_month, LA.RECONCILE_BY_MONTH_SQL, ORDERED),
    ("rule_effect_on_amount", RE.rule_effect_on_amount, RE.RULE_EFFECT_ON_AMOUNT_SQL, ORDERED),
    ("batch_value_drift", A.batch_value_drift, A.BATCH_VALUE_DRIFT_SQL, None),
    ("daily_quality", Q.daily_quality, Q.DAILY_QUALITY_SQL, ORDERED),
    ("history_runs", Q.history_runs, Q.HISTORY_RUNS_SQL, ORDERED),
    ("quality_history", Q.quality_history, Q.QUALITY_HISTORY_SQL, ORDERED),
    ("quality_trend", Q.quality_trend, Q.QUALITY_TREND_SQL, ORDERED),
    ("orders_quality_gate", G.orders_quality_gate, G.ORDERS_QUALITY_GATE_SQL, None),
    ("lineitem_quality_gate", G.lineitem_quality_gate, G.LINEITEM_QUALITY_GATE_SQL, None),
    ("quality_gate", L.quality_gate, L.QUALITY_GATE_SQL, None),
    ("gold_monthly_summary", L.gold_monthly_summary, L.GOLD_MONTHLY_SUMMARY_SQL, ORDERED),
] + [
    (f"rule_{name}", getattr(Q, f"{name}_failures"), Q.rule_failures_sql(name), None)
    for name in [
        "pickup_not_null",
        "dropoff_not_null",
        "total_amount_not_null",
        "passenger_count_not_null",
        "total_amount_positive",
        "total_amount_within_cap",
        "passenger_count_in_range",
        "dropoff_after_pickup",
        "trip_duration_within_24h",
        "pickup_within_period",
        "vendor_id_valid",
    ]
]


def _check(spark, folder, con, job, sql, order):
    got = job(spark, folder).collect()
    want = con.sql(sql).fetchall()
    if order == ORDERED:
        assert as_list(got) == as_list(want)
    else:
        assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, duck_small, name, job, sql, order):
    _check(spark, small_dir, duck_small, job, sql, order)


ODD_CASES = [c for c in CASES if c[0] in {
    "compare_monthly_amount", "scorecard", "rule_failures_by_month", "rule_failures_by_vendor", "duplicate_groups",
    "cross_batch_duplicates", "late_rows_by_source", "quality_history", "quality_trend",
    "failure_reason_combinations", "lineitem_quality_gate", "orders_quality_gate", "reconcile_layers",
    "reconcile_by_month", "history_runs", "zone_quality", "daily_quality",
    "rule_effect_on_amount", "batch_value_drift",
}]


@pytest.mark.parametrize("name,job,sql,order", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_tables_with_nulls_and_repeats(spark, data_root, name, job, sql, order):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the data folders")
    _check(spark, odd, duck_connection(odd), job, sql, order)


MID_CASES = [c for c in CASES if c[0] in {"compare_monthly_amount", "compare_hourly_passengers", "scorecard"}]


@pytest.mark.parametrize("name,job,sql,order", MID_CASES, ids=[c[0] for c in MID_CASES])
def test_mid_scale(spark, mid_dir, duck_mid, name, job, sql, order):
    _check(spark, mid_dir, duck_mid, job, sql, order)

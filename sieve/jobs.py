"""Every job of the library by name; each takes (spark, folder)."""

from __future__ import annotations

from sieve.plans import batch_lake as B
from sieve.plans import failure_causes as FC
from sieve.plans import layer_audits as LA
from sieve.plans import layers as L
from sieve.plans import quality_reports as Q
from sieve.plans import rule_effects as RE
from sieve.plans import table_gates as G
from sieve.plans import trip_audits as A
from sieve.plans import trip_reports as TR
from sieve.streaming import jobs as S

JOBS = {
    # Raw against trusted.
    "compare_monthly_amount": TR.compare_monthly_amount,
    "compare_monthly_revenue": TR.compare_monthly_revenue,
    "compare_hourly_passengers": TR.compare_hourly_passengers,
    "monthly_raw": TR.monthly_raw,
    "monthly_trusted": TR.monthly_trusted,
    "hourly_raw": TR.hourly_raw,
    "hourly_trusted": TR.hourly_trusted,
    "monthly_revenue": TR.monthly_revenue,
    # Stored layers.
    "ingest_bronze": L.ingest_bronze,
    "incremental_bronze_load": L.incremental_bronze_load,
    "quality_gate": L.quality_gate,
    "quarantine_rows": L.quarantine_rows,
    "append_scorecard_history": L.append_scorecard_history,
    "publish_gold": L.publish_gold,
    "gold_monthly_summary": L.gold_monthly_summary,
    "full_refresh_rerun": L.full_refresh_rerun,
    # Streams.
    "streaming_bronze_ingest": S.streaming_bronze_ingest,
    "streaming_quality_gate": S.streaming_quality_gate,
    "streaming_rule_counts": S.streaming_rule_counts,
    "streaming_monthly_amount": S.streaming_monthly_amount,
    # Quality reports.
    "flag_rules": Q.flag_rules,
    "scorecard": Q.scorecard,
    "rule_failure_counts": Q.rule_failure_counts,
    "any_failure_rate": Q.any_failure_rate,
    "worst_rules": Q.worst_rules,
    "rule_failures_by_source": Q.rule_failures_by_source,
    "rule_failures_by_month": Q.rule_failures_by_month,
    "rule_failures_by_vendor": Q.rule_failures_by_vendor,
    "zone_quality": Q.zone_quality,
    "zone_trusted_share": A.zone_trusted_share,
    "quality_gate_report": A.quality_gate_report,
    "amount_consistency_by_source": A.amount_consistency_by_source,
    "failure_reason_combinations": Q.failure_reason_combinations,
    "quarantine_preview": Q.quarantine_preview,
    "silver_preview": Q.silver_preview,
    "duplicate_report": Q.duplicate_report,
    "duplicate_groups": Q.duplicate_groups,
    "cross_batch_duplicates": Q.cross_batch_duplicates,
    "approx_distinct_valid_trips": Q.approx_distinct_valid_trips,
    "late_rows_by_source": Q.late_rows_by_source,
    "rows_per_source_file": Q.rows_per_source_file,
    "layer_counts": Q.layer_counts,
    "reconcile_layers": Q.reconcile_layers,
    "reconcile_by_month": LA.reconcile_by_month,
    "replay_quarantine": B.replay_quarantine,
    "widen_stored_layers": B.widen_stored_layers,
    "rule_effect_on_amount": RE.rule_effect_on_amount,
    "explain_failures": FC.explain_failures,
    "profile_batches": A.profile_batches,
    "batch_value_drift": A.batch_value_drift,
    "suggest_rules": A.suggest_rules,
    "daily_quality": Q.daily_quality,
    "quality_history": Q.quality_history,
    "history_runs": Q.history_runs,
    "quality_trend": Q.quality_trend,
    "batch_schema_report": Q.batch_schema_report,
    "landing_inventory": Q.landing_inventory,
    # Other tables.
    "orders_quality_gate": G.orders_quality_gate,
    "lineitem_quality_gate": G.lineitem_quality_gate,
}
JOBS.update({f"rule_{name}": getattr(Q, f"{name}_failures") for name in Q.T.RULE_NAMES})

"""Audits of trips against SQL and against the stored layers."""

from __future__ import annotations

from sieve.plans import trip_audits as A
from sieve.plans import trip_reports as TR


def test_amounts_equal_sql(spark, mid_dir, duck_mid):
    rows = sorted(map(tuple, A.amount_consistency_by_source(spark, mid_dir).collect()))
    assert rows == sorted(duck_mid.sql(A.AMOUNT_CONSISTENCY_BY_SOURCE_SQL).fetchall())
    assert sum(r[3] for r in rows) > 0


def test_zone_shares_add_up(spark, small_dir):
    rows = A.zone_trusted_share(spark, small_dir).collect()
    layers = TR.trip_layers(spark, small_dir)
    assert sum(r.n_raw for r in rows) == layers.bronze.count()
    assert sum(r.n_trusted for r in rows) == layers.gold.count()
    assert len({r.pickup_zone for r in rows}) == len(rows)
    assert abs(sum(r.share_raw_pct for r in rows) - 100) < 0.1


def test_gate_report_counts_what_was_stored(spark, small_dir):
    rows = A.quality_gate_report(spark, small_dir).collect()
    layers = TR.trip_layers(spark, small_dir)
    assert len(rows) == 11
    for row in rows:
        assert row.total_records == row.n_quarantined + row.n_valid == layers.bronze.count()
        assert row.n_clean == layers.silver.count()

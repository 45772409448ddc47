"""Refreshes with settings and their changes, against layers computed directly."""

from __future__ import annotations

from sieve.plans import refreshes
from sieve.plans import trips as T
from tests.helpers import as_bag


def silver(spark, folder, months, **limits):
    return T.silver(T.flagged(T.bronze(spark, folder, months), T.rules_for(months, **limits)))


def test_settings_reach_gold(spark, small_dir):
    found = refreshes.refresh_with_settings(spark, small_dir)
    expected = silver(spark, small_dir, T.MONTHS[1:], max_total=100.0, max_passengers=4)
    assert found.columns == T.GOLD_COLUMNS
    assert as_bag(found.collect()) == as_bag(expected.collect())
    assert found.filter("total_amount > 100 or passenger_count > 4 or pickup_ts < '2023-02-01'").isEmpty()


def test_changes_lead_from_one_version_to_the_next(spark, small_dir):
    changes = refreshes.gold_changes(spark, small_dir).collect()
    before, after = (
        set(as_bag(silver(spark, small_dir, months).select(*T.CORE).collect()))
        for months in (T.MONTHS[:-1], T.MONTHS[1:])
    )
    removed, added = (
        set(as_bag(row[1:] for row in changes if row.change == change)) for change in ("removed", "added")
    )
    assert removed == before - after and added == after - before
    assert removed and added and len(changes) == len(removed) + len(added)


def test_months_left_out_are_outside_the_period(spark):
    from sieve.plans import trips as T

    assert T.month_runs(["2023-02", "2022-12", "2023-01"]) == [("2022-12-01 00:00:00", "2023-03-01 00:00:00")]
    rule = T.rule_by_name("pickup_within_period", T.rules_for(["2023-01", "2023-03"]))
    times = ["2022-12-31 23:59:59", "2023-01-01 00:00:00", "2023-02-10 00:00:00", "2023-03-31 23:59:59", "2023-04-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("cast(t as timestamp) pickup_ts")
    assert [r[0] for r in rows.select(rule.predicate).collect()] == [False, True, False, True, False]

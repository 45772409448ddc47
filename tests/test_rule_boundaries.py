"""Verdicts at the edges of every rule, on rows built here.

All trips are made up for the test. The base trip has vendor 1, 2 passengers, amount 20, pickup 2023-03-01
10:00:00 and dropoff 15 minutes later; each case changes only what it names.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sieve.operators import dedup, scoring
from sieve.plans import trips as T

BASE = dict(
    vendor_id=1,
    passenger_count=2.0,
    total_amount=20.0,
    pickup_ts=dt.datetime(2023, 3, 1, 10, 0, 0),
    dropoff_ts=dt.datetime(2023, 3, 1, 10, 15, 0),
)

# (case, changes, expected failed rules)
CASES = [
    (1, {}, []),
    (2, {"vendor_id": None}, []),
    (3, {"vendor_id": 5}, ["vendor_id_valid"]),
    (4, {"passenger_count": None}, ["passenger_count_not_null"]),
    (5, {"passenger_count": 0.0}, ["passenger_count_in_range"]),
    (6, {"passenger_count": 6.0}, []),
    (7, {"passenger_count": 7.0}, ["passenger_count_in_range"]),
    (8, {"passenger_count": 1.5}, []),
    (9, {"total_amount": None}, ["total_amount_not_null"]),
    (10, {"total_amount": 0.0}, ["total_amount_positive"]),
    (11, {"total_amount": 1000.0}, []),
    (12, {"total_amount": 1000.01}, ["total_amount_within_cap"]),
    (13, {"total_amount": float("nan")}, ["total_amount_within_cap"]),
    (14, {"pickup_ts": None}, ["pickup_not_null"]),
    (15, {"dropoff_ts": None}, ["dropoff_not_null"]),
    (16, {"dropoff_ts": dt.datetime(2023, 3, 1, 10, 0, 0)}, ["dropoff_after_pickup", "trip_duration_within_24h"]),
    (17, {"dropoff_ts": dt.datetime(2023, 3, 1, 10, 0, 0, 500000)}, ["trip_duration_within_24h"]),
    (
        18,
        {"pickup_ts": dt.datetime(2023, 3, 1, 10, 0, 0, 900000), "dropoff_ts": dt.datetime(2023, 3, 1, 10, 0, 1, 100000)},
        [],
    ),
    (19, {"dropoff_ts": dt.datetime(2023, 3, 2, 10, 0, 0)}, []),
    (20, {"dropoff_ts": dt.datetime(2023, 3, 2, 10, 0, 1)}, ["trip_duration_within_24h"]),
    (21, {"pickup_ts": dt.datetime(2023, 1, 1), "dropoff_ts": dt.datetime(2023, 1, 1, 0, 15)}, []),
    (22, {"pickup_ts": dt.datetime(2023, 5, 31, 23, 59, 59), "dropoff_ts": dt.datetime(2023, 6, 1, 0, 15)}, []),
    (23, {"pickup_ts": dt.datetime(2023, 6, 1), "dropoff_ts": dt.datetime(2023, 6, 1, 0, 15)}, ["pickup_within_period"]),
    (
        24,
        {"vendor_id": 5, "passenger_count": 0.0, "total_amount": -5.0},
        ["total_amount_positive", "passenger_count_in_range", "vendor_id_valid"],
    ),
    (
        25,
        {k: None for k in BASE},
        ["pickup_not_null", "dropoff_not_null", "total_amount_not_null", "passenger_count_not_null"],
    ),
    (26, {}, []),
    (27, {"passenger_count": 0.0}, ["passenger_count_in_range"]),
]

SCHEMA = (
    "case int, vendor_id long, passenger_count double, total_amount double, pickup_ts timestamp_ntz, "
    "dropoff_ts timestamp_ntz, _source_file string"
)


@pytest.fixture(scope="module")
def flagged(spark):
    rows = []
    for case, change, _ in CASES:
        row = {**BASE, **change}
        rows.append((case, row["vendor_id"], row["passenger_count"], row["total_amount"], row["pickup_ts"],
                     row["dropoff_ts"], "made_up.parquet"))
    raw = spark.createDataFrame(rows, SCHEMA)
    # Zone-less wall-clock values become timestamps in the session zone, as on ingest.
    bronze = raw.withColumns(
        {
            "pickup_ts": F.col("pickup_ts").cast("timestamp"),
            "dropoff_ts": F.col("dropoff_ts").cast("timestamp"),
            "_ingestion_ts": F.current_timestamp(),
        }
    )
    return T.flagged(bronze).cache()


def test_each_case_fails_exactly_its_rules(flagged):
    got = {r.case: list(r.dq_failed_rules) for r in flagged.select("case", "dq_failed_rules").collect()}
    for case, _, expected in CASES:
        assert got[case] == expected, f"case {case}"


def test_validity_matches_reasons(flagged):
    for r in flagged.select("dq_failed_rules", "is_valid").collect():
        assert r.is_valid == (len(r.dq_failed_rules) == 0)


def test_null_vendor_is_valid_and_not_counted(flagged):
    row = flagged.filter("case = 2").select("pass__vendor_id_valid", "is_valid").first()
    assert row.pass__vendor_id_valid is None
    assert row.is_valid is True


def test_quarantine_dedup_and_reconciliation(flagged):
    quarantined = T.quarantine(flagged).count()
    report = dedup.duplicate_report(T.valid(flagged), T.DEDUP_KEYS).first()
    silver = T.silver(flagged).count()
    assert quarantined == 17
    assert report.n_removed == 1
    assert silver == 9
    assert len(CASES) - quarantined - report.n_removed == silver


def test_both_copies_of_a_bad_row_stay_in_quarantine(flagged):
    zero_passengers = T.quarantine(flagged).filter("passenger_count = 0 AND vendor_id = 1").count()
    assert zero_passengers == 2


def test_scorecard_counts_nulls_as_passes(flagged):
    card = {r.rule: r.failed_records for r in scoring.scorecard(flagged, T.trip_rules()).collect()}
    assert card["vendor_id_valid"] == 2
    assert card["trip_duration_within_24h"] == 3
    assert card["dropoff_after_pickup"] == 1
    assert card["total_amount_within_cap"] == 2


def test_whole_second_duration(flagged):
    row = flagged.filter("case = 18").select("_trip_duration_sec").first()
    assert row._trip_duration_sec == 1
    half = flagged.filter("case = 17").select("_trip_duration_sec").first()
    assert half._trip_duration_sec == 0

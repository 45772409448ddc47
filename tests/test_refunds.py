"""Refunds against trips matched one by one."""

from __future__ import annotations

from datetime import datetime

from sieve.plans.refunds import settle_refunds

SCHEMA = "vendor_id bigint, passenger_count double, total_amount double, pickup_ts timestamp, dropoff_ts timestamp"


def trip(amount: float, minute: int = 0, passengers: float | None = 1.0, month: int = 1) -> tuple:
    return 1, passengers, amount, datetime(2023, month, 5, 10, minute), datetime(2023, month, 5, 11)


def test_refunds_pay_back_equal_trips_only(spark):
    gold = [trip(10.0), trip(20.0, 1), trip(30.0, 2, None), trip(40.0, 3), trip(5.0, month=2)]
    refunds = [trip(-10.0), trip(-10.0), trip(-30.0, 2, None), trip(-41.0, 3), trip(-20.0, 1, 2.0), trip(-7.0, month=3)]
    no_pickup = (1, 1.0, -3.0, None, None)
    bronze = spark.createDataFrame([*gold, *refunds, no_pickup], SCHEMA)
    rows = [tuple(r)[1:] for r in settle_refunds(bronze, spark.createDataFrame(gold, SCHEMA)).collect()]
    assert rows == [(0, 0, 1, 0.0, 0.0), (4, 2, 2, 100.0, 60.0), (1, 0, 0, 5.0, 5.0), (0, 0, 1, 0.0, 0.0)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert settle_refunds(empty, empty).count() == 0

"""Generated trips: Spark verdicts equal a plain Python evaluation of the rules.

Values are drawn around every boundary (NULL, NaN, zero, the caps, the period
ends, whole and fractional seconds), and copies are drawn on purpose so that
deduplication is exercised as well.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sieve.plans import trips as T

START = dt.datetime(2023, 1, 1)
END = dt.datetime(2023, 6, 1)

vendors = st.sampled_from([None, 0, 1, 2, 5, 6, 7, 8])
passengers = st.sampled_from([None, math.nan, 0.0, 0.5, 1.0, 1.5, 6.0, 6.5, 7.0])
amounts = st.sampled_from([None, math.nan, -5.0, 0.0, 0.01, 999.99, 1000.0, 1000.01, 5000.0])
pickups = st.one_of(
    st.none(),
    st.sampled_from([START, END, END - dt.timedelta(microseconds=1), START - dt.timedelta(seconds=1)]),
    st.datetimes(min_value=dt.datetime(2022, 12, 25), max_value=dt.datetime(2023, 6, 5)),
)
gaps = st.sampled_from([None, -300.0, 0.0, 0.5, 1.0, 86399.0, 86400.0, 86400.5, 86401.0, 90000.0])
trip = st.tuples(vendors, passengers, amounts, pickups, gaps)


def _secs(t: dt.datetime) -> int:
    return calendar.timegm(t.utctimetuple())


def expected_failures(vendor, count, amount, pickup, dropoff) -> list[str]:
    """The rules a row fails, evaluated one by one in plain Python."""
    out = []
    if pickup is None:
        out.append("pickup_not_null")
    if dropoff is None:
        out.append("dropoff_not_null")
    if amount is None:
        out.append("total_amount_not_null")
    if count is None:
        out.append("passenger_count_not_null")
    if amount is not None and not math.isnan(amount) and amount <= 0:
        out.append("total_amount_positive")
    if amount is not None and (math.isnan(amount) or amount > 1000.0):
        out.append("total_amount_within_cap")
    if count is not None and (math.isnan(count) or count < 1 or count > 6):
        out.append("passenger_count_in_range")
    if pickup is not None and dropoff is not None:
        if not dropoff > pickup:
            out.append("dropoff_after_pickup")
        duration = _secs(dropoff) - _secs(pickup)
        if not (0 < duration <= 86400):
            out.append("trip_duration_within_24h")
    if pickup is not None and not (START <= pickup < END):
        out.append("pickup_within_period")
    if vendor is not None and vendor not in (1, 2, 6, 7):
        out.append("vendor_id_valid")
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=40), st.integers(min_value=0, max_value=5))
def test_verdicts_and_dedup_match_plain_python(spark, rows, copies):
    trips = []
    for vendor, count, amount, pickup, gap in rows:
        dropoff = None if pickup is None or gap is None else pickup + dt.timedelta(seconds=gap)
        trips.append((vendor, count, amount, pickup, dropoff))
    trips += trips[:copies]
    raw = spark.createDataFrame(
        [(i, *t) for i, t in enumerate(trips)],
        "i long, vendor_id long, passenger_count double, total_amount double, pickup_ts timestamp_ntz, "
        "dropoff_ts timestamp_ntz",
    )
    bronze = raw.withColumns(
        {
            "pickup_ts": F.col("pickup_ts").cast("timestamp"),
            "dropoff_ts": F.col("dropoff_ts").cast("timestamp"),
            "_source_file": F.lit("generated.parquet"),
            "_ingestion_ts": F.current_timestamp(),
        }
    )
    flagged = T.flagged(bronze)
    got = {r.i: list(r.dq_failed_rules) for r in flagged.select("i", "dq_failed_rules").collect()}
    for i, t in enumerate(trips):
        assert got[i] == expected_failures(*t), (t, got[i])

    def key(t):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t)

    valid_keys = {key(t) for t in trips if not expected_failures(*t)}
    assert T.silver(flagged).count() == len(valid_keys)

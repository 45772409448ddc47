"""Empty input, rounding, division by zero and daylight saving.

Every trip here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sieve.functions.timecols import epoch_duration
from sieve.operators import scoring
from sieve.plans import trip_reports as TR
from sieve.plans import trips as T

BRONZE_SCHEMA = (
    "vendor_id long, passenger_count double, total_amount double, pickup_ts timestamp, dropoff_ts timestamp, "
    "_source_file string, _ingestion_ts timestamp"
)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_empty_input_gives_eleven_zero_rows(spark):
    flagged = T.flagged(_bronze(spark, []))
    card = scoring.scorecard(flagged, T.trip_rules()).collect()
    assert [r.rule for r in card] == T.RULE_NAMES
    assert all(r.failed_records == 0 and r.total_records == 0 and r.failed_pct is None for r in card)
    wide = scoring.rule_failure_counts(flagged, T.trip_rules()).collect()
    assert len(wide) == 1 and all(v == 0 for v in wide[0])


def test_one_failure_in_128_rounds_half_up(spark):
    ok = (1, 2.0, 20.0, dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 1, 10, 15), "f", None)
    bad = (9, 2.0, 20.0, dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 1, 10, 15), "f", None)
    flagged = T.flagged(_bronze(spark, [ok] * 127 + [bad]))
    card = {r.rule: r.failed_pct for r in scoring.scorecard(flagged, T.trip_rules()).collect()}
    assert card["vendor_id_valid"] == 0.7813


def test_zero_raw_average_gives_null_change(spark):
    rows = [
        (1, 2.0, 20.0, dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 1, 10, 15), "f", None),
        (1, 2.0, -20.0, dt.datetime(2023, 3, 1, 11), dt.datetime(2023, 3, 1, 11, 15), "f", None),
    ]
    bronze = _bronze(spark, rows)
    gold = T.gold(T.silver(T.flagged(bronze)))
    row = TR.compare_monthly_amount_of(bronze, gold).first()
    assert row.avg_raw == 0.0 and row.avg_trusted == 20.0 and row.delta_pct is None


def test_daylight_saving_night_lasts_eighty_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10))], "a timestamp_ntz, b timestamp_ntz"
    )
    secs = df.select(epoch_duration(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("s")).first().s
    assert secs == 80 * 60


def test_nan_amount_fails_only_the_cap(spark):
    rows = [(1, 2.0, float("nan"), dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 1, 10, 15), "f", None)]
    flagged = T.flagged(_bronze(spark, rows))
    assert list(flagged.first().dq_failed_rules) == ["total_amount_within_cap"]
    raw = TR.monthly_raw_of(_bronze(spark, rows)).first()
    assert raw.avg_raw != raw.avg_raw

"""Time features, grouped metrics and raw-versus-trusted comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions.timecols import epoch_duration, hour_of, minutes, month_start
from sieve.operators.scoring import percent
from sieve.session import timestamp_literal


def add_duration(df: DataFrame, start: str, end: str, name: str = "_trip_duration_sec") -> DataFrame:
    """Signed whole-second duration from ``start`` to ``end``."""
    return df.withColumn(name, epoch_duration(start, end))


def time_features(df: DataFrame, ts: str, end: str) -> DataFrame:
    """Month bucket, hour of day and duration in minutes (2 decimals)."""
    return df.withColumns(
        {
            "pickup_month": month_start(ts),
            "pickup_hour": hour_of(ts),
            "trip_duration_min": minutes(epoch_duration(ts, end), 2),
        }
    )


def filter_period(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows with ``ts`` in [start, end); the range reaches the Parquet scan."""
    c = F.col(ts)
    return df.filter((c >= timestamp_literal(start)) & (c < timestamp_literal(end)))


def filter_month(df: DataFrame, month_col: str, month: str) -> DataFrame:
    """Rows of one month bucket, given as its first instant."""
    return df.filter(F.col(month_col) == timestamp_literal(month))


def grouped_mean(
    df: DataFrame, key: Column, value: str, digits: int, mean_name: str, count_name: str | None = None
) -> DataFrame:
    """Mean of non-NULL ``value`` per key rounded half up, and the row count.

    The count includes rows whose value is NULL. A NaN value makes the mean
    NaN.
    """
    aggs = [F.round(F.avg(value), digits).alias(mean_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def grouped_total(
    df: DataFrame, key: Column, value: str, digits: int, total_name: str, count_name: str | None = None
) -> DataFrame:
    """Sum of non-NULL ``value`` per key rounded half up, and the row count."""
    aggs = [F.round(F.sum(value), digits).alias(total_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def compare(
    trusted: DataFrame,
    raw: DataFrame,
    key: str,
    trusted_metric: str,
    raw_metric: str,
    columns: Sequence[str],
    delta_digits: int | None = 2,
) -> DataFrame:
    """Trusted metrics left-joined to raw ones on ``key``, ordered by key.

    Keys with no trusted rows are dropped. ``delta_pct`` is the change from
    the raw to the trusted value, both as already rounded, rounded again; it
    is NULL when the raw value is 0 or NULL. Both sides are aggregates with
    one row per key, so the join is between small tables; adaptive execution
    broadcasts whichever side its measured size allows.
    """
    joined = trusted.join(raw, key, "left")
    if delta_digits is not None:
        joined = joined.withColumn(
            "delta_pct",
            percent(F.col(trusted_metric) - F.col(raw_metric), raw_metric, delta_digits),
        )
    return joined.select(*columns).orderBy(key)


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """A report ordered by its keys, ascending (NULL first)."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def preview(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order`` the first ``n`` in that order (a top-n)."""
    return (df.orderBy(*order) if order else df).limit(n)

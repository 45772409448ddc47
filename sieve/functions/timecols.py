"""Time expressions shared by rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_duration(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end`` on whole epoch seconds.

    Each side is floored to its epoch second before subtracting, so 00.9 s to
    01.1 s is one second. NULL when either side is NULL.
    """
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def month_start(ts: Column | str) -> Column:
    """The first instant of the timestamp's month, still a timestamp."""
    return F.date_trunc("month", _col(ts))


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def minutes(seconds: Column | str, digits: int = 2) -> Column:
    """Seconds as minutes, rounded half up."""
    return F.round(_col(seconds) / F.lit(60), digits)

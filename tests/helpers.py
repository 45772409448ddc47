"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def as_list(rows) -> list:
    """Rows as a list of normalised tuples, order kept."""
    return [tuple(norm(v) for v in r) for r in rows]

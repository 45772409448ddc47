"""Profiles of batches as delivered: NULLs, distinct values and ranges per column.

All columns of all batches with the same physical schema are profiled in one scan.
Distinct values and percentiles come from sketches (HyperLogLog and quantile
summaries), which every task builds for its own rows and Spark merges, so a batch is
never sorted or gathered and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.operators.conform import SOURCE_FILE, file_name_column
from sieve.sources.batches import base_name, scan_batches

# 2 to this many registers estimate distinct counts, with a standard error near 1%.
DISTINCT_REGISTERS = 13
# Percentiles may be off by one rank in this many.
RANK_ACCURACY = 10_000
LARGEST = 1.7976931348623157e308
INFINITY = float("inf")
MEASURES = ["n_null", "n_distinct", "min_value", "max_value", "p50", "p99"]


def as_number(column: Column, kind: T.DataType) -> Column | None:
    """A column's values as doubles, times as epoch seconds; None for other types."""
    if isinstance(kind, T.NumericType):
        return column.cast("double")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.unix_micros(column.cast("timestamp")) / 1_000_000
    return None


def distinct_values(column: Column, kind: T.DataType) -> Column:
    """An estimate of a column's distinct non-NULL values; 0.0 and -0.0 are one."""
    value = column + 0.0 if isinstance(kind, (T.DoubleType, T.FloatType)) else column
    hashed = F.when(column.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_REGISTERS))


def percentiles(number: Column, shares: Sequence[float]) -> Column:
    """Actual values near these percentiles, NaN being larger than every number.

    Quantile summaries need values that compare plainly, so NaN is handed over as
    infinity, and infinity as the largest number.
    """
    plain = F.when(F.isnan(number), INFINITY).when(number == INFINITY, LARGEST).otherwise(number)
    found = F.percentile_approx(plain, list(shares), RANK_ACCURACY)
    return F.transform(
        found, lambda v: F.when(v == INFINITY, float("nan")).when(v == LARGEST, INFINITY).otherwise(v)
    )


def _profile_scan(scan: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Profiles of all columns of batches that share a schema."""
    spark = scan.sparkSession
    source = scan.select(file_name_column().alias(SOURCE_FILE), "*")
    aggregates, entries = [F.count(F.lit(1)).alias("n_rows")], []
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("double")
    for place, field in enumerate(scan.schema.fields):
        column = F.col(f"`{field.name}`")
        number = as_number(column, field.dataType)
        known, distinct, least, most, middle = (f"{name}_{place}" for name in ("known", "distinct", "min", "max", "p"))
        aggregates += [F.count(column).alias(known), distinct_values(column, field.dataType).alias(distinct)]
        ends = [none] * 4
        if number is not None:
            aggregates += [F.min(number).alias(least), F.max(number).alias(most)]
            aggregates.append(percentiles(number, [0.5, 0.99]).alias(middle))
            ends = [F.col(least), F.col(most), F.get(middle, F.lit(0)), F.get(middle, F.lit(1))]
        n_null = F.coalesce(F.col("n_rows") - F.col(known), zero)
        measured = zip([n_null, F.coalesce(distinct, zero), *ends], MEASURES)
        entries.append(F.struct(F.lit(field.name.lower()).alias("column_name"), *[v.alias(m) for v, m in measured]))
    # A batch without rows still has columns to report.
    names = spark.createDataFrame([(name,) for name in batches], f"{SOURCE_FILE} string")
    profiled = names.join(source.groupBy(SOURCE_FILE).agg(*aggregates), SOURCE_FILE, "left")
    return profiled.select(
        SOURCE_FILE, F.coalesce("n_rows", zero).alias("n_rows"), F.inline(F.array(*entries))
    ).select(SOURCE_FILE, "column_name", "n_rows", *MEASURES)


def profile_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per batch and delivered column.

    ``n_rows`` and ``n_null`` are exact, ``n_distinct`` is an estimate. ``min_value``,
    ``max_value``, ``p50`` and ``p99`` are doubles, NULL for text.
    """
    profiles = [_profile_scan(scan, list(map(base_name, members))) for scan, members in scan_batches(spark, paths)]
    return reduce(lambda a, b: a.unionByName(b), profiles)

"""How far the values of numeric columns shift from one batch to the next.

The distance of two batches is the largest difference between their shares of values
up to any point (the Kolmogorov-Smirnov distance), computed exactly. Rows are first
counted per value. Running sums are then taken in two steps, over ranges of values and
within each range, so that no task has to order all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.operators.conform import SOURCE_FILE, file_name_column
from sieve.operators.scoring import percent
from sieve.sources.batches import base_name, file_schemas, scan_batches

RANGES_PER_E_FOLD = 256
SIDES = ["later", "earlier"]


def _range_of(value: Column) -> Column:
    """A number that grows with the value; NaN comes last, after infinity."""
    size = F.when(F.abs(value) == float("inf"), 1e6).otherwise(F.floor(F.log1p(F.abs(value)) * RANGES_PER_E_FOLD))
    return F.when(F.isnan(value), 2e6).otherwise(F.signum(value) * size)


def _numeric_columns(schema: T.StructType) -> dict[str, str]:
    """Delivered names of the numeric columns by their names in lower case."""
    return {f.name.lower(): f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)}


def _value_counts(scan: DataFrame) -> DataFrame:
    """Rows per batch, column and value, NULL being a value of its own."""
    values = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{actual}`").cast("double").alias("value"))
        for name, actual in _numeric_columns(scan.schema).items()
    ]
    cells = scan.select(file_name_column().alias(SOURCE_FILE), F.inline(F.array(*values)))
    return cells.groupBy(SOURCE_FILE, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_drift(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compare each batch with the one before it in ``paths``, column by column.

    One row per later batch and numeric column that both deliver: ``distance`` from 0
    (same shares) to 1 (no overlap), NULL if either has no value, and ``null_change``,
    the change in the percentage of NULLs, NULL if either has no row.
    """
    names = list(map(base_name, paths))
    columns = [set(_numeric_columns(schema)) for schema in file_schemas(spark, paths).values()]
    compared = [
        (later, name) for later, ours, theirs in zip(names[1:], columns[1:], columns) for name in sorted(ours & theirs)
    ]
    wanted = spark.createDataFrame(compared, f"{SOURCE_FILE} string, column_name string")

    # A batch is the later one of its own comparison and the earlier one of the next.
    following = F.create_map(*[F.lit(name) for pair in zip(names, names[1:]) for name in pair])
    zero = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col(SOURCE_FILE).alias("batch"), F.col("n").alias("later"), zero.alias("earlier")),
        F.struct(following[F.col(SOURCE_FILE)].alias("batch"), zero.alias("later"), F.col("n").alias("earlier")),
    )
    counts = reduce(lambda a, b: a.unionByName(b), [_value_counts(scan) for scan, _ in scan_batches(spark, paths)])
    key = ["batch", "column_name"]
    both = (
        counts.select("column_name", "value", F.inline(roles))
        .filter("batch is not null")
        .groupBy(*key, "value")
        .agg(*[F.sum(side).alias(side) for side in SIDES])
        .withColumn("range", _range_of(F.col("value")))
    )
    # Few rows from here on: one per column and range. NULLs are a range of their own.
    ranges = both.groupBy(*key, "range").agg(*[F.sum(side).alias(f"{side}_in_range") for side in SIDES])
    upto, column = Window.partitionBy(*key).orderBy("range"), Window.partitionBy(*key)
    is_null = F.col("range").isNull()

    def known(side: str) -> Column:
        return F.when(is_null, 0).otherwise(F.col(f"{side}_in_range"))

    def null_share(side: str) -> Column:
        nulls = F.sum(F.when(is_null, F.col(f"{side}_in_range")).otherwise(0)).over(column)
        return percent(nulls, F.sum(f"{side}_in_range").over(column), 12)

    before = ranges.select(
        *key,
        F.col("range").alias("same_range"),
        F.round(null_share("later") - null_share("earlier"), 4).alias("null_change"),
        *[(F.sum(known(side)).over(upto) - known(side)).alias(f"{side}_before") for side in SIDES],
        *[F.sum(known(side)).over(column).alias(f"{side}_known") for side in SIDES],
    )
    inside = Window.partitionBy(*key, "range").orderBy("value")
    later, earlier = (
        F.try_divide(F.sum(side).over(inside) + F.col(f"{side}_before"), f"{side}_known") for side in SIDES
    )
    both, before = both.alias("v"), before.alias("r")
    same = [F.col(f"v.{c}") == F.col(f"r.{c}") for c in key] + [F.col("v.range").eqNullSafe(F.col("r.same_range"))]
    placed = both.join(before, reduce(and_, same)).select("v.*", *[f"r.{c}" for c in before.columns if c not in key])
    apart = placed.select(*key, "null_change", F.when(~is_null, F.abs(later - earlier)).alias("apart"))
    measured = (
        apart.groupBy(*key)
        .agg(F.round(F.max("apart"), 6).alias("distance"), F.max("null_change").alias("null_change"))
        .withColumnRenamed("batch", SOURCE_FILE)
    )
    return wanted.join(measured, [SOURCE_FILE, "column_name"], "left").select(
        SOURCE_FILE, "column_name", "distance", "null_change"
    )

"""Deduplication and duplicate reports over a key of columns.

NULLs compare equal in grouping, so two rows with NULL in the same key
column are duplicates. Every operator here is a hash aggregation: each task
combines its own copies before the exchange, so a key repeated millions of
times (or a hot value such as one vendor) moves one row per task, and no
group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``.

    When every other column derives from the keys, the result is the same
    whichever copy survives. Otherwise pick the survivor explicitly before
    calling this.
    """
    return df.dropDuplicates(list(keys))


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows before and after deduplication and the number removed."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_before"),
        F.count(F.lit(1)).alias("n_after"),
    ).withColumn("n_removed", F.col("n_before") - F.col("n_after"))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key values that occur more than once, with their number of copies."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def cross_source_duplicates(df: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """Key values delivered by at least two distinct sources.

    ``collect_set`` is combined on each task before the exchange, and a set
    holds at most one entry per source, so its size is bounded by the number
    of sources, not by the number of rows in a group.
    """
    return (
        df.groupBy(*keys)
        .agg(F.collect_set(source).alias("files"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_files", F.size("files").cast("int"))
        .filter(F.col("n_files") >= 2)
        .select(*keys, "n_files", F.array_sort("files").alias("files"), "n_rows")
    )


def approx_distinct(df: DataFrame, group: str, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``keys`` per ``group`` with HyperLogLog++ sketches.

    No exact deduplication and no shuffle of rows: each task builds a
    fixed-size sketch per group and only sketches are exchanged. With
    ``rsd=0.01`` the relative standard error is about 1%.
    """
    return df.groupBy(group).agg(
        F.approx_count_distinct(F.struct(*keys), rsd=rsd).alias("approx_trips")
    )

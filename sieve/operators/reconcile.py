"""Row counts of layers and the balance between them.

Each count is a global aggregation of its own layer (partial counts on every
task, one tiny exchange). The one-row counts are stacked and folded into a
single row with a conditional sum, so no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layer_counts(layers: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named layer with its row count, copies included."""
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("layer"), "n") for name, df in layers]
    return reduce(lambda a, b: a.unionByName(b), counts)


def fold_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn (layer, n) rows into one row with a column per layer name."""
    return counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("n"))), F.lit(0)).cast("long").alias(name) for name in names]
    )


def reconcile(
    ingested: DataFrame, quarantined: DataFrame, duplicates_removed: DataFrame, clean: DataFrame
) -> DataFrame:
    """Check ingested - quarantined - removed duplicates = clean.

    ``duplicates_removed`` is a one-row report with an ``n_removed`` column;
    the other three inputs are layers whose rows are counted.
    """
    counted = layer_counts([("n_ingested", ingested), ("n_quarantined", quarantined), ("n_clean", clean)])
    removed = duplicates_removed.select(F.lit("n_duplicates").alias("layer"), F.col("n_removed").alias("n"))
    names = ["n_ingested", "n_quarantined", "n_duplicates", "n_clean"]
    return fold_counts(counted.unionByName(removed), names).withColumn(
        "balanced",
        (F.col("n_ingested") - F.col("n_quarantined") - F.col("n_duplicates")) == F.col("n_clean"),
    )

"""The quality history: stamped scorecards, ordered reads and trends."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import timestamp_literal

HISTORY_COLUMNS = ["rule", "dimension", "failed_records", "total_records", "failed_pct", "run_ts"]


def stamp_run(card: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Add the run time, one value for every row of the scorecard."""
    return card.withColumn("run_ts", timestamp_literal(run_ts))


def history_order() -> list:
    """Newest run first, worst rule first, then rule name.

    Rows tied on those keys are ordered by the remaining columns, so the
    numbering is the same on every run; identical rows stay adjacent.
    """
    return [
        F.desc("run_ts"),
        F.desc_nulls_last("failed_pct"),
        F.asc("rule"),
        F.asc_nulls_first("dimension"),
        F.asc_nulls_first("failed_records"),
        F.asc_nulls_first("total_records"),
    ]


def quality_history(history: DataFrame) -> DataFrame:
    """History rows newest run first, then worst rule first, numbered.

    The history holds one row per rule per run, so it stays small however
    large the data; numbering it with a single ordered window is cheap.
    """
    order = Window.orderBy(*history_order())
    return (
        history.withColumn("position", F.row_number().over(order).cast("long"))
        .select("position", "run_ts", "rule", "dimension", "failed_records", "total_records", "failed_pct")
        .orderBy("position")
    )


def quality_trend(card: DataFrame, history: DataFrame, digits: int = 4) -> DataFrame:
    """Each rule's failure percentage against its latest earlier run.

    The latest run per rule is found with a grouped max over (run_ts,
    failed_pct); repeated identical rows of a run therefore count once.
    """
    latest = history.groupBy("rule").agg(
        F.max(F.struct("run_ts", "failed_pct")).alias("prev")
    ).select("rule", F.col("prev.run_ts").alias("prev_run_ts"), F.col("prev.failed_pct").alias("prev_failed_pct"))
    return (
        card.select("rule", "failed_pct")
        .join(latest, "rule", "left")
        .withColumn("change_pct", F.round(F.col("failed_pct") - F.col("prev_failed_pct"), digits))
        .select("rule", "failed_pct", "prev_run_ts", "prev_failed_pct", "change_pct")
        .orderBy("rule")
    )


def history_runs(history: DataFrame) -> DataFrame:
    """One row per run of the history: its size, rules and worst rule.

    n_rows counts every row (a run appended twice shows twice its rules),
    n_rules the distinct rules, total_records the rows the run evaluated, and
    worst_rule the rule with the highest failure percentage (ties by name,
    NULL when no percentage is known). The history is small, so the worst
    rule is taken with a window per run.
    """
    order = Window.partitionBy("run_ts").orderBy(F.desc_nulls_last("failed_pct"), F.asc("rule"))
    worst = (
        history.filter(F.col("failed_pct").isNotNull())
        .withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") == 1)
        .select("run_ts", F.col("rule").alias("worst_rule"), F.col("failed_pct").alias("worst_failed_pct"))
    )
    runs = history.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rule").alias("n_rules"),
        F.max("total_records").alias("total_records"),
    )
    return (
        runs.join(worst, "run_ts", "left")
        .select("run_ts", "n_rows", "n_rules", "total_records", "worst_rule", "worst_failed_pct")
        .orderBy("run_ts")
    )

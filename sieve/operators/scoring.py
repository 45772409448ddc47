"""Count rule failures and build quality scorecards.

All rules are counted in one aggregation (one scan, partial aggregation on
every task, a single small exchange), then the wide row is turned into one
row per rule with ``inline`` over literal structs. Rule names and dimensions
are literals in that expression, so no join with a rule table is needed.
A grouped variant does the same per source file or per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.rules import Rule, failed
from sieve.operators.flagging import FAILED_RULES, IS_VALID

ANY_FAILURE = "any_failure"
TOTAL = "total_records"
SCORECARD_COLUMNS = ["rule", "dimension", "failed_records", "total_records", "failed_pct"]


def percent(part: Column | str, whole: Column | str, digits: int) -> Column:
    """100 x part / whole rounded half up; NULL when ``whole`` is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(part * F.lit(100.0), whole), digits)


def count_columns(rules: Sequence[Rule]) -> list[Column]:
    """One aggregate per rule, named by the rule: rows whose verdict is FALSE."""
    return [F.count_if(failed(r.flag)).alias(r.name) for r in rules]


def rule_failure_counts(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One wide row: failures per rule, rows failing any rule, all rows.

    Counts are zero, never NULL, on empty input.
    """
    return flagged.agg(
        *count_columns(rules),
        F.count_if(~F.col(IS_VALID)).alias(ANY_FAILURE),
        F.count(F.lit(1)).alias(TOTAL),
    )


def any_failure_rate(flagged: DataFrame, digits: int = 2) -> DataFrame:
    """Rows failing at least one rule, all rows, and the failing share."""
    return flagged.agg(
        F.count_if(~F.col(IS_VALID)).alias("failed_records"), F.count(F.lit(1)).alias(TOTAL)
    ).withColumn("failed_pct", percent("failed_records", TOTAL, digits))


def _unpivot(wide: DataFrame, rules: Sequence[Rule], keys: Sequence[str], digits: int) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.dimension).alias("dimension"),
                F.col(f"`{r.name}`").alias("failed_records"),
            )
            for r in rules
        ]
    )
    return (
        wide.select(*keys, TOTAL, F.inline(entries))
        .select(*keys, "rule", "dimension", "failed_records", TOTAL)
        .withColumn("failed_pct", percent("failed_records", TOTAL, digits))
    )


def failure_counts(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One wide row: failures per rule (a column per rule) and all rows."""
    return flagged.agg(*count_columns(rules), F.count(F.lit(1)).alias(TOTAL))


def scorecard_from_counts(wide: DataFrame, rules: Sequence[Rule], digits: int = 4) -> DataFrame:
    """Turn the wide row of ``failure_counts`` into one row per rule."""
    return _unpivot(wide, rules, [], digits)


def scorecard(flagged: DataFrame, rules: Sequence[Rule], digits: int = 4) -> DataFrame:
    """One row per rule: dimension, failed rows, evaluated rows, failure percentage.

    Every rule appears, with zero counts if nothing failed. The percentage is
    of all evaluated rows and is NULL when there are none.
    """
    return scorecard_from_counts(failure_counts(flagged, rules), rules, digits)


def scorecard_by(
    flagged: DataFrame, rules: Sequence[Rule], keys: Sequence[str], digits: int | None = 4
) -> DataFrame:
    """Failures per rule per group of ``keys``, every rule in every group.

    Columns are the keys, rule, failed_records, total_records and, unless
    ``digits`` is None, failed_pct.

    Grouping aggregates partially on each task before the exchange, so a hot
    group (one file or month holding most rows) costs one row per task.
    """
    wide = flagged.groupBy(*keys).agg(*count_columns(rules), F.count(F.lit(1)).alias(TOTAL))
    out = _unpivot(wide, rules, keys, digits if digits is not None else 4).drop("dimension")
    return out if digits is not None else out.drop("failed_pct")


def reason_combinations(quarantined: DataFrame, digits: int = 2) -> DataFrame:
    """Quarantined rows per distinct list of failed rules, with their share.

    The share's denominator is a window over the grouped result, which has
    at most one row per combination of rules, never per data row.
    """
    grouped = (
        quarantined.groupBy(F.concat_ws(",", FAILED_RULES).alias("reasons"))
        .agg(F.first(F.size(FAILED_RULES)).alias("n_rules"), F.count(F.lit(1)).alias("n_rows"))
    )
    everything = Window.partitionBy()
    return (
        grouped.withColumn("share_pct", percent("n_rows", F.sum("n_rows").over(everything), digits))
        .select("reasons", F.col("n_rules").cast("int").alias("n_rules"), "n_rows", "share_pct")
        .orderBy(F.desc("n_rows"), F.asc("reasons"))
    )


def worst_rules(card: DataFrame) -> DataFrame:
    """Rules ranked by failure percentage, worst first, ties by name."""
    order = Window.orderBy(F.desc_nulls_last("failed_pct"), F.asc("rule"))
    return (
        card.select("rule", "failed_pct")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "rule", "failed_pct")
        .orderBy("rank")
    )

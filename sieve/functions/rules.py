"""Declarative quality rules.

A rule is a name, a quality dimension and a boolean ``Column`` that is TRUE
for a good row. The verdict follows SQL's three-valued logic: a row *fails*
a rule only when the predicate is FALSE. A NULL verdict (for example a NULL
vendor tested for membership) is a pass, so such rows are neither counted
nor quarantined. ``failed`` is the one definition of failure that every
operator reuses.

Builders return ``Rule`` objects; thresholds are arguments. Predicates are
plain Spark expressions, so all rules of a table are evaluated in one fused
projection with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.timecols import epoch_duration
from sieve.session import timestamp_literal

FLAG_PREFIX = "pass__"


@dataclass(frozen=True)
class Rule:
    """One quality rule: ``predicate`` is TRUE for a row that passes."""

    name: str
    dimension: str
    predicate: Column

    @property
    def flag(self) -> str:
        """Name of the column that holds this rule's verdict."""
        return f"{FLAG_PREFIX}{self.name}"


def failed(flag: Column | str) -> Column:
    """TRUE exactly when a verdict is FALSE; NULL verdicts are passes."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return flag == F.lit(False)


def passes(flag: Column | str) -> Column:
    """TRUE unless a verdict is FALSE; never NULL."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(flag, F.lit(True))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def custom_rule(name: str, dimension: str, predicate: Column | str) -> Rule:
    """A user's own rule from a boolean ``Column`` or a SQL expression."""
    if isinstance(predicate, str):
        predicate = F.expr(predicate)
    return Rule(name, dimension, predicate)


def not_null(name: str, column: Column | str, dimension: str = "completeness") -> Rule:
    """The column holds a value. NaN is a value, not NULL."""
    return Rule(name, dimension, _col(column).isNotNull())


def greater_than(name: str, column: Column | str, bound: float, dimension: str = "validity") -> Rule:
    """Strictly above ``bound``. NaN sorts above every number and passes."""
    return Rule(name, dimension, _col(column) > F.lit(bound))


def at_most(name: str, column: Column | str, cap: float, dimension: str = "accuracy") -> Rule:
    """At or below ``cap``. NaN sorts above every number and fails."""
    return Rule(name, dimension, _col(column) <= F.lit(cap))


def in_range(name: str, column: Column | str, low: float, high: float, dimension: str = "validity") -> Rule:
    """Between ``low`` and ``high``, both ends included."""
    return Rule(name, dimension, _col(column).between(F.lit(low), F.lit(high)))


def after(name: str, later: Column | str, earlier: Column | str, dimension: str = "consistency") -> Rule:
    """``later`` is strictly after ``earlier``."""
    return Rule(name, dimension, _col(later) > _col(earlier))


def duration_within(
    name: str,
    start: Column | str,
    end: Column | str,
    hours: float,
    dimension: str = "validity",
    seconds: Column | str | None = None,
) -> Rule:
    """Whole-second duration from ``start`` to ``end`` in (0, hours * 3600].

    Durations subtract whole epoch seconds, so 00.9 s to 01.1 s lasts one
    second. Pass ``seconds`` to reuse an already derived duration column.
    """
    secs = _col(seconds) if seconds is not None else epoch_duration(start, end)
    return Rule(name, dimension, (secs > F.lit(0)) & (secs <= F.lit(int(hours * 3600))))


def in_period(name: str, column: Column | str, start: str, end: str, dimension: str = "timeliness") -> Rule:
    """In the half-open range [start, end) of wall-clock timestamps."""
    c = _col(column)
    return Rule(name, dimension, (c >= timestamp_literal(start)) & (c < timestamp_literal(end)))


def one_of(name: str, column: Column | str, values: Iterable, dimension: str = "validity") -> Rule:
    """Equal to one of ``values``; case and spaces of strings count."""
    return Rule(name, dimension, _col(column).isin(list(values)))


def check_rules(rules: Sequence[Rule]) -> None:
    """Reject an empty rule list or repeated rule names."""
    names = [r.name for r in rules]
    if not names:
        raise ValueError("a rule set needs at least one rule")
    if len(set(names)) != len(names):
        raise ValueError(f"rule names repeat: {names}")


RULE_TABLE_SCHEMA = T.StructType(
    [T.StructField("rule", T.StringType(), False), T.StructField("dimension", T.StringType(), False)]
)


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The rule metadata as a small table of (rule, dimension), in list order."""
    return spark.createDataFrame([(r.name, r.dimension) for r in rules], RULE_TABLE_SCHEMA)


def rule_coverage(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """How many rules each quality dimension has."""
    return (
        rule_table(spark, rules)
        .groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("n_rules"))
        .orderBy("dimension")
    )

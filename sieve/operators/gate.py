"""The quality gate on any table: verdicts, quarantine, clean rows, scorecard.

``gate`` applies a rule list to a DataFrame and returns the lazy pieces a
caller stores or reports on. Clean rows are deduplicated on ``keys`` (all
columns when none are given), after validation, so every copy of a bad row
stays in quarantine while only good copies are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.rules import Rule
from sieve.operators import scoring
from sieve.operators.flagging import FAILED_RULES, IS_VALID, evaluate


@dataclass(frozen=True)
class GateResult:
    """Lazy outputs of one gate over one input."""

    flagged: DataFrame
    quarantine: DataFrame
    clean: DataFrame
    scorecard: DataFrame


def gate(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] | None = None, order: Sequence[str] = ()) -> GateResult:
    """Check ``df`` against ``rules`` and split it.

    ``quarantine`` holds the input columns of every failing row plus its
    failed rules; ``clean`` holds the input columns of rows failing no rule,
    one per distinct ``keys``: of rows that share their keys but differ in other
    columns the smallest stays, comparing the columns of ``order`` first (all of
    them must be orderable), so the result does not depend on the input's order.
    The scorecard counts every rule in one pass.
    """
    columns = df.columns
    flagged = evaluate(df, rules)
    quarantine = flagged.filter(~F.col(IS_VALID)).select(*columns, FAILED_RULES)
    valid = flagged.filter(F.col(IS_VALID)).select(*columns)
    if keys and set(keys) != set(columns):
        ranked = F.struct(*(F.col(c) for c in dict.fromkeys([*order, *columns])))
        clean = valid.groupBy(*keys).agg(F.min(ranked).alias("_first")).select(*(F.col(f"_first.{c}") for c in columns))
    else:
        clean = valid.distinct()
    return GateResult(flagged, quarantine, clean, scorecard=scoring.scorecard(flagged, rules))

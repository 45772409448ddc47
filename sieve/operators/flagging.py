"""Evaluate rules into row verdicts and split rows into valid and quarantined.

All rules are added in one ``withColumns`` projection so that the plan has a
single project node and the predicates share one pass over the rows. The
validity flag is derived from the verdicts directly (NULL counts as a pass)
rather than from the list of reasons, so that consumers of valid rows never
compute the list at all and the filter stays inside whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions.rules import Rule, check_rules, failed, passes

FAILED_RULES = "dq_failed_rules"
IS_VALID = "is_valid"


def flag_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one nullable ``pass__<rule>`` verdict column per rule."""
    check_rules(rules)
    return df.withColumns({r.flag: r.predicate for r in rules})


def failed_rules_column(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules in list order; empty when none failed."""
    empty = F.array().cast("array<string>")
    parts = [F.when(failed(r.flag), F.array(F.lit(r.name))).otherwise(empty) for r in rules]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def validity_column(rules: Sequence[Rule]) -> Column:
    """TRUE when no verdict is FALSE; never NULL."""
    cond = passes(rules[0].flag)
    for r in rules[1:]:
        cond = cond & passes(r.flag)
    return cond


def failed_rules(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_failed_rules``, the failed rule names in declaration order."""
    return flagged.withColumn(FAILED_RULES, failed_rules_column(rules))


def row_validity(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_valid``, true exactly when no rule failed."""
    return flagged.withColumn(IS_VALID, validity_column(rules))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Verdicts, reasons and validity for every row, copies kept."""
    flagged = flag_rules(df, rules)
    return flagged.withColumns(
        {FAILED_RULES: failed_rules_column(rules), IS_VALID: validity_column(rules)}
    )


def quarantine(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that failed at least one rule, with their reasons and ``columns``.

    Every copy of a repeated bad row is kept. Rows whose only verdicts are
    NULL are valid and are not quarantined.
    """
    return flagged.filter(~F.col(IS_VALID)).select(*columns)


def valid_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that failed no rule, projected to ``columns``."""
    return flagged.filter(F.col(IS_VALID)).select(*columns)


def rule_failures(flagged: DataFrame, rule: Rule, columns: Sequence[str]) -> DataFrame:
    """Rows whose verdict for one rule is FALSE; copies each appear."""
    return flagged.filter(failed(rule.flag)).select(*columns)


def failing_rows(df: DataFrame, rule: Rule, columns: Sequence[str]) -> DataFrame:
    """Rows whose predicate is FALSE, evaluated without the other rules.

    Filtering on the predicate alone lets Catalyst push it into the Parquet
    scan where it can (for example a NULL test or a range on a timestamp).
    """
    return df.filter(failed(rule.predicate)).select(*columns)

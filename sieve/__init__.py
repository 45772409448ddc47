"""sieve: a rule-driven data-quality engine on Spark DataFrames.

Batches whose schemas drift are conformed into one bronze table with row
lineage, every row is checked against declarative rules, failures are
quarantined with their reasons, valid rows are deduplicated into silver,
quality scorecards are kept as an append-only history, and the consumer
layer (gold plus a SQL view) feeds raw-versus-trusted comparisons.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and fuses the rule evaluation into whole-stage code.
"""

from sieve.functions.rules import Rule, custom_rule

__all__ = ["Rule", "custom_rule"]

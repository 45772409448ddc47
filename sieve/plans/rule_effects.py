"""What each quality rule alone does to the trusted monthly average amount.

Withdrawing one rule lets in the trips that fail it and no other. So a trip that
fails a single rule counts for that rule only, and a trip that fails none counts for
every rule: one grouping of the distinct trips gives all answers, without running the
gate once per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.rules import Rule
from sieve.functions.timecols import month_start
from sieve.operators.flagging import FAILED_RULES
from sieve.operators.scoring import percent
from sieve.plans import trips as T
from sieve.session import prepare_session


def rule_effects(flagged: DataFrame, rules: Sequence[Rule], value: str = "total_amount") -> DataFrame:
    """Mean of ``value`` per pickup month with all rules, and without each single one.

    Months without any trusted trip are left out. Means are rounded half up to 2
    decimals, NULL values are ignored and a NaN makes its mean NaN; ``delta_pct`` is
    the change that the rule makes, NULL where the mean without it is 0.
    """
    month = month_start("pickup_ts").alias("pickup_month")
    # The failed rules follow from the trip's own columns, so copies share them.
    trips = (
        flagged.filter(F.size(FAILED_RULES) <= 1)
        .select(*T.CORE, F.get(FAILED_RULES, F.lit(0)).alias("failed"))
        .distinct()
    )
    sums = trips.groupBy(month, "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("known"), F.sum(value).alias("total")
    )
    # One row per month and rule from here on.
    measures = ["n", "known", "total"]
    everywhere = F.array(*[F.lit(rule.name) for rule in rules])
    counted = F.when(F.col("failed").isNull(), everywhere).otherwise(F.array("failed"))
    trusted = F.col("failed").isNull()
    effects = sums.withColumn("rule", F.explode(counted)).groupBy("pickup_month", "rule").agg(
        *[F.sum(F.when(trusted, F.col(c))).alias(f"{c}_trusted") for c in measures],
        *[F.sum(c).alias(f"{c}_without") for c in measures],
    )
    means = {
        f"avg_{side}": F.round(F.try_divide(f"total_{side}", f"known_{side}"), 2) for side in ("trusted", "without")
    }
    return (
        effects.filter("n_trusted > 0")
        .withColumns(means)
        .withColumn("delta_pct", percent(F.col("avg_trusted") - F.col("avg_without"), "avg_without", 2))
        .select("pickup_month", "rule", "avg_trusted", "avg_without", "delta_pct", "n_trusted", "n_without")
        .orderBy("pickup_month", "rule")
    )


def rule_effect_on_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every trip rule moves the trusted average amount of each month."""
    prepare_session(spark)
    rules = T.trip_rules()
    return rule_effects(T.flagged(T.bronze(spark, data_dir), rules), rules)


def _without_rule_sql(name: str) -> str:
    others = " OR ".join(f"f_{other}" for other in T.RULE_NAMES if other != name)
    return f"""
SELECT '{name}' AS rule, date_trunc('month', pickup_ts) AS pickup_month, round(avg(total_amount), 2) AS avg_without,
  count(*) AS n_without
FROM (SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
      FROM flagged WHERE NOT ({others}))
GROUP BY 2"""


# Eleven gate runs, each without one rule, compared with the trusted trips.
RULE_EFFECT_ON_AMOUNT_SQL = (
    T.TRIP_LAYERS_SQL
    + ", withdrawn AS ("
    + " UNION ALL ".join(map(_without_rule_sql, T.RULE_NAMES))
    + """), trusted AS (
  SELECT pickup_month, round(avg(total_amount), 2) AS avg_trusted, count(*) AS n_trusted FROM silver GROUP BY 1
)
SELECT t.pickup_month, rule, avg_trusted, avg_without,
  round(CASE WHEN avg_without <> 0 THEN 100.0 * (avg_trusted - avg_without) / avg_without END, 2) AS delta_pct,
  n_trusted, n_without
FROM trusted t JOIN withdrawn w ON t.pickup_month IS NOT DISTINCT FROM w.pickup_month
ORDER BY 1, 2
"""
)

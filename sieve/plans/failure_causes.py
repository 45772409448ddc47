"""Where the bad records of the trip batches come from."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators.concentrations import failure_concentrations
from sieve.operators.conform import SOURCE_FILE, Field
from sieve.plans import trips as T
from sieve.session import prepare_session

ORIGIN_CONTRACT = [
    *T.ZONE_CONTRACT,
    Field("payment_type", "payment_type", "long"),
    Field("store_and_fwd_flag", "store_and_fwd_flag", "string"),
]
ATTRIBUTES = [SOURCE_FILE, "vendor_id", "payment_type", "store_and_fwd_flag", "pickup_zone", "pickup_hour"]


def explain_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip rule the batches, vendors, payments, zones and hours where it fails most.

    Also pairs of them, where a pair explains more than either of its sides.
    """
    prepare_session(spark)
    rules = T.trip_rules()
    rows = T.flagged(T.bronze(spark, data_dir, contract=ORIGIN_CONTRACT), rules)
    return failure_concentrations(rows.withColumn("pickup_hour", F.hour("pickup_ts")), rules, ATTRIBUTES)


_ORIGINS = (
    "CAST(payment_type AS BIGINT) AS payment_type, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS pickup_zone, "
)


def _group_sql(first: int, second: int | None) -> str:
    b = "NULL, NULL" if second is None else f"{second}, CAST({ATTRIBUTES[second]} AS VARCHAR)"
    return (
        f"SELECT {first} AS p1, CAST({ATTRIBUTES[first]} AS VARCHAR) AS v1, {b}, rule, count(*), "
        "count(*) FILTER (bad) FROM verdicts GROUP BY ALL"
    )


# Each kind of group is counted from the rows on its own.
EXPLAIN_FAILURES_SQL = (
    T.TRIP_LAYERS_SQL.replace(T.BRONZE_SQL, T.bronze_sql(_ORIGINS))
    + ", verdicts AS MATERIALIZED ("
    + " UNION ALL ".join(
        f"SELECT {', '.join(ATTRIBUTES[:-1])}, hour(pickup_ts) AS pickup_hour, '{name}' AS rule, "
        f"f_{name} AS bad FROM flagged"
        for name in T.RULE_NAMES
    )
    + "), groups(p1, v1, p2, v2, rule, n, bad) AS MATERIALIZED ("
    + " UNION ALL ".join(
        _group_sql(*pair) for pair in [(i, None) for i in range(6)] + list(combinations(range(6), 2))
    )
    + f"""), shares AS (
  SELECT rule, count(*)::HUGEINT AS all_n, (count(*) FILTER (bad))::HUGEINT AS all_bad FROM verdicts GROUP BY 1
), counting AS (
  SELECT g.*, g.bad * all_n - g.n * all_bad AS excess FROM groups g JOIN shares USING (rule)
  LEFT JOIN groups a ON g.p2 IS NOT NULL AND a.p2 IS NULL AND a.rule = g.rule AND a.p1 = g.p1
    AND a.v1 IS NOT DISTINCT FROM g.v1
  LEFT JOIN groups b ON g.p2 IS NOT NULL AND b.p2 IS NULL AND b.rule = g.rule AND b.p1 = g.p2
    AND b.v1 IS NOT DISTINCT FROM g.v2
  WHERE g.bad * all_n > g.n * all_bad AND (g.p2 IS NULL OR (g.bad * a.n > a.bad * g.n AND g.bad * b.n > b.bad * g.n))
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY rule ORDER BY excess DESC, p2 IS NOT NULL, p1, p2, v1 NULLS FIRST,
    v2 NULLS FIRST) AS INTEGER) AS position FROM counting
)
SELECT rule, position, {ATTRIBUTES}[p1 + 1] AS attribute_1, v1 AS value_1, {ATTRIBUTES}[p2 + 1] AS attribute_2,
  v2 AS value_2, n AS n_rows, bad AS n_failed
FROM ranked WHERE position <= 5
"""
)

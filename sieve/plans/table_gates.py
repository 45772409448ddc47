"""The rule-driven gate on other schemas, with user-declared rules.

The same operators that check trips check any table: a list of ``Rule``
objects drives the verdicts, the scorecard and the clean output. These
jobs declare rules for the orders and line-item tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.functions import rules as R
from sieve.operators.gate import gate
from sieve.session import prepare_session

# Allowed order status codes, case and spaces significant.
ORDER_STATUSES = ["F", "O", "P"]
MAX_DISCOUNT = 0.10


def order_rules() -> list[R.Rule]:
    """Order date present, positive total price, known status code."""
    return [
        R.not_null("orderdate_not_null", "o_orderdate", "completeness"),
        R.greater_than("totalprice_positive", "o_totalprice", 0, "validity"),
        R.one_of("status_known", "o_orderstatus", ORDER_STATUSES, "validity"),
    ]


def lineitem_rules() -> list[R.Rule]:
    """Ship date present, positive quantity, discount between 0 and 10%."""
    return [
        R.not_null("shipdate_not_null", "l_shipdate", "completeness"),
        R.greater_than("quantity_positive", "l_quantity", 0, "validity"),
        R.in_range("discount_in_range", "l_discount", 0, MAX_DISCOUNT, "validity"),
    ]


def orders_scorecard(orders: DataFrame) -> DataFrame:
    """The quality scorecard of the orders table."""
    return gate(orders, order_rules()).scorecard


def clean_distinct(df: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Rows failing no rule, repeated rows collapsed to one, columns unchanged.

    Only validity is needed here, so it is one fused predicate (NULL verdicts
    pass) that reaches the scan as a filter, instead of the full verdict
    columns of ``gate``; the distinct is a hash aggregation over all columns
    with partial aggregation on every task.
    """
    return df.filter(validity_column_of(rules)).distinct()


def validity_column_of(rules: list[R.Rule]):
    """TRUE unless some predicate is FALSE, computed from the predicates."""
    cond = R.passes(rules[0].predicate)
    for r in rules[1:]:
        cond = cond & R.passes(r.predicate)
    return cond


def orders_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the orders table under its three declared rules."""
    prepare_session(spark)
    return orders_scorecard(spark.read.parquet(f"{data_dir.rstrip('/')}/orders.parquet"))


def lineitem_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated line items under their three declared rules."""
    prepare_session(spark)
    lineitem = spark.read.parquet(f"{data_dir.rstrip('/')}/lineitem.parquet")
    return clean_distinct(lineitem, lineitem_rules())


# Reference SQL (DuckDB) over the orders and lineitem tables.

ORDERS_QUALITY_GATE_SQL = """
WITH counts AS (
  SELECT 'orderdate_not_null' AS rule, 'completeness' AS dimension, 0 AS pos,
    count(*) FILTER (WHERE (o_orderdate IS NOT NULL) IS FALSE) AS failed_records, count(*) AS total_records
  FROM orders
  UNION ALL
  SELECT 'totalprice_positive', 'validity', 1,
    count(*) FILTER (WHERE (o_totalprice > 0) IS FALSE), count(*) FROM orders
  UNION ALL
  SELECT 'status_known', 'validity', 2,
    count(*) FILTER (WHERE (o_orderstatus IN ('F', 'O', 'P')) IS FALSE), count(*) FROM orders
)
SELECT rule, dimension, failed_records, total_records,
  round(CASE WHEN total_records > 0 THEN 100.0 * CAST(failed_records AS DOUBLE) / total_records END, 4)
    AS failed_pct
FROM counts ORDER BY pos
"""

LINEITEM_QUALITY_GATE_SQL = """
SELECT DISTINCT * FROM lineitem
WHERE (l_shipdate IS NOT NULL) IS NOT FALSE
  AND (l_quantity > 0) IS NOT FALSE
  AND (l_discount BETWEEN 0 AND 0.10) IS NOT FALSE
"""

"""Groups in which failures concentrate, against SQL and on small tables."""

from __future__ import annotations

import pytest

from sieve.functions import rules as R
from sieve.operators.concentrations import failure_concentrations
from sieve.operators.flagging import evaluate
from sieve.plans import failure_causes as C
from tests.helpers import as_bag


def test_explanations_equal_sql(spark, mid_dir, duck_mid):
    rows = as_bag(C.explain_failures(spark, mid_dir).collect())
    assert rows == as_bag(duck_mid.sql(C.EXPLAIN_FAILURES_SQL).fetchall())
    assert len(rows) > 11


def causes(spark, rows, most=5):
    rules = [R.not_null("known", "v"), R.greater_than("positive", "v", 0)]
    table = evaluate(spark.createDataFrame(rows, "a string, b int, v int"), rules)
    return [tuple(r) for r in failure_concentrations(table, rules, ["a", "b"], most).orderBy("rule", "position").collect()]


def test_pair_that_explains_more_than_its_sides(spark):
    # Only rows with x and 1 fail; all other combinations are good.
    rows = [(a, b, None if (a, b) == ("x", 1) else 5) for a in ("x", "y", None) for b in (1, 2) for _ in range(4)]
    assert causes(spark, rows) == [
        ("known", 1, "a", "x", "b", "1", 4, 4),
        ("known", 2, "a", "x", None, None, 8, 4),
        ("known", 3, "b", "1", None, None, 12, 4),
    ]


def test_nulls_and_ties(spark):
    rows = [(None, 1, -1), ("", 1, -1), ("z", 1, 1), ("z", 1, 1)]
    # The pairs have the shares of their first side and do not count.
    assert causes(spark, rows) == [
        ("positive", 1, "a", None, None, None, 1, 1),
        ("positive", 2, "a", "", None, None, 1, 1),
    ]
    assert causes(spark, rows, most=1) == [("positive", 1, "a", None, None, None, 1, 1)]


@pytest.mark.parametrize("rows", [[], [("x", 1, 1)], [("x", 1, -1), ("y", 2, -1)]])
def test_no_group_stands_out(spark, rows):
    assert causes(spark, rows) == []

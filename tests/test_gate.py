"""The generic gate on a table other than trips, with rows made up for the test."""

from __future__ import annotations

from sieve.functions import rules as R
from sieve.operators.gate import gate


def test_gate_splits_scores_and_deduplicates(spark):
    df = spark.createDataFrame(
        [(1, "a", 5.0), (1, "a", 5.0), (2, None, 3.0), (3, "c", -1.0), (3, "c", -1.0), (4, "d", None)],
        "id long, code string, qty double",
    )
    rules = [
        R.not_null("code_present", "code", "completeness"),
        R.greater_than("qty_positive", "qty", 0),
        R.custom_rule("id_small", "validity", "id < 10"),
    ]
    result = gate(df, rules)
    assert sorted(tuple(r) for r in result.clean.collect()) == [(1, "a", 5.0), (4, "d", None)]
    bad = sorted((r.id, list(r.dq_failed_rules)) for r in result.quarantine.collect())
    assert bad == [(2, ["code_present"]), (3, ["qty_positive"]), (3, ["qty_positive"])]
    card = {r.rule: (r.failed_records, r.total_records) for r in result.scorecard.collect()}
    assert card == {"code_present": (1, 6), "qty_positive": (2, 6), "id_small": (0, 6)}
    by_key = gate(df, rules, keys=["id"]).clean
    assert by_key.count() == 2

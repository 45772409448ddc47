"""Rules learned from past batches; the batches are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.operators.gate import gate
from sieve.operators.suggestions import accept, suggest_rules

SCHEMA = "_source_file string, amount double, kind string, note string, sent timestamp, paid timestamp"


def batches(spark):
    """Three batches of 1,000 rows; the last one has its amounts in cents."""
    rows = spark.range(3000).select(
        F.concat(F.lit("batch"), (F.col("id") / 1000).cast("int")).alias("_source_file"),
        (F.col("id") % 1000 / 10 + 3).alias("amount"),
        F.when(F.col("id") % 2 == 0, "it's").otherwise("b\\c").alias("kind"),
        F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("note"),
        F.timestamp_seconds(F.col("id")).alias("sent"),
        F.timestamp_seconds(F.col("id") + F.when(F.col("id") == 7, -5).otherwise(F.col("id") % 5)).alias("paid"),
    )
    in_cents = F.col("_source_file") == "batch2"
    return rows.withColumn("amount", F.when(in_cents, F.col("amount") * 100).otherwise(F.col("amount")))


def test_suggestions_follow_the_usual_batches(spark):
    found = {r.rule: r for r in suggest_rules(batches(spark), most_failed_pct=40).collect()}
    assert found["amount_in_range"].predicate == "`amount` BETWEEN 3.0 AND 110.0"
    assert found["amount_in_range"].worst_batch == "batch2" and found["amount_in_range"].worst_pct > 99
    assert found["kind_known"].predicate == "`kind` IN ('b\\\\c', 'it\\'s')"
    assert found["kind_known"].failed_records == 0 and found["kind_known"].worst_batch is None
    assert found["paid_not_before_sent"].failed_records == 1
    assert found["note_not_null"].failed_records == 1000
    assert "note_known" not in found


def test_rules_that_fail_too_often_are_left_out(spark):
    rules = accept(suggest_rules(batches(spark)))
    assert {r.name for r in rules} == {
        "amount_not_null", "kind_known", "kind_not_null", "paid_not_before_sent", "paid_not_null", "sent_not_null"
    }
    assert gate(batches(spark), rules, keys=["sent"]).quarantine.count() == 1


def test_nothing_to_learn_from(spark):
    assert suggest_rules(spark.createDataFrame([], SCHEMA)).collect() == []
    nothing = spark.createDataFrame([("a", None, None, None, None, None)] * 3, SCHEMA)
    assert suggest_rules(nothing).collect() == []

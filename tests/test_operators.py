"""Building-block operators on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sieve.functions import rules as R
from sieve.operators import conform, flagging, metrics
from sieve.plans import trips as T


def test_conform_schema_matches_names_regardless_of_case_and_casts(spark):
    df = spark.createDataFrame(
        [(3, 2, 12.5, dt.datetime(2023, 2, 1, 8, 30), dt.datetime(2023, 2, 1, 8, 45), "x")],
        "vendorid int, PASSENGER_COUNT bigint, total_amount double, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz, ignored string",
    )
    out = conform.conform_schema(df, T.TRIP_CONTRACT)
    assert out.columns == T.CORE
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "double", "timestamp", "timestamp"]
    row = out.first()
    assert row.vendor_id == 3 and row.passenger_count == 2.0


def test_conform_schema_names_a_missing_column(spark):
    df = spark.createDataFrame([(1,)], "VendorID int")
    with pytest.raises(ValueError, match="passenger_count"):
        conform.conform_schema(df, T.TRIP_CONTRACT)


def test_try_cast_turns_malformed_values_into_null(spark):
    df = spark.createDataFrame([("7",), ("seven",)], "v string")
    out = conform.conform_schema(df, [conform.Field("v", "v", "long")], try_cast=True)
    assert [r.v for r in out.collect()] == [7, None]


def test_add_lineage_stamps_one_source_and_time(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    out = conform.add_lineage(df, "batch.parquet", dt.datetime(2024, 5, 1, 12))
    assert {(r._source_file, r._ingestion_ts) for r in out.collect()} == {("batch.parquet", dt.datetime(2024, 5, 1, 12))}


def test_reasons_and_validity_from_separate_steps(spark):
    df = spark.createDataFrame([(1, None), (-1, 2), (5, -3)], "a int, b int")
    rules = [R.greater_than("a_positive", "a", 0), R.greater_than("b_positive", "b", 0)]
    flagged = flagging.row_validity(flagging.failed_rules(flagging.flag_rules(df, rules), rules), rules)
    got = sorted((r.a, list(r.dq_failed_rules), r.is_valid) for r in flagged.collect())
    assert got == [(-1, ["a_positive"], False), (1, [], True), (5, ["b_positive"], False)]
    assert flagging.rule_failures(flagged, rules[1], ["a"]).collect()[0].a == 5


def test_repeated_rule_names_are_rejected(spark):
    with pytest.raises(ValueError):
        flagging.flag_rules(spark.range(1), [R.custom_rule("x", "validity", "id > 0")] * 2)


def test_rule_table_and_coverage(spark):
    rules = T.trip_rules()
    table = R.rule_table(spark, rules).collect()
    assert [(r.rule, r.dimension) for r in table] == T.RULE_DIMENSIONS
    coverage = {r.dimension: r.n_rules for r in R.rule_coverage(spark, rules).collect()}
    assert coverage == {"completeness": 4, "validity": 4, "accuracy": 1, "consistency": 1, "timeliness": 1}


def test_sort_report_and_preview(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "k int")
    assert [r.k for r in metrics.sort_report(df, "k").collect()] == [None, 1, 2]
    assert [r.k for r in metrics.preview(df, 2, order=[F.desc_nulls_last("k")]).collect()] == [2, 1]
    assert metrics.preview(df, 5).count() == 3

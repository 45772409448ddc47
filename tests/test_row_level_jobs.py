"""Row-level jobs whose output carries a run time, checked column by column.

Bronze, flagged and quarantine rows carry the load time and the history
carries the run time, which no reference query can know. Everything else is
compared with DuckDB SQL over the same tables, and the times are checked for
being one value per run, later than any earlier run.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.plans import layers as L
from sieve.plans import quality_reports as Q
from sieve.plans import trips as T
from tests.helpers import as_bag


def test_flag_rules_equals_sql(spark, small_dir, duck_small):
    got = Q.flag_rules(spark, small_dir)
    assert got.columns == T.FLAGGED_COLUMNS
    assert got.select("_ingestion_ts").distinct().count() == 1
    verdict_cols = [f"pass__{n}" for n in T.RULE_NAMES]
    # NULL verdicts compare as "not false": map each verdict to failed / not failed.
    spark_rows = got.select(
        *T.CORE, "_source_file", "_trip_duration_sec",
        *[F.coalesce(F.col(c), F.lit(True)).alias(c) for c in verdict_cols],
        "dq_failed_rules", "is_valid",
    ).collect()
    sql = T.TRIP_LAYERS_SQL + "SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, _source_file, dur, " + ", ".join(
        f"NOT f_{n}" for n in T.RULE_NAMES
    ) + f", {T.REASONS_SQL}, is_valid FROM flagged"
    assert as_bag(spark_rows) == as_bag(duck_small.sql(sql).fetchall())


def test_ingest_bronze_equals_sql(spark, small_dir, duck_small):
    got = L.ingest_bronze(spark, small_dir)
    assert got.columns == T.BRONZE_COLUMNS
    assert got.select("_ingestion_ts").distinct().count() == 1
    want = duck_small.sql(T.TRIP_LAYERS_SQL + "SELECT * FROM bronze").fetchall()
    assert as_bag(got.drop("_ingestion_ts").collect()) == as_bag(want)


def test_quarantine_rows_equal_sql(spark, small_dir, duck_small):
    got = L.quarantine_rows(spark, small_dir)
    assert got.columns == T.QUARANTINE_COLUMNS
    want = duck_small.sql(T.TRIP_LAYERS_SQL + "SELECT * FROM quarantine").fetchall()
    assert as_bag(got.drop("_ingestion_ts").collect()) == as_bag(want)
    assert got.filter(F.size("dq_failed_rules") == 0).count() == 0


def test_history_gains_one_stamped_scorecard(spark, small_dir, duck_small):
    history = L.append_scorecard_history(spark, small_dir)
    seed = Q.read_history(spark, small_dir)
    newest = seed.agg(F.max("run_ts")).first()[0]
    added = history.filter(F.col("run_ts") > F.lit(newest))
    assert history.count() == seed.count() + 11
    assert added.select("run_ts").distinct().count() == 1
    assert history.exceptAll(added).exceptAll(seed).count() == 0
    want = duck_small.sql(Q.SCORECARD_SQL).fetchall()
    assert as_bag(added.drop("run_ts").collect()) == as_bag(want)

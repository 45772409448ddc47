"""Reruns and restarts leave whole layers, never a mix or a repeat."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from sieve.plans import layers as L
from sieve.plans import quality_reports as Q
from sieve.plans import trips as T
from sieve.session import new_workspace


def _counts(df):
    return {r.layer: r.n for r in df.collect()}


def test_full_refresh_after_a_run_stopped_midway(spark, small_dir):
    seed = Q.read_history(spark, small_dir)
    lake = L.TripLake.fresh(spark, "restart", seed)
    # The first run stops after its quality gate; the restart runs everything again.
    lake.ingest_bronze(small_dir)
    lake.quality_gate()
    lake.refresh(small_dir)
    counts = _counts(lake.layer_counts())
    bronze = T.bronze(spark, small_dir)
    flagged = T.flagged(bronze)
    assert counts["bronze"] == bronze.count()
    assert counts["quarantine"] == T.quarantine(flagged).count()
    assert counts["silver"] == counts["gold"] == T.silver(flagged).count()
    assert counts["history"] == seed.count() + 22


def test_gate_reports_balance(spark, small_dir):
    lake = L.TripLake.fresh(spark, "balance")
    bronze = lake.ingest_bronze(small_dir)
    lake.quality_gate()
    report = lake.reports[-1]
    assert bronze.count() - report.quarantined - report.duplicates_removed == report.silver_rows
    row = lake.duplicate_report().first()
    assert row.n_before - row.n_after == row.n_removed == report.duplicates_removed


def test_incremental_load_skips_loaded_batches(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    files = [T.BATCH_NAMING.file_name(m) for m in T.MONTHS]
    for name in files[:2]:
        shutil.copy(os.path.join(small_dir, name), os.path.join(landing, name))
    table = f"{new_workspace(spark, 'incremental-test')}/bronze"
    assert len(L.load_bronze_increment(spark, landing, table)) == 2
    first_ts = {r._source_file: r.t for r in L.read_incremental_bronze(spark, table).groupBy("_source_file").agg(F.max("_ingestion_ts").alias("t")).collect()}
    for name in files[2:]:
        shutil.copy(os.path.join(small_dir, name), os.path.join(landing, name))
    assert len(L.load_bronze_increment(spark, landing, table)) == 3
    assert L.load_bronze_increment(spark, landing, table) == []
    out = L.read_incremental_bronze(spark, table)
    full = T.bronze(spark, small_dir)
    cols = T.CORE + ["_source_file"]
    assert out.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(out.select(*cols)).count() == 0
    again = {r._source_file: r.t for r in out.groupBy("_source_file").agg(F.max("_ingestion_ts").alias("t")).collect()}
    assert all(again[name] == first_ts[name] for name in files[:2])


def test_incremental_load_completes_after_an_uncommitted_run(spark, small_dir):
    table = f"{new_workspace(spark, 'incremental-crash')}/bronze"
    # A run that died before committing leaves only hidden staging output.
    os.makedirs(os.path.join(table, ".spark-staging-dead", "_source_file=yellow_trips_2023_01.parquet"))
    assert len(L.load_bronze_increment(spark, small_dir, table)) == 5
    assert L.read_incremental_bronze(spark, table).count() == T.bronze(spark, small_dir).count()


def test_quarantine_and_silver_read_only_their_part_of_flagged(spark, small_dir):
    lake = L.TripLake.fresh(spark, "prune")
    lake.ingest_bronze(small_dir)
    lake.quality_gate()
    flagged = lake.store.read("flagged")
    assert flagged.columns == T.FLAGGED_COLUMNS
    plan = T.quarantine(flagged)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(is_valid" in plan


def test_restart_after_writes_died_midway_needs_no_cleanup(spark, small_dir):
    seed = Q.read_history(spark, small_dir)
    lake = L.TripLake.fresh(spark, "crashed", seed)
    lake.refresh(small_dir)
    before = _counts(lake.layer_counts())
    # Made-up debris: each layer gets a newer version folder without a commit marker,
    # as writes that died before their job committed leave behind.
    for layer in ["bronze", "flagged", "quarantine", "silver", "gold", "history"]:
        base = lake.store.table_path(layer)
        newest = sorted(v for v in os.listdir(base) if v.startswith("v_"))[-1]
        number = int(newest[2:].split("_")[0]) + 1
        debris = os.path.join(base, f"v_{number:012d}_dead")
        spark.createDataFrame([(1,)], "x int").write.parquet(debris)
        os.remove(os.path.join(debris, "_SUCCESS"))
    assert _counts(lake.layer_counts()) == before
    lake.refresh(small_dir)
    after = _counts(lake.layer_counts())
    assert {k: v for k, v in after.items() if k != "history"} == {k: v for k, v in before.items() if k != "history"}
    assert after["history"] == before["history"] + 11


def test_the_stored_layers_can_be_orc(spark, small_dir):
    lake = L.TripLake.fresh(spark, "orc", file_format="orc")
    lake.ingest_bronze(small_dir)
    silver = lake.quality_gate()
    lake.publish_gold()
    assert silver.count() == T.silver(T.flagged(T.bronze(spark, small_dir))).count()
    assert lake.gold_monthly_summary().count() == 5

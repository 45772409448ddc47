"""Batches that land late or as folders, and stored tables read by another store."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from sieve.functions import rules as R
from sieve.operators.gate import gate
from sieve.plans import layers as L
from sieve.plans import quality_reports as Q
from sieve.plans import trips as T
from sieve.session import new_workspace
from sieve.sources.tables import TableStore
from sieve.streaming.bronze_stream import BronzeStream
from tests.helpers import as_bag


def test_old_batch_that_lands_late_is_loaded(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    stream = BronzeStream(str(landing), str(tmp_path / "bronze"), str(tmp_path / "state"))
    expected = 0
    for month, age_days in (("2023_05", 0), ("2023_01", 30)):
        path = landing / f"yellow_trips_{month}.parquet"
        shutil.copyfile(f"{small_dir}/{path.name}", path)
        stamp = time.time() - age_days * 86_400
        os.utime(path, (stamp, stamp))
        stream.start(spark).awaitTermination()
        expected += spark.read.parquet(str(path)).count()
    assert stream.bronze(spark).count() == expected


@pytest.fixture(scope="module")
def folder_batches(spark, small_dir, tmp_path_factory):
    """The landed batches, each rewritten as a folder of part files."""
    folder = tmp_path_factory.mktemp("folders")
    for month in T.MONTHS:
        name = T.BATCH_NAMING.file_name(month)
        spark.read.parquet(f"{small_dir}/{name}").repartition(3).write.parquet(str(folder / name))
    return str(folder)


def test_batches_as_folders_keep_their_names(spark, small_dir, folder_batches):
    as_files = Q.rows_per_source_file(spark, small_dir).collect()
    assert Q.rows_per_source_file(spark, folder_batches).collect() == as_files


def test_folders_are_loaded_once_complete(spark, small_dir, folder_batches, tmp_path):
    landing = tmp_path / "landing"
    shutil.copytree(folder_batches, landing)
    shutil.rmtree(landing / "yellow_trips_2023_02.parquet")
    shutil.copyfile(f"{small_dir}/yellow_trips_2023_02.parquet", landing / "yellow_trips_2023_02.parquet")
    (landing / "yellow_trips_2023_05.parquet" / "_SUCCESS").unlink()
    stream = BronzeStream(str(landing), str(tmp_path / "bronze"), str(tmp_path / "state"), max_files=4)
    stream.start(spark).awaitTermination()
    columns = [c for c in T.BRONZE_COLUMNS if c != "_ingestion_ts"]
    loaded = stream.bronze(spark)
    assert as_bag(loaded.select(*columns).collect()) == as_bag(T.bronze(spark, small_dir, T.MONTHS[:4]).select(*columns).collect())
    assert loaded.select("_source_file", "_ingestion_ts").distinct().count() == 4
    inventory = {r.batch_month: r for r in Q.landing_inventory(spark, str(landing)).collect()}
    assert [m for m, r in inventory.items() if not r.present] == ["2023-05", "2023-06"]
    assert all(inventory[m].size_bytes > 1000 for m in T.MONTHS)
    (landing / "yellow_trips_2023_05.parquet" / "_SUCCESS").touch()
    stream.start(spark).awaitTermination()
    assert as_bag(stream.bronze(spark).select(*columns).collect()) == as_bag(T.bronze(spark, small_dir).select(*columns).collect())


def test_half_written_batch_is_loaded_again(spark, small_dir, tmp_path):
    table = str(tmp_path / "bronze")
    names = L.load_bronze_increment(spark, small_dir, table)
    assert len(names) == 5
    expected = L.read_incremental_bronze(spark, table).count()
    # A run that stopped while it moved files: one part is there twice, the marker is not.
    march = tmp_path / "bronze" / "_source_file=yellow_trips_2023_03.parquet"
    part = next(march.glob("part-*.parquet"))
    shutil.copyfile(part, march / f"part-x{part.name}")
    (tmp_path / "bronze" / "_loaded" / "yellow_trips_2023_03.parquet").unlink()
    assert L.read_incremental_bronze(spark, table).count() < expected
    assert [n.rsplit("/", 1)[1] for n in L.load_bronze_increment(spark, small_dir, table)] == ["yellow_trips_2023_03.parquet"]
    assert L.read_incremental_bronze(spark, table).count() == expected


def test_another_store_reads_types_and_empty_tables(spark):
    location = new_workspace(spark, "stored")
    rows = spark.range(4).select("id", (F.col("id") % 2 == 0).alias("even"))
    TableStore(spark, "stored_types", location).overwrite(rows, "numbers", partition_by=["even"])
    TableStore(spark, "stored_types", location).overwrite(rows.limit(0), "nothing", partition_by=["even"])
    again = TableStore(spark, "stored_types", location)
    assert dict(again.read("numbers").dtypes)["even"] == "boolean"
    assert again.read("nothing").columns == ["id", "even"] and again.read("nothing").count() == 0


def test_only_own_old_versions_are_removed(spark):
    location = new_workspace(spark, "versions")
    TableStore(spark, "versions_kept", location).overwrite(spark.range(1), "t")
    store = TableStore(spark, "versions_kept", location)
    for n in (2, 3, 4):
        store.overwrite(spark.range(n), "t")
    assert len(store.remove_old_versions("t", keep=2)) == 1
    assert len(store._versions("t")) == 3 and store.read("t").count() == 4


def test_refresh_follows_landed_months_and_limits(spark, small_dir, tmp_path):
    for month in ("2023_01", "2023_02"):
        shutil.copyfile(f"{small_dir}/yellow_trips_{month}.parquet", tmp_path / f"yellow_trips_{month}.parquet")
    # A sixth month, made up from the rows of February.
    later = spark.read.parquet(f"{small_dir}/yellow_trips_2023_02.parquet")
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        later = later.withColumn(name, F.col(name) + F.expr("INTERVAL 120 DAYS"))
    later.write.parquet(str(tmp_path / "yellow_trips_2023_06.parquet"))
    lake = L.TripLake.fresh(spark, "months")
    lake.refresh(str(tmp_path))
    assert lake.rows_per_source_file().count() == 3
    assert lake.store.read("silver").filter("month(pickup_ts) = 6").count() > 0
    before = lake.store.read("quarantine").count()
    assert lake.reconcile().first().balanced
    silver = lake.store.read("silver")
    lake.store.overwrite(silver.filter(F.col("total_amount") > 20), "silver")
    assert not lake.reconcile().first().balanced
    lake.refresh(str(tmp_path), ["2023-01", "2023-02", "2023-06"], max_total=20.0)
    assert lake.store.read("quarantine").count() > before


def test_gate_keeps_the_same_row_in_any_order(spark):
    rows = [(1, "b", 2), (1, "a", 3), (2, "c", 1)]
    rules = [R.not_null("code_present", "code", "completeness")]
    for given in (rows, rows[::-1]):
        table = spark.createDataFrame(given, "id long, code string, rank int")
        assert sorted(map(tuple, gate(table, rules, ["id"]).clean.collect())) == [(1, "a", 3), (2, "c", 1)]
        assert sorted(map(tuple, gate(table, rules, ["id"], ["rank"]).clean.collect())) == [(1, "b", 2), (2, "c", 1)]

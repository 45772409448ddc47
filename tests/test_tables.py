"""Stored tables: whole replacement, widening appends, views, new processes.

Rows written here are made up for the test, apart from the last test, which
stores the layers of the smallest data folder.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sieve.operators import history, scoring
from sieve.plans import trips as T
from sieve.sources.tables import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, f"t_{os.urandom(4).hex()}", str(tmp_path / "ns"))


def test_overwrite_replaces_rows_and_schema(spark, store):
    store.overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), "t")
    out = store.overwrite(spark.createDataFrame([(2.5,)], "z double"), "t")
    assert out.columns == ["z"] and [r.z for r in out.collect()] == [2.5]
    assert [r.z for r in spark.table(f"{store.namespace}.t").collect()] == [2.5]


def test_unfinished_version_is_never_read(spark, store):
    store.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    # A version folder without the commit marker, as a job that died mid-write leaves it.
    broken = f"{store.table_path('t')}/v_999999999999_dead"
    spark.createDataFrame([(7,)], "x int").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [r.x for r in store.read("t").collect()] == [1]


def _card(spark, flagged, run_ts):
    return history.stamp_run(scoring.scorecard(flagged, T.trip_rules()), run_ts).select(*history.HISTORY_COLUMNS)


def test_history_appends_and_widens(spark, store):
    bronze = spark.createDataFrame(
        [(1, 2.0, 20.0, dt.datetime(2023, 3, 1, 10), dt.datetime(2023, 3, 1, 10, 15), "f", None)],
        "vendor_id long, passenger_count double, total_amount double, pickup_ts timestamp, "
        "dropoff_ts timestamp, _source_file string, _ingestion_ts timestamp",
    )
    flagged = T.flagged(bronze)
    store.append(_card(spark, flagged, dt.datetime(2024, 1, 1)), "history")
    store.append(_card(spark, flagged, dt.datetime(2024, 1, 2)), "history")
    ordered = history.quality_history(store.read("history")).collect()
    assert len(ordered) == 22
    assert ordered[0].run_ts == dt.datetime(2024, 1, 2)
    wider = _card(spark, flagged, dt.datetime(2024, 1, 3)).withColumn("engine", F.lit("spark"))
    out = store.append(wider, "history")
    assert out.count() == 33
    assert out.filter(F.col("engine").isNull()).count() == 22


def test_append_rejects_a_type_change(spark, store):
    store.append(spark.createDataFrame([(1,)], "x int"), "t")
    with pytest.raises(TypeError):
        store.append(spark.createDataFrame([("a",)], "x string"), "t")


def test_namespace_and_view_twice(spark, store):
    store.ensure_namespace()
    store.ensure_namespace()
    store.overwrite(spark.createDataFrame([(1, 2)], "a int, b int"), "gold")
    store.publish_view("v", "gold", ["b"])
    view = store.publish_view("v", "gold", ["b"])
    assert [r.b for r in view.collect()] == [2]


def test_another_process_finds_the_current_version(spark, store):
    store.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    store.overwrite(spark.createDataFrame([(2,)], "x int"), "t")
    spark.sql(f"DROP TABLE {store.namespace}.t")
    again = TableStore(spark, store.namespace, store.location)
    assert [r.x for r in again.read("t").collect()] == [2]
    assert spark.catalog.tableExists(f"{store.namespace}.t")


def test_partitioned_table_prunes_by_month(spark, store):
    df = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 1)), (2, dt.datetime(2023, 2, 3), dt.datetime(2023, 2, 1))],
        "a int, t timestamp, m timestamp",
    )
    out = store.overwrite(df, "g", partition_by=["m"])
    assert out.columns == ["a", "t", "m"]
    assert sorted(out.collect()) == sorted(df.collect())
    picked = store.read("g").filter(F.col("m") == F.lit(dt.datetime(2023, 2, 1)))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(m" in plan
    assert [r.a for r in picked.collect()] == [2]
    view = store.publish_view("gv", "g", ["a", "m"])
    assert sorted(r.a for r in view.collect()) == [1, 2]


def test_stored_timestamps_filter_inside_the_scan(spark, small_dir):
    from sieve.plans import layers as L

    lake = L.TripLake.fresh(spark, "pushdown")
    lake.ingest_bronze(small_dir)
    lake.quality_gate()
    lake.publish_gold()
    gold = lake.store.read("gold")
    may = gold.filter((F.col("pickup_ts") >= F.lit(dt.datetime(2023, 5, 10))) & (F.col("pickup_ts") < F.lit(dt.datetime(2023, 5, 11))))
    plan = may._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_ts), GreaterThanOrEqual(pickup_ts" in plan
    import pyarrow.parquet as pq

    version = lake.store.current_version("gold").replace("file:", "")
    some_file = next(
        os.path.join(root, f) for root, _, files in os.walk(version) for f in files if f.endswith(".parquet")
    )
    assert str(pq.read_schema(some_file).field("pickup_ts").type).startswith("timestamp[us")


def test_replacing_keeps_the_view_answering(spark, store):
    store.overwrite(spark.createDataFrame([(1, 2)], "a int, b int"), "gold")
    view = store.publish_view("v", "gold", ["b"])
    store.overwrite(spark.createDataFrame([(3, 4), (5, 6)], "a int, b int"), "gold")
    assert sorted(r.b for r in spark.table(f"{store.namespace}.v").collect()) == [4, 6]
    assert [r.b for r in view.collect()] in ([2], [4, 6])


def test_a_version_left_unfinished_does_not_hide_later_writes(spark, store):
    store.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    # An unfinished version numbered above the first one, as a job that died mid-write leaves it.
    dead = f"{store.table_path('t')}/v_000000000002_dead"
    spark.createDataFrame([(7,)], "x int").write.parquet(dead)
    os.remove(os.path.join(dead, "_SUCCESS"))
    assert [r.x for r in store.read("t").collect()] == [1]
    store.overwrite(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [3]


def test_orc_tables_work_the_same_way(spark, tmp_path):
    store = TableStore(spark, f"o_{os.urandom(4).hex()}", str(tmp_path / "orc"), file_format="orc")
    store.overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), "t")
    store.append(spark.createDataFrame([(2, "b", 1.5)], "x int, y string, z double"), "t")
    rows = sorted(tuple(r) for r in store.read("t").collect())
    assert rows == [(1, "a", None), (2, "b", 1.5)]
    assert any(f.endswith(".orc") for f in os.listdir(store.current_version("t")))


SECOND_PROCESS = """
import sys
from pyspark.sql import SparkSession
from sieve.sources.tables import TableStore

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
store = TableStore(spark, sys.argv[1], sys.argv[2])
rows = sorted(r.x for r in store.read("t").collect())
via_sql = spark.sql(f"SELECT count(*) AS n FROM `{sys.argv[1]}`.t").first().n
print("ROWS", rows, via_sql)
spark.stop()
"""


def test_a_second_process_reads_the_current_version(spark, store, tmp_path):
    import subprocess
    import sys

    store.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    store.overwrite(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    script = tmp_path / "reader.py"
    script.write_text(SECOND_PROCESS)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run(
        [sys.executable, str(script), store.namespace, store.location],
        capture_output=True, text=True, timeout=300, env=env,
    )
    assert "ROWS [2, 3] 2" in out.stdout, out.stderr[-2000:]

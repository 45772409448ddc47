"""Batches whose physical schemas drift conform to one bronze schema.

The files are written here from small made-up trips, one per month, each
under a different physical schema: long or int vendor, double or long
passengers, zoned or zone-less timestamps, reversed column order, an extra
column and a lower-case vendor column name.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from sieve.plans import quality_reports as Q
from sieve.plans import trips as T
from sieve.sources import batches


def _trip_rows(month: int, n: int):
    return [
        (i % 3 + 1, float(i % 6 + 1), 10.0 + i, dt.datetime(2023, month, 2, 8, i), dt.datetime(2023, month, 2, 9, i))
        for i in range(n)
    ]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    base = spark.createDataFrame(
        _trip_rows(1, 3) + _trip_rows(2, 4) + _trip_rows(3, 5) + _trip_rows(4, 6) + _trip_rows(5, 7),
        "VendorID long, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    ).withColumn("month", F.month("tpep_pickup_datetime"))

    def month(m):
        return base.filter(F.col("month") == m).drop("month")

    shapes = {
        1: month(1).select(
            "VendorID", "passenger_count", "total_amount",
            F.col("tpep_pickup_datetime").cast("timestamp").alias("tpep_pickup_datetime"),
            F.col("tpep_dropoff_datetime").cast("timestamp").alias("tpep_dropoff_datetime"),
        ),
        2: month(2).select(
            F.col("VendorID").cast("int").alias("VendorID"), F.col("passenger_count").cast("long").alias("passenger_count"),
            "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        ),
        3: month(3).select(
            "tpep_dropoff_datetime", "tpep_pickup_datetime", "total_amount",
            F.col("passenger_count").cast("long").alias("passenger_count"), F.col("VendorID").cast("int").alias("VendorID"),
        ),
        4: month(4).select(
            F.col("VendorID").cast("int").alias("VendorID"), F.col("passenger_count").cast("long").alias("passenger_count"),
            "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime", F.lit(0.0).alias("cbd_congestion_fee"),
        ),
        5: month(5).select(
            F.col("VendorID").cast("int").alias("vendorid"), "passenger_count", "total_amount",
            "tpep_pickup_datetime", "tpep_dropoff_datetime",
        ),
    }
    for m, df in shapes.items():
        tmp = f"{folder}/_tmp_{m}"
        df.coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        shutil.copy(f"{tmp}/{part}", f"{folder}/{T.BATCH_NAMING.file_name(f'2023-0{m}')}")
    return folder


def test_conformed_bronze_keeps_every_row_with_its_file(spark, landing):
    bronze = T.bronze(spark, landing, ingestion_ts=dt.datetime(2024, 1, 1))
    assert [f.name for f in bronze.schema.fields] == T.BRONZE_COLUMNS
    assert [f.dataType.simpleString() for f in bronze.schema.fields] == [
        "bigint", "double", "double", "timestamp", "timestamp", "string", "timestamp",
    ]
    counts = {r._source_file: r.n for r in Q.rows_per_source_file(spark, landing).collect()}
    assert counts == {T.BATCH_NAMING.file_name(f"2023-0{m}"): n for m, n in zip(range(1, 6), range(3, 8))}
    months = {
        r._source_file: r.m
        for r in bronze.groupBy("_source_file").agg(F.max(F.month("pickup_ts")).alias("m")).collect()
    }
    assert all(months[T.BATCH_NAMING.file_name(f"2023-0{m}")] == m for m in range(1, 6))


def test_wall_clock_values_survive_zoned_and_zone_less_files(spark, landing):
    bronze = T.bronze(spark, landing)
    hours = {r.pickup_hour for r in bronze.select(F.hour("pickup_ts").alias("pickup_hour")).collect()}
    assert hours == {8}


def test_schema_report_exposes_drift(spark, landing):
    report = Q.batch_schema_report(spark, landing).collect()
    by_file = {}
    for r in report:
        by_file.setdefault(r.file_name, []).append(r)
    jan = {r.column_name: r.data_type for r in by_file["yellow_trips_2023_01.parquet"]}
    feb = {r.column_name: r.data_type for r in by_file["yellow_trips_2023_02.parquet"]}
    assert jan["VendorID"] == "bigint" and feb["VendorID"] == "int"
    assert jan["tpep_pickup_datetime"] == "timestamp" and feb["tpep_pickup_datetime"] == "timestamp_ntz"
    march = sorted(by_file["yellow_trips_2023_03.parquet"], key=lambda r: r.position)
    assert march[0].column_name == "tpep_dropoff_datetime" and march[0].conformed_to == "dropoff_ts"
    april = {r.column_name: r.conformed_to for r in by_file["yellow_trips_2023_04.parquet"]}
    assert april["cbd_congestion_fee"] is None
    may = {r.column_name: r.conformed_to for r in by_file["yellow_trips_2023_05.parquet"]}
    assert may["vendorid"] == "vendor_id"


def test_inventory_flags_the_missing_month(spark, landing):
    rows = {r.batch_month: r for r in Q.landing_inventory(spark, landing).collect()}
    assert set(rows) == {"2023-01", "2023-02", "2023-03", "2023-04", "2023-05", "2023-06"}
    assert rows["2023-06"].present is False and rows["2023-06"].file_name is None
    assert rows["2023-06"].size_bytes is None
    assert all(rows[m].present and rows[m].size_bytes > 0 for m in ["2023-01", "2023-05"])


def test_inventory_lists_unexpected_months(spark, landing, tmp_path):
    extra = str(tmp_path / "landing2")
    shutil.copytree(landing, extra)
    shutil.copy(f"{extra}/yellow_trips_2023_01.parquet", f"{extra}/yellow_trips_2022_12.parquet")
    rows = {r.batch_month: r for r in batches.landing_inventory(spark, extra, T.BATCH_NAMING, T.MONTHS).collect()}
    assert rows["2022-12"].present is True
    assert len(rows) == 6

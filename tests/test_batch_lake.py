"""Layers kept batch by batch equal layers built from all batches at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieve.plans import batch_lake as B
from sieve.plans import trips as T
from tests.helpers import as_bag

MARCH = "yellow_trips_2023_03.parquet"
NO_TIME = [c for c in T.QUARANTINE_COLUMNS if c != "_ingestion_ts"]


class Stopped(Exception):
    """Stands for a run that is killed."""


def check(lake: B.BatchLake, bronze) -> None:
    """The stored layers are those of a whole gate run over ``bronze``."""
    flagged = T.flagged(bronze, lake.rules)
    assert as_bag(lake.quarantine.read().select(*NO_TIME).collect()) == as_bag(T.quarantine(flagged).select(*NO_TIME).collect())
    silver = as_bag(T.silver(flagged).collect())
    assert as_bag(lake.silver.read().collect()) == silver
    assert as_bag(lake.gold.read().select(*T.GOLD_COLUMNS).collect()) == silver


def corrected(rows):
    """March without a third of its trips, and with one new trip; made up for the test."""
    march = rows.filter(F.col("_source_file") == MARCH)
    return march.filter("crc32(cast(pickup_ts as string)) % 3 > 0").unionByName(
        march.limit(1).withColumn("total_amount", F.lit(12.34))
    )


@pytest.fixture(scope="module")
def bronze(spark, small_dir):
    return T.bronze(spark, small_dir).persist()


@pytest.fixture
def lake(spark, small_dir):
    made = B.BatchLake.fresh(spark, "batch-lake")
    made.load(small_dir)
    return made


def test_batches_one_by_one_equal_a_whole_run(spark, small_dir, bronze):
    lake = B.BatchLake.fresh(spark, "batch-lake")
    for month in ["2023-04", "2023-01", "2023-05", "2023-03", "2023-02"]:
        lake.load(small_dir, [month])
    check(lake, bronze)


def test_correction_replaces_one_batch(lake, bronze):
    others = bronze.filter(F.col("_source_file") != MARCH)
    new = corrected(bronze)
    times = {tuple(r) for r in lake.bronze.read().groupBy("_source_file").agg(F.max("_ingestion_ts")).collect()}
    for _ in range(2):  # loading the same correction again changes nothing
        lake.replace_batches(new, [MARCH])
        check(lake, others.unionByName(new))
    after = {tuple(r) for r in lake.bronze.read().groupBy("_source_file").agg(F.max("_ingestion_ts")).collect()}
    assert len(times & after) == 4
    lake.replace_batches(new.limit(0), [MARCH])
    check(lake, others)


@pytest.mark.parametrize("table", ["quarantine", "silver", "gold", "bronze"])
def test_stopped_correction_is_repeated(lake, bronze, monkeypatch, table):
    new = corrected(bronze)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(getattr(lake, table), "commit", stop)
        with pytest.raises(Stopped):
            lake.replace_batches(new, [MARCH])
    lake.replace_batches(new, [MARCH])
    check(lake, bronze.filter(F.col("_source_file") != MARCH).unionByName(new))


def test_half_written_snapshot_is_ignored(lake, spark, bronze):
    from sieve.sources.tables import write_text

    write_text(spark, f"{lake.silver.path}/snapshot_999999999999_x.json", '{"2023-01": "loa')
    check(lake, bronze)


def test_replay_releases_rows_once(lake, bronze, monkeypatch, duck_small):
    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(lake.quarantine, "commit", stop)
        with pytest.raises(Stopped):
            lake.replay_quarantine(B.relaxed_rules())
    released = as_bag(lake.replay_quarantine(B.relaxed_rules()).collect())
    assert released == as_bag(duck_small.sql(B.REPLAY_QUARANTINE_SQL).fetchall())
    assert lake.replay_quarantine(B.relaxed_rules()).count() == 0
    assert as_bag(lake.silver.read().collect()) == as_bag(T.silver(T.flagged(bronze, B.relaxed_rules())).collect())


def test_bad_batch_is_held_back(spark, small_dir, bronze):
    lake = B.BatchLake.fresh(spark, "batch-lake")
    april = F.col("_source_file").like("%04.parquet")
    # Amounts in cents, made up for the test.
    wrong = bronze.withColumn("total_amount", F.when(april, F.col("total_amount") * 100).otherwise(F.col("total_amount")))
    names = [T.BATCH_NAMING.file_name(m) for m in T.MONTHS]
    assert lake.replace_batches(wrong, names, most_failed_pct=20) == [n for n in names if "04" not in n]
    check(lake, bronze.filter(~april))
    assert [r._source_file for r in lake.verdicts.read().filter("held").collect()] == [names[3]]
    lake.load(small_dir, ["2023-04"], most_failed_pct=20)
    check(lake, bronze)


def test_stored_layers_gain_a_column(spark, small_dir, duck_small):
    assert as_bag(B.widen_stored_layers(spark, small_dir).collect()) == as_bag(
        duck_small.sql(B.WIDEN_STORED_LAYERS_SQL).fetchall()
    )


def test_carried_values_follow_their_rows(spark, bronze):
    """Fees are made up for the test."""
    location = B.BatchLake.fresh(spark, "batch-lake").silver.path.rsplit("/", 1)[0]
    first, second, third = (T.BATCH_NAMING.file_name(m) for m in T.MONTHS[:3])
    good = T.flagged(bronze).filter("is_valid").select(bronze.columns).limit(1).collect()
    bad = T.flagged(bronze).filter("not is_valid").select(bronze.columns).limit(1).collect()

    def rows(batch, *fees):
        table = spark.createDataFrame(good + bad, bronze.schema).withColumn("_source_file", F.lit(batch))
        return table.withColumn("cbd_congestion_fee", F.explode(F.array(*[F.lit(fee).cast("double") for fee in fees])))

    def fees(table):
        return [None if f is None else str(f) for (f,) in table.read().select("cbd_congestion_fee").collect()]

    B.BatchLake(spark, location).replace_batches(rows(first, None), [first])
    lake = B.BatchLake(spark, location, carried=[B.CONGESTION_FEE])
    assert fees(lake.bronze) == [None, None] and fees(lake.quarantine) == fees(lake.gold) == [None]
    for batch, delivered, expected in [
        (second, [2.5, None, 1.0], "2.5"),
        (third, [2.0], "2.5"),
        (second, [1.0], "2.0"),
        (second, [float("nan"), 7.0], "nan"),
        (second, [None], "2.0"),
    ]:
        lake.replace_batches(rows(batch, *delivered), [batch])
        assert fees(lake.silver) == fees(lake.gold) == [expected]
    lake.replace_batches(rows(third, 0.5).limit(0), [third])
    assert fees(lake.gold) == [None]
    assert fees(lake.quarantine) == [None, None]

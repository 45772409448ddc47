"""Damage to stored layers shows under the right checks, and in the right months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieve.plans import layer_audits as LA
from sieve.plans import trip_audits as A
from sieve.plans import trips as T


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    bronze = T.bronze(spark, small_dir).persist()
    flagged = T.flagged(bronze)
    silver = T.silver(flagged).persist()
    return {"bronze": bronze, "quarantine": T.quarantine(flagged).persist(), "silver": silver, "gold": silver}


def violations(layers, **changed) -> dict[str, int]:
    rows = LA.audit_layers(**(layers | changed)).collect()
    assert len(rows) == 7 and all(r.passed == (r.n == 0) for r in rows)
    return {r.check_name: r.n for r in rows if r.n}


def test_whole_layers_pass(layers):
    assert violations(layers) == {}


def test_each_damage_has_its_check(layers):
    silver, quarantine = layers["silver"], layers["quarantine"]
    march = F.col("pickup_month") == F.lit("2023-03-01").cast("timestamp")
    lost = silver.filter(march).count()
    assert violations(layers, silver=silver.filter(~march)) == {"silver_missing": lost, "gold_extra": lost}
    new = silver.limit(1).withColumn("total_amount", F.lit(0.01))
    assert violations(layers, silver=silver.unionByName(new)) == {"silver_extra": 1, "gold_missing": 1}
    assert violations(layers, silver=silver.unionByName(silver.orderBy("pickup_ts").limit(3))) == {"silver_repeated": 3}
    unknown = quarantine.filter("passenger_count is null").count()
    assert violations(layers, quarantine=quarantine.filter("passenger_count is not null")) == {"quarantine_missing": unknown}
    assert violations(layers, quarantine=quarantine.unionByName(quarantine)) == {"quarantine_extra": quarantine.count()}
    moved = quarantine.withColumn("_source_file", F.lit("other"))
    assert violations(layers, quarantine=moved) == {c: quarantine.count() for c in ("quarantine_missing", "quarantine_extra")}


def test_lost_silver_rows_unbalance_their_month(layers):
    march = F.col("pickup_month") == F.lit("2023-03-01").cast("timestamp")
    lost = LA.reconcile_months(layers["bronze"], layers["quarantine"], layers["silver"].filter(~march))
    assert [str(r.pickup_month)[:7] for r in lost.filter("not balanced").collect()] == ["2023-03"]


def test_profiles_are_close_to_exact_figures(spark, small_dir, duck_small):
    rows = {(r._source_file, r.column_name): r for r in A.profile_batches(spark, small_dir).collect()}
    for month in T.MONTHS:
        table = T.BATCH_NAMING.file_name(month).removesuffix(".parquet")
        columns = duck_small.sql(f"DESCRIBE {table}").fetchall()
        for name, kind, *_ in columns:
            row = rows.pop((f"{table}.parquet", name.lower()))
            value = f"epoch({name})" if "TIMESTAMP" in kind else f"{name}::DOUBLE" if kind != "VARCHAR" else "NULL::DOUBLE"
            exact = duck_small.sql(
                f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}), min({value}), max({value}) FROM {table}"
            ).fetchall()[0]
            assert (row.n_rows, row.n_null, row.min_value, row.max_value) == (*exact[:2], *exact[3:])
            assert abs(row.n_distinct - exact[2]) <= 0.1 * exact[2]
            for found, share in ((row.p50, 0.5), (row.p99, 0.99)):
                assert (found is None) == (kind == "VARCHAR")
                if found is not None:
                    below, upto = duck_small.sql(
                        f"SELECT avg(({value} < {found})::INT), avg(({value} <= {found})::INT) FROM {table} WHERE {name} IS NOT NULL"
                    ).fetchall()[0]
                    assert below <= share + 0.005 and upto >= share - 0.005
    assert not rows


def test_profiles_order_nan_above_infinity(spark):
    from sieve.sources.profiles import percentiles

    values = [(float(v),) for v in [*range(97), "inf", "nan", "nan"]]
    p = spark.createDataFrame(values, "v double").agg(percentiles(F.col("v"), [0.5, 0.98, 0.99])).first()[0]
    assert p[0] == 49.0 and p[1] == float("inf") and p[2] != p[2]

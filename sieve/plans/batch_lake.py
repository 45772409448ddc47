"""Trip layers that follow their batches: new, corrected and held back ones.

``TripLake`` rebuilds every layer from all batches. ``BatchLake`` keeps the same
layers up to date when single batches arrive: only the batch's own rows are checked
against the rules, and only trips that appear or disappear with it change in silver
and gold. A trip that a batch no longer delivers stays if another batch has it.

Bronze and quarantine are partitioned by batch, silver and gold by pickup month.
Bronze is committed last. A run that stops before has changed layers that the same
run repeated brings to the same result, because what a batch changes is found by
comparing its new rows with those that bronze still shows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TT

from sieve.functions.rules import Rule
from sieve.operators.conform import INGESTION_TS, SOURCE_FILE, Field
from sieve.operators.flagging import FAILED_RULES, IS_VALID
from sieve.operators.metrics import time_features
from sieve.operators.scoring import percent
from sieve.plans import trips as T
from sieve.plans.layers import BRONZE_SCHEMA
from sieve.session import new_workspace, prepare_session, run_start, timestamp_literal
from sieve.sources.partitions import NO_VALUE, PartitionedTable

CORE_FIELDS = BRONZE_SCHEMA.fields[: len(T.CORE)]
QUARANTINE_SCHEMA = TT.StructType(
    [*CORE_FIELDS, TT.StructField(FAILED_RULES, TT.ArrayType(TT.StringType())), *BRONZE_SCHEMA.fields[len(T.CORE) :]]
)
SILVER_SCHEMA = TT.StructType(
    [
        *CORE_FIELDS,
        TT.StructField("pickup_month", TT.TimestampType()),
        TT.StructField("pickup_hour", TT.IntegerType()),
        TT.StructField("trip_duration_min", TT.DoubleType()),
    ]
)
CHANGE_SCHEMA = TT.StructType(
    [*CORE_FIELDS, TT.StructField("delivered", TT.BooleanType()), TT.StructField("lowered", TT.BooleanType())]
)
VERDICT_SCHEMA = TT.StructType(
    [
        TT.StructField(SOURCE_FILE, TT.StringType()),
        TT.StructField("n_rows", TT.LongType()),
        TT.StructField("n_failed", TT.LongType()),
        TT.StructField("failed_pct", TT.DoubleType()),
        TT.StructField("held", TT.BooleanType()),
        TT.StructField(INGESTION_TS, TT.TimestampType()),
    ]
)


def same_trip(a: DataFrame, b: DataFrame) -> Column:
    """Equal core columns; NULLs equal each other, and so do NaNs."""
    return reduce(and_, (a[c].eqNullSafe(b[c]) for c in T.CORE))


def within_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Rows from the first to the last of these ``YYYY-MM`` months, by pickup time."""
    dated = [m for m in months if m != NO_VALUE]
    wanted = F.col("pickup_ts").isNull() if NO_VALUE in months else F.lit(False)
    if dated:
        first = timestamp_literal(f"{min(dated)}-01 00:00:00")
        after_last = timestamp_literal(f"{max(dated)}-01 00:00:00") + F.expr("INTERVAL 1 MONTH")
        wanted = wanted | ((F.col("pickup_ts") >= first) & (F.col("pickup_ts") < after_last))
    return df.filter(wanted)


class BatchLake:
    """Bronze, quarantine, silver and gold under ``location``, kept batch by batch.

    ``rules`` must stay the same between runs, unless ``replay_quarantine`` has
    changed them.

    ``carried`` names further source columns that all layers keep. They do not tell
    trips apart: silver and gold hold the largest value among a trip's rows, NaN being
    larger than every number. A stored lake gains a column when it is opened with it;
    rows stored before then have NULL there, and their batches are not read again. From
    then on the lake must be opened with that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[Rule] | None = None,
        carried: Sequence[Field] = (),
    ):
        prepare_session(spark)
        self.spark = spark
        self.rules = rules or T.trip_rules()
        self.contract = [*T.TRIP_CONTRACT, *[replace(field, optional=True) for field in carried]]
        self.carried = [field.target for field in carried]
        month = F.date_format("pickup_ts", "yyyy-MM")

        def table(name: str, schema: TT.StructType, partition: Column) -> PartitionedTable:
            return PartitionedTable(spark, f"{location.rstrip('/')}/{name}", schema, partition)

        def widened(schema: TT.StructType) -> TT.StructType:
            wide = TT.StructType(list(schema.fields))
            for field in carried:
                wide.add(field.target, field.type)
            return wide

        self.bronze = table("bronze", widened(BRONZE_SCHEMA), F.col(SOURCE_FILE))
        self.quarantine = table("quarantine", widened(QUARANTINE_SCHEMA), F.col(SOURCE_FILE))
        self.silver = table("silver", widened(SILVER_SCHEMA), month)
        self.gold = table("gold", widened(SILVER_SCHEMA), month)
        self.verdicts = table("verdicts", VERDICT_SCHEMA, F.col(SOURCE_FILE))
        # Trips that a step adds or removes; never committed, read by that step alone.
        self.changes = table("changes", widened(CHANGE_SCHEMA), month)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "BatchLake":
        """A lake in a new folder under the session's shared directory."""
        return cls(spark, new_workspace(spark, label))

    # batches ---------------------------------------------------------------------

    def load(
        self,
        data_dir: str,
        months: Sequence[str] = T.MONTHS,
        most_failed_pct: float | None = None,
        ingestion_ts: _dt.datetime | None = None,
    ) -> list[str]:
        """Load the batches of these months, replacing earlier deliveries of them.

        With ``most_failed_pct``, a batch of which more rows fail a rule is held back:
        an earlier delivery of it stays, and nothing of the new one is published. Every
        batch's verdict is kept in ``verdicts``. Returns the names of the loaded batches.
        """
        names = [T.BATCH_NAMING.file_name(month) for month in months]
        rows = T.bronze(self.spark, data_dir, months, ingestion_ts or run_start(), contract=self.contract)
        return self.replace_batches(rows, names, most_failed_pct)

    def replace_batches(
        self, rows: DataFrame, names: Sequence[str], most_failed_pct: float | None = None
    ) -> list[str]:
        """Let conformed rows with lineage replace all rows of the batches ``names``."""
        load = self.bronze.stage(rows)
        accepted = self._judge(load, names, most_failed_pct)
        if accepted:
            delivered = T.flagged(self.bronze.read_load(load, accepted), self.rules)
            self.quarantine.replace(delivered.filter(~F.col(IS_VALID)), accepted)
            self._carry(self._valid(delivered), accepted)
            self.bronze.commit(load, accepted)
        return accepted

    def _judge(self, load: str, names: Sequence[str], most_failed_pct: float | None) -> list[str]:
        """Record each batch's share of failing rows; return the accepted ones."""
        flagged = T.flagged(self.bronze.read_load(load), self.rules)
        held = F.lit(False) if most_failed_pct is None else F.col("n_failed") * 100 > F.col("n_rows") * most_failed_pct
        verdicts = (
            flagged.groupBy(SOURCE_FILE)
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(~F.col(IS_VALID)).alias("n_failed"),
                F.max(INGESTION_TS).alias(INGESTION_TS),
            )
            .withColumns({"failed_pct": percent("n_failed", "n_rows", 4), "held": held})
        )
        self.verdicts.replace(verdicts, names)
        rejected = {r[0] for r in self.verdicts.read(names).filter("held").select(SOURCE_FILE).collect()}
        return [name for name in names if name not in rejected]

    def _valid(self, flagged: DataFrame) -> DataFrame:
        """Valid rows with their carried values, copies kept."""
        return flagged.filter(IS_VALID).select(*T.CORE, *self.carried)

    def _trips(self, rows: DataFrame) -> DataFrame:
        """Each trip once, with the largest of its carried values."""
        largest = [F.max(name).alias(name) for name in self.carried]
        return rows.groupBy(*T.CORE).agg(*largest) if largest else rows.distinct()

    def _carry(self, valid: DataFrame, batches: Sequence[str]) -> None:
        """Bring silver and gold in line with the new valid rows of these batches."""
        before = self._valid(T.flagged(self.bronze.read(batches), self.rules))
        now = F.col("now")
        trips = (
            before.withColumn("now", F.lit(False))
            .unionByName(valid.withColumn("now", F.lit(True)))
            .groupBy(*T.CORE)
            .agg(
                F.bool_or(~now).alias("was"),
                F.bool_or(now).alias("delivered"),
                *[F.max(F.when(now, F.col(name))).alias(name) for name in self.carried],
                *[F.max(F.when(~now, F.col(name))).alias(f"old_{name}") for name in self.carried],
            )
        )
        falls, rises = [F.col("was") & ~F.col("delivered")], [~F.col("was")]
        for new, old in ((F.col(name), F.col(f"old_{name}")) for name in self.carried):
            falls.append(old.isNotNull() & (new.isNull() | (new < old)))
            rises.append(new.isNotNull() & (old.isNull() | (new > old)))
        lowered = F.coalesce(reduce(or_, falls), F.lit(False))
        load = self.changes.stage(trips.withColumn("lowered", lowered).filter(F.col("lowered") | reduce(or_, rises)))
        months = self.changes.load_partitions(load)
        if not months:
            return
        changes = self.changes.read_load(load)
        # What these batches no longer deliver may still stand in others. Such trips
        # are few, so the rows of other batches stay where they are.
        withdrawn = changes.filter("lowered").select(*T.CORE)
        others = self.bronze.read([name for name in self.bronze.partitions() if name not in batches])
        elsewhere = self._valid(T.flagged(within_months(others, months), self.rules))
        kept = elsewhere.join(withdrawn, same_trip(elsewhere, withdrawn), "left_semi")
        silver = self.silver.read(months)
        unchanged = silver.join(withdrawn, same_trip(silver, withdrawn), "left_anti")
        delivered = changes.filter("delivered").select(*T.CORE, *self.carried)
        self._publish(unchanged, kept.unionByName(delivered), months)

    def _publish(self, silver: DataFrame, added: DataFrame, months: Sequence[str]) -> None:
        """Replace these months by the trips of ``silver`` and the added ones."""
        trips = self._trips(silver.select(*T.CORE, *self.carried).unionByName(added))
        self.silver.replace(self._with_times(trips), months)
        self.gold.replace(T.gold_layout(self.silver.read(months)), months)

    def _with_times(self, trips: DataFrame) -> DataFrame:
        return time_features(trips, "pickup_ts", "dropoff_ts").select(*T.SILVER_COLUMNS, *self.carried)

    def publish_view(self, name: str) -> DataFrame:
        """Show gold as it is now to this session's SQL, replacing a view of that name."""
        self.gold.read().createOrReplaceTempView(name)
        return self.spark.table(name)

    # rules -------------------------------------------------------------------------

    def replay_quarantine(self, rules: Sequence[Rule]) -> DataFrame:
        """Release quarantined rows that pass ``rules``, which hold from now on.

        Returns the released trips, each once, with the columns of silver. They enter
        silver and gold before their rows leave quarantine, so a run that stops in
        between is repeated without losing or repeating a trip. Rows that still fail
        keep the reasons they were quarantined for.
        """
        reasons = "first_reasons_"
        stored = self.quarantine.read().withColumnRenamed(FAILED_RULES, reasons)
        judged = T.flagged(stored, rules)
        passing = self._trips(self._valid(judged))
        load = self.changes.stage(passing.withColumns({"delivered": F.lit(True), "lowered": F.lit(False)}))
        months = self.changes.load_partitions(load)
        released = self.changes.read_load(load).select(*T.CORE, *self.carried)
        if months:
            self._publish(self.silver.read(months), released, months)
            batches = [r[0] for r in judged.filter(IS_VALID).select(SOURCE_FILE).distinct().collect()]
            remaining = judged.filter(~F.col(IS_VALID) & F.col(SOURCE_FILE).isin(batches))
            self.quarantine.replace(
                remaining.drop(FAILED_RULES).withColumnRenamed(reasons, FAILED_RULES), batches
            )
        self.rules = rules
        return self._with_times(released)


def relaxed_rules() -> list[Rule]:
    """The trip rules for rows whose passengers were not counted or are none."""
    return [rule for rule in T.trip_rules(min_passengers=0) if rule.name != "passenger_count_not_null"]


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips released from quarantine once missing and zero passenger counts are accepted."""
    lake = BatchLake.fresh(spark, "trips")
    lake.load(data_dir)
    return lake.replay_quarantine(relaxed_rules())


CONGESTION_FEE = Field("cbd_congestion_fee", "cbd_congestion_fee", "double")


def widen_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after the congestion fee, new in April, joined layers stored since January."""
    location = new_workspace(spark, "trips")
    lake = BatchLake(spark, location)
    lake.load(data_dir, T.MONTHS[:3])
    lake.publish_view("trusted_trips")
    wider = BatchLake(spark, location, carried=[CONGESTION_FEE])
    wider.load(data_dir, T.MONTHS[3:])
    return wider.publish_view("trusted_trips")


WIDEN_STORED_LAYERS_SQL = T.TRIP_LAYERS_SQL + """
, fees AS (
  SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
    max(cbd_congestion_fee) AS cbd_congestion_fee
  FROM yellow_trips_2023_04 GROUP BY ALL
)
SELECT s.*, f.cbd_congestion_fee
FROM silver s LEFT JOIN fees f ON s.vendor_id IS NOT DISTINCT FROM f.VendorID
  AND s.passenger_count IS NOT DISTINCT FROM f.passenger_count AND s.total_amount = f.total_amount
  AND s.pickup_ts = f.tpep_pickup_datetime AND s.dropoff_ts = f.tpep_dropoff_datetime
"""

REPLAY_QUARANTINE_SQL = T.TRIP_LAYERS_SQL + """
SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
  date_trunc('month', pickup_ts) AS pickup_month, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
  round(dur / 60.0, 2) AS trip_duration_min
FROM flagged
WHERE NOT is_valid AND (passenger_count BETWEEN 0 AND 6) IS NOT FALSE
  AND NOT (f_pickup_not_null OR f_dropoff_not_null OR f_total_amount_not_null OR f_total_amount_positive
    OR f_total_amount_within_cap OR f_dropoff_after_pickup OR f_trip_duration_within_24h
    OR f_pickup_within_period OR f_vendor_id_valid)
"""

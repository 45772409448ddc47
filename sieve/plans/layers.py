"""The stored trip layers: ingest, quality gate, gold, and full refreshes.

``TripLake`` owns one namespace of tables. Each step reads the previous
layer from storage, as separately scheduled jobs would, and replaces its own
layer whole (see ``sieve.sources.tables``), so a step that fails leaves the
previous version readable and a restart simply runs the steps again. Only
the quality history is appended to: once per quality gate that completes its
history write.

Physical layout: bronze is partitioned by source file (one folder per
batch, as the incremental and streaming loads write it), flagged rows by
validity (quarantine and silver each read only their part), and gold by
pickup month after a range repartition (month filters prune folders, time
filters skip row groups). Silver and quarantine are plain tables.

The row counts each step reports come from ``DataFrame.observe`` during the
writes, not from extra passes over the data. Every observation sits in the
final stage of its write job, never before a shuffle, so a map stage rerun
after an executor loss cannot count rows twice.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TT

from sieve.functions.rules import Rule
from sieve.operators import dedup, reconcile, scoring
from sieve.operators.conform import SOURCE_FILE
from sieve.operators.flagging import IS_VALID
from sieve.operators.history import HISTORY_COLUMNS, stamp_run
from sieve.operators.metrics import time_features
from sieve.plans import trip_reports as TR
from sieve.plans import trips as T
from sieve.plans.quality_reports import read_history
from sieve.session import new_workspace, run_start, prepare_session
from sieve.sources import incremental
from sieve.sources.tables import TableStore, list_dir, row_count_by

GOLD_VIEW = "trips_gold_view"

MONTHLY_SUMMARY_SQL_TEXT = """
SELECT pickup_month, COUNT(*) AS trips, ROUND(AVG(total_amount), 2) AS avg_ticket
FROM {ns}.trips_gold_view
GROUP BY pickup_month
ORDER BY pickup_month
"""


@dataclass
class GateReport:
    """Counts observed while the quality gate wrote its layers."""

    run_ts: _dt.datetime
    quarantined: int = 0
    valid_before_dedup: int = 0
    silver_rows: int = 0

    @property
    def duplicates_removed(self) -> int:
        return self.valid_before_dedup - self.silver_rows


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


@dataclass
class TripLake:
    """The trip layers of one namespace, stored under ``location``."""

    spark: SparkSession
    namespace: str
    location: str
    history_seed: DataFrame | None = None
    file_format: str = "parquet"
    reports: list[GateReport] = field(default_factory=list)

    def __post_init__(self) -> None:
        prepare_session(self.spark)
        self.store = TableStore(self.spark, self.namespace, self.location, self.file_format)

    @classmethod
    def fresh(
        cls, spark: SparkSession, label: str, history_seed: DataFrame | None = None, file_format: str = "parquet"
    ) -> "TripLake":
        """A lake in a new folder under the session's shared directory."""
        return cls(spark, f"{label}_{uuid.uuid4().hex[:8]}", new_workspace(spark, label), history_seed, file_format)

    # bronze --------------------------------------------------------------

    def ingest_bronze(
        self, data_dir: str, months: Sequence[str] = T.MONTHS, ingestion_ts: _dt.datetime | None = None
    ) -> DataFrame:
        """Read each batch under its own schema, conform, stack, replace bronze.

        Bronze is stored partitioned by source file, the same layout the
        incremental and streaming loads use: each batch is one folder, and an
        audit or reload of one batch reads only that folder.
        """
        self.store.ensure_namespace()
        bronze = T.bronze(self.spark, data_dir, months, ingestion_ts or run_start())
        return self.store.overwrite(bronze, "bronze", partition_by=[SOURCE_FILE]).select(*T.BRONZE_COLUMNS)

    def rows_per_source_file(self) -> DataFrame:
        """Audit of bronze: rows per source batch file."""
        return row_count_by(self.store.read("bronze"), SOURCE_FILE)

    # silver ----------------------------------------------------------------

    def _history_ready(self) -> None:
        if not self.store.exists("history") and self.history_seed is not None:
            self.store.overwrite(self.history_seed.select(*HISTORY_COLUMNS), "history")

    def quality_gate(
        self, run_ts: _dt.datetime | None = None, rules: Sequence[Rule] | None = None
    ) -> DataFrame:
        """Flag, score, quarantine and deduplicate bronze; return silver.

        Steps, in order: store the flagged rows, counting failures per rule
        as they are written; append the scorecard stamped with the run time
        to the history; replace quarantine; replace silver.
        """
        report = GateReport(run_ts or run_start())
        rules = rules or T.trip_rules()
        counts = Observation("rule_counts")
        bronze = self.store.read("bronze").select(*T.BRONZE_COLUMNS)
        observed = T.flagged(bronze, rules).observe(
            counts, *scoring.count_columns(rules), F.count(F.lit(1)).alias(scoring.TOTAL)
        )
        # Stored partitioned by validity: quarantine and silver each read only
        # their own part of the flagged rows.
        flagged = self.store.overwrite(observed, "flagged", partition_by=[IS_VALID])

        # The rule counts were taken while the flagged rows were written.
        wide = self.spark.createDataFrame([Row(**counts.get)])
        card = stamp_run(scoring.scorecard_from_counts(wide, rules), report.run_ts).select(*HISTORY_COLUMNS)
        self._history_ready()
        self.store.append(card, "history")

        quarantined, q_obs = _count(T.quarantine(flagged), "quarantined")
        self.store.overwrite(quarantined, "quarantine")

        # Copies per trip are counted by the deduplicating aggregation itself,
        # and both totals are observed after its exchange, in the stage that
        # writes: a rerun of the map stage cannot count rows twice there.
        dedup_counts = Observation("dedup_counts")
        keyed = (
            T.valid(flagged)
            .groupBy(*T.CORE)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .observe(
                dedup_counts,
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("before"),
                F.count(F.lit(1)).alias("after"),
            )
        )
        silver = time_features(keyed.drop("_copies"), "pickup_ts", "dropoff_ts").select(*T.SILVER_COLUMNS)
        out = self.store.overwrite(silver, "silver")

        report.quarantined = q_obs.get["n"]
        report.valid_before_dedup = dedup_counts.get["before"]
        report.silver_rows = dedup_counts.get["after"]
        self.reports.append(report)
        return out.select(*T.SILVER_COLUMNS)

    def duplicate_report(self) -> DataFrame:
        """Rows before and after deduplication, from the last gate's counts."""
        r = self.reports[-1]
        schema = "n_before long, n_after long, n_removed long"
        return self.spark.createDataFrame([(r.valid_before_dedup, r.silver_rows, r.duplicates_removed)], schema)

    # gold ------------------------------------------------------------------

    def publish_gold(self) -> DataFrame:
        """Replace gold with silver's consumer columns; replace its view.

        Gold is stored partitioned by pickup month, so reports that select
        months read only those folders.
        """
        self.store.ensure_namespace()
        gold = T.gold_layout(T.gold(self.store.read("silver")))
        self.store.overwrite(gold, "gold", partition_by=T.GOLD_PARTITIONS)
        return self.store.publish_view(GOLD_VIEW, "gold", T.GOLD_COLUMNS)

    def gold_monthly_summary(self) -> DataFrame:
        """Trips and average ticket per month, in SQL over the gold view."""
        self.store.read("gold")
        return self.store.sql(MONTHLY_SUMMARY_SQL_TEXT)

    # comparisons -----------------------------------------------------------

    def compare_monthly_amount(self) -> DataFrame:
        """Average amount per month, stored bronze against stored gold."""
        return TR.compare_monthly_amount_of(self.store.read("bronze"), self.store.read("gold"))

    def compare_hourly_passengers(self) -> DataFrame:
        """Average passengers per hour of May, stored bronze against stored gold."""
        return TR.compare_hourly_passengers_of(self.store.read("bronze"), self.store.read("gold"))

    # whole runs ------------------------------------------------------------

    def refresh(self, data_dir: str, months: Sequence[str] | None = None, **limits: object) -> None:
        """One full run: ingest, gate, publish, and both comparisons.

        ``months`` (``YYYY-MM``) defaults to every landed batch, and the period
        rule follows them. ``limits`` are those of ``trip_rules``, such as
        ``max_total``.
        """
        months = months or landed_months(self.spark, data_dir)
        self.ingest_bronze(data_dir, months)
        self.quality_gate(rules=T.rules_for(months, **limits))
        self.publish_gold()
        self.compare_monthly_amount().collect()
        self.compare_hourly_passengers().collect()

    def reconcile(self) -> DataFrame:
        """Check the stored layers: ingested - quarantined - duplicates = clean.

        Duplicates are counted among the valid flagged rows, not derived from
        silver, so rows missing from any layer break the balance.
        """
        removed = dedup.duplicate_report(T.valid(self.store.read("flagged")), T.DEDUP_KEYS)
        return reconcile.reconcile(
            self.store.read("bronze"), self.store.read("quarantine"), removed, self.store.read("silver")
        )

    def layer_counts(self) -> DataFrame:
        """Rows of each stored layer and of the history."""
        names = ["bronze", "quarantine", "silver", "gold", "history"]
        return reconcile.layer_counts([(n, self.store.read(n)) for n in names])


def landed_months(spark: SparkSession, data_dir: str) -> list[str]:
    """The ``YYYY-MM`` months whose batches have landed, files and folders alike."""
    names = (re.match(T.BATCH_NAMING.regex, name) for name, _ in list_dir(spark, data_dir))
    return sorted(f"{m[1]}-{m[2]}" for m in names if m)


# Incremental bronze ------------------------------------------------------------

BRONZE_SCHEMA = TT.StructType(
    [
        TT.StructField("vendor_id", TT.LongType()),
        TT.StructField("passenger_count", TT.DoubleType()),
        TT.StructField("total_amount", TT.DoubleType()),
        TT.StructField("pickup_ts", TT.TimestampType()),
        TT.StructField("dropoff_ts", TT.TimestampType()),
        TT.StructField("_ingestion_ts", TT.TimestampType()),
        TT.StructField(SOURCE_FILE, TT.StringType()),
    ]
)


def load_bronze_increment(spark: SparkSession, landing_dir: str, table_path: str) -> list[str]:
    """Append to bronze the landed batches it does not hold; return them."""
    prepare_session(spark)
    landed = incremental.landed_batches(spark, landing_dir, T.BATCH_NAMING)
    started = run_start()
    return incremental.load_new_batches(
        spark,
        landed,
        table_path,
        SOURCE_FILE,
        lambda paths: T.bronze(spark, landing_dir, ingestion_ts=started, paths=paths),
    )


def read_incremental_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """Bronze loaded batch by batch, in the bronze column order."""
    return incremental.read_partitioned(spark, table_path, SOURCE_FILE, BRONZE_SCHEMA, T.BRONZE_COLUMNS)


# Jobs over a folder of batches ----------------------------------------------------


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze of a fresh run, read back from its stored table."""
    return TripLake.fresh(spark, "trips").ingest_bronze(data_dir)


def _gated(spark: SparkSession, data_dir: str, history_seed: DataFrame | None = None) -> TripLake:
    lake = TripLake.fresh(spark, "trips", history_seed)
    lake.ingest_bronze(data_dir)
    lake.quality_gate()
    return lake


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of a fresh run, read back from its stored table."""
    return _gated(spark, data_dir).store.read("silver").select(*T.SILVER_COLUMNS)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of a fresh run, read back from its stored table."""
    return _gated(spark, data_dir).store.read("quarantine").select(*T.QUARANTINE_COLUMNS)


def append_scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after appending this run's stamped scorecard to it."""
    lake = _gated(spark, data_dir, read_history(spark, data_dir))
    return lake.store.read("history").select(*HISTORY_COLUMNS)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows read back through the replaceable view."""
    return _gated(spark, data_dir).publish_gold()


def gold_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and average ticket, in SQL over the published view."""
    lake = _gated(spark, data_dir)
    lake.publish_gold()
    return lake.gold_monthly_summary()


def full_refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two complete runs in one namespace; the layers and history after them."""
    lake = TripLake.fresh(spark, "trips", read_history(spark, data_dir))
    lake.refresh(data_dir, T.MONTHS)
    lake.refresh(data_dir, T.MONTHS)
    return lake.layer_counts()


def incremental_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after a load and a repeated load of the landed batches."""
    table = f"{new_workspace(spark, 'bronze-incremental')}/bronze"
    load_bronze_increment(spark, data_dir, table)
    load_bronze_increment(spark, data_dir, table)
    return read_incremental_bronze(spark, table)


# Reference SQL (DuckDB) for the stored layers, over the batch tables.

QUALITY_GATE_SQL = T.TRIP_LAYERS_SQL + "SELECT * FROM silver"

GOLD_MONTHLY_SUMMARY_SQL = T.TRIP_LAYERS_SQL + """
SELECT pickup_month, count(*) AS trips, round(avg(total_amount), 2) AS avg_ticket
FROM silver GROUP BY 1 ORDER BY 1
"""

FULL_REFRESH_RERUN_SQL = T.TRIP_LAYERS_SQL + """
SELECT 'bronze' AS layer, count(*) AS n FROM bronze
UNION ALL SELECT 'quarantine', count(*) FROM quarantine
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM silver
UNION ALL SELECT 'history', (SELECT count(*) FROM dq_history) + 22
"""

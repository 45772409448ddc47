"""Continuously maintained quality and metric views over streams.

Both monitors are stateful streaming aggregations: the running counts or
sums live in the checkpointed state store, so a restart resumes them without
double counting. After each micro-batch the complete current result, which
has one row per rule or per month and so stays small, is published as a new
version of a stored table (see ``sieve.sources.tables``); readers always see
the result of a whole micro-batch. No month is ever closed: a late row for an
earlier month updates that month's row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.functions.rules import Rule
from sieve.operators import scoring
from sieve.plans import trips as T
from sieve.session import prepare_session
from sieve.sources.tables import TableStore


def rule_counts(bronze_rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Running failures per rule and running row count, one wide row."""
    return scoring.failure_counts(T.flagged(bronze_rows, rules), rules)


def monthly_amount(silver_rows: DataFrame) -> DataFrame:
    """Running trusted average amount and trips per pickup month."""
    return silver_rows.groupBy("pickup_month").agg(
        F.round(F.avg("total_amount"), 2).alias("avg_trusted"), F.count(F.lit(1)).alias("n_trusted")
    )


@dataclass
class Monitor:
    """A streaming aggregation republished whole after every micro-batch."""

    store: TableStore
    table: str
    checkpoint: str

    def start(self, aggregate: DataFrame, shape, available_now: bool = True) -> StreamingQuery:
        """Run ``aggregate`` in complete mode; publish ``shape(result)`` each time."""
        prepare_session(self.store.spark)
        self.store.ensure_namespace()
        writer = (
            aggregate.writeStream.outputMode("complete")
            .foreachBatch(lambda df, epoch: self.store.overwrite(shape(df), self.table))
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current(self) -> DataFrame:
        return self.store.read(self.table)


def start_rule_counts(
    spark: SparkSession, bronze_rows: DataFrame, monitor: Monitor, available_now: bool = True
) -> StreamingQuery:
    """Keep the scorecard of everything seen so far."""
    rules = T.trip_rules()
    return monitor.start(
        rule_counts(bronze_rows, rules), lambda wide: scoring.scorecard_from_counts(wide, rules), available_now
    )


def start_monthly_amount(
    spark: SparkSession, silver_rows: DataFrame, monitor: Monitor, available_now: bool = True
) -> StreamingQuery:
    """Keep the trusted monthly average amount and trip count."""
    return monitor.start(monthly_amount(silver_rows), lambda df: df, available_now)

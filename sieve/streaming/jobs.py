"""Streaming jobs over a folder of landed batch files.

Each job gives itself a fresh folder under the session's shared directory,
runs its streams with the ``availableNow`` trigger (process everything that
has landed, in several micro-batches, then stop) and returns what the sinks
hold. Running a stream a second time from the same checkpoint is a restart:
it resumes from the saved progress and finds nothing left to do.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from sieve.plans import trips as T
from sieve.session import new_workspace
from sieve.sources.tables import TableStore, list_dir
from sieve.streaming.bronze_stream import BronzeStream, files_per_batch
from sieve.streaming.gate_stream import GateStream
from sieve.streaming.monitors import Monitor, start_monthly_amount, start_rule_counts


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def run_bronze_stream(spark: SparkSession, data_dir: str, workspace: str) -> BronzeStream:
    """Ingest the landed files as a stream, then restart it once.

    Like the batch jobs, it takes every batch in the folder as finished.
    """
    folder = data_dir.rstrip("/")
    landed = [f"{folder}/{name}" for name, _ in list_dir(spark, folder) if re.match(T.BATCH_NAMING.regex, name)]
    stream = BronzeStream(
        data_dir,
        f"{workspace}/bronze",
        f"{workspace}/checkpoints/bronze",
        max_files=2 * files_per_batch(spark, landed),
        at_rest=True,
    )
    _await([stream.start(spark)])
    _await([stream.start(spark)])
    return stream


def run_gate_stream(spark: SparkSession, bronze: BronzeStream, workspace: str) -> GateStream:
    """Gate the streamed bronze about a batch at a time, then restart the gate once."""
    gate = GateStream(f"{workspace}/quarantine", f"{workspace}/silver", f"{workspace}/checkpoints/gate")
    max_files = bronze.files_per_batch(spark)
    _await(gate.start(spark, bronze.bronze_stream(spark, max_files)))
    _await(gate.start(spark, bronze.bronze_stream(spark, max_files)))
    return gate


def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built by the file stream, read back."""
    workspace = new_workspace(spark, "stream-bronze")
    return run_bronze_stream(spark, data_dir, workspace).bronze(spark)


def streaming_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built by the streaming gate over streamed bronze, read back."""
    workspace = new_workspace(spark, "stream-gate")
    bronze = run_bronze_stream(spark, data_dir, workspace)
    return run_gate_stream(spark, bronze, workspace).silver(spark)


def streaming_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running scorecard once all streamed bronze rows are counted."""
    workspace = new_workspace(spark, "stream-counts")
    bronze = run_bronze_stream(spark, data_dir, workspace)
    store = TableStore(spark, f"monitors_{uuid.uuid4().hex[:8]}", f"{workspace}/tables")
    monitor = Monitor(store, "rule_counts", f"{workspace}/checkpoints/rule_counts")
    max_files = bronze.files_per_batch(spark)
    for _ in range(2):
        _await([start_rule_counts(spark, bronze.bronze_stream(spark, max_files), monitor)])
    return monitor.current()


def streaming_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running monthly trusted amount once all streamed silver is seen."""
    workspace = new_workspace(spark, "stream-monthly")
    gate = run_gate_stream(spark, run_bronze_stream(spark, data_dir, workspace), workspace)
    store = TableStore(spark, f"monitors_{uuid.uuid4().hex[:8]}", f"{workspace}/tables")
    monitor = Monitor(store, "monthly_amount", f"{workspace}/checkpoints/monthly_amount")
    for _ in range(2):
        _await([start_monthly_amount(spark, gate.silver_rows_stream(spark, max_files=16), monitor)])
    return monitor.current().select("pickup_month", "avg_trusted", "n_trusted").orderBy("pickup_month")


def run_continuously(spark: SparkSession, landing_dir: str, location: str, once: bool = False) -> list:
    """Start every stream over one landing folder, with state under ``location``.

    Bronze ingest, the gate (quarantine and silver) and both monitors run
    side by side, each with its own checkpoint, so any of them can be stopped
    and restarted on its own. With ``once`` every stream processes what has
    landed and stops; otherwise they trigger every minute until stopped.
    Returns the started queries.
    """
    available_now = once
    bronze = BronzeStream(landing_dir, f"{location}/bronze", f"{location}/checkpoints/bronze", max_files=8)
    queries = [bronze.start(spark, available_now)]
    if once:
        _await(queries)
    gate = GateStream(f"{location}/quarantine", f"{location}/silver", f"{location}/checkpoints/gate")
    gate_queries = gate.start(spark, bronze.bronze_stream(spark, max_files=8), available_now)
    queries += gate_queries
    if once:
        _await(gate_queries)
    store = TableStore(spark, "trip_monitors", f"{location}/monitors")
    counts = Monitor(store, "rule_counts", f"{location}/checkpoints/rule_counts")
    queries.append(start_rule_counts(spark, bronze.bronze_stream(spark, max_files=8), counts, available_now))
    if once:
        _await(queries[-1:])
    monthly = Monitor(store, "monthly_amount", f"{location}/checkpoints/monthly_amount")
    queries.append(start_monthly_amount(spark, gate.silver_rows_stream(spark, max_files=64), monthly, available_now))
    if once:
        _await(queries[-1:])
    return queries

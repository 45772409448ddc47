"""Streams end with the same rows as the batch jobs and survive restarts."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from sieve.operators import scoring
from sieve.plans import trip_reports as TR
from sieve.plans import trips as T
from sieve.session import new_workspace
from sieve.sources.tables import list_dir
from sieve.streaming import jobs as S
from sieve.streaming.bronze_stream import BronzeStream
from sieve.streaming.gate_stream import GateStream
from tests.helpers import as_bag


def test_files_landing_over_time_are_each_ingested_once(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    workspace = new_workspace(spark, "stream-test")
    stream = BronzeStream(landing, f"{workspace}/bronze", f"{workspace}/checkpoints/bronze")
    names = [T.BATCH_NAMING.file_name(m) for m in T.MONTHS]
    for name in (names[4], names[0]):
        shutil.copy(os.path.join(small_dir, name), os.path.join(landing, name))
    stream.start(spark).awaitTermination()
    for name in names[1:4]:
        shutil.copy(os.path.join(small_dir, name), os.path.join(landing, name))
    # The restart resumes from the checkpoint and picks up only the new files.
    stream.start(spark).awaitTermination()
    stream.start(spark).awaitTermination()
    cols = T.CORE + ["_source_file"]
    got = stream.bronze(spark).select(*cols)
    want = T.bronze(spark, small_dir).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_gate_equals_batch_gate(spark, small_dir):
    workspace = new_workspace(spark, "stream-gate-test")
    bronze = S.run_bronze_stream(spark, small_dir, workspace)
    gate = S.run_gate_stream(spark, bronze, workspace)
    flagged = T.flagged(T.bronze(spark, small_dir))
    assert as_bag(gate.silver(spark).collect()) == as_bag(T.silver(flagged).collect())
    cols = T.CORE + ["_source_file"]
    assert as_bag(gate.quarantine(spark).select(*cols).collect()) == as_bag(T.quarantine(flagged).select(*cols).collect())


def test_running_monitors_equal_batch_results(spark, small_dir):
    flagged = T.flagged(T.bronze(spark, small_dir))
    counts = S.streaming_rule_counts(spark, small_dir).collect()
    assert as_bag(counts) == as_bag(scoring.scorecard(flagged, T.trip_rules()).collect())
    monthly = S.streaming_monthly_amount(spark, small_dir).collect()
    assert as_bag(monthly) == as_bag(TR.monthly_trusted_of(T.gold(T.silver(flagged))).collect())


def test_gate_stream_restarts_without_repeating(spark, small_dir):
    workspace = new_workspace(spark, "stream-gate-restart")
    bronze = S.run_bronze_stream(spark, small_dir, workspace)
    gate = GateStream(f"{workspace}/quarantine", f"{workspace}/silver", f"{workspace}/checkpoints/gate")
    for _ in range(3):
        for q in gate.start(spark, bronze.bronze_stream(spark, max_files=2)):
            q.awaitTermination()
    assert gate.silver(spark).count() == T.silver(T.flagged(T.bronze(spark, small_dir))).count()


def test_gate_stopped_midway_resumes_without_loss_or_repeats(spark, small_dir):
    workspace = new_workspace(spark, "stream-gate-stop")
    bronze = S.run_bronze_stream(spark, small_dir, workspace)
    gate = GateStream(f"{workspace}/quarantine", f"{workspace}/silver", f"{workspace}/checkpoints/gate")
    running = gate.start(spark, bronze.bronze_stream(spark, max_files=1), available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not all((q.lastProgress or {}).get("batchId", -1) >= 0 for q in running):
        time.sleep(0.2)
    for q in running:
        q.stop()
    for q in gate.start(spark, bronze.bronze_stream(spark, max_files=1)):
        q.awaitTermination()
    flagged = T.flagged(T.bronze(spark, small_dir))
    assert as_bag(gate.silver(spark).collect()) == as_bag(T.silver(flagged).collect())
    cols = T.CORE + ["_source_file"]
    assert as_bag(gate.quarantine(spark).select(*cols).collect()) == as_bag(T.quarantine(flagged).select(*cols).collect())


@pytest.fixture(scope="module")
def unmarked_folders(spark, small_dir, tmp_path_factory):
    """Two batches as folders of part files without a _SUCCESS."""
    folder = tmp_path_factory.mktemp("unmarked")
    for month in ("2023-01", "2023-05"):
        name = T.BATCH_NAMING.file_name(month)
        batch = spark.read.parquet(f"{small_dir}/{name}").repartition(2)
        batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(folder / name))
        assert not (folder / name / "_SUCCESS").exists()
    return str(folder)


@pytest.fixture(scope="module")
def unmarked_flagged(spark, small_dir):
    return T.flagged(T.bronze(spark, small_dir, ["2023-01", "2023-05"]))


def test_monthly_amount_of_folders_at_rest(spark, unmarked_folders, unmarked_flagged):
    monthly = S.streaming_monthly_amount(spark, unmarked_folders).collect()
    assert as_bag(monthly) == as_bag(TR.monthly_trusted_of(T.gold(T.silver(unmarked_flagged))).collect())


def test_gate_of_folders_at_rest(spark, unmarked_folders, unmarked_flagged):
    silver = S.streaming_quality_gate(spark, unmarked_folders).collect()
    assert as_bag(silver) == as_bag(T.silver(unmarked_flagged).collect())


def test_rule_counts_of_folders_at_rest(spark, unmarked_folders, unmarked_flagged):
    counts = S.streaming_rule_counts(spark, unmarked_folders).collect()
    assert as_bag(counts) == as_bag(scoring.scorecard(unmarked_flagged, T.trip_rules()).collect())


@pytest.fixture(scope="module")
def many_parts(spark, small_dir, tmp_path_factory):
    """Streamed bronze of two batches that came in a dozen part files each."""
    folder = tmp_path_factory.mktemp("parts")
    for month in ("2023-01", "2023-05"):
        name = T.BATCH_NAMING.file_name(month)
        spark.read.parquet(f"{small_dir}/{name}").repartition(12).write.parquet(str(folder / name))
    workspace = new_workspace(spark, "stream-parts")
    return S.run_bronze_stream(spark, str(folder), workspace), workspace


def committed(spark, checkpoint: str) -> int:
    """Micro-batches that a stream has finished."""
    return len(list_dir(spark, f"{checkpoint}/commits"))


def test_gate_takes_part_files_together(spark, many_parts):
    bronze, workspace = many_parts
    gate = S.run_gate_stream(spark, bronze, workspace)
    assert len(bronze.bronze(spark).inputFiles()) > 2
    assert committed(spark, bronze.checkpoint) == 1
    assert [committed(spark, f"{gate.checkpoint}/{sink}") for sink in ("quarantine", "silver")] == [2, 2]


def test_rule_counts_take_part_files_together(spark, many_parts, monkeypatch):
    bronze, workspace = many_parts
    monkeypatch.setattr(S, "new_workspace", lambda *_: workspace)
    monkeypatch.setattr(S, "run_bronze_stream", lambda *_: bronze)
    counts = S.streaming_rule_counts(spark, bronze.landing_dir).collect()
    assert committed(spark, f"{workspace}/checkpoints/rule_counts") == 2
    assert as_bag(counts) == as_bag(scoring.scorecard(T.flagged(bronze.bronze(spark)), T.trip_rules()).collect())

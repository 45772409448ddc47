"""The job table and the command line."""

from __future__ import annotations

from sieve import __main__ as cli
from sieve.jobs import JOBS
from sieve.plans import trips as T


def test_every_rule_and_report_has_a_job():
    for name in T.RULE_NAMES:
        assert f"rule_{name}" in JOBS
    assert {"compare_monthly_amount", "quality_gate", "publish_gold", "streaming_quality_gate"} <= set(JOBS)
    assert all(callable(job) for job in JOBS.values())


def test_command_line_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted([*JOBS, "refresh", "stream"])


def test_refresh_twice_appends_one_scorecard_per_run(spark, small_dir, tmp_path, capsys):
    location = str(tmp_path / "lake")
    for _ in range(2):
        assert cli.main(["refresh", small_dir, "--namespace", "nightly_test", "--location", location]) == 0
    shown = capsys.readouterr().out
    history = [int(line.split("|")[2]) for line in shown.splitlines() if line.startswith("|history")]
    assert history[1] - history[0] == 11


def test_stream_once_leaves_the_batch_results(spark, small_dir, tmp_path, capsys):
    from sieve.operators import scoring
    from sieve.sources.tables import TableStore

    location = str(tmp_path / "streams")
    assert cli.main(["stream", small_dir, "--location", location, "--once"]) == 0
    counts = TableStore(spark, "trip_monitors", f"{location}/monitors").read("rule_counts")
    flagged = T.flagged(T.bronze(spark, small_dir))
    want = {r.rule: r.failed_records for r in scoring.scorecard(flagged, T.trip_rules()).collect()}
    assert {r.rule: r.failed_records for r in counts.collect()} == want
    assert spark.read.parquet(f"{location}/silver").count() == T.silver(flagged).count()


def test_a_job_result_can_be_written_out(spark, small_dir, tmp_path):
    out = str(tmp_path / "monthly_raw")
    assert cli.main(["monthly_raw", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pickup_month", "avg_raw", "n_raw"]
    assert written.count() == JOBS["monthly_raw"](spark, small_dir).count()

"""Run one job from the command line.

    python -m sieve JOB FOLDER [--out PATH] [--rows N]
    python -m sieve refresh FOLDER --namespace NAME --location PATH
    python -m sieve stream FOLDER --location PATH [--once]
    python -m sieve --list

``refresh`` runs the stored pipeline once (ingest, quality gate, gold and
both comparisons) into a namespace whose tables live under PATH, seeding the
quality history from FOLDER's ``dq_history.parquet`` the first time, and
shows the size of every layer. Rerunning it replaces the layers whole and
appends one more scorecard to the history.

``stream`` runs the streaming ingest, gate and monitors over FOLDER with all
state under PATH, every minute until stopped (or, with ``--once``, until what
has landed is processed), then shows the running scorecard.

FOLDER holds the monthly batch files (and the stored quality history). The
result is shown, or written as Parquet to PATH (which must not exist yet).
The session must name a shared ``spark.checkpoint.dir`` for jobs that store
tables; the Spark web UI is left off.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sieve", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder with the batch files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--namespace", help="refresh: namespace of the stored tables")
    parser.add_argument("--location", help="refresh, stream: shared folder holding the tables and state")
    parser.add_argument("--months", nargs="+", help="refresh: batch months as YYYY-MM (default: all landed)")
    parser.add_argument("--max-total", type=float, default=1000.0, help="refresh: largest valid total amount")
    parser.add_argument("--once", action="store_true", help="stream: process what has landed, then stop")
    args = parser.parse_args(argv)

    from sieve.jobs import JOBS

    if args.list:
        print("\n".join(sorted([*JOBS, "refresh", "stream"])))
        return 0
    if args.job == "refresh":
        if not (args.folder and args.namespace and args.location):
            parser.error("refresh needs a folder, --namespace and --location")
        from pyspark.sql import SparkSession

        from sieve.plans.layers import TripLake
        from sieve.plans.quality_reports import read_history

        spark = SparkSession.builder.appName("sieve refresh").config("spark.ui.enabled", "false").getOrCreate()
        lake = TripLake(spark, args.namespace, args.location, read_history(spark, args.folder))
        lake.refresh(args.folder, args.months, max_total=args.max_total)
        lake.layer_counts().show(truncate=False)
        return 0
    if args.job == "stream":
        if not (args.folder and args.location):
            parser.error("stream needs a folder and --location")
        from pyspark.sql import SparkSession

        from sieve.sources.tables import TableStore
        from sieve.streaming.jobs import run_continuously

        spark = SparkSession.builder.appName("sieve stream").config("spark.ui.enabled", "false").getOrCreate()
        queries = run_continuously(spark, args.folder, args.location, once=args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
        for q in queries:
            q.stop()
        TableStore(spark, "trip_monitors", f"{args.location}/monitors").read("rule_counts").show(truncate=False)
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(JOBS)[:5])}, ...) and a folder; --list shows all jobs")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sieve {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Session settings and shared storage that every job relies on."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and store timestamps as INT64 micros.

    Casts of zone-less timestamps, month buckets, hours and epoch seconds all
    depend on the session zone. UTC keeps wall-clock values unchanged and has
    no daylight-saving gaps, so a trip from 01:50 to 03:10 lasts 80 minutes.

    Stored layers write timestamps as ``TIMESTAMP_MICROS`` rather than Spark's
    default INT96: Parquet keeps usable min/max statistics only for the
    former, so time-range filters on stored tables can skip row groups.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # Partitioned writes keep a file open per partition instead of sorting all rows.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "16")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts go here, so that every
    executor and a restarted driver see the same files. On a cluster a job
    without the setting fails loudly rather than writing to a machine-local
    folder; only a session that runs in one process makes a folder of its own.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sieve-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables "
            "and stream checkpoints"
        )
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/sieve/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_start() -> _dt.datetime:
    """The start time of a run, taken once so that all its rows share it.

    Returned as a naive UTC value; ``timestamp_literal`` turns it into a Spark
    timestamp that does not depend on the Python process's zone.
    """
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: _dt.datetime | str):
    """A Spark timestamp column for a wall-clock value read in the session zone."""
    from pyspark.sql import functions as F

    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))

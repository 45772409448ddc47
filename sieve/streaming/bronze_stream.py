"""Ingest batches into bronze as they land, as a stream.

Batches drift in schema, so no single streaming read schema fits them all. The stream
therefore tracks *which files* have landed: a file stream of the ``binaryFile`` source
that selects only the path, so file contents are never read by it. Spark records in the
checkpoint which files each micro-batch covers, so after a stop the stream resumes
exactly where it left off.

A batch is a file, or a folder of part files that is complete once its ``_SUCCESS``
lies in it. Each micro-batch groups its files into batches and loads the complete
ones, each read under its own schema (see ``sieve.sources.incremental``). The others
are noted as waiting and are looked at again by every later micro-batch and start,
since a stream of data files does not notice a ``_SUCCESS`` that arrives last. A stream
that keeps running therefore also has a clock that makes it look. Folders that nobody
writes to any more may lack a ``_SUCCESS``, as copied tables often do; with ``at_rest``
every folder counts as complete.
Only paths of the micro-batch's files (bounded by ``max_files``) reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.operators.conform import SOURCE_FILE
from sieve.plans import trips as T
from sieve.plans.layers import BRONZE_SCHEMA, read_incremental_bronze
from sieve.session import run_start, prepare_session
from sieve.sources.batches import base_name
from sieve.sources.incremental import is_complete, load_new_batches, loaded_batches
from sieve.sources.tables import file_count, list_dir, make_dirs, write_text

# A landed file, or a part file within a landed folder.
BATCH_PATH = "(.*/" + T.BATCH_NAMING.regex.strip("^$") + ")(/.*)?$"
WAITING = "_waiting"

# The fixed schema of Spark's binaryFile source.
# A file counts as new whatever its modification time: batches land in any order,
# and Spark would skip those much older than the newest one.
ANY_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def files_per_batch(spark: SparkSession, batches: Sequence[str]) -> int:
    """How many files a batch has on average, rounded up; at least one.

    Triggers of that many files are as few as the batches. Smaller ones would grow
    in number with the part files, and each costs a commit and a pass over the state.
    """
    return max(1, -(-sum(file_count(spark, path) for path in batches) // max(1, len(batches))))


@dataclass(frozen=True)
class BronzeStream:
    """Where landed files come from, where bronze goes, where progress is kept."""

    landing_dir: str
    bronze_path: str
    checkpoint: str
    max_files: int = 1
    at_rest: bool = False

    def landed_files(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files)
            .option("maxFileAge", ANY_AGE)
            .load(f"{self.landing_dir.rstrip('/')}/{T.BATCH_NAMING.glob}")
            .select("path")
        )

    def _waiting(self) -> str:
        return f"{self.bronze_path}/{WAITING}"

    def _complete(self, spark: SparkSession, path: str) -> bool:
        return self.at_rest or is_complete(spark, path)

    def write_files(self, spark: SparkSession, files: DataFrame, epoch_id: int) -> None:
        """Load the complete batches among this trigger's files and the waiting ones.

        Loaded batches are skipped, so a replayed trigger neither repeats rows nor
        rewrites files that a downstream stream has already read.
        """
        paths = (re.match(BATCH_PATH, r.path) for r in files.filter("path is not null").collect())
        self.load(spark, {base_name(found[1]) for found in paths if found})

    def load(self, spark: SparkSession, names: set[str]) -> None:
        """Load these batches and the waiting ones, as far as they are complete."""
        noted = {name for name, _ in list_dir(spark, self._waiting())}
        batches = {name: f"{self.landing_dir.rstrip('/')}/{name}" for name in sorted(names | noted)}
        done = loaded_batches(spark, self.bronze_path)
        complete = [path for name, path in batches.items() if name not in done and self._complete(spark, path)]
        for name in names - noted - done - {base_name(path) for path in complete}:
            write_text(spark, f"{self._waiting()}/{name}", "")
        started = run_start()
        load_new_batches(
            spark,
            complete,
            self.bronze_path,
            SOURCE_FILE,
            lambda todo: T.bronze(spark, self.landing_dir, ingestion_ts=started, paths=todo),
        )

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once caught up."""
        prepare_session(spark)
        self.load(spark, set())
        files = self.landed_files(spark)
        if not available_now:
            clock = spark.readStream.format("rate").load()
            files = files.unionByName(clock.select(F.lit(None).cast("string").alias("path")))
        writer = (
            files.writeStream.foreachBatch(lambda df, epoch: self.write_files(spark, df, epoch))
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def bronze(self, spark: SparkSession) -> DataFrame:
        return read_incremental_bronze(spark, self.bronze_path)

    def files_per_batch(self, spark: SparkSession) -> int:
        """How many bronze files a loaded batch has on average."""
        names = [name for name, _ in list_dir(spark, self.bronze_path) if name.startswith(f"{SOURCE_FILE}=")]
        return files_per_batch(spark, [f"{self.bronze_path}/{name}" for name in names])

    def bronze_stream(self, spark: SparkSession, max_files: int = 1) -> DataFrame:
        """Bronze rows as a stream, file by file as partitions are committed.

        The folder is created if no batch has landed yet, so the stream can
        be started before the ingest has written anything.
        """
        make_dirs(spark, self.bronze_path)
        return (
            spark.readStream.schema(BRONZE_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", ANY_AGE)
            .parquet(self.bronze_path)
            .select(*T.BRONZE_COLUMNS)
        )

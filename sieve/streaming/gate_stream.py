"""The quality gate over bronze read as a stream.

Two streaming queries share the bronze source, each with its own checkpoint:

* quarantine: every invalid row, with reasons and lineage, appended to a
  Parquet file sink;
* silver: valid rows deduplicated on the five trip columns across the whole
  stream (``dropDuplicates`` keeps every key seen in the state store, so a
  copy is dropped whenever it arrives), with month, hour and minutes added,
  appended to a Parquet file sink.

The file sink commits each micro-batch to its own log, and the source offsets
and deduplication state are checkpointed, so a restart after a stop at any
point neither loses nor repeats rows in either sink. Readers of a sink folder
see only committed micro-batches.

The deduplication state grows with the number of distinct trips, so it is
kept in the RocksDB state store, which spills to local disk and checkpoints
incrementally instead of holding every key on the heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sieve.operators.metrics import time_features
from sieve.plans import trips as T
from sieve.session import prepare_session
from sieve.sources.tables import make_dirs

SILVER_SCHEMA = (
    "vendor_id long, passenger_count double, total_amount double, pickup_ts timestamp, dropoff_ts timestamp, "
    "pickup_month timestamp, pickup_hour int, trip_duration_min double"
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (read when a stateful query first starts).

    Changelog checkpointing uploads only the keys a micro-batch changed rather
    than a snapshot of the whole store, which keeps checkpoints cheap when the
    state holds every distinct trip seen so far.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def silver_stream(bronze_rows: DataFrame) -> DataFrame:
    """Distinct valid trips of a bronze stream, with the silver columns."""
    valid = T.valid(T.flagged(bronze_rows)).dropDuplicates(T.CORE)
    return time_features(valid, "pickup_ts", "dropoff_ts").select(*T.SILVER_COLUMNS)


def quarantine_stream(bronze_rows: DataFrame) -> DataFrame:
    """Invalid rows of a bronze stream, every copy, with reasons and lineage."""
    return T.quarantine(T.flagged(bronze_rows))


@dataclass(frozen=True)
class GateStream:
    """Sink folders and checkpoint root of the streaming quality gate."""

    quarantine_path: str
    silver_path: str
    checkpoint: str

    def start(self, spark: SparkSession, bronze_rows: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        """Start the quarantine and silver queries over a bronze stream."""
        prepare_session(spark)
        use_rocksdb_state(spark)
        started = []
        for name, rows, path in (
            ("quarantine", quarantine_stream(bronze_rows), self.quarantine_path),
            ("silver", silver_stream(bronze_rows), self.silver_path),
        ):
            writer = (
                rows.writeStream.format("parquet")
                .outputMode("append")
                .option("path", path)
                .option("checkpointLocation", f"{self.checkpoint}/{name}")
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            started.append(writer.start())
        return started

    def silver(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.silver_path).select(*T.SILVER_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path).select(*T.QUARANTINE_COLUMNS)

    def silver_rows_stream(self, spark: SparkSession, max_files: int = 1) -> DataFrame:
        """Silver as a stream, from the committed micro-batches of its sink.

        The schema is given and the folder created if absent, so the stream
        can start before silver exists.
        """
        make_dirs(spark, self.silver_path)
        return (
            spark.readStream.schema(SILVER_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .parquet(self.silver_path)
            .select(*T.SILVER_COLUMNS)
        )

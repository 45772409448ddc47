"""Tables whose partitions are replaced one by one, each replacement whole.

Rows are written to a fresh folder per load, with one subfolder per partition.
They become visible through a snapshot: a small file, written after the data, that
names the folder holding each partition's current rows. Readers follow the newest
readable snapshot. A load that stops midway is therefore never seen, whatever the
storage does with renames, and repeating it simply writes another load. Partitions
that a load does not replace are neither read nor copied.

A table has one writer at a time. Folders of replaced partitions stay, so running
readers are not disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.sources.tables import list_dir, read_text, write_text

PARTITION = "partition_"
NO_VALUE = "none"
SNAPSHOT = "snapshot_"


class PartitionedTable:
    """Rows of ``schema`` under ``path``, partitioned by the text value of a column."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = F.coalesce(partition, F.lit(NO_VALUE))

    # snapshots -----------------------------------------------------------------

    def _snapshots(self) -> list[str]:
        return sorted(name for name, is_dir in list_dir(self.spark, self.path) if not is_dir and name.startswith(SNAPSHOT))

    def folders(self) -> dict[str, str | None]:
        """Each partition's folder; None for one that a load has emptied."""
        for name in reversed(self._snapshots()):
            try:
                return json.loads(read_text(self.spark, f"{self.path}/{name}") or "")
            except json.JSONDecodeError:
                continue  # its writer stopped midway
        return {}

    def partitions(self) -> list[str]:
        """The partitions that some load has written, emptied ones included."""
        return sorted(self.folders())

    # reads -----------------------------------------------------------------------

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Current rows, of the given partitions only if any are given."""
        return self._read([f for p, f in self.folders().items() if f and (partitions is None or p in set(partitions))])

    def _written(self, load: str) -> dict[str, str]:
        prefix = f"{PARTITION}="
        names = [name for name, is_dir in list_dir(self.spark, f"{self.path}/{load}") if is_dir]
        return {unquote(n[len(prefix) :]): f"{load}/{n}" for n in names if n.startswith(prefix)}

    def read_load(self, load: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Rows of a load, committed or not."""
        return self._read([f for p, f in self._written(load).items() if partitions is None or p in set(partitions)])

    def load_partitions(self, load: str) -> list[str]:
        """The partitions in which a load has rows."""
        return sorted(self._written(load))

    # writes ------------------------------------------------------------------------

    def stage(self, df: DataFrame) -> str:
        """Write rows without showing them to readers; returns the load's name."""
        load = f"load_{uuid.uuid4().hex}"
        columns = [F.col(f"`{name}`") for name in self.schema.names]
        df.select(*columns, self.partition.alias(PARTITION)).write.partitionBy(PARTITION).parquet(f"{self.path}/{load}")
        return load

    def commit(self, load: str, partitions: Sequence[str]) -> None:
        """Let a load's rows replace these partitions; one without rows becomes empty."""
        written = self._written(load)
        state = self.folders() | {p: written.get(p) for p in partitions}
        newest = self._snapshots()[-1:]
        number = int(newest[0][len(SNAPSHOT) :].split("_")[0]) + 1 if newest else 1
        write_text(self.spark, f"{self.path}/{SNAPSHOT}{number:012d}_{uuid.uuid4().hex[:8]}.json", json.dumps(state))

    def replace(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Replace these partitions by the rows of ``df``, which has no others."""
        self.commit(self.stage(df), partitions)

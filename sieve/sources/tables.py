"""Stored tables in a namespace, replaced whole and readable from any process.

Each table lives in its own folder under the namespace's location. A write
never touches the version that readers use: it goes to a fresh version
folder, numbered one above the existing ones, and Spark's job committer
marks that folder complete with a ``_SUCCESS`` file only after every task's
output has been committed. The current version of a table is its
highest-numbered complete version folder, so a
replacement becomes visible all at once, a job that dies mid-write leaves the
previous version in place, and a restarted job needs no cleanup: it simply
writes another version. Appends are copy-on-write on small tables (the
quality history) and widen the schema by name.

Older versions are kept, like a table format's time travel; deleting them is
a retention decision left to whoever operates the storage. A table has one
writer at a time (its pipeline run); readers may come and go freely.

Tables are Parquet by default (ORC on request) and are registered in
Spark's catalog as external tables so
that SQL and views can use them. The catalog may be in-memory and per
process, so ``read`` re-registers a table found on storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v_"
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it is absent."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if it is absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.text(path, wholetext=True).first()[0]


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of ``path``; empty if it is absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def file_count(spark: SparkSession, path: str) -> int:
    """1 for a file, or the number of files in a folder."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getFileCount())


class TableStore:
    """Tables of one namespace, stored under ``location``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str, file_format: str = "parquet"):
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/")
        # Any file format whose writer commits with _SUCCESS: parquet, orc.
        self.file_format = file_format
        # Versions this store wrote, with their schemas, to skip schema inference.
        self._written: dict[str, tuple[str, T.StructType]] = {}
        self._own_versions: dict[str, list[str]] = {}

    # namespace and catalog -------------------------------------------------

    def ensure_namespace(self) -> None:
        """Create the namespace if it is absent; an existing one is kept."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'"
        )

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def _register(self, name: str, version_path: str, schema: T.StructType) -> None:
        """Point the catalog table at a version.

        With an unchanged schema the table is moved to the new location in
        one catalog update, so SQL over the table (or a view on it) never
        finds it missing; a new schema replaces the table definition.
        """
        self.ensure_namespace()
        full = f"{self.namespace}.{name}"
        if self.spark.catalog.tableExists(full) and (
            self.spark.table(full).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{version_path}'")
            self.spark.catalog.refreshTable(full)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(full, path=version_path, source=self.file_format, schema=schema)

    # versions ----------------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _versions(self, name: str) -> list[str]:
        """Version folder names, oldest first (complete or not)."""
        base = self.table_path(name)
        return sorted(
            entry for entry, is_dir in list_dir(self.spark, base) if is_dir and entry.startswith(VERSION_PREFIX)
        )

    def _new_version_path(self, name: str) -> str:
        """A folder numbered one above every existing version.

        Numbers come from the listing, not from a clock, so a job restarted on
        another machine whose clock runs behind still writes the newest one.
        """
        existing = self._versions(name)
        number = int(existing[-1][len(VERSION_PREFIX):].split("_")[0]) + 1 if existing else 1
        return f"{self.table_path(name)}/{VERSION_PREFIX}{number:012d}_{uuid.uuid4().hex[:8]}"

    def current_version(self, name: str) -> str | None:
        """Path of the newest complete version, or None if there is none."""
        base = self.table_path(name)
        for entry in reversed(self._versions(name)):
            if path_exists(self.spark, f"{base}/{entry}/{COMMIT_MARKER}"):
                return f"{base}/{entry}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _schema_path(self, version: str) -> str:
        """Where a version's schema is kept, beside its folder."""
        table, name = version.rsplit("/", 1)
        return f"{table}/schema_{name}.json"

    # reads and writes --------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The current version of a table, registered in the catalog.

        Partition columns are stored in folder names and come last.
        """
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {self.namespace}.{name} has no complete version")
        known = self._written.get(name)
        if known is not None and known[0] == version:
            return self.spark.read.schema(known[1]).format(self.file_format).load(version)
        reader = self.spark.read.format(self.file_format)
        stored = read_text(self.spark, self._schema_path(version))
        if stored is not None:
            # Exactly as written: partition columns keep their types, and a
            # table without rows keeps its columns.
            reader = reader.schema(T.StructType.fromJson(json.loads(stored)))
        df = reader.load(version)
        self._register(name, version, df.schema)
        self._written[name] = (version, df.schema)
        return df

    def remove_old_versions(self, name: str, keep: int = 1) -> list[str]:
        """Delete all but the newest ``keep`` complete versions that this store wrote.

        Only versions written through this object go; whatever earlier runs or
        other writers left stays. Returns the removed paths. Do not call it
        while others still read old versions.
        """
        own = [v for v in self._own_versions.get(name, []) if path_exists(self.spark, v)]
        removed = own[: max(0, len(own) - max(1, keep))]
        for version in removed:
            for path in (version, self._schema_path(version)):
                fs, hpath = _fs(self.spark, path)
                fs.delete(hpath, True)
        self._own_versions[name] = own[len(removed) :]
        return removed

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's rows and schema whole; return the rows read back."""
        version = self._new_version_path(name)
        writer = df.write.format(self.file_format).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # Partition columns are stored in folder names and read back last.
        parts = set(partition_by)
        schema = T.StructType(
            [f for f in df.schema.fields if f.name not in parts] + [f for f in df.schema.fields if f.name in parts]
        )
        write_text(self.spark, self._schema_path(version), schema.json())
        writer.save(version)
        self._own_versions.setdefault(name, []).append(version)
        self._register(name, version, schema)
        self._written[name] = (version, schema)
        return self.spark.read.schema(schema).format(self.file_format).load(version).select(*df.columns)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows, creating the table or widening it with new columns.

        Columns the table lacks are added and are NULL in older rows; columns
        the new rows lack are NULL in them. A column whose type would change
        is rejected rather than silently cast. The append is a new version
        holding old and new rows, so it is all-or-nothing.
        """
        if not self.exists(name):
            return self.overwrite(df, name)
        current = self.read(name)
        old_types = {f.name: f.dataType.simpleString() for f in current.schema.fields}
        for field in df.schema.fields:
            new_type = field.dataType.simpleString()
            if field.name in old_types and old_types[field.name] != new_type:
                raise TypeError(
                    f"column {field.name} is {old_types[field.name]} in "
                    f"{self.namespace}.{name} but {new_type} in the new rows"
                )
        return self.overwrite(current.unionByName(df, allowMissingColumns=True), name)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate result so that all consumers share one evaluation."""
        return self.overwrite(df, name)

    # views and SQL -----------------------------------------------------------

    def publish_view(self, view: str, table: str, columns: Sequence[str]) -> DataFrame:
        """Create or replace a view that projects ``columns`` of ``table``."""
        self.read(table)
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} AS "
            f"SELECT {cols} FROM {self.qualified(table)}"
        )
        return self.spark.table(f"{self.namespace}.{view}")

    def sql(self, text: str) -> DataFrame:
        """Run SQL in which ``{ns}`` stands for this namespace."""
        return self.spark.sql(text.replace("{ns}", f"`{self.namespace}`"))


def row_count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, ordered by it."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(column)

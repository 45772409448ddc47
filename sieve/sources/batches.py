"""Landed batch files: listing, per-file schemas and scans.

Batches arrive as one Parquet file each, and their physical schemas drift:
a column may be ``int`` in one month and ``bigint`` in the next, zoned in one
and zone-less in another, or differ in the case of its name. Spark's schema
merging rejects such conflicts, so each file is read under its own schema and
conformed before the batches are stacked.

To keep the plan small with thousands of files, files with the same physical
schema share one scan, and each row's source file comes from the scan's
hidden ``_metadata.file_name`` column instead of one literal per file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.sources.tables import COMMIT_MARKER, list_dir, path_exists, stored_size


@dataclass(frozen=True)
class BatchNaming:
    """How batch files are named: ``<prefix>YYYY_MM.parquet``."""

    prefix: str

    @property
    def glob(self) -> str:
        return f"{self.prefix}*.parquet"

    @property
    def regex(self) -> str:
        """Captures year and month from a base name."""
        return "^" + re.escape(self.prefix) + r"(\d{4})_(\d{2})\.parquet$"

    def file_name(self, month: str) -> str:
        """The file name of batch month ``YYYY-MM``."""
        year, mon = month.split("-")
        return f"{self.prefix}{year}_{mon}.parquet"

    def batch_month(self, name_col) -> "F.Column":
        """'YYYY-MM' from a base-name column, NULL when it does not match."""
        year = F.regexp_extract(name_col, self.regex, 1)
        mon = F.regexp_extract(name_col, self.regex, 2)
        return F.when(year != "", F.concat_ws("-", year, mon))


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def batch_paths(folder: str, naming: BatchNaming, months: Sequence[str]) -> list[str]:
    """Paths of the named monthly batches in ``folder``."""
    return [f"{folder.rstrip('/')}/{naming.file_name(m)}" for m in months]


_SCHEMA_CACHE: dict[tuple, T.StructType] = {}


def _file_stamp(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (path, int(status.getLen()), int(status.getModificationTime()))


FOOTER_READERS = 16


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, T.StructType]:
    """The physical schema of each file, read from its Parquet footer.

    Spark runs a small job per footer. The jobs are submitted from a pool of
    threads so that many files are inspected at once, and schemas are cached
    by path, size and modification time: a file that is replaced is read
    again, an unchanged one never.
    """
    keys = {p: _file_stamp(spark, p) for p in paths}
    missing = [p for p in paths if keys[p] not in _SCHEMA_CACHE]
    if missing:
        with ThreadPoolExecutor(max_workers=min(FOOTER_READERS, len(missing))) as pool:
            for p, schema in zip(missing, pool.map(lambda q: spark.read.parquet(q).schema, missing)):
                _SCHEMA_CACHE[keys[p]] = schema
    return {p: _SCHEMA_CACHE[keys[p]] for p in paths}


def _schema_key(schema: T.StructType) -> tuple:
    return tuple(sorted((f.name, f.dataType.simpleString()) for f in schema.fields))


def scan_batches(spark: SparkSession, paths: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
    """One scan per distinct physical schema, each under that exact schema.

    Returns (scan, member paths) pairs. Each scan still exposes
    ``_metadata.file_name``, so lineage can be added after conforming. Files
    whose columns differ only in order share a scan, since Parquet columns
    are matched by name.
    """
    groups: dict[tuple, list[str]] = {}
    schemas = file_schemas(spark, paths)
    for path in paths:
        groups.setdefault(_schema_key(schemas[path]), []).append(path)
    return [(spark.read.schema(schemas[m[0]]).parquet(*m), m) for m in groups.values()]


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("conformed_to", T.StringType(), True),
    ]
)


def batch_schema_report(
    spark: SparkSession, paths: Sequence[str], feeds: dict[str, str]
) -> DataFrame:
    """Each file's physical columns in stored order and the column each feeds.

    ``feeds`` maps a source column name, matched case-insensitively, to the
    conformed column it becomes; unmatched columns are dropped on ingest and
    report NULL. The report is built from footers alone: one row per stored
    column, so its size is files times columns, never the data.
    """
    lowered = {k.lower(): v for k, v in feeds.items()}
    rows = []
    for path, schema in file_schemas(spark, paths).items():
        for pos, field in enumerate(schema.fields, start=1):
            rows.append(
                (
                    base_name(path),
                    pos,
                    field.name,
                    field.dataType.simpleString(),
                    lowered.get(field.name.lower()),
                )
            )
    return spark.createDataFrame(rows, REPORT_SCHEMA)


INVENTORY_SCHEMA = "batch_month string not null, file_name string, size_bytes bigint, present boolean not null"


def landing_inventory(
    spark: SparkSession, folder: str, naming: BatchNaming, expected: Sequence[str]
) -> DataFrame:
    """Landed batches with their sizes, and the expected months missing.

    Batches are files or folders of part files. Only the listing is read, never a
    file's content. One row per expected month plus one per landed batch of another
    month. A folder whose writer has not finished is listed, but not ``present``.
    """
    rows = []
    for name, is_dir in list_dir(spark, folder):
        if named := re.match(naming.regex, name):
            path = f"{folder.rstrip('/')}/{name}"
            complete = not is_dir or path_exists(spark, f"{path}/{COMMIT_MARKER}")
            rows.append((f"{named[1]}-{named[2]}", name, stored_size(spark, path), complete))
    missing = sorted(set(expected) - {month for month, *_ in rows})
    return spark.createDataFrame([*rows, *((month, None, None, False) for month in missing)], INVENTORY_SCHEMA)

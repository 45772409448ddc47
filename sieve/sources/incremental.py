"""Load only the batches a table does not hold yet, each batch whole.

A batch lands as one Parquet file, or as a folder of part files that is complete once
a ``_SUCCESS`` file lies in it. The table is partitioned by batch. A batch counts as
loaded only when its marker exists, an empty file written after all of its rows;
readers see marked batches alone. A run that stops midway, on storage that moves files
one by one too, leaves a batch without a marker, and the next run replaces whatever
was written of it. A marked batch is never read again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sieve.sources.batches import BatchNaming, base_name
from sieve.sources.tables import COMMIT_MARKER, list_dir, write_text


MARKERS = "_loaded"


def loaded_batches(spark: SparkSession, table_path: str) -> set[str]:
    """Names of the batches that the table holds completely."""
    return {name for name, is_dir in list_dir(spark, f"{table_path}/{MARKERS}") if not is_dir}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a landed batch is a file, or a folder that its writer has finished."""
    entries = list_dir(spark, path)
    # Listing a file gives the file itself.
    return entries == [(base_name(path), False)] or (COMMIT_MARKER, False) in entries


def landed_batches(spark: SparkSession, folder: str, naming: BatchNaming) -> list[str]:
    """Paths of the complete batches in ``folder``, by name order."""
    pattern = re.compile(naming.regex)
    paths = [f"{folder.rstrip('/')}/{name}" for name, _ in list_dir(spark, folder) if pattern.match(name)]
    return sorted(path for path in paths if is_complete(spark, path))


def load_new_batches(
    spark: SparkSession,
    landed: Sequence[str],
    table_path: str,
    partition_column: str,
    conform: Callable[[Sequence[str]], DataFrame],
) -> list[str]:
    """Append the landed batches the table lacks; return the paths loaded.

    ``conform`` turns a list of batch paths into table rows carrying
    ``partition_column`` (the source file's base name).
    """
    done = loaded_batches(spark, table_path)
    todo = [p for p in landed if base_name(p) not in done]
    if todo:
        (
            conform(todo)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(table_path)
        )
    for path in todo:
        write_text(spark, f"{table_path}/{MARKERS}/{base_name(path)}", "")
    return todo


def read_partitioned(
    spark: SparkSession, table_path: str, partition_column: str, schema: T.StructType, columns: Sequence[str]
) -> DataFrame:
    """Rows of the completely loaded batches, with a fixed schema."""
    loaded, prefix = loaded_batches(spark, table_path), f"{partition_column}="
    folders = [
        f"{table_path}/{name}"
        for name, _ in list_dir(spark, table_path)
        if name.startswith(prefix) and unquote(name[len(prefix) :]) in loaded
    ]
    if not folders:
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*folders).select(*columns)

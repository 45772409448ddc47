"""Conform drifting batches to one schema, add lineage and stack them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import timestamp_literal

SOURCE_FILE = "_source_file"
INGESTION_TS = "_ingestion_ts"


@dataclass(frozen=True)
class Field:
    """A conformed column: the source name it comes from and its target type.

    An optional column is NULL in batches that do not deliver it.
    """

    source: str
    target: str
    type: str
    optional: bool = False


def conform_schema(df: DataFrame, contract: Sequence[Field], try_cast: bool = False) -> DataFrame:
    """Keep the contract's columns, renamed and cast; drop all others.

    Source names match regardless of case, so ``VendorID`` and ``vendorid``
    both feed ``vendor_id``. Zone-less timestamps cast to timestamps keep
    their wall-clock value in the session zone. Casts are strict (a malformed
    value raises under ANSI mode) unless ``try_cast`` is set, in which case
    such a value becomes NULL.
    """
    return df.select(*_conformed_columns(df, contract, try_cast))


def _conformed_columns(df: DataFrame, contract: Sequence[Field], try_cast: bool) -> list[Column]:
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in contract:
        actual = by_lower.get(field.source.lower())
        if actual is None and field.optional:
            cols.append(F.lit(None).cast(field.type).alias(field.target))
            continue
        if actual is None:
            raise ValueError(f"batch has no column {field.source!r}; it has {sorted(by_lower.values())}")
        src = F.col(f"`{actual}`")
        cols.append((src.try_cast(field.type) if try_cast else src.cast(field.type)).alias(field.target))
    return cols


def file_name_column() -> Column:
    """Name of each row's batch, from the scan's metadata.

    A batch is a Parquet file, or a folder of part files with such a name.
    """
    ends = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    folder = F.substring_index(ends, "/", 1)
    return F.when(folder.endswith(".parquet"), folder).otherwise(F.substring_index(ends, "/", -1))


def add_lineage(
    df: DataFrame, source: Column | str, ingestion_ts: _dt.datetime | Column
) -> DataFrame:
    """Add the source file and the load time of the run.

    ``ingestion_ts`` is one value for every row of a run: pass the run's
    start time (or any fixed timestamp for repeatable results).
    """
    src = F.lit(source) if isinstance(source, str) else source
    ts = ingestion_ts if isinstance(ingestion_ts, Column) else timestamp_literal(ingestion_ts)
    return df.withColumns({SOURCE_FILE: src, INGESTION_TS: ts})


def conform_scan(
    scan: DataFrame,
    contract: Sequence[Field],
    ingestion_ts: _dt.datetime | Column,
    try_cast: bool = False,
) -> DataFrame:
    """Conform one file scan and add lineage in a single projection.

    The source is the name of the batch that each row's file belongs to, so
    one scan serves all batches with the same physical schema.
    """
    cols = _conformed_columns(scan, contract, try_cast)
    ts = ingestion_ts if isinstance(ingestion_ts, Column) else timestamp_literal(ingestion_ts)
    return scan.select(*cols, file_name_column().alias(SOURCE_FILE), ts.alias(INGESTION_TS))


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack conformed batches by column name, keeping every row."""
    if not dfs:
        raise ValueError("no batches to stack")
    return reduce(lambda a, b: a.unionByName(b), dfs)

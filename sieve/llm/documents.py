"""Shared steps of the text operators: reading documents and storing results.

Every operator takes a DataFrame and names of columns. ``read_documents``
opens the usual table of a data folder; ``store`` writes an intermediate result
to the cluster's shared folder and reads it back, which cuts the lineage, so
that a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import new_workspace


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels table of a data folder: doc_id, quality, toxic."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def whole_text(column: str = "text"):
    """The text of a row; a NULL text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a result to a fresh folder of the shared directory and reread it."""
    path = f"{new_workspace(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_for_join(df: DataFrame, label: str, most_broadcast: int) -> DataFrame:
    """Store a small result and broadcast it in joins if it has few enough rows."""
    stored = store(df, label)
    return F.broadcast(stored) if stored.count() <= most_broadcast else stored

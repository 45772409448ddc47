"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents that the
stage before kept, and the folder of the source tables. Its result is written as
Parquet and read again as the next stage's input. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, read_labels, store
from sieve.llm.outliers import judge_quality
from sieve.llm.packing import pack_documents
from sieve.llm.personal import mask_personal_data
from sieve.llm.quality import ACCEPTED_FROM, fit_quality_model, score_quality
from sieve.llm.simhash import drop_near_duplicates
from sieve.llm.tokens import vocabulary_file

ROW_KEY = "row_key_"


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir))
    scored = score_quality(docs, model)
    return scored.filter(F.col("quality_score") >= ACCEPTED_FROM).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Verdicts are found again by id and text, so rows without an id and different
    texts under one id are judged each for itself.
    """
    keyed = docs.withColumn(ROW_KEY, F.struct("doc_id", F.xxhash64("text")))
    rejected = judge_quality(keyed, ROW_KEY).filter("not kept").select(ROW_KEY).distinct()
    return keyed.join(rejected, ROW_KEY, "left_anti").select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most 4 bits apart."""
    return drop_near_duplicates(docs).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 1024."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""A text quality classifier that works by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A document compresses better with the dictionary of texts
like it. The difference of both sizes, divided once by the length of the text
and once by the compressed sizes, is turned into the probability that the
document is good, by a logistic curve fitted on labelled documents that are in
neither dictionary.

Texts are compressed in independent blocks of ``BLOCK_BYTES``: in one go, a long
text would soon match itself instead of the dictionaries, and both sizes would
say nothing about its quality.

Learning uses a sample of at most ``PER_CLASS`` documents per label. Of a text longer
than ``LONGEST_SAMPLE`` characters it uses ``SPREAD_BLOCKS`` blocks at even distances: a
few long texts would otherwise fill a dictionary. Scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, read_labels, whole_text
from sieve.llm.tokens import text_blocks

PER_CLASS = 4_000
LONGEST_SAMPLE = 32_768
SPREAD_BLOCKS = 4
DICTIONARY_BYTES = 112_640
LEVEL = 3
BLOCK_BYTES = 2_048
ACCEPTED_FROM = 0.3
FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, never used for learning."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def build_dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary; of very few texts, simply their last bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def sampled_text(text: Column) -> Column:
    """A text for learning: whole, or blocks from all of it if it is long."""
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(SPREAD_BLOCKS - 1)), lambda i: F.floor(F.length(text) * i / SPREAD_BLOCKS).cast("int") + 1
    )
    spread = F.array_join(F.transform(starts, lambda start: F.substring(text, start, F.lit(BLOCK_BYTES))), "")
    return F.when(F.length(text) <= LONGEST_SAMPLE, text).otherwise(spread)


class SizeDifference:
    """How much better a text compresses with the good than with the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    @staticmethod
    def size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
        """The compressed size of all blocks together."""
        starts = range(0, max(len(data), 1), BLOCK_BYTES)
        return sum(len(compressor.compress(data[start : start + BLOCK_BYTES])) for start in starts)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Per text: 1, the difference by text length, the difference by compressed size."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        good, bad = (np.array([self.size(c, d) for d in data], float) for c in self.compressors)
        lengths = np.array([len(d) + 1 for d in data], float)
        return np.stack([np.ones(len(data)), (bad - good) / lengths, (bad - good) / (bad + good)], axis=1)


def fit_logistic(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic curve, by Newton's method with a slight pull to zero."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        slope = features.T @ (weights * (good - chance)) - 1e-3 * coefficients
        curvature = (features.T * (weights * chance * (1 - chance))) @ features
        step = np.linalg.solve(curvature + 1e-3 * np.eye(len(slope)), slope)
        coefficients += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: both dictionaries and the coefficients of the curve."""

    good: bytes
    bad: bytes
    coefficients: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn from labelled documents outside the held-out fifth.

    Without documents of both labels there is nothing to compare: the score is
    then the share of good ones for every text, or one half without any label. Of
    several texts or labels under one id, one is used.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    totals = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    order = F.xxhash64(id_col)
    chosen = [
        usable.filter(F.col("quality") == label).select(id_col, "quality").distinct().orderBy(order, id_col).limit(PER_CLASS)
        for label in (0, 1)
    ]
    # At most PER_CLASS ids per label are broadcast.
    sample = (
        docs.select(id_col, whole_text(text_col).alias("text"))
        .filter(F.length("text") > 0)
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
        .groupBy(id_col, "quality")
        .agg(F.min(sampled_text(F.col("text"))).alias("text"))
        .orderBy(order, id_col)
        .select("quality", "text")
        .collect()
    )
    texts = {label: [r.text for r in sample if r.quality == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    good, bad = (build_dictionary([t.encode() for t in texts[label][::2]]) for label in (1, 0))
    measure = SizeDifference(good, bad)
    rest = {label: texts[label][1::2] for label in (0, 1)}
    features = np.concatenate([measure(rest[0]), measure(rest[1])])
    truth = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weights = np.repeat([totals[0] / len(rest[0]), totals[1] / len(rest[1])], [len(rest[0]), len(rest[1])])
    curve = fit_logistic(features, truth, weights / weights.mean())
    return QualityModel(good, bad, tuple(map(float, curve)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns, then ``quality_score`` between 0 and 1; a NULL text is an empty one.

    A column that already has this name is replaced.
    """
    docs = docs.drop("quality_score")
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = SizeDifference(model.good, model.bad)
        for batch in batches:
            for part, texts in text_blocks(batch, place):
                curve = measure([t or "" for t in texts]) @ np.array(model.coefficients)
                scores = 1 / (1 + np.exp(-np.clip(curve, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores)], names=[*part.schema.names, "quality_score"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, quality_score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = fit_quality_model(docs, read_labels(spark, folder))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_FROM).cast("int").alias("predicted"),
    )

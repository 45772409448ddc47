"""Mix sources of text by weight, through histograms of hashed documents.

Every source has a budget of words. A budget above the size of its source takes
all documents once or several times; what remains is taken from a fixed random
order, that of the documents' hashes. The hash at which the budget is used up is
found without sorting: words are summed by source and leading digit of the hash,
and only the one digit in which a budget ends is split further. A document is
then taken if its hash lies below its source's limit, which is a plain filter.

Budgets of one source are nested: a smaller budget takes a subset of a larger one.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, store, store_for_join, whole_text

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SPACES = r"[ \t-\r]+"
# Hashes are read as five digits of 12 bits.
DIGIT_BITS = 12
HASH_BITS = 60
MOST_BROADCAST_SOURCES = 50_000


def count_words(text_col: str = "text") -> Column:
    """Words separated by ASCII white space; a NULL text has none."""
    return F.size(F.filter(F.split(whole_text(text_col), SPACES), lambda word: word != "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, source_size``.

    Sources in code point order (NULL last) get ``weights`` in turn and share the
    words of all sources. A target of more than ``most_copies`` times its source
    stops there; what it leaves is shared by the others, by weight again.

    A source is stopped where its limit per weight is low. In that order, the share
    per weight after stopping the first ones is known from running sums, and the
    stopped sources are those whose limit lies below it. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    by_limit = Window.orderBy("per_weight_", "place_")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def remaining(column: str) -> Column:
        """The sum over this source and those with a higher limit."""
        return F.sum(column).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))

    free = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit_").over(before), F.lit(0))
    weighed = (
        sizes.withColumn("place_", F.row_number().over(by_name))
        .withColumn("weight_", F.element_at(F.lit([float(w) for w in weights]), place + 1))
        .withColumn("limit_", F.col("source_size") * most_copies)
        .withColumn("per_weight_", F.col("limit_") / F.col("weight_"))
        .withColumn("share_", free / remaining("weight_"))
        .withColumn("stopped_", F.col("per_weight_") <= F.col("share_"))
    )
    # Every source after the first one that is not stopped gets that one's share.
    share = F.min(F.when(~F.col("stopped_"), F.struct("per_weight_", "place_", "share_"))).over(everything)["share_"]
    target = F.when(F.col("stopped_"), F.col("limit_").cast("double")).otherwise(share * F.col("weight_"))
    return weighed.select("source", "source_size", target.alias("target"))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def find_limits(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often to take everything, and where the rest of its target ends.

    ``sized`` has ``source, hash, size``. Adds to ``targets``: ``copies``, ``limit``
    (documents with a lower hash are taken once more), and ``beyond`` and ``part``
    (of documents from the limit to below ``beyond``, this part is taken). The last
    range is a single document unless several have the same hash.
    """
    rows = Window.partitionBy("source").orderBy("digit")
    limits = targets.withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).select(
        "*",
        (F.round("target").cast("long") - F.col("copies") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("limit"),
        F.lit(1 << HASH_BITS).alias("beyond"),
        F.col("source_size").alias("range_size"),
        F.lit(2).cast("long").alias("range_rows"),
    )
    limits = store_for_join(limits, "mixing_limits", MOST_BROADCAST_SOURCES)
    candidates = sized
    for bits in range(HASH_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        open_ranges = limits.filter("left > 0 and range_rows > 1")
        if open_ranges.isEmpty():
            break
        candidates = (
            candidates.alias("d")
            .join(open_ranges.alias("s"), _same_source("d", "s"))
            .filter("hash >= limit and hash < beyond")
            .select("d.*")
        )
        if bits < HASH_BITS - DIGIT_BITS:
            candidates = store(candidates, "mixing_candidates")
        digits = (
            candidates.groupBy("source", F.shiftright("hash", bits).alias("digit"))
            .agg(F.sum("size").alias("digit_size"), F.count(F.lit(1)).alias("digit_rows"))
            .withColumn("filled", F.sum("digit_size").over(rows))
        )
        ends = (
            digits.alias("d")
            .join(open_ranges.alias("s"), _same_source("d", "s"))
            .filter("filled > left and filled - digit_size <= left")
            .select(
                "s.source",
                F.shiftleft("digit", bits).alias("new_limit"),
                (F.col("left") - F.col("filled") + F.col("digit_size")).alias("new_left"),
                "digit_size",
                "digit_rows",
            )
        )
        found = F.col("new_limit").isNotNull()
        limits = store_for_join(
            limits.alias("s")
            .join(ends.alias("e"), _same_source("s", "e"), "left")
            .select(
                *(F.col(f"s.{c}") for c in ["source", "source_size", "target", "copies"]),
                F.coalesce("new_left", "left").alias("left"),
                F.coalesce("new_limit", "limit").alias("limit"),
                F.when(found, F.col("new_limit") + (1 << bits)).otherwise(F.col("beyond")).alias("beyond"),
                F.when(found, F.col("digit_size")).otherwise(F.col("range_size")).alias("range_size"),
                F.when(found, F.col("digit_rows")).otherwise(F.col("range_rows")).alias("range_rows"),
            ),
            "mixing_limits",
            MOST_BROADCAST_SOURCES,
        )
    part = F.when(F.col("range_size") > 0, F.col("left") / F.col("range_size")).otherwise(0.0)
    return limits.select("source", "source_size", "target", "copies", "limit", "beyond", part.alias("part"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``id_col, size, source_size, target, taken``, one row per document;
    other columns of ``docs``, whatever their names, are left out. ``taken`` is a
    multiple of the document's size, but for the one document per source in which
    its budget ends: of that, the first words are taken. Rows that share an id share
    a hash; if the budget ends among them, each gives the same part.

    A NULL source is a source of its own. NULL and empty texts have size 0 and are
    taken 0 times. Rows without an id count as rows with the same id. An empty table
    gives an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`")), 64 - HASH_BITS)
    sized = store(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.col(f"`{source_col}`").alias("source"),
            count_words(f"`{text_col}`").alias("size"),
            hashed.alias("hash"),
        ),
        "mixing_sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = find_limits(sized.select("source", "hash", "size"), source_targets(totals, weights, most_copies))
    once_more = (
        F.when(F.col("hash") < F.col("limit"), F.col("size"))
        .when(F.col("hash") < F.col("beyond"), F.floor(F.col("size") * F.col("part")))
        .otherwise(0)
    )
    return (
        sized.alias("d")
        .join(limits.alias("s"), _same_source("d", "s"))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size") + once_more).cast("long").alias("taken"),
        )
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of all documents when sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_documents(spark, folder))

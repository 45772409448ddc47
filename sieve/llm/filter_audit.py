"""What each filter removes from a corpus, for every order of applying them.

Every filter gives a table of the documents that fail it. One left-semi and one
left-anti join with such a table split documents into those that the filter
removes and those that survive it. Both halves are split further by the next
filter, so that after one pair of joins per filter every document lies in the
group of exactly the filters it fails. The survivors of any filters applied so far
are then the groups that fail none of them: no order needs joins of its own, and
texts are read only once, to judge them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, read_labels, store, whole_text

SPACES = r"[ \t-\r]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["id", "digest"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: short, repetitive, shouting, and with symbols."""
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def failing_ids(judged: DataFrame, filters: list[str], repeated: str) -> dict[str, DataFrame]:
    """The stored table of failing documents of each filter.

    ``judged`` has the key columns and a boolean column per filter. The filter named
    ``repeated`` fails every text that a document with a smaller id has too.
    """
    first = (
        judged.groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    tables = {name: judged.filter(F.col(name)).select(*KEY) for name in filters}
    tables[repeated] = judged.join(first, "digest").filter("id > first").select(*KEY)
    return {name: store(table.distinct(), f"failing_{name}") for name, table in tables.items()}


def split_by_failures(docs: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``fails``: bit i is set for documents in the i-th table of failing ones."""
    groups = docs.withColumn("fails", F.lit(0))
    for place, table in enumerate(failing.values()):
        same = F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.digest") == F.col("f.digest"))
        sides = groups.alias("d"), table.alias("f")
        removed = sides[0].join(sides[1], same, "left_semi").withColumn("fails", F.col("fails") + (1 << place))
        groups = store(removed.unionByName(sides[0].join(sides[1], same, "left_anti")), "audited")
    return groups


def every_order(names: list[str]) -> list[tuple[str, int, str, int, int]]:
    """(order, step, filter, its bit, the bits of the filters before) for all orders."""
    bits = {name: 1 << place for place, name in enumerate(names)}
    return [
        ("".join(order), step + 1, name, bits[name], sum(bits[n] for n in order[:step]))
        for order in permutations(names)
        for step, name in enumerate(order)
    ]


def audit_orders(groups: DataFrame, names: list[str]) -> DataFrame:
    """One row per part, order and step, from counts per part and group of failures.

    ``groups`` has ``part, fails, n, good, toxic``, at most one row for each
    combination of filters in a part.
    """
    schema = "array<struct<filter_order:string,step:int,filter:string,bit:int,before:int>>"
    steps = F.explode(F.from_json(F.lit(_json_rows(every_order(names))), schema)).alias("at")
    fails, before, bit = F.col("fails"), F.col("at.before"), F.col("at.bit")
    survived = fails.bitwiseAND(before) == 0
    fails_this = fails.bitwiseAND(bit) != 0

    def total(where: Column, column: str = "n") -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    counted = (
        groups.select("*", steps)
        .groupBy("part", "at.filter_order", "at.step", "at.filter")
        .agg(
            total(survived & ~fails_this).alias("kept"),
            total(survived & fails_this).alias("removed"),
            total(~survived & fails_this).alias("redundant"),
            total(fails == bit).alias("unique_fails"),
            total(survived & fails_this, "good").alias("good_lost"),
            total(survived & fails_this, "toxic").alias("toxic_lost"),
        )
    )
    # A part has one row per order and step, whatever the number of its documents.
    shares = counted.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(shares, ["part", "filter"]).drop("filter")


def _json_rows(rows: list[tuple[str, int, str, int, int]]) -> str:
    """Rows as JSON text, which keeps a plan with many constants small."""
    import json

    names = ("filter_order", "step", "filter", "bit", "before")
    return json.dumps([dict(zip(names, row)) for row in rows])


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Audit the four text filters and the removal of repeated texts, E.

    Returns ``part, filter_order, step`` and counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost``
    (removed ones labelled so) and ``shapley`` (removed by this filter in all orders
    together). Other columns of ``docs`` are ignored, whatever their names.

    A NULL text is an empty one, a NULL part is the empty string. Rows without an id
    have no label and are never the later copy of a text. Rows that repeat both id
    and text count one by one. Of labels with the same id, any mark counts. An
    empty table gives an empty result.
    """
    text = whole_text(f"`{text_col}`")
    names = ["A", "B", "C", "D", "E"]
    judged = store(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.coalesce(F.col(f"`{part_col}`"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            *[fails.alias(name) for name, fails in text_filters(text).items()],
        ),
        "judged",
    )
    groups = split_by_failures(judged.select(*KEY, "part"), failing_ids(judged, names[:-1], names[-1]))
    marks = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = (
        groups.join(marks, "id", "left")
        .groupBy("part", "fails")
        .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )
    return audit_orders(store(counts, "failure_groups"), names)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of five filters over all documents, per source."""
    return audit_filters(read_documents(spark, folder), read_labels(spark, folder))

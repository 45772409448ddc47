"""Near-duplicate documents by SimHash, found through positional bytes.

A document's words (ASCII letters in lower case) give overlapping shingles,
each shingle a 64-bit hash, and a fingerprint bit is set where more than half
of the hashes have it. Two documents are linked when their fingerprints differ
in at most ``max_bits`` bits.

Searching links: a fingerprint has eight positional bytes, and ``max_bits``
flipped bits touch at most that many bytes, so linked fingerprints share at
least ``8 - max_bits`` of them. The inverted index lists the fingerprints under
every combination of that many (position, byte) values. Pairs meeting in a
posting list are tallied (how many positional bytes do they share?), counted
once, and verified by their bit distance.

Equal fingerprints are one entry of the index, so large groups of copies cost
one posting each. A posting list longer than ``long_posting`` is not expanded
into pairs: its fingerprints are linked through midpoints instead. Two
fingerprints differ in at most ``2r`` bits exactly when some value lies within
``r`` bits of both, so grouping by those values links them in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, store, store_for_join, whole_text

BYTES = 8
HASH_SEED = 42
BLOCK = 32_768
# Each gives up to 70 postings, so few of them fill a task.
PRINTS_PER_TASK = 10_000
MOST_TASKS = 10_000
# Of lists with two or more entries; three numbers each.
MOST_BROADCAST_LISTS = 500_000


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, BYTES)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprint(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    columns: list[str] | None = None,
) -> DataFrame:
    """``columns`` (the id if none are named) and ``fingerprint`` per row.

    The fingerprint is a signed long holding the 64 bits. A NULL text counts as an
    empty one, whose fingerprint is 0.
    """
    columns = columns or [id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            values = np.array([fingerprint_of(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(values.view(np.int64))], names=[*columns, "fingerprint"]
            )

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*[F.col(f"`{c}`") for c in columns], whole_text(text_col).alias("text_")).mapInArrow(
        run, f"{fields}fingerprint bigint"
    )


def _byte(column: str, position: int):
    return F.shiftrightunsigned(F.col(column), 8 * position).bitwiseAND(F.lit(255))


def _shared_bytes(a: str, b: str, positions: range):
    """How many of these positional bytes two fingerprints share."""
    return sum(
        (F.when(_byte(a, p) == _byte(b, p), 1).otherwise(0) for p in positions), F.lit(0)
    )


def _postings(prints: DataFrame, minimum: int) -> DataFrame:
    """One row per fingerprint and combination of ``minimum`` positions."""
    masks = [sum(255 << (8 * p) for p in chosen) for chosen in combinations(range(BYTES), minimum)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return prints.select(
        "fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask")
    ).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _first_shared_mask(a: str, b: str, minimum: int):
    """The mask of the lowest ``minimum`` positions two fingerprints share.

    A pair meets in every combination of its shared positions; keeping it only
    under this one counts it once.
    """
    mask = F.lit(0).cast("long")
    for p in range(BYTES):
        byte_mask = 255 << (8 * p)
        byte_mask = byte_mask - (1 << 64) if byte_mask >= 1 << 63 else byte_mask
        take = (_byte(a, p) == _byte(b, p)) & (_shared_bytes(a, b, range(p)) < minimum)
        mask = mask.bitwiseOR(F.when(take, F.lit(byte_mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return mask


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints through values within half the distance of both.

    For an odd distance the radius is rounded up and every link is verified by
    its true distance only when the radius allows no more than ``max_bits``;
    callers pass even distances.
    """
    radius = max_bits // 2
    flips = [0] + [
        sum(1 << b for b in bits)
        for r in range(1, radius + 1)
        for bits in combinations(range(64), r)
    ]
    values = np.array(flips, dtype=np.uint64).view(np.int64).tolist()
    near = prints.select(
        "fingerprint", F.explode(F.lit(values).cast("array<bigint>")).alias("flip")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
    lowest = near.groupBy("midpoint").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("top")
    )
    return (
        near.join(lowest.filter("a < top"), "midpoint")
        .filter("fingerprint > a")
        .select("a", F.col("fingerprint").alias("b"))
        .distinct()
    )


def link_fingerprints(
    prints: DataFrame, max_bits: int = 4, long_posting: int = 2_000
) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints whose classes are linked.

    ``prints`` has a column ``fingerprint`` without repeats. Within ordinary
    posting lists every pair within ``max_bits`` is returned; the members of
    longer lists are joined by a spanning set of links with the same connected
    components.
    """
    if not 0 < max_bits < BYTES or max_bits % 2:
        raise ValueError("max_bits must be 2, 4 or 6")
    minimum = BYTES - max_bits
    tasks = min(prints.count() // PRINTS_PER_TASK + 1, MOST_TASKS)
    postings = _postings(prints.repartition(tasks, "fingerprint"), minimum)
    # Lists are counted before they are gathered, so a long one never fills a task.
    lengths = store_for_join(
        postings.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("entries")).filter("entries > 1"),
        "posting_lengths",
        MOST_BROADCAST_LISTS,
    )
    lists = store(postings.join(lengths, ["mask", "shared"]), "postings")
    short = lists.filter(F.col("entries") <= long_posting)
    pairs = (
        short.select("mask", "shared", F.col("fingerprint").alias("a"))
        .join(short.select("mask", "shared", F.col("fingerprint").alias("b")), ["mask", "shared"])
        .filter("a < b")
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .filter(_shared_bytes("a", "b", range(BYTES)) >= minimum)
        .filter(F.col("mask") == _first_shared_mask("a", "b", minimum))
        .select("a", "b")
    )
    crowded = lists.filter(F.col("entries") > long_posting).select("fingerprint").distinct()
    if crowded.isEmpty():
        return pairs
    # A pair's first shared combination may be a long list while another is
    # short; both members are then crowded, so the midpoints link them.
    return pairs.unionByName(_midpoint_links(crowded, max_bits))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours the smallest node it knows, then its smaller ones. Each step is
    a grouped minimum and a join, so hubs are never gathered in one place, and
    each round is stored, so a lost executor repeats one round at most.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = (
            both.filter("v > u")
            .join(lowest, "u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
            .unionByName(edges)
            .distinct()
        )
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        joined = larger.join(lowest, "u")
        smaller = (
            joined.select("u", F.col("low").alias("v"))
            .unionByName(joined.filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct()
        )
        edges = store(smaller, "links")
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (signed long) and ``component_id`` per document.

    The component is the smallest id reachable over links, the document itself
    included. Texts without words share the fingerprint 0 and are linked like
    any other. A NULL id keeps its row but never names a component unless all
    ids of the component are NULL. An empty table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(id_col, "fingerprint", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The columns of ``near_duplicate_groups``, and ``root``, which only one component has."""
    prints = store(add_fingerprint(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = store(prints.groupBy("fingerprint").agg(F.min(id_col).alias("class_id")), "classes")
    roots = connected_components(link_fingerprints(classes.select("fingerprint"), max_bits))
    rooted = classes.join(
        roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("class_id").alias("component_id"))
    members = rooted.join(lowest, "root").select("fingerprint", "root", "component_id")
    return prints.join(members, "fingerprint").select(id_col, "fingerprint", "root", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 bits apart."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Different texts under one id are told apart by their fingerprints, and so are rows
    without an id, which stay only where no other row of the group has one.
    """
    groups = store(_grouped(docs, id_col, text_col, shingle_words, max_bits), "groups")
    first = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "fingerprint"))
    chosen = groups.groupBy("root").agg(first.alias("first")).select("first.id", "first.fingerprint")
    unclear = groups.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col(id_col).isNull() | (F.col("rows") > 1))
    unclear = store(unclear.select(F.col(id_col).alias("id")), "unclear_ids")
    same_id = docs[id_col].eqNullSafe(unclear["id"])
    # Rows whose id names them need no fingerprint to be found again.
    named = docs.join(unclear, same_id, "left_anti")
    kept = named.join(chosen, named[id_col] == chosen["id"], "left_semi")
    if unclear.isEmpty():
        return kept
    others = add_fingerprint(docs.join(unclear, same_id, "left_semi"), id_col, text_col, shingle_words, docs.columns)
    same_row = others[id_col].eqNullSafe(chosen["id"]) & (others["fingerprint"] == chosen["fingerprint"])
    told_apart = others.join(chosen, same_row, "left_semi").dropDuplicates([id_col, "fingerprint"])
    return kept.unionByName(told_apart.drop("fingerprint"))

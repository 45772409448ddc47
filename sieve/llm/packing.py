"""Packing tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths is needed to plan a packing: it has one
entry per possible length, however many pieces there are. The plan is made in
two steps. First, dominance reduction: for a length, if some small set of
partners is at least as good as every other set that fits beside it, that set
is fixed and removed from the instance. The rest is packed best-fit, longest
first. Both steps treat all pieces of one length, and all sequences with one
content, together.

The plan says which run of each length goes to which sequences. Every piece
gets its rank among those of its length, counted in small groups and summed
over them, and the rank decides its sequence and offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, store, whole_text
from sieve.llm.tokens import id_lists, library_encoder, text_blocks, vocabulary_file

SEQUENCE_TOKENS = 1024
END_ID = 2
RANK_GROUP = 1_000

Pattern = tuple[int, list[tuple[int, int]]]
"""Number of equal sequences, and their content as (length, pieces of it)."""


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Each document's token ids, cut into pieces that fit a sequence.

    Returns ``id_col, piece, start, length, ids, ids_crc32``: the piece number,
    the ids of the document before it, its ids, and their checksum as unsigned
    little-endian 32-bit integers. Only documents longer than ``capacity`` are
    cut; their first piece takes what does not fill a whole sequence. A NULL
    text is an empty one and gives a single piece with the end id.
    """

    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part, texts in text_blocks(batch, 1):
                rows, pieces = [], []
                for row, ids in enumerate(encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    stops = range((total - 1) % capacity + 1, total + 1, capacity)
                    start = 0
                    for number, stop in enumerate(stops):
                        rows.append((row, number, start, stop - start))
                        pieces.append(ids[4 * start : 4 * stop])
                        start = stop
                row, number, start, length = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row)),
                        pa.array(number, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        id_lists(pieces),
                        pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids", "ids_crc32"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, whole_text(text_col).alias("text")).mapInArrow(
        run,
        f"`{id_col}` {id_type}, piece int, start bigint, length bigint, "
        "ids array<int>, ids_crc32 bigint",
    )


class _Lengths:
    """Counts of unpacked pieces by length, with look-ups among them."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {size: n for size, n in counts.items() if n > 0}

    def others(self, size: int) -> dict[int, int]:
        """What remains beside one piece of ``size``."""
        rest = dict(self.counts)
        rest[size] -= 1
        return {s: n for s, n in rest.items() if n}

    def fix(self, sizes: list[int]) -> Pattern:
        """Pack this set as often as there are pieces for it."""
        content = {size: sizes.count(size) for size in sizes}
        copies = min(self.counts[size] // n for size, n in content.items())
        for size, n in content.items():
            self.counts[size] -= copies * n
            if not self.counts[size]:
                del self.counts[size]
        return copies, sorted(content.items(), reverse=True)


def _smallest(rest: dict[int, int], n: int) -> list[int]:
    """The ``n`` shortest pieces, fewer if there are not as many."""
    found: list[int] = []
    for size in sorted(rest):
        found += [size] * min(rest[size], n - len(found))
        if len(found) == n:
            break
    return found


def _best_pair(rest: dict[int, int], room: int) -> tuple[int, int] | None:
    """The two pieces with the largest total that fits, the longer one first."""
    sizes = sorted(rest)
    low, high, best = 0, len(sizes) - 1, None
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room:
            high -= 1
        else:
            if (low < high or rest[sizes[low]] > 1) and (
                best is None or (total, sizes[high]) > (sum(best), best[0])
            ):
                best = sizes[high], sizes[low]
            low += 1
    return best


def _dominating_set(size: int, rest: dict[int, int], capacity: int) -> list[int] | None:
    """A set with ``size`` that is at least as good as any other one, if proven."""
    room = capacity - size
    fitting = [s for s in rest if s <= room]
    if not fitting:
        return [size]
    longest = max(fitting)
    shortest = _smallest(rest, 3)
    if longest == room or sum(shortest[:2]) > room or len(shortest) < 2:
        return [size, longest]
    if len(shortest) == 3 and sum(shortest) <= room:
        return None  # four pieces may share a sequence: nothing is proven
    pair = _best_pair(rest, room)
    if pair is None or longest >= sum(pair):
        return [size, longest]
    if pair[0] == longest:
        # Any other pair must be dominated member by member: none that fits may
        # have both pieces longer than the shorter one of this pair.
        longer = _smallest({s: n for s, n in rest.items() if s > pair[1]}, 2)
        if len(longer) < 2 or sum(longer) > room:
            return [size, *pair]
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Sequences fixed for good, and the counts of the pieces left over."""
    left, fixed = _Lengths(counts), []
    progress = True
    while progress:
        progress = False
        for size in sorted(left.counts, reverse=True):
            while size in left.counts:
                chosen = _dominating_set(size, left.others(size), capacity)
                if chosen is None:
                    break
                fixed.append(left.fix(chosen))
                progress = True
    return fixed, left.counts


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit packing, longest pieces first, of many equal pieces at a time."""
    by_room: dict[int, list[Pattern]] = {}
    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            room = min((r for r in by_room if r >= size), default=None)
            if room is None:
                room, copies, content = capacity, n, []
            else:
                copies, content = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            each = room // size
            full = min(copies, n // each)
            rest = n - full * each if full < copies else 0
            for sequences, pieces in ((full, each), (min(rest, 1), rest)):
                if sequences:
                    packed = (sequences, [*content, (size, pieces)])
                    by_room.setdefault(room - pieces * size, []).append(packed)
            n -= full * each + rest
            untouched = copies - full - min(rest, 1)
            if content and untouched:
                by_room.setdefault(room, []).append((untouched, content))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """All sequences of a packing for these counts of pieces by length."""
    if any(size < 1 or size > capacity for size in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    fixed, left = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(left, capacity)


def _slots(plan: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal pieces: length, ranks from and to, sequence, pieces each, offset."""
    slots, ranks, sequence = [], {}, 0
    for copies, content in plan:
        offset = 0
        for size, each in content:
            first = ranks.get(size, 0)
            ranks[size] = first + copies * each
            slots.append((size, first, ranks[size], sequence, each, offset))
            offset += each * size
        sequence += copies
    return slots


def pack(
    pieces: DataFrame, keys: list[str], length_col: str = "length", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``keys`` order the pieces of one length. ``pieces`` is read several times,
    so pass a stored table. Sequences are filled from offset 0 without gaps;
    rows that repeat are packed like any others, and an empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    slots = spark.createDataFrame(
        _slots(plan_packing(counts, capacity)),
        f"`{length_col}` bigint, first_rank bigint, last_rank bigint, first_sequence bigint, "
        "each bigint, base bigint",
    )
    # Pieces of one length are ranked within groups of about RANK_GROUP rows.
    groups = [max(1, -(-counts.get(size, 0) // RANK_GROUP)) for size in range(capacity + 1)]
    grouped = pieces.withColumn(
        "rank_group",
        F.pmod(
            F.xxhash64(*keys),
            F.element_at(F.lit(groups).cast("array<bigint>"), (F.col(length_col) + 1).cast("int")),
        ),
    )
    group = [length_col, "rank_group"]
    before = (
        grouped.groupBy(*group)
        .count()
        .withColumn(
            "before",
            F.sum("count").over(Window.partitionBy(length_col).orderBy("rank_group"))
            - F.col("count"),
        )
        .drop("count")
    )
    ranked = (
        grouped.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*keys)))
        .join(before, group)
        .withColumn("rank", F.col("before") + F.col("rank") - 1)
    )
    # The plan has a few runs per length, whatever the number of pieces.
    placed = ranked.join(F.broadcast(slots), length_col).filter(
        "rank >= first_rank and rank < last_rank"
    )
    in_run = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(in_run / F.col("each"))).alias("sequence_id"),
        (F.col("base") + in_run % F.col("each") * F.col(length_col)).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece.

    ``with_ids`` keeps the token ids of each piece beside its place; without
    them only their checksum travels.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col)
    if not with_ids:
        pieces = pieces.drop("ids")
    return pack(store(pieces, "pieces"), [id_col, "piece"])


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in packed sequences of 1024 tokens."""
    return pack_documents(
        read_documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), with_ids=False
    )

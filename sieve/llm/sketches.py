"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup sketch over the digests of a text's
paragraphs (lines, the long ones cut after words chosen by their hash). Every digest
is added to three cells, each holding a count, the XOR of its digests and the XOR of
their check values. Subtracting the sketches of two versions cell by cell leaves only
the digests in which they differ. A cell left with a single digest reveals it; removing
that digest from its other cells reveals more, until all are recovered.

A sketch recovers about as many differences as it has room for. Stored fingerprints
have the smallest size, and can be compared without the texts.

``compare_versions`` sketches and compares whole tables with DataFrame functions: a cell
is a group of rows, and cells are peeled table by table. ``Version`` and
``fingerprint_differences`` do the same for two texts or stored fingerprints at hand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, whole_text

TABLES = 3
SMALLEST_ROOM = 8  # cells in each of the three tables
MOST_ROOM = 256  # cells of a table per digest, beyond which digests cannot be told apart
TABLE_NUMBERS = np.arange(TABLES)[:, None]
PLACE_BITS = (21 * TABLE_NUMBERS).astype(np.uint64)
LONGEST_PARAGRAPH = 32  # words
WORDS_PER_PART = 8
PEELINGS = 5  # of one table each; what is left then is compared digest by digest
CHARS_PER_TASK = 3_000_000  # of one text column, so that the cells of a task fit in memory
MIXING = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))  # shifts and factors of check values
UNSEEDED = -365884300664092260  # Spark's XXH64 of this number is 0, which then seeds the hash of the next value
IDS_PER_BLOCK = 256
BLOCKS_PER_RANGE = 65_536


def _cut(line: str) -> list[str]:
    """Parts of a long line, cut after words chosen by their hash.

    The words themselves decide, so an edit only changes the parts around it.
    """
    parts, start, words = [], 0, line.split(" ")
    if len(words) <= LONGEST_PARAGRAPH:
        return [line]
    for end, word in enumerate(words, start=1):
        if _ends_part(word):
            parts.append(" ".join(words[start:end]))
            start = end
    return [*parts, " ".join(words[start:])]


@lru_cache(maxsize=200_000)
def _ends_part(word: str) -> bool:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) % WORDS_PER_PART == 0


def paragraph_digests(text: str) -> np.ndarray:
    """The distinct 64-bit digests of a text's paragraphs; an empty text has one."""
    parts = [part for line in text.split("\n") for part in _cut(line)]
    digests = b"".join([xxhash.xxh64_digest(part.encode("utf-8", "surrogatepass")) for part in parts])
    return np.unique(np.frombuffer(digests, ">u8").astype(np.uint64))


def _start(seed: int) -> int:
    return 0x9E3779B97F4A7C15 * (seed + 1) % (1 << 64)


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Check values: a 64-bit mixing function of digests, different for every seed."""
    mixed = values + np.uint64(_start(seed))
    for shift, factor in MIXING:
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Sketch:
    """Cells of three tables with ``room`` cells each; the room seeds the hashes."""

    def __init__(self, room: int, counts: np.ndarray, digests: np.ndarray, checks: np.ndarray):
        self.room, self.counts, self.digests, self.checks = room, counts, digests, checks

    @classmethod
    def of(cls, digests: np.ndarray, room: int) -> "Sketch":
        cells = TABLES * room
        made = cls(room, np.zeros(cells, np.int64), np.zeros(cells, np.uint64), np.zeros(cells, np.uint64))
        made._add(digests, np.ones(len(digests), np.int64))
        return made

    def _add(self, digests: np.ndarray, signs: np.ndarray) -> None:
        checks = _mixed(digests, self.room)
        # One place in each table, from different bits of the check values.
        places = ((checks >> PLACE_BITS) % np.uint64(self.room)).astype(np.int64) + TABLE_NUMBERS * self.room
        places = places.ravel()
        np.add.at(self.counts, places, np.tile(signs, TABLES))
        np.bitwise_xor.at(self.digests, places, np.tile(digests, TABLES))
        np.bitwise_xor.at(self.checks, places, np.tile(checks, TABLES))

    def minus(self, other: "Sketch") -> "Sketch":
        """The sketch of what two texts do not share."""
        return Sketch(
            self.room, self.counts - other.counts, self.digests ^ other.digests, self.checks ^ other.checks
        )

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """All digests with their signs; None if some cannot be told apart. Empties the cells."""
        found, signs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        while True:
            single = (np.abs(self.counts) == 1) & (_mixed(self.digests, self.room) == self.checks)
            digests, first = np.unique(self.digests[single], return_index=True)
            if not len(digests):
                break
            sign = self.counts[single][first]
            self._add(digests, -sign)
            found.append(digests)
            signs.append(sign)
            if sum(map(len, found)) > len(self.counts):
                return None
        if self.counts.any() or self.digests.any() or self.checks.any():
            return None
        return np.concatenate(found), np.concatenate(signs)

    def text(self) -> str:
        """The cells as hexadecimal text."""
        cells = np.stack([self.counts.astype(np.uint64), self.digests, self.checks], axis=1)
        return cells.astype(">u8").tobytes().hex()

    @classmethod
    def parse(cls, text: str) -> "Sketch":
        cells = np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64).reshape(-1, 3)
        return cls(len(cells) // TABLES, cells[:, 0].astype(np.int64), cells[:, 1].copy(), cells[:, 2].copy())


class Version:
    """A text's paragraph digests, and its sketches by size."""

    def __init__(self, text: str):
        self.digests = paragraph_digests(text)
        self.sketches: dict[int, Sketch] = {}

    def sketch(self, room: int = SMALLEST_ROOM) -> Sketch:
        if room not in self.sketches:
            self.sketches[room] = Sketch.of(self.digests, room)
        return self.sketches[room]

    def differences(self, other: "Version") -> tuple[np.ndarray, np.ndarray]:
        """Digests that two texts do not share; the sign is 1 for ours and -1 for theirs.

        The room grows fourfold until a sketch can tell all of them; sizes that cannot
        hold even the difference in length are left out.
        """
        room, least = SMALLEST_ROOM, abs(len(self.digests) - len(other.digests))
        while room <= MOST_ROOM * (len(self.digests) + len(other.digests)):
            if TABLES * room >= least and (found := self.sketch(room).minus(other.sketch(room)).peel()):
                return found
            room *= 4
        raise ValueError("two texts have digests that no sketch tells apart")

    def likeness(self, other: "Version") -> float:
        """Shared paragraphs over all paragraphs of both texts."""
        total, differing = len(self.digests) + len(other.digests), len(self.differences(other)[0])
        return (total - differing) / (total + differing)


def fingerprint_differences(ours: str, theirs: str) -> list[tuple[int, int]] | None:
    """What two stored fingerprints tell about the paragraphs their texts do not share.

    Pairs of a digest and 1 (only in ours) or -1 (only in theirs); None if the texts
    differ in more paragraphs than a fingerprint can tell.
    """
    found = Sketch.parse(ours).minus(Sketch.parse(theirs)).peel()
    return found and sorted(zip(*(side.tolist() for side in found)))


def _parts(words: Column) -> Column:
    """The words of a line as text, with a line break after each part of a long line."""
    marked = F.transform(
        words,
        lambda word: F.when(
            F.xxhash64(F.lit(UNSEEDED), word).bitwiseAND(WORDS_PER_PART - 1) == 0, F.concat(word, F.lit("\n"))
        ).otherwise(word),
    )
    cut = F.replace(F.array_join(marked, " "), F.lit("\n "), F.lit("\n"))
    return F.when(F.size(words) > LONGEST_PARAGRAPH, cut).otherwise(F.array_join(words, " "))


def digests_of(text: Column) -> Column:
    """What ``paragraph_digests`` returns, as a column of signed numbers in any order."""
    lines = F.transform(F.transform(F.split(text, "\n"), lambda line: F.split(line, " ")), _parts)
    parts = F.split(F.array_join(lines, "\n"), "\n")
    return F.array_distinct(F.transform(parts, lambda part: F.xxhash64(F.lit(UNSEEDED), part)))


def _low(value: Column, bits: int) -> Column:
    return value.bitwiseAND((1 << bits) - 1)


def _plus(value: Column, number: int) -> Column:
    """The sum modulo 2**64, made of halves, since Spark may refuse sums that overflow."""
    low = _low(value, 32) + number % (1 << 32)
    high = F.shiftrightunsigned(value, 32) + (number >> 32) + F.shiftright(low, 32)
    return F.shiftleft(high, 32).bitwiseOR(_low(low, 32))


def _times(value: Column, factor: int) -> Column:
    """The product modulo 2**64, made of 16-bit quarters of the value."""
    a, b, c, d = (_low(F.shiftrightunsigned(value, bits), 16) for bits in (0, 16, 32, 48))
    low_half, high_half = factor % (1 << 32), factor >> 32
    second, fourth = b * low_half, d * low_half + b * high_half
    low = a * low_half + F.shiftleft(_low(second, 16), 16)
    high = F.shiftright(low, 32) + F.shiftright(second, 16) + c * low_half + a * high_half
    high = high + F.shiftleft(_low(fourth, 16), 16)
    return F.shiftleft(high, 32).bitwiseOR(_low(low, 32))


def _with_stored_checks(digests: DataFrame) -> DataFrame:
    """Add ``mixed``, the check values that ``_mixed`` gives digests in a fingerprint."""
    mixed = F.col("mixed")
    steps = digests.withColumn("mixed", _plus(F.col("digest"), _start(SMALLEST_ROOM)))
    for shift, factor in MIXING:
        steps = steps.withColumn("mixed", mixed.bitwiseXOR(F.shiftrightunsigned(mixed, shift)))
        steps = steps.withColumn("mixed", _times(mixed, factor))
    return steps.withColumn("mixed", mixed.bitwiseXOR(F.shiftrightunsigned(mixed, 31)))


def _place(check: Column, table: int) -> Column:
    """The cell of a digest in one of the tables, from different bits of its check value."""
    inside = F.shiftrightunsigned(check, 21 * table).bitwiseAND(F.col("room") - 1)
    return F.col("room") * table + inside


def _added(cells: DataFrame) -> DataFrame:
    """Add up what falls into the same cell; cells that come out empty are left out."""
    return (
        cells.groupBy("row", "sketch", "room", "place", "kept")
        .agg(F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
        .filter("count != 0 or digest != 0 or check != 0")
    )


def _peeled(cells: DataFrame, table: int, compared: Column) -> DataFrame:
    """Take out each digest that is alone in a cell of one table.

    A digest has one cell in a table, so none is found twice. It leaves its cells in the
    other tables, and is counted at place -1.
    """
    digest, check = F.col("digest"), F.col("check")
    single = (
        compared
        & (F.col("place") >= F.col("room") * table)
        & (F.col("place") < F.col("room") * (table + 1))
        & (F.abs("count") == 1)
        & (F.xxhash64(digest) == check)
    )

    def cell(place: Column, count: Column, *sums: Column) -> Column:
        values = zip(("place", "count", "digest", "check"), (place, count, *sums))
        return F.struct(*[value.cast("long").alias(name) for name, value in values])

    others = [_place(check, other) for other in range(TABLES) if other != table]
    found = [cell(F.lit(-1), F.lit(1), F.lit(0), F.lit(0)), *[cell(p, -F.col("count"), digest, check) for p in others]]
    same = F.array(cell(F.col("place"), F.col("count"), digest, check))
    after = F.inline(F.when(single, F.array(*found)).otherwise(same))
    return _added(cells.select("row", "sketch", "room", "kept", after))


def compare_versions(
    docs: DataFrame,
    text_col: str,
    other_cols: list[str],
    printed: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Compare a text with other ones in the same row, such as earlier versions.

    Replaces the text columns by ``fingerprints`` (of the text, then of the others; only
    of the first ``printed`` ones if given) and ``likenesses`` (of the text to each other
    one, 0 to 1). NULL texts count as empty ones, which equal each other. Rows are dealt
    to ``partitions`` tasks, by default as many as the session has shuffle partitions; a
    task should have about ``CHARS_PER_TASK`` characters of each text column.

    Every comparison subtracts two sketches with room for all digests of both texts.
    Each digest is a row, and so is each cell; one more row per document, with sketch
    number -1, carries its columns along. Numbers from 0 are fingerprints, and those
    above the number of texts are comparisons.
    """
    texts = [text_col, *other_cols]
    kept = [c for c in docs.columns if c not in texts]
    printed = len(texts) if printed is None else printed
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("columns"),
        F.array(*[digests_of(whole_text(f"`{c}`")) for c in texts]).alias("digests"),
    ).repartition(partitions, "row")

    def entry(sketch: int, room: Column, sign: int, digests: Column) -> Column:
        values = {"sketch": F.lit(sketch), "room": room.cast("long"), "sign": F.lit(sign), "added": digests}
        return F.struct(*[value.alias(name) for name, value in values.items()])

    def room_for(other: int) -> Column:
        """The power of two from twice to four times the number of digests."""
        digests = F.size(F.col("digests")[0]) + F.size(F.col("digests")[other])
        return F.pow(F.lit(2), F.floor(F.log2(digests)) + 2)

    entries = [entry(-1, F.lit(1), 1, F.array(F.lit(0).cast("long")))]
    entries += [entry(i, F.lit(SMALLEST_ROOM), 1, F.col("digests")[i]) for i in range(printed)]
    for i in range(1, len(texts)):
        entries += [entry(len(texts) + i, room_for(i), sign, F.col("digests")[at]) for sign, at in ((1, 0), (-1, i))]
    places = F.array(*[_place(F.col("check"), table) for table in range(TABLES)])
    digests = (
        rows.select("row", F.struct("columns", "digests").alias("all"), F.inline(F.array(*entries)))
        .select("row", "sketch", "room", "sign", F.when(F.col("sketch") == -1, F.col("all")).alias("kept"), "added")
        .select("row", "sketch", "room", "sign", "kept", F.explode("added").alias("digest"))
    )
    # Sketches that are only compared here take a check value that is quicker to verify.
    check = F.when(F.col("sketch").between(0, len(texts) - 1), F.col("mixed")).otherwise(F.xxhash64("digest"))
    cells = _added(
        _with_stored_checks(digests)
        .withColumn("check", check)
        .select(
            *("row", "sketch", "room", "kept", "digest", "check"),
            F.col("sign").cast("long").alias("count"),
            F.explode(F.when(F.col("sketch") >= 0, places).otherwise(F.array(F.lit(0).cast("long")))).alias("place"),
        )
    )
    for peeling in range(PEELINGS):
        cells = _peeled(cells, peeling % TABLES, F.col("sketch") > len(texts))
    return _gathered(cells, kept, len(texts), printed)


def _gathered(cells: DataFrame, kept: list[str], texts: int, printed: int) -> DataFrame:
    """One row per document again, from the cells of all its sketches."""
    numbers = [F.lpad(F.lower(F.hex(c)), 16, "0") for c in ("count", "digest", "check")]
    is_print = F.col("sketch").between(0, texts - 1)
    place = F.col("sketch") * TABLES * SMALLEST_ROOM + F.col("place")
    left = F.when((F.col("sketch") > texts) & (F.col("place") >= 0), F.col("sketch"))
    found = F.when((F.col("sketch") > texts) & (F.col("place") < 0), F.struct("sketch", "count"))
    rows = cells.groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"),
        F.map_from_entries(F.collect_list(F.when(is_print, F.struct(place, F.concat(*numbers))))).alias("prints"),
        F.collect_set(left).alias("left"),
        F.map_from_entries(F.collect_list(found)).alias("found"),
    )

    def fingerprint(text: int) -> Column:
        first = text * TABLES * SMALLEST_ROOM
        places = F.sequence(F.lit(first), F.lit(first + TABLES * SMALLEST_ROOM - 1))
        cell = F.transform(places, lambda p: F.coalesce(F.try_element_at("prints", p.cast("long")), F.lit("0" * 48)))
        return F.array_join(cell, "")

    def likeness(other: int) -> Column:
        ours, theirs = F.col("kept.digests")[0], F.col("kept.digests")[other]
        total, sketch = F.size(ours) + F.size(theirs), F.lit(texts + other)
        one_by_one = F.size(F.array_except(ours, theirs)) + F.size(F.array_except(theirs, ours))
        counted = F.coalesce(F.try_element_at("found", sketch), F.lit(0))
        differing = F.when(F.array_contains("left", sketch), one_by_one).otherwise(counted)
        return (total - differing) / (total + differing)

    return rows.select(
        *[F.col("kept.columns").getField(c).alias(c) for c in kept],
        F.array(*[fingerprint(i) for i in range(printed)]).alias("fingerprints"),
        F.array(*[likeness(i) for i in range(1, texts)]).alias("likenesses"),
    )


def _next_block(blocks: DataFrame) -> DataFrame:
    """``block_`` and ``next_block_``, the next smaller one, for distinct block numbers.

    The smallest is followed by the largest. Blocks are ordered within wide
    ranges; only the largest block of each range takes part in the one order of
    all ranges.
    """
    ranged = blocks.withColumn("range_", F.floor(F.col("block_") / BLOCKS_PER_RANGE))
    inside = Window.partitionBy("range_").orderBy(F.desc("block_"))
    order = Window.orderBy(F.desc("range_"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = (
        ranged.groupBy("range_")
        .agg(F.max("block_").alias("largest"))
        .select(
            "range_",
            F.coalesce(F.lead("largest").over(order), F.first("largest").over(everything)).alias("after_"),
        )
    )
    return (
        ranged.withColumn("next_block_", F.lead("block_").over(inside))
        .join(following, "range_")
        .select("block_", F.coalesce("next_block_", "after_").alias("next_block_"))
    )


def add_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next smaller id.

    The smallest id is followed by the largest. Documents are dealt out by blocks of
    neighbouring ids, so wide that a block holds a few hundred of them on average; the
    last document of a block is followed by the first of the next one. A row without
    an id has no successor and is none.
    """
    known = docs.filter(F.col(id_col).isNotNull())
    lowest, highest, rows = known.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    width = max(1, (highest - lowest + 1) * IDS_PER_BLOCK // rows) if rows else 1
    offset = F.col(id_col).cast("decimal(38,0)") - F.lit(lowest or 0).cast("decimal(38,0)")
    dealt = known.withColumn("block_", F.floor(offset / F.lit(width).cast("decimal(38,0)")).cast("long"))
    # Repeated ids in a fixed order, so that a task that runs again gives the same rows.
    inside = Window.partitionBy("block_").orderBy(F.desc(id_col), F.xxhash64(*columns))
    heads = (
        dealt.withColumn("place_", F.row_number().over(inside))
        .filter("place_ = 1")
        .select(F.col("block_").alias("next_block_"), F.struct(*columns).alias("head_"))
    )
    following = _next_block(dealt.select("block_").distinct())
    linked = (
        dealt.withColumn("next", F.lead(F.struct(*columns)).over(inside))
        .join(following.join(heads, "next_block_").select("block_", "head_"), "block_", "left")
        .withColumn("next", F.coalesce("next", "head_"))
        .drop("block_", "head_")
    )
    return linked.unionByName(docs.filter(F.col(id_col).isNull()), allowMissingColumns=True)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, and how alike they are.

    The edited version of a text has its last third replaced by the beginning of
    the next document. Compared are the text with its edited version, and with
    the next document.
    """
    docs = read_documents(spark, folder).select("doc_id", whole_text().alias("text"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    following = F.coalesce("next.text", F.lit(""))
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring(following, F.lit(1), third))
    versions = add_next(docs, "doc_id", ["text"]).select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        "text",
        edited.alias("edited"),
        following.alias("following"),
    )

    def first_two(column: str, names: list[str]) -> list[Column]:
        return [F.get(column, F.lit(place)).alias(name) for place, name in enumerate(names)]

    chars = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    compared = compare_versions(versions, "text", ["edited", "following"], 2, 1 + chars // CHARS_PER_TASK)
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *first_two("fingerprints", ["fingerprint", "edited_fingerprint"]),
        *first_two("likenesses", ["near_edited", "near_next"]),
    )

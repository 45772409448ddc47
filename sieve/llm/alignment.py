"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes. Where tokens of both end at the same byte, the
text is cut into groups; within a group, tokens whose bytes overlap are linked. Over
a whole corpus, the number of links between two token ids tells how well they
translate into each other, as needed to carry embeddings over to a new vocabulary.

Words are cut by both tokenizers independently of their surroundings, so each
distinct word is aligned once and remembered. Link counts of the corpus are grouped
by pairs of ids and joined back to the pairs of every document.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, store, store_for_join, whole_text
from sieve.llm.tokens import (
    CACHED_UNITS,
    LONGEST_CACHED,
    UNCERTAIN_SPACE,
    WORD_AND_MARKS,
    UnitEncoder,
    library_encoder,
    text_blocks,
    vocabulary_file,
)

WORD_MARK = "▁"  # stands for a space in pieces
# A single space or line end between two words belongs to the second one.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?=[ \n]\S)")
WORD = re.compile(r" ?\S+")
LETTER_AND_MARK = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ][!-/:-@\[-`{-~]")
Aligned = tuple[int, int, int, str, bytes]
# Of pairs of token ids; four numbers each.
MOST_BROADCAST_PAIRS = 2_000_000
SCHEMA = (
    "id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<int>"
)


def split_words(text: str) -> list[str]:
    """Parts that both tokenizers encode independently, each with the space before it."""
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return (" " + text).replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
    if UNCERTAIN_SPACE.search(text):
        return [" " + text]
    return BETWEEN_WORDS.split(" " + text)


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def align(
    a_ids: list[int], b_ids: list[int], a_sizes: list[int], b_sizes: list[int]
) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """Groups of ids between common ends, and the pairs of ids whose bytes overlap."""
    a_at = {end: place + 1 for place, end in enumerate(accumulate(a_sizes))}
    b_at = {end: place + 1 for place, end in enumerate(accumulate(b_sizes))}
    groups, links = [], []
    a_start = b_start = 0
    for end in sorted(a_at.keys() & b_at.keys()):
        a_stop, b_stop = a_at[end], b_at[end]
        groups.append((a_ids[a_start:a_stop], b_ids[b_start:b_stop]))
        # Inside a group no ends meet, so the token that ends first is always done.
        a, b, a_left, b_left = a_start, b_start, a_sizes[a_start], b_sizes[b_start]
        while True:
            links.append((a_ids[a], b_ids[b]))
            if a_left == b_left:
                break
            if a_left < b_left:
                a, b_left, a_left = a + 1, b_left - a_left, a_sizes[a + 1]
            else:
                b, a_left, b_left = b + 1, a_left - b_left, b_sizes[b + 1]
        a_start, b_start = a_stop, b_stop
    return groups, links


class WordAligner(dict):
    """Alignments of words: (A ids, B ids, groups, groups as text, packed links).

    A word whose tokens do not give back its bytes has None instead.
    """

    def __init__(self, encode_a: UnitEncoder, a_tokens: list[bytes], pieces):
        self.encode_a = encode_a
        self.a_tokens = a_tokens
        self.pieces = pieces
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.b_tokens = [
            bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace(WORD_MARK, " ").encode()
            for i, name in enumerate(names)
        ]
        special = (pieces.is_byte, pieces.is_control, pieces.is_unknown)
        whole = [name for i, name in enumerate(names) if not any(test(i) for test in special)]
        # Words are only independent if no piece reaches across their borders.
        self.by_words = not any("\n" in name or WORD_MARK in name.lstrip(WORD_MARK) for name in whole)
        self.marks_apart = not any(LETTER_AND_MARK.search(name) for name in whole)

    def _encode_a(self, word: str) -> list[int]:
        if WORD.fullmatch(word):
            return self.encode_a.encode_unit(word)
        return np.frombuffer(self.encode_a.encode([word])[0], "<u4").tolist()

    def _encode_b(self, word: str) -> list[int]:
        """Piece ids of a word; the library itself puts a space before it."""
        if word.startswith(" "):
            return self.pieces.encode(word[1:], num_threads=1)
        # No piece joins a line end with its neighbours: its two ids can be cut off.
        return self.pieces.encode("\n" + word, num_threads=1)[2:]

    def _align(self, word: str) -> Aligned | None:
        if self.marks_apart and (parts := WORD_AND_MARKS.fullmatch(word)):
            start, marks = self[parts[1]], self[parts[2]]
            if start is None or marks is None:
                return None
            counts = (a + b for a, b in zip(start[:3], marks[:3]))
            return *counts, f"{start[3]};{marks[3]}", start[4] + marks[4]
        a_ids, b_ids = self._encode_a(word), self._encode_b(word)
        a_bytes, b_bytes = [self.a_tokens[i] for i in a_ids], [self.b_tokens[i] for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == word.encode("utf-8", "surrogatepass"):
            return None
        groups, links = align(a_ids, b_ids, list(map(len, a_bytes)), list(map(len, b_bytes)))
        text = ";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups])
        return len(a_ids), len(b_ids), len(groups), text, array("q", [a << 32 | b for a, b in links]).tobytes()

    def __missing__(self, word: str) -> Aligned | None:
        found = self._align(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def document(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Counts, digest of the groups, and the distinct links with their numbers."""
        none = np.empty(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", none, none
        words = [self[word] for word in (split_words(text) if self.by_words else [" " + text])]
        if None in words:
            return 0, 0, 0, 0, "", none, none
        n_a, n_b, n_groups, groups, links = zip(*words)
        pairs = np.frombuffer(b"".join(links), "<i8")
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), len(pairs), digest, *np.unique(pairs, return_counts=True)


@lru_cache(maxsize=1)
def word_aligner(vocabulary: str, piece_model: bytes) -> WordAligner:
    """An aligner that the worker process keeps, so that later tasks know its words."""
    import sentencepiece

    model = json.loads(vocabulary)
    names = model["model"]["vocab"] | {token["content"]: token["id"] for token in model["added_tokens"]}
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    return WordAligner(library_encoder(vocabulary), byte_level_tokens(names), pieces)


def align_documents(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts, groups and distinct links of each document, one row each.

    Returns ``id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times``: a pair
    holds the A id in its upper and the B id in its lower 32 bits, and ``times`` says
    how often the document links it. NULL and empty texts, and texts that the tokens
    do not give back exactly, have no tokens: zeros and an empty digest.
    """
    vocabulary = Path(byte_vocabulary).read_text(encoding="utf-8")
    model = Path(piece_model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(vocabulary, model)
        for batch in batches:
            for part, texts in text_blocks(batch, 1):
                if len(aligner) > CACHED_UNITS:
                    aligner.clear()
                *counts, digests, pairs, times = zip(*map(aligner.document, texts))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        *(pa.array(numbers, pa.int64()) for numbers in counts),
                        pa.array(digests, pa.string()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs))),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int32))),
                    ],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), whole_text(f"`{text_col}`").alias("text")).mapInArrow(
        run, SCHEMA.format(id_type=id_type)
    )


def count_links(links: DataFrame) -> DataFrame:
    """``pair, total, best``: links of each pair, and whether its B id has no better one.

    A B id meets at most as many A ids as there are in that vocabulary.
    """
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return (
        links.groupBy("pair")
        .agg(F.sum("times").alias("total"))
        .withColumn("best", F.col("total") == F.max("total").over(partners))
    )


def align_corpus(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of every document correspond, judged by the whole corpus.

    Returns ``id_col, n_a, n_b, n_groups, n_links``, ``n_best`` (links whose pair is
    the most frequent one of its B id, ties included), ``count_sum`` (the corpus-wide
    counts of all its links) and ``groups_sha256``. Every row of ``docs`` gives one
    row, repeated ids and rows without one included; other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    aligned = align_documents(docs, byte_vocabulary, piece_model, id_col, text_col)
    # Ids may repeat; the stored row number tells rows apart.
    aligned = store(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = store_for_join(count_links(links), "link_counts", MOST_BROADCAST_PAIRS)
    judged = (
        links.join(counts, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("total")).alias("count_sum"),
        )
    )
    return aligned.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level vocabulary with one of pieces over all documents."""
    return align_corpus(
        read_documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    )

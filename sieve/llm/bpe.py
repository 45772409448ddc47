"""Byte-level BPE encoding in linear time, and decoding.

The usual way merges the best-ranked neighbours again and again. This encoder
walks through a piece once instead: at each position it takes the longest token
that matches, and keeps it if it may stand beside the token before. Two tokens
may stand side by side when merging their joined bytes would not have joined
anything across their border. If no token fits, the walk steps back, and no
position is left twice for the same reason, so the work stays linear. The
result equals that of the merges.

Matches come from an Aho-Corasick automaton over strings, so bytes are mapped
to the characters U+0000 to U+00FF (Latin-1).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, whole_text
from sieve.llm.tokens import UnitEncoder, id_lists, text_blocks, vocabulary_file

# The published split pattern of the vocabulary files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of ``base64 rank``."""
    return {base64.b64decode(t): int(rank) for t, rank in map(bytes.split, vocabulary.splitlines())}


def merged(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """The parts left of a short piece after all merges ranked under ``below``."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class BytePairCodec:
    """Encodes pieces of text to the ids that the merges of a vocabulary give."""

    def __init__(self, vocabulary: bytes):
        self.ranks = read_ranks(vocabulary)
        texts = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            texts[rank] = token
        self.sizes = list(map(len, texts))
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array(self.sizes)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pattern = regex.compile(SPLIT)
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1:
                self.halves[rank] = rank, rank
            else:
                parts = merged(token, self.ranks, rank)
                if len(parts) != 2:
                    continue  # no merges lead to it: it only stands for a whole piece
                pair = self.ranks[parts[0]], self.ranks[parts[1]]
                self.halves[rank], self.joined[pair] = pair, rank
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.shorter = {rank: self._longest_prefix(texts[rank]) for rank in self.halves}

    def _longest_prefix(self, token: bytes) -> int | None:
        for end in range(len(token) - 1, 0, -1):
            if self.ranks.get(token[:end]) in self.halves:
                return self.ranks[token[:end]]
        return None

    def may_touch(self, left: int, right: int) -> bool:
        """Would merging the bytes of both tokens leave their border alone?"""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            known = self.fits[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest. Whatever touches the
        # border at that time must not form a token earlier than the next merge.
        latest = len(self.ranks) + 1
        while True:
            if self.joined.get((left, right), latest) < latest:
                return False
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if left > right and inner_left != left or inner_right == right:
                if inner_left == left:
                    return True
                latest, left = left, inner_left
            else:
                latest, right = right + 1, inner_right

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text = piece.decode("latin-1")
        # Mostly the longest matches, one after the other, may all touch.
        tokens = [rank for _, (rank, _) in self.automaton.iter_long(text)]
        if all(map(self.may_touch, tokens, tokens[1:])):
            return tokens
        return self._walk(text)

    def _walk(self, text: str) -> list[int]:
        """Longest matches with steps back, where the plain row of them fails."""
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, (rank, length) in self.automaton.iter(text):
            start = end - length + 1
            if longest[start] is None or length > self.sizes[longest[start]]:
                longest[start] = rank
        sizes, shorter = self.sizes, self.shorter
        open_ends = bytearray(b"\1") * (len(text) + 1)
        tokens: list[int] = []
        position, token = 0, longest[0]
        while position < len(text):
            while token is not None:
                end = position + sizes[token]
                if open_ends[end] and (not tokens or self.may_touch(tokens[-1], token)):
                    break
                token = shorter[token]
            if token is None:  # nothing fits here: give up this position
                open_ends[position] = 0
                token = tokens.pop()
                position -= sizes[token]
            else:
                tokens.append(token)
                position, token = end, longest[end]
        return tokens

    def encode(self, text: str) -> list[int]:
        if text[:1] == " " and text[1:].isalpha():  # one match of the split pattern
            return self.encode_piece(text.encode())
        data = (piece.encode("utf-8", "surrogatepass") for piece in self.pattern.findall(text))
        return [token for piece in data for token in self.encode_piece(piece)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; NULL for NULL."""
        tokens = ids.flatten().to_numpy()
        lengths = self.lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Each output byte lies as far into its token as into the token's text.
        source = np.repeat(self.starts[tokens] - ends[:-1], lengths) + np.arange(ends[-1])
        rows = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(rows)])].astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes[source])]
        decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())
        return pc.if_else(ids.is_valid(), decoded, pa.scalar(None, pa.binary()))


@lru_cache(maxsize=2)
def load_codec(vocabulary: bytes) -> tuple[BytePairCodec, UnitEncoder]:
    """A codec and its memory of encoded words, kept by the worker process."""
    codec = BytePairCodec(vocabulary)
    return codec, UnitEncoder(codec.encode)


def encode_texts(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``ids`` (array of token ids) per document; NULL text is empty."""
    vocabulary = Path(vocabulary_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_codec(vocabulary)[1].encode
        for batch in batches:
            for part, texts in text_blocks(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), id_lists(encode(texts))], names=[id_col, "ids"]
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, whole_text(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {id_type}, ids array<int>"
    )


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; NULL ids stay NULL."""
    vocabulary = Path(vocabulary_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_codec(vocabulary)[0].decode
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                decoded = decode(part.column(part.schema.get_field_index(ids_col)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decoded], names=[*part.schema.names, "decoded"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; token counts and digests of ids and bytes."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    tokens = decode_ids(encode_texts(read_documents(spark, folder), vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

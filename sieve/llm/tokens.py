"""Token ids of whole texts, encoded unit by unit with a bounded memory of units.

Byte-pair tokenizers first cut a text at white space, so a word with the white
space before it is encoded the same wherever it stands. ``UnitEncoder`` cuts
texts into such units, encodes each distinct unit once, and joins the results.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word with at most one white-space character before it; of a longer run of
# white space, the last character belongs to the word and the rest stands alone.
UNIT = re.compile(r"\s?\S+|\s+(?=\s\S)|\s+")
# Characters that some libraries count as white space and others do not.
UNCERTAIN_SPACE = re.compile(r"[\x1c-\x1f\x85\u180e\u200b\ufeff]")
# ASCII punctuation after a letter starts a new part in every split pattern here.
WORD_AND_MARKS = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~]+)", re.DOTALL)
TEXT_BLOCK = 1_000_000
CACHED_UNITS = 600_000
LONGEST_CACHED = 64


def split_units(text: str) -> list[str]:
    """Parts of a text that a byte-pair tokenizer encodes independently."""
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    if UNCERTAIN_SPACE.search(text):
        return [text]
    return UNIT.findall(text)


class UnitEncoder(dict):
    """Encodes texts to little-endian 32-bit token ids.

    ``encode_unit`` gives the ids of one unit; a word and the punctuation after
    it are encoded apart, since the same words come with many marks. At most ``CACHED_UNITS`` encoded
    units are remembered; the memory is emptied when it is full.
    """

    def __init__(self, encode_unit: Callable[[str], list[int]], lower_case: bool = False):
        self.encode_unit = encode_unit
        self.lower_case = lower_case

    def __missing__(self, unit: str) -> bytes:
        if parts := WORD_AND_MARKS.fullmatch(unit):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = array("I", self.encode_unit(unit)).tobytes()
        if len(unit) <= LONGEST_CACHED:
            self[unit] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHED_UNITS:
            self.clear()
        if self.lower_case:
            # The tokenizer ignores case; ASCII letters are folded here, so that fewer units differ.
            texts = [t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts]
        return [b"".join(map(self.__getitem__, split_units(text))) for text in texts]


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> UnitEncoder:
    """An encoder over the JSON text of a ``tokenizers`` file, without special tokens.

    It is kept by the worker process, so that later tasks know its units.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def prepared(text: str) -> str:
        """What the merges are applied to: the text in the tokenizer's own spelling."""
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    space = prepared(" x").removesuffix("x")
    lower_case = prepared("X") == "x"

    def encode_unit(unit: str) -> list[int]:
        word = unit.removeprefix(" ")
        if not (word.isascii() and word.isalpha()):
            return tokenizer.encode(unit, add_special_tokens=False).ids
        # Plain letters are a single part, whose spelling is known without a search.
        start = space if len(word) < len(unit) else ""
        return [token.id for token in model.tokenize(start + (word.lower() if lower_case else word))]

    return UnitEncoder(encode_unit, lower_case)


def text_blocks(batch: pa.RecordBatch, text_index: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch holding about ``TEXT_BLOCK`` bytes of text each."""
    column = batch.column(text_index)
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(column):
        filled = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, filled + TEXT_BLOCK, side="right")))
        part = batch.slice(start, stop - start)
        yield part, part.column(text_index).to_pylist()
        start = stop


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow list column of token ids from their encoded bytes."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded]).astype(np.int32)
    values = np.frombuffer(b"".join(encoded), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

"""Token alignment against comparing the byte ranges of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sieve.llm.alignment import align, align_corpus, byte_level_tokens
from sieve.llm.tokens import vocabulary_file
from tests.llm.odd_rows import odd_documents, odd_texts

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


def compared(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[list, list[tuple[int, int]]]:
    """Groups of token numbers between common ends, and overlapping tokens."""
    links, first = [], 0
    for i, (start, end) in enumerate(a):
        while b[first][1] <= start:
            first += 1
        j = first
        while j < len(b) and b[j][0] < end:
            links.append((i, j))
            j += 1
    common = sorted({end for _, end in a} & {end for _, end in b})
    group = {end: place for place, end in enumerate(common)}

    def grouped(side):
        groups = [[] for _ in common]
        place = 0
        for number, (_, end) in enumerate(side):
            groups[place].append(number)
            place += end in group
        return groups

    return list(zip(grouped(a), grouped(b))), links


@given(st.lists(st.integers(1, 4), min_size=1, max_size=12), st.data())
@settings(max_examples=200, deadline=None)
def test_align_links_overlapping_ranges(sizes, data):
    total, other = sum(sizes), []
    while sum(other) < total:
        other.append(data.draw(st.integers(1, total - sum(other))))
    groups, links = align(list(range(len(sizes))), list(range(len(other))), sizes, other)
    expected = compared(ranges([b"x" * n for n in sizes]), ranges([b"x" * n for n in other]))
    assert ([(list(a), list(b)) for a, b in groups], sorted(links)) == expected


def whole_text_alignments(texts: list[str]) -> list[tuple]:
    """The expected columns, from both libraries' tokens of whole texts."""
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTES))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file(PIECES))
    tokens = byte_level_tokens(tokenizer.get_vocab())
    found = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        names = [pieces.id_to_piece(i) for i in b]
        a_bytes = [tokens[i] for i in a]
        b_bytes = [
            bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(b, names)
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append((0, 0, 0, [], ""))
            continue
        groups, links = compared(ranges(a_bytes), ranges(b_bytes))
        written = ";".join(
            ",".join(str(a[i]) for i in left) + "|" + ",".join(str(b[i]) for i in right) for left, right in groups
        )
        linked = [(a[i], b[j]) for i, j in links]
        found.append((len(a), len(b), len(groups), linked, hashlib.sha256(written.encode()).hexdigest()))
    counts = Counter(link for row in found for link in row[3])
    best = Counter()
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return [
        (*row[:3], len(row[3]), sum(counts[x] == best[x[1]] for x in row[3]), sum(counts[x] for x in row[3]), row[4])
        for row in found
    ]


def test_corpus_equals_whole_texts(spark):
    rows = odd_texts()
    aligned = align_corpus(odd_documents(spark), vocabulary_file(BYTES), vocabulary_file(PIECES)).collect()
    expected = [(i, *row) for (i, _, _), row in zip(rows, whole_text_alignments([t or "" for _, t, _ in rows]))]
    assert sorted(map(tuple, aligned), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert align_corpus(odd_documents(spark, []), vocabulary_file(BYTES), vocabulary_file(PIECES)).count() == 0

"""Finding secrets in texts through a trigram index.

Each rule is a regular expression. Its trigram query says which three-byte
sequences a text must hold for the rule to match: clauses joined by AND, each
an OR over strings whose trigrams must all occur. Texts are indexed block by
block: a posting list names the texts of the block that hold a trigram.
Intersecting and uniting postings gives a rule's candidates, and only those are
searched by its expression. A rule from which no trigram follows searches every
text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents
from sieve.llm.spans import Span, count_kind, find_spans, spans_text

MOST_STRINGS = 64
Clause = list[frozenset[str]]
"""Alternatives, each a set of trigrams that occur together."""


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression and the least length of what it matches.

    The length is that of the group ``value`` if there is one, else that of the
    whole match. Letters match in either case with ``any_case``, only ASCII ones.
    """

    kind: str
    pattern: str
    least: int = 0
    any_case: bool = False

    @cached_property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def matches(self, text: str) -> list[Span]:
        """Leftmost matches without overlaps, without those that are too short."""
        group = "value" if "value" in self.expression.groupindex else 0
        return [
            (self.kind, m.start(), m.end(), 1.0)
            for m in self.expression.finditer(text)
            if m.end(group) - m.start(group) >= self.least
        ]


SECRET_RULES = (
    SecretRule(
        "assign",
        r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)",
        least=8,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32),
    # Published forms of further credentials.
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # A run of repeated beginnings is entered at its start only.
    SecretRule("web_token", r"(?<!eyJ)eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ["assign", "access", "hex"]


def _strings(item) -> set[str] | None:
    """All strings that a part of an expression matches; None if there are too many."""
    code, value = item
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}
    if code is op.AT:
        return {""}
    if code is op.SUBPATTERN:
        return _joined(value[-1])
    if code is op.BRANCH:
        branches = [_joined(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 5:
        return _some([_joined([*value[2]] * n) for n in range(value[0], value[1] + 1)])
    return None


def _some(sets: list[set[str] | None]) -> set[str] | None:
    return None if None in sets else set().union(*sets)


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        strings = _strings(item)
        if strings is None or len(found) * len(strings) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, strings)}
    return found


def _required(items) -> list[set[str]]:
    """Sets of strings of each of which one must occur in a matching text."""
    clauses, current = [], {""}
    for item in items:
        strings = _strings(item)
        if strings is not None and len(current) * len(strings) <= MOST_STRINGS:
            current = {a + b for a, b in product(current, strings)}
            continue
        clauses.append(current)
        current = strings or {""}
        code, value = item
        if strings is None and code is op.SUBPATTERN:
            clauses += _required(value[-1])
        if strings is None and code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            clauses += _required(value[2])
    return [*clauses, current]


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for every text the expression matches; none if unknown.

    Trigrams are of UTF-8 bytes shown as Latin-1, ASCII letters in lower case.
    """
    query = []
    for strings in _required(parser.parse(pattern)):
        texts = [s.encode("utf-8").decode("latin-1") for s in strings]
        if min(map(len, texts)) >= 3:
            query.append([frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts])
    return query


class TrigramIndex:
    """Posting lists over a block of texts for the trigrams that queries use."""

    FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)

    def __init__(self, trigrams: list[str]):
        self.codes = {t: int.from_bytes(t.encode("latin-1"), "big") for t in trigrams}
        self.watched = np.zeros(1 << 24, bool)
        self.watched[list(self.codes.values())] = True

    def add(self, texts: list[str]) -> None:
        """Index these texts in place of the last ones."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        ends = np.cumsum([len(d) + 1 for d in data])
        letters = self.FOLD[np.frombuffer(b"\0".join(data) + b"\0\0\0", np.uint8)]
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        places = np.flatnonzero(self.watched[grams])
        found, owners = grams[places], np.searchsorted(ends, places, side="right")
        self.postings = {t: np.unique(owners[found == code]) for t, code in self.codes.items()}

    def candidates(self, query: list[Clause], size: int) -> np.ndarray:
        """The texts that satisfy every clause."""
        found = np.arange(size)
        for clause in query:
            either = [self._all(trigrams) for trigrams in clause]
            found = np.intersect1d(found, np.concatenate(either))
        return found

    def _all(self, trigrams: frozenset[str]) -> np.ndarray:
        lists = sorted((self.postings[t] for t in trigrams), key=len)
        found = lists[0]
        for other in lists[1:]:
            found = np.intersect1d(found, other, assume_unique=True)
        return found


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[SecretRule, ...] = SECRET_RULES,
) -> DataFrame:
    """``id_col`` and ``spans`` of secrets per document, by start and then by rule.

    A NULL text is an empty one; documents without secrets have no spans.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for a in clause for t in a})

    index: list[TrigramIndex] = []

    def find(texts: list[str]) -> list[list[Span]]:
        if not index:
            index.append(TrigramIndex(trigrams))
        index[0].add(texts)
        found: list[list[Span]] = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for number in index[0].candidates(query, len(texts)):
                found[number] += rule.matches(texts[number])
        return [sorted(spans, key=lambda span: span[1]) for spans in found]

    return find_spans(docs, find, id_col, text_col)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by kind and the places of all of them."""
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans_text(BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text().alias("spans"),
    )

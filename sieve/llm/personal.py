"""Finding and masking personal data.

Regular expressions propose spans. Validators confirm them: the Luhn check for
card numbers, the remainder by 97 for bank accounts, and number ranges. Words
near a span then raise its score. A kind with a low base score, whose form is
common in harmless text, is only kept where such a word stands before or after it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents
from sieve.llm.spans import Span, count_kind, find_spans, spans_text
from sieve.llm.tokens import text_blocks

KEPT_FROM = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
NOT_DIGIT = re.compile(r"[^0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
SHORTEST_ACCOUNT = min(ACCOUNT_LENGTHS.values())
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def passes_luhn(number: str) -> bool:
    """The check digit of card numbers: double every second digit from the right."""
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def is_address(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.split("."))


def is_card(match: str) -> bool:
    number = NOT_DIGIT.sub("", match)
    return 13 <= len(number) <= 19 and passes_luhn(number)


def is_phone(match: str) -> bool:
    return 9 <= len(NOT_DIGIT.sub("", match)) <= 15


def is_account(match: str) -> bool:
    """International bank account numbers leave 1 when divided by 97."""
    number = match.replace(" ", "")
    return len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlaps, found from their @ signs."""
    after, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            after = domain.end()
            yield start, after
        at = text.find("@", max(after, at + 1))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost account numbers with right check digits, without words that follow them."""
    proposed = ACCOUNT.search(text)
    while proposed:
        start, last = proposed.span()
        after = start + 4
        length = ACCOUNT_LENGTHS.get(text[start : start + 2])
        spaces = [end for end in range(last - 1, after, -1) if text[end] == " "]
        sizes = {end: end - start - text.count(" ", start, end) for end in spaces}
        # Of an unknown country, any end may be right that leaves a number of usual length.
        shorter = [end for end, size in sizes.items() if size == length or not length and size >= SHORTEST_ACCOUNT]
        for end in [*shorter, last] if length else [last, *shorter]:
            if is_account(text[start:end]):
                after = end
                yield start, end
                break
        proposed = ACCOUNT.search(text, after)


def by_pattern(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    expression = re.compile(pattern)
    return lambda text: (m.span() for m in expression.finditer(text))


@dataclass(frozen=True)
class Detector:
    """A kind of personal data: what proposes it, what confirms it, what it is near."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern

    def has_context(self, text: str, start: int, end: int) -> bool:
        if self.context.search(text, max(0, start - CONTEXT_CHARS), start):
            return True
        # One character more shows whether the last word ends there.
        last = end + CONTEXT_CHARS
        after = self.context.search(text, end, last + 1)
        return after is not None and after.end() <= last

    def find(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.valid(text[start:end]):
                score = min(1.0, self.score + CONTEXT_SCORE * self.has_context(text, start, end))
                if score >= KEPT_FROM:
                    yield self.kind, start, end, score


def words(*choices: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(choices)})\b", re.IGNORECASE)


def detectors() -> list[Detector]:
    """All kinds, in the order in which their spans are listed."""
    return [
        Detector("email", emails, lambda _: True, 0.7, words("e-?mail", "contact", "write to")),
        # Runs of digits are only entered at their start: inside, nothing new matches.
        Detector(
            "ip",
            by_pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
            is_address,
            0.6,
            words("ip", "host", "server", "address"),
        ),
        Detector(
            "card", by_pattern(r"[0-9](?:[ -]?[0-9])+"), is_card, 0.7, words("card", "visa", "credit", "payment")
        ),
        Detector(
            "phone", by_pattern(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone, 0.6, words("phone", "tel", "call", "mobile")
        ),
        Detector("account", accounts, lambda _: True, 0.7, words("iban", "account", "bank")),
        Detector(
            "social_security",
            by_pattern(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
            lambda _: True,
            0.3,
            words("ssn", "social security"),
        ),
    ]


BASE_KINDS = ["email", "ip", "card", "phone"]


def personal_spans(text: str, kinds: list[Detector]) -> list[Span]:
    """All spans of one text, by kind and then by start."""
    return [span for detector in kinds for span in detector.find(text)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and scored ``spans`` of personal data per document.

    A NULL text is an empty one; documents without personal data have no spans.
    """

    def find(texts: list[str]) -> list[list[Span]]:
        kinds = detectors()
        return [personal_spans(text, kinds) for text in texts]

    return find_spans(docs, find, id_col, text_col)


def mask(text: str | None, kinds: list[Detector]) -> str | None:
    """The text with every span replaced by the name of its kind in brackets."""
    if text is None:
        return None
    parts, after = [], 0
    for kind, start, end, _ in sorted(personal_spans(text, kinds), key=lambda s: (s[1], -s[2])):
        if start >= after:
            parts += [text[after:start], f"[{kind}]"]
        after = max(after, end)
    return "".join([*parts, text[after:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with personal data in ``text_col`` masked; NULL stays NULL."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = detectors()
        for batch in batches:
            for part, texts in text_blocks(batch, place):
                masked = pa.array([mask(text, kinds) for text in texts], part.schema.field(place).type)
                columns = [*part.columns[:place], masked, *part.columns[place + 1 :]]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind and the places of all of it."""
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans_text(BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text().alias("spans"),
    )

"""A small made-up table of documents with every odd case, for all text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong tea at dawn".split()
# Columns that operators use for themselves, here as columns of the table.
CLASHING = ["id", "size", "hash", "left", "fails", "digest", "part", "row", "pairs", "target", "next", "rank", "start"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(
    f"`{name}` string" for name in CLASHING
)


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source) with NULLs, repeats, ties and extremes."""
    rows = [(i, sentence(i, 40 + 5 * i), f"src{i % 4}") for i in range(40)]
    rows += [(100 + i, rows[3][1], "src3") for i in range(5)]  # copies of a text
    rows += [rows[5], rows[5]]  # repeated rows
    rows += [(7, "another text under a known id " * 9, "src1")]
    rows += [(None, sentence(90, 30), "src1"), (None, sentence(91, 230), None), (None, None, None)]
    rows += [(200, None, "src0"), (201, "", None), (202, " \n\t ", ""), (203, "word", "alone")]
    rows += [(204, sentence(92, 20_000), "src2"), (205, "x" * 50_000, "src2"), (206, "A B C $ 5% " * 60, "src1")]
    rows += [(207, "  two  spaces\n\nand\r\nlines ", "src0"), (208, "ümläut ñ 日本語 🙂 don't, <s> ▁", "src0")]
    rows += [(209, "ümläut ñ 日本語 🙂 don't, stop. <|endoftext|> </s>", "src0")]
    return rows


def odd_documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = odd_texts() if rows is None else rows
    data = [(i, t, "en", s, len(t or ""), *CLASHING) for i, t, s in rows]
    return spark.createDataFrame(data, SCHEMA)

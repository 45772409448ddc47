"""Recognising licence texts by the digest of their canonical form.

A text is brought to a canonical form: lower case, without copyright lines and
punctuation, with one spelling for equivalent words. Its digest is joined with
those of known licences. Documents are looked up as a whole and line by line, so
that a notice on a line of its own is found too.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.documents import read_documents, whole_text
from sieve.llm.outliers import bound

# Different spellings of the same words in licences, and the form that is kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "https": "http",
    "v2": "version 2",
    "v3": "version 3",
    "and or distribute": "and distribute",
}

# Lines that only say whose work it is: "copyright" or its sign with a year or a
# name. Lines of a licence may start with these words too, as in "copyright notice".
COPYRIGHT_LINE = (
    r"^\W*(?:(?i:copyright\W*(?:\(c\)|©|\d{4}|year\b|yyyy\b)|(?:\(c\)|©)\W*(?:\d{4}|copyright\b))"
    r"|(?:(?i:copyright|\(c\))(?: by)?|©)[ :,]+"
    r"(?!(?i:holders?|owners?|notices?|licen[sc]es?|laws?|acts?|treaty|interest|disclaimer|statements?|and|or|in)\b)"
    r"(?:(?:[\p{Lu}<(\[{&@]\S*|and|of|the|by|its|de|van|von|contributors|authors|all|rights|reserved\.?)(?:\s+|$))+$)"
)

# How a sentence can say under which licence a work is.
LICENSED_UNDER = (
    r"^ (?:(?:this|the|our) [\p{L}\p{N}]+ is |it is )?"
    r"(?:licensed|released|distributed|published|provided|available|made available) "
    r"under (?:the terms of )?(?:the |an? )?"
)

# Words of licences in which owners put their name or that number the conditions.
FILLED_IN = {
    r" (?:[1-4a-d]|i{1,3}) (?=redistributions |neither the name|the names? )": " ",
    r" neither the names? .{1,200}? nor the names of (?:its |any |the |other )*contributors ": (
        " neither the name of the copyright owner nor the names of its contributors "
    ),
    r" software is provided by .{1,200}? as is and any ": " software is provided by the copyright owner as is and any ",
    r" in no event shall .{1,200}? be liable ": " in no event shall the copyright owner be liable ",
}

DATA = files("sieve.llm") / "known_licenses"
TERMS_END = "END OF TERMS AND CONDITIONS"
SHORT_TEXT = 3_000


def license_text(name: str) -> str:
    """The full text of a licence, by its SPDX name."""
    return (DATA / f"{name}.txt").read_text("utf-8")


def known_licenses() -> list[tuple[str, str]]:
    """Licence texts, with and without a title, and the notices by which works name their licence."""
    known = []
    said = json.loads((DATA / "notices.json").read_text("utf-8"))
    for name, forms in said.items():
        known += [(name, notice) for notice in forms["notices"]]
        if forms["names"]:
            known.append((name, f"SPDX-License-Identifier: {name}"))
            titles = [name, *forms["names"]]
            known += [(name, f"Licensed under the {title}{end}") for title in titles for end in ("", " license")]
    for file in DATA.iterdir():
        name = file.name.removesuffix(".txt")
        if name == file.name:
            continue
        text = license_text(name)
        terms, end, _ = text.partition(TERMS_END)
        # Many copies leave out the advice on using the licence that follows its terms.
        parts = {text, terms, terms + end}
        # Long texts begin with their own title.
        titles = ["", "License", name, *said[name]["names"]] if len(text) < SHORT_TEXT else [""]
        known += [
            (name, f"{title}\n{reserved}\n{part}")
            for part in parts
            for title in titles
            for reserved in ("", "All rights reserved.")
        ]
    return known


MIT_TEXT = license_text("MIT")
KNOWN_LICENSES = known_licenses()


def canonical_lines(text: Column) -> Column:
    """A text's lines as lower case words between single spaces; copyright lines are empty."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(
            F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
        ),
    )


def digest(words: Column) -> Column:
    """The digest of canonical words, with one spelling for equivalent ones."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for other, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {kept} "))
    words = F.regexp_replace(words, LICENSED_UNDER, " licensed under ")
    filled_in = words
    for other, kept in FILLED_IN.items():
        filled_in = F.regexp_replace(filled_in, other, kept)
    words = F.when(words.contains(" in no event shall "), filled_in).otherwise(words)
    return F.sha2(words.cast("binary"), 256)


def whole(lines: Column) -> Column:
    return F.array_join(F.array_remove(lines, ""), " ")


def find_licenses(
    docs: DataFrame,
    known: list[tuple[str, str]] = KNOWN_LICENSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, license, line``: every known licence that a document or a line of it is.

    ``line`` counts from 1; 0 stands for the whole text. A NULL or empty text
    matches nothing; a licence that repeats is listed for each of its lines.
    """
    # The table of known licences is part of the program, not of the data.
    digests = (
        docs.sparkSession.createDataFrame(known, "license string, known_text string")
        .select("license", digest(whole(canonical_lines(F.col("known_text")))).alias("digest"))
        .distinct()
    )
    parts = bound(
        canonical_lines(whole_text(text_col)),
        lambda lines: F.concat(F.array(whole(lines)), F.when(F.size(lines) > 1, lines).otherwise(F.array())),
    )
    return (
        docs.select(id_col, F.posexplode(parts).alias("line", "part"))
        .filter("part != ''")
        .withColumn("digest", digest(F.col("part")))
        .join(F.broadcast(digests), "digest")
        .select(id_col, "license", "line")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """All licences named or quoted by documents, with the line where they stand."""
    return find_licenses(read_documents(spark, folder))

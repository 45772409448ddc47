"""The filter audit against applying the filters in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from sieve.llm.filter_audit import audit_filters
from tests.llm.odd_rows import odd_documents, odd_texts

LABELS = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 210, 3)] + [(3, 0, 1), (None, 1, 1)]


def failures(rows: list[tuple]) -> list[tuple[str, str, bool, bool]]:
    """(part, failed filters, good, toxic) of every row."""
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in LABELS if quality and i is not None}
    toxic = {i for i, _, mark in LABELS if mark and i is not None}
    found = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        found.append((source or "", "".join(f for f in fails if fails[f]), doc_id in good, doc_id in toxic))
    return found


def expected(rows: list[tuple]) -> dict[tuple[str, str, int], tuple[int, ...]]:
    judged = failures(rows)
    results, shapley = {}, Counter()
    for part in {row[0] for row in judged}:
        everything = [row for row in judged if row[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left, gone = everything, []
            for step, name in enumerate(order, start=1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                redundant = sum(name in row[1] for row in gone)
                gone += removed
                shapley[part, name] += len(removed)
                results[part, order, step] = (
                    len(left), len(removed), redundant, sum(row[1] == name for row in everything),
                    sum(row[2] for row in removed), sum(row[3] for row in removed),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in results.items()}


def test_audit_equals_every_order_applied(spark):
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    rows = audit_filters(odd_documents(spark), labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected(odd_texts())
    assert len(rows) == len({r.part for r in rows}) * 600


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(odd_documents(spark, []), none).count() == 0
    assert {r.good_lost for r in audit_filters(odd_documents(spark), none).collect()} == {0}

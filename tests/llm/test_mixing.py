"""Source mixing against targets found by repeated sharing."""

from __future__ import annotations

from collections import defaultdict

from sieve.llm.mixing import mix_sources
from tests.llm.odd_rows import odd_documents, odd_texts


def shared_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, stop sources at three times their size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / total > 3 * sizes[s]}
        if not above:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_ -= above
    return targets


def test_every_source_meets_its_target(spark):
    rows = odd_texts()
    mixed = mix_sources(odd_documents(spark)).collect()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    by_key = defaultdict(list)
    for doc_id, text, source in rows:
        by_key[doc_id, len((text or "").split())].append(source)
        sizes[source] += len((text or "").split())
    targets = shared_targets(sizes)
    partly = 0
    for row in mixed:
        source = by_key[row.doc_id, row.size].pop()
        assert row.source_size == sizes[source]
        assert abs(row.target - targets[source]) < 1e-6
        assert 0 <= row.taken <= 3 * row.size
        partly += bool(row.size and row.taken % row.size)
        taken[source] += row.taken
    # A source misses its target by less than one word for each row of its last hash.
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)
    assert partly <= len(sizes) + 2


def test_a_smaller_budget_takes_a_subset(spark):
    docs = odd_documents(spark, [(i, "some words " * (i % 9 + 1), f"s{i % 2}") for i in range(300)])
    wide = {r.doc_id: r.taken for r in mix_sources(docs, weights=(3, 2)).collect()}
    narrow = {r.doc_id: r.taken for r in mix_sources(docs, weights=(1, 2)).collect()}
    assert all(narrow[i] <= wide[i] for i in wide if i % 2 == 0)
    assert wide == {r.doc_id: r.taken for r in mix_sources(docs.repartition(7), weights=(3, 2)).collect()}


def test_tables_without_words(spark):
    assert mix_sources(odd_documents(spark, [])).count() == 0
    rows = mix_sources(odd_documents(spark, [(1, None, "a"), (2, " ", None)])).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2

"""Fingerprints against the sets of paragraphs that texts share."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from sieve.llm import sketches
from sieve.llm.sketches import Version
from tests.llm.odd_rows import odd_documents, odd_texts, sentence

LINES = [sentence(i, 6) for i in range(700)]


@pytest.mark.parametrize(
    "ours,theirs", [(LINES[:9], LINES[:9]), (LINES[:9], LINES[1:12]), (LINES[:300], LINES[200:700]), ([""], LINES[:3])]
)
def test_all_differences_are_recovered(ours, theirs):
    a, b = Version("\n".join(ours)), Version("\n".join(theirs))
    digests, signs = a.differences(b)
    assert {d for d, s in zip(digests, signs) if s == 1} == {*a.digests} - {*b.digests}
    assert {d for d, s in zip(digests, signs) if s == -1} == {*b.digests} - {*a.digests}
    assert a.likeness(b) == pytest.approx(len({*ours} & {*theirs}) / len({*ours} | {*theirs}))


def test_an_inserted_word_changes_little():
    line = sentence(1, 400)
    for changed in ("Inserted " + line, line.replace(" ", " inserted ", 1)):
        assert Version(line).likeness(Version(changed)) > 0.9


def test_stored_fingerprints_tell_a_few_differences():
    a, b, c = (Version("\n".join(lines)).sketch().text() for lines in (LINES[:40], LINES[2:43], LINES[300:400]))
    only_ours, only_theirs = {*LINES[:2]}, {*LINES[40:43]}
    expected = [(int(d), 1) for line in only_ours for d in sketches.paragraph_digests(line)]
    expected += [(int(d), -1) for line in only_theirs for d in sketches.paragraph_digests(line)]
    assert sketches.fingerprint_differences(a, b) == sorted(expected)
    assert sketches.fingerprint_differences(a, a) == []
    assert sketches.fingerprint_differences(a, c) is None


def test_time_grows_with_the_length():
    taken = []
    for words in (30_000, 240_000):
        texts = sentence(1, words), sentence(2, words)
        start = time.process_time()
        assert Version(texts[0]).likeness(Version(texts[1])) < 0.1
        taken.append(time.process_time() - start)
    assert taken[1] < 24 * taken[0]


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark).withColumn("fingerprints_", F.col("text"))
    rows = sketches.compare_versions(docs, "text", ["fingerprints_"]).collect()
    assert len(rows) == len(odd_texts())
    assert all(r.likenesses == [1.0] and r.fingerprints[0] == r.fingerprints[1] and r.next == "next" for r in rows)
    assert sketches.compare_versions(odd_documents(spark, []), "text", ["lang"]).count() == 0


@pytest.mark.parametrize("peelings", [0, 1, sketches.PEELINGS])
def test_tables_are_compared_as_single_texts_are(spark, monkeypatch, peelings):
    monkeypatch.setattr(sketches, "PEELINGS", peelings)
    texts = [text for _, text, _ in odd_texts()] + ["\n".join(LINES[a:b]) for a, b in ((0, 40), (2, 43), (300, 700))]
    rows = [(i, ours, theirs) for i, (ours, theirs) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    docs = spark.createDataFrame(rows, "i int, ours string, theirs string")
    found = {r.i: r for r in sketches.compare_versions(docs, "ours", ["theirs"]).collect()}
    assert len(found) == len(rows)
    for i, *pair in rows:
        ours, theirs = (Version(text or "") for text in pair)
        assert found[i].fingerprints == [ours.sketch().text(), theirs.sketch().text()]
        assert found[i].likenesses == [pytest.approx(ours.likeness(theirs))]


def test_no_python_runs_on_executors(spark):
    compared = sketches.compare_versions(odd_documents(spark), "text", ["lang"])
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("ids", [range(500), [i * 2**53 - 2**62 for i in range(500)], [3], [0, 10**12, 10**12 + 1]])
def test_next_document_goes_around(spark, ids):
    ids = sorted(ids, reverse=True)
    docs = spark.createDataFrame([(i,) for i in ids] + [(None,), (None,)], "doc_id bigint")
    rows = sketches.add_next(docs, "doc_id", ["doc_id"]).collect()
    found = [(r.doc_id, r.next and r.next.doc_id) for r in rows if r.doc_id is not None]
    assert dict(found) == dict(zip(ids, ids[1:] + ids[:1])) and len(found) == len(ids)
    assert [r.next for r in rows if r.doc_id is None] == [None, None]

"""Every pipeline stage and operator on odd rows: NULLs, repeats, extremes, clashing names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from sieve.llm import outliers, packing, personal, quality, records, secrets, simhash
from sieve.llm.tokens import vocabulary_file
from sieve.session import new_workspace
from tests.llm.odd_rows import odd_documents, odd_texts, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).persist()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_invent_no_rows(spark, docs, small_dir, name, stage):
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    rows = Counter((r.doc_id, r.lang, r["rank"]) for r in kept.collect())
    assert not rows - Counter((r.doc_id, r.lang, r["rank"]) for r in docs.collect())
    assert stage(spark, odd_documents(spark, []), small_dir).count() == 0


def test_every_row_gets_one_answer(docs):
    rows = len(odd_texts())
    file = vocabulary_file("byte_bpe_50k.json")
    model = quality.QualityModel(b"", b"", (0.0, 0.0, 0.0))
    assert quality.score_quality(docs, model).count() == rows
    assert outliers.judge_quality(docs).count() == rows
    assert simhash.near_duplicate_groups(docs).count() == rows
    assert personal.mask_personal_data(docs).count() == rows
    assert records.encode_documents(docs, file).count() == rows
    assert packing.pack_documents(docs, file).filter("piece = 0").count() == rows


def test_rules_judge_rows_without_an_id(spark, small_dir):
    rows = [(None, "two words", "a"), (None, sentence(1, 60), "a"), (5, sentence(2, 60), "a"), (5, "too short", "a")]
    kept = corpus_pipeline.apply_quality_rules(spark, odd_documents(spark, rows), small_dir).collect()
    assert sorted(r.text for r in kept) == sorted([rows[1][1], rows[2][1]])


def test_different_texts_under_one_id_both_stay(spark):
    a, b, c = (sentence(i, 80) for i in range(3))
    rows = [(1, a, "s"), (1, b, "s"), (2, a, "s"), (None, b, "s"), (None, c, "s"), (None, c, "s"), (3, b + " x", "s"), (1, a, "s")]
    kept = simhash.drop_near_duplicates(odd_documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (0, c)])


def test_long_texts_teach_the_classifier(spark):
    # Made-up texts, all longer than what is used of one.
    good = [(i, sentence(i, 7_000), 1) for i in range(60)]
    bad = [(i, sentence(i, 7_000).upper().replace(" ", " $$ "), 0) for i in range(60, 120)]
    docs = odd_documents(spark, [(i, t, "s") for i, t, _ in good + bad for _ in range(2 if i == 3 else 1)])
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()
    assert all((r.quality_score > 0.5) == (r.doc_id < 60) for r in scored)


def test_appended_records_follow_the_earlier_ones(spark):
    path = f"file://{new_workspace(spark, 'records')}/tokens"
    file = vocabulary_file("word_bpe_49k.json")
    parts = [odd_documents(spark, [(i, sentence(i, 5), "s")]) for i in (4, 9, 2)]
    for part in parts:
        records.write_records(part, path, file)
    rows = records.read_records(spark, path).orderBy("start").collect()
    assert [r.id for r in rows] == [4, 9, 2]
    starts = [0, len(rows[0].ids), len(rows[0].ids) + len(rows[1].ids)]
    assert [r.start for r in rows] == starts
    records.encode_documents(parts[0], file).write.format(records.FORMAT).mode("overwrite").save(path)
    assert [(r.id, r.start) for r in records.read_records(spark, path).collect()] == [(4, 0)]


def test_empty_tables_give_empty_results(spark):
    empty = odd_documents(spark, [])
    file = vocabulary_file("byte_bpe_50k.json")
    for result in (outliers.judge_quality(empty), simhash.near_duplicate_groups(empty), packing.pack_documents(empty, file)):
        assert result.count() == 0


def test_repeated_token_beginnings_take_linear_time(spark):
    # Made-up tokens: a run of beginnings before one, and a long run without any.
    token = "eyJ" * 3 + "hbGciOi1.eyJzdWIiOi12.c2lnbmF0dXJl"
    rows = [(1, token, "s"), (2, "eyJ" * 200_000, "s")]
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in secrets.find_secrets(odd_documents(spark, rows)).collect()}
    assert ("web_token", 0, len(token)) in found[1] and not any(kind == "web_token" for kind, *_ in found[2])

"""Corpus queries against plain-Python results, held-out labels, and empty tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import expected
from tests.llm.conftest import OFFENCE
from tracekit.llm import (
    anomalies,
    archives,
    decontaminate,
    infill,
    language,
    manifest,
    packing,
    quality,
    repeats,
    shingle_join,
    tokens,
    toxicity,
    urls,
)

QUERIES = [
    shingle_join.document_components,
    archives.archived_pages,
    decontaminate.contaminated_documents,
    anomalies.documents_by_rules,
    language.document_languages,
    quality.document_quality,
    repeats.documents_without_repeats,
    packing.packed_documents,
    urls.judged_pages,
    toxicity.document_toxicity,
    tokens.document_tokens,
    manifest.proved_documents,
    infill.rearranged_documents,
    corpus_pipeline.run,
]


def same(frame, want, width=None):
    got = [tuple(r)[:width] for r in frame.collect()]
    assert Counter(got) == Counter(want)


@pytest.fixture
def documents(tables):
    return [row[:2] for row in tables["documents"]]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0


def test_components(spark, folder, documents):
    same(shingle_join.document_components(spark, folder), expected.shingle_components(documents))


def test_archives(spark, folder, tables):
    same(archives.archived_pages(spark, folder), expected.archived([(p, html) for p, _, html in tables["pages"]]))


def test_test_passages(spark, folder, tables, documents):
    same(decontaminate.contaminated_documents(spark, folder), expected.contaminated(documents, tables["benchmark"]))


def test_rule_statistics(spark, folder, documents):
    got = anomalies.documents_by_rules(spark, folder)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    same(got.select(names), expected.rule_statistics(documents))
    assert got.where("base_failed and kept").count() == 0


def test_repeated_strings(spark, folder, documents):
    same(repeats.documents_without_repeats(spark, folder), expected.without_repeats(documents))


def test_packing(spark, folder, documents):
    got = packing.packed_documents(spark, folder)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    same(got, expected.pieces(documents, tokenizer), 5)
    filled = Counter()
    for row in got.orderBy("sequence_id", "offset").collect():
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1.02 * sum(filled.values()) / 2048 + 1


def test_url_rules(spark, folder, tables):
    got = urls.judged_pages(spark, folder)
    same(got, expected.judged([(p, url) for p, url, _ in tables["pages"]]), 4)
    assert all(r.verdict == expected.RULES[r.rule] for r in got.where("rule is not null").collect())


def test_languages_of_held_out_documents(spark, folder, tables):
    known = {row[0]: row[2] for row in tables["documents"] if row[0] is not None and row[0] < 400 and row[0] != 9}
    rows = [r for r in language.document_languages(spark, folder).collect() if r.held_out and r.doc_id in known]
    assert len(rows) > 50 and sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.97 * len(rows)


@pytest.mark.parametrize("query, column", [(quality.document_quality, 1), (toxicity.document_toxicity, 2)])
def test_held_out_labels(spark, folder, tables, query, column):
    known = {row[0]: row[column] for row in tables["labels"] if row[0] not in (None, 3, 9)}
    rows = query(spark, folder).collect()
    assert len(rows) == len(tables["documents"]) and all(0 <= r.score <= 1 for r in rows)
    rows = [r for r in rows if r.held_out and r.doc_id in known]
    assert len(rows) > 50 and sum(r.predicted == known[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_offending_sentences_are_found(spark, folder, tables):
    texts = dict(row[:2] for row in tables["documents"])
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.doc_id == 13]
    assert any(OFFENCE in texts[13][s.start : s.stop] for s in rows[0].sentences)


def test_pipeline_stages_keep_the_columns(spark, folder, tables):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        assert apply(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()


def test_pipeline_decisions(spark, folder, tables):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    one = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    ids = Counter(r.doc_id for r in one.collect())
    assert ids[0] == 1 and not {410, 411, 412} & set(ids) and ids[430] == ids[431] == 1 and ids[9] == 2
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, one, folder).collect()}
    assert all(80 < len(cut[k].text.split()) < 110 and cut[k].n_chars == len(cut[k].text) for k in range(400, 404))
    assert cut[0].text == tables["documents"][0][1]
    clean = {r.doc_id for r in corpus_pipeline.keep_untested(spark, docs, folder).collect()}
    assert 420 not in clean and {0, 430, 431, 440} <= clean

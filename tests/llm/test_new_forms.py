"""Token counts, dataset proofs and fill-in-the-middle texts against plain-Python results."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import expected
from tests.llm.test_corpus import same
from tracekit.llm import boundaries, infill, manifest, tokens

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.fixture
def documents(tables):
    return [row[:2] for row in tables["documents"]]


def test_token_counts(spark, folder, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    same(tokens.document_tokens(spark, folder), expected.counted(documents, tokenizer))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_count_of_the_whole_text(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    parts = ["'", "s", "re", "!", "a", "é", "é", "́", "\U0001f600", " ", "  ", "\n", "<|endoftext|>", "<|", "ing", "中文", "한"]
    for _ in range(1000):
        text = "".join(rng.choices(rng.sample(parts, rng.randint(1, 6)), k=rng.randint(30, 200)))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert tokens.count_in_chunks(tokenizer, text, rng.choice([20, 40, 64]), rng.choice([5, 8, 16])) == whole


def test_other_tokenizers_are_counted_by_the_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    want = [(d, n) for d, _, n, _ in expected.counted(documents, Tokenizer.from_file(path))]
    same(tokens.count_tokens(frame, path, ["doc_id"]), want)


def test_proofs(spark, folder, tables):
    rows = [(d, source, lang, n, text) for d, text, lang, source, n, *_ in tables["documents"]]
    got = manifest.proved_documents(spark, folder)
    same(got, expected.proved(rows))
    assert 0 < got.where("not verified").count() < len(rows)


@pytest.mark.parametrize("rows", [1, 2, 4, 27, 90])
def test_proofs_of_many_sources_with_few_stored_levels(spark, rows):
    names = [None, "", "b", "a", "é", "Z"]
    table = [(k, names[min(k % 11, 5)], None, k, f"text\n{k}") for k in range(rows)]
    frame = spark.createDataFrame(table, "doc_id long, source string, lang string, n_chars long, text string")
    for height in (1, 2):
        got = manifest.proved_rows(spark, frame, height=height)
        got = got.select("doc_id", "leaf", "subroot", "root", manifest.folded("leaf", "path"))
        same(got, [(*row[:4], row[3]) for row in expected.proved(table)])


def test_fill_in_middle(spark, folder, documents):
    same(infill.rearranged_documents(spark, folder), expected.rearranged(documents))


def test_markers_in_texts_and_clashing_columns(spark):
    rows = [(k, text, "kept", 5) for k, text in enumerate(["a<P>b", "<S>", "x<M>", "a<p>b", "<", "<<P", "é中😀" * 50, None, ""] * 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string, n long")
    got = infill.fill_in_middle(frame).select("doc_id", "kept", infill.restored()).collect()
    assert sorted(map(tuple, got)) == [(k, "kept", text or "") for k, text, *_ in rows]


def test_boundaries_in_every_container():
    rng = np.random.default_rng(3)
    parts = [np.arange(70_000), 131_072 + np.flatnonzero(rng.random(65_536) < 0.5), 400_000 + np.arange(0, 9_000, 37)]
    positions = np.concatenate(parts)
    found = boundaries.BoundarySet(positions)
    kinds = {type(c) for c in found.containers}
    assert kinds == {boundaries.RunContainer, boundaries.BitmapContainer, boundaries.ArrayContainer}
    ranks = rng.permutation(len(positions))
    assert len(found) == len(positions) and np.array_equal(found.select(ranks), positions[ranks])

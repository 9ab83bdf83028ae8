"""A text's score depends on that text only: not on its neighbours, its length or its repetition."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import expected
from tests.llm.conftest import OFFENCE, prose
from tests.llm.test_corpus import same
from tracekit.llm import decontaminate, language, quality, toxicity


def scores(model, texts: list) -> np.ndarray:
    return np.array(model.score(pa.record_batch({"text": pa.array(texts, pa.string())}), 0.3)["score"])


def test_quality_ignores_the_text_before():
    weights = np.random.default_rng(1).normal(0, 30, quality.BUCKETS).astype(np.float32)
    model = quality.SubwordModel(weights, 0.1)
    texts = ["one two", "two three", "", None, "three", "three", " ", "a a"]
    together = model.score(pa.array(texts, pa.string()))
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(together, alone)


@pytest.fixture(scope="module")
def toxic_model():
    rng = random.Random(8)
    texts = [prose(rng, "en", 60) + (f". So {OFFENCE} he said." if k % 3 == 0 else "") for k in range(900)]
    return toxicity.train(pa.array(texts, pa.string()), np.arange(900) % 3 == 0, {0: 1.0, 1: 1.0})


def test_long_and_repeated_clean_texts_stay_clean(toxic_model):
    rng = random.Random(9)
    clean = [prose(rng, "en", 30_000), ". ".join([prose(rng, "en", 50)] * 1000), "", None]
    assert (scores(toxic_model, clean) < 0.3).all()
    assert scores(toxic_model, [f"{prose(rng, 'en', 900)} Oh {OFFENCE} again."])[0] > 0.5
    both = [prose(rng, "en", 40), f"x {OFFENCE}"]
    assert np.allclose(scores(toxic_model, both), [scores(toxic_model, [t])[0] for t in both])


def test_marks_alone_are_no_letters():
    texts = ["́̂ ̃", "\U00020020", "á", "12", None]
    assert (np.diff(language.letters(pa.array(texts, pa.string()))[1]) > 0).tolist() == [False, True, True, False, False]


def test_test_sets_of_many_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
    monkeypatch.setattr(decontaminate, "BLOCKS_AT_ONCE", 2)
    documents = [row[:2] for row in tables["documents"]]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    tests = spark.createDataFrame(tables["benchmark"], "item_id long, text string")
    got = decontaminate.find_test_passages(frame, tests).selectExpr("doc_id", "n_words", "n_hit", "size(items)")
    same(got, [row[:4] for row in expected.contaminated(documents, tables["benchmark"])])

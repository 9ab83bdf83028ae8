"""Repeated strings where very many documents surround the same passage, against plain Python."""

from __future__ import annotations

import random

import pytest

from tests.llm import expected
from tests.llm.conftest import prose
from tests.llm.test_corpus import same
from tracekit.llm import repeats


@pytest.mark.parametrize("most", [3_000, 40_000])
def test_crowded_passages(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SEARCH_BYTES", most)
    rng = random.Random(5)
    passage, pieces = prose(rng, "en", 60), [prose(rng, "fi", 6) for _ in range(5)]
    texts = [f"{prose(rng, 'en', 40)} {rng.choice(pieces)} {passage} {rng.choice(pieces)} {prose(rng, 'es', 40)}" for _ in range(120)]
    words = prose(rng, "en", 150).split()
    for _ in range(40):
        own = words.copy()
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    texts += [prose(rng, "en", k) + "x" * (500 + k) + prose(rng, "en", 9) for k in range(20)] + ["ab" * 400, "ab" * 300, None, ""]
    texts += [prose(rng, "en", 5) + "same line here\n" * 60 + prose(rng, "en", 5) for _ in range(10)] + texts[:3]
    documents = list(enumerate(texts))
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    got = repeats.without_repeats(spark, frame, 400)
    kept = ["sha2(kept, 256)", "make_valid_utf8(string(kept))"]
    got = got.selectExpr("doc_id", "coalesce(octet_length(text), 0)", "n_removed", "n_spans", *kept)
    same(got, expected.without_repeats(documents))

"""The forests of the quality rules: path lengths by hand, and documents that they did not learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tracekit.llm import anomalies
from tracekit.llm.quality import labelled
from tracekit.llm.rows import fold


def test_scores_follow_each_row_through_the_trees():
    rows = np.random.default_rng(0).normal(0, 1, (400, 3))
    rows[0] = [0, 9, 0]
    forest = anomalies.grow(rows, [1, 2], 30)
    score = forest.score(rows)
    for k in (0, 1, 2, 399):
        total = 0.0
        for column, value, path in zip(forest.column, forest.value, forest.path, strict=True):
            node = 0
            while 2 * node + 2 < len(path):
                right = rows[k, [1, 2][column[node]]] >= value[node]
                node = 2 * node + (2 if right else 1)
            total += path[node]
        assert np.isclose(score[k], 2 ** (-total / 30 / anomalies.usual_path(256)))
    assert score.argmax() == 0


def test_bad_documents_outside_the_sample_are_found(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    marked = labelled(spark, sf001, documents, "quality")
    forests = anomalies.fit(marked.where(fold(3) != 0))
    got = anomalies.judge(marked.where(fold(3) == 0), forests, ["quality"]).where("not base_failed").toPandas()
    bad, good = got[got.quality == 0], got[got.quality == 1]
    assert len(bad) >= 5 and len(good) >= 50
    assert bad.kept.mean() <= 0.1 and good.kept.mean() >= 0.97


def test_without_labels_nothing_is_unusual(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = spark.createDataFrame([(1, text, 1), (2, None, 1), (3, "", 0), (4, text, None)], "doc_id long, text string, quality int")
    got = anomalies.judge(rows, anomalies.fit(rows.where("quality is null")), ["doc_id"]).collect()
    assert {(r.doc_id, r.base_failed, r.kept) for r in got} == {(1, False, True), (2, True, False), (3, True, False), (4, False, True)}
    assert anomalies.judge(rows.where("doc_id > 9"), [], ["doc_id"]).count() == 0


def test_limits_come_from_all_good_documents(spark):
    texts = [" ".join(f"w{k * j % 997}{'#' * (k * j % 89 == 0)}" for j in range(50, 110)) for k in range(1, 6001)]
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, quality int")
    stats = anomalies.statistics(pa.array(texts))
    shares = anomalies.shares(stats)[~anomalies.fails(stats)]
    assert len(shares) > 5500
    forests = anomalies.fit(rows)
    for forest in forests:
        score = np.sort(forest.score(shares))
        assert np.isclose(forest.limit, score[int(np.ceil(len(score) * (1 - 0.002 / len(forests)))) - 1] + 1e-9, atol=1e-12)

"""How often whole texts are read and sent on while near duplicates are found."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tracekit.llm import components, shingle_join


@pytest.fixture
def without_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_texts_are_looked_up_once_and_sent_once_more_to_drop_copies(
    spark, folder, monkeypatch, capsys, without_broadcasts
):
    plans = []

    def explained(frame):
        capsys.readouterr()
        frame.explain("formatted")
        return capsys.readouterr().out

    def recorded(session, frame, name, stage=shingle_join.stage):
        plans.append(explained(frame))
        return stage(session, frame, name)

    for module in (shingle_join, components):
        monkeypatch.setattr(module, "stage", recorded)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    last = explained(corpus_pipeline.keep_one_of_each(spark, docs, folder))
    reads = re.findall(r"Location: .*documents\.parquet.*\n(?:.+\n)*?ReadSchema: .*\btext:", "".join(plans))
    assert len(reads) == 2
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btext#", last)) == 1

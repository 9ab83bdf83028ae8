"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what goes on: the columns of the
documents table, or token pieces after the last stage. ``folder`` holds the other tables.
What a stage returns is written to the shared work folder before the next one reads it, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import decontaminate, packing, quality, repeats, shingle_join
from tracekit.llm.rows import keep_where, row_key, stage

# Passages of 50 words are longer than this in all languages of the corpus.
REPEATED_BYTES = 250


def boxed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text in ``document``, where no added name can clash."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def unboxed(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("text", "document.*").select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject: score 0.3 or more. Empty texts are scored too."""
    model = quality.quality_model(spark, folder, docs)
    return keep_where(docs, lambda part: model.score(part.column("text")) >= quality.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates (five-word shingles, similarity 0.8) the one with the smallest id.

    Of rows that repeat a document, one stays. Documents without words have no duplicates.
    """
    found = shingle_join.near_duplicates(spark, docs, words=5, percent=80)
    first = found.where("row = component").groupBy("row").agg(F.max("n_shingles").alias("size"))
    # Joined from this side, rows that repeat a document are together already and not sent again.
    marked = first.join(boxed(docs).withColumn("row", row_key()), "row")
    # Rows without words are told apart by a number, as none of them repeats another.
    alone = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    return unboxed(marked.withColumn("alone", alone).dropDuplicates(["row", "alone"]), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that stand elsewhere too; documents of which nothing is left go."""
    cut = repeats.without_repeats(spark, boxed(docs), REPEATED_BYTES, characters=True)
    text = F.when(F.col("n_removed") > 0, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    cut = cut.where("n_removed = 0 or octet_length(kept) > 0").withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("document.n_chars"))
        size = size.cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("document", F.col("document").withField("n_chars", size))
    return unboxed(cut, docs.columns)


def keep_untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with a test item."""
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_test_passages(boxed(docs), tests)
    return unboxed(found.where("n_hit = 0"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token pieces, placed in sequences of at most 2048 tokens."""
    return packing.pack(spark, docs, packing.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_untested),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, folder), name.replace(" ", "-"))
    return docs

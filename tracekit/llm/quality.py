"""Document quality from learned subword embeddings.

A document is the average of the vectors of its words and of its character
n-grams, each found by hash in one table. A softmax layer on that average gives
the probability of each label. Vectors and layer are learned together by
stochastic gradient descent on a bounded sample of labelled documents; scoring
reads every text in full.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.rows import fold, label_sample, map_texts

CHARACTERS = 4
BUCKETS = 1 << 18
SIZE = 8
# The bucket of a word that only says the one before it again, whatever the word.
REPEATED = 0
# Buckets that fewer documents of the sample use pull neither way.
LEAST_DOCUMENTS = 5
# The score from which a document counts as good.
GOOD = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, then of all character n-grams, each with where every text begins.

    Case, punctuation and spaces count: they tell prose from tables and shouting.
    """
    data, at = flat.flat(texts)
    sums = flat.prefix_sums(data)
    starts, ends, words_at = flat.runs(~flat.WHITE[data], at)
    words = flat.span_hashes(sums, starts, ends)
    again = words[1:] == words[:-1]
    # The first word of a text repeats nothing, whatever text came before.
    again[words_at[(words_at > 0) & (words_at < len(words))] - 1] = False
    words %= np.uint64(BUCKETS)
    words[1:][again] = REPEATED
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    letters_at = np.searchsorted(letters, at)
    stops = np.concatenate([letters, [len(data)]])
    grams = np.maximum(np.diff(letters_at) - CHARACTERS + 1, 0)
    grams_at = np.concatenate([[0], np.cumsum(grams)])
    first = np.repeat(letters_at[:-1] - grams_at[:-1], grams) + np.arange(grams_at[-1])
    pieces = flat.span_hashes(sums, stops[first], stops[first + CHARACTERS]) % np.uint64(BUCKETS)
    return words.astype(np.int64), words_at, pieces.astype(np.int64), grams_at


@dataclass
class SubwordModel:
    """What scoring needs: each bucket's pull towards label 1, and the layer's offset."""

    pull: np.ndarray
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1; a text without features gets the share of label 1."""
        words, words_at, pieces, pieces_at = features(texts)
        total = flat.sums_of(self.pull[words], words_at) + flat.sums_of(self.pull[pieces], pieces_at)
        count = np.diff(words_at) + np.diff(pieces_at)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.offset, -30, 30)))


def buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of one text, and the share of its features in each."""
    words, _, pieces, _ = features(text)
    ids, times = np.unique(np.concatenate([words, pieces]), return_counts=True)
    return ids, times / max(1, times.sum())


def train(
    texts: pa.Array, labels: np.ndarray, shares: dict[int, float], epochs: int = 3, rate: float = 0.2, seed: int = 7
) -> SubwordModel:
    """Fit the vectors and the softmax layer.

    ``shares`` says which part of each label's rows the sample holds, so that
    scores are probabilities among all rows and not within the sample.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, np.int64)
    vectors = random.normal(0, 1 / SIZE, (BUCKETS, SIZE))
    layer, offset = random.normal(0, 0.5, (SIZE, 2)), np.zeros(2)
    # Each document's buckets are formed twice, so that only those in use are ever held for all documents.
    holders = np.zeros(BUCKETS, np.int32)
    for k in range(len(texts)):
        holders[buckets(texts.slice(k, 1))[0]] += 1
    used = holders >= LEAST_DOCUMENTS
    vectors[~used] = 0
    documents = []
    for k in range(len(texts)):
        ids, weight = buckets(texts.slice(k, 1))
        documents.append((ids[used[ids]].astype(np.int32), weight[used[ids]].astype(np.float32)))
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for k in random.permutation(len(documents)):
            ids, weight = documents[k]
            step = rate * (1 - done / steps)
            done += 1
            mean = weight @ vectors[ids]
            odds = np.exp((z := mean @ layer + offset) - z.max())
            wrong = odds / odds.sum()
            wrong[labels[k]] -= 1
            back = layer @ wrong
            layer -= step * np.outer(mean, wrong)
            offset -= 0.1 * step * wrong
            # Each bucket takes a whole step, or less if the document uses it less than others.
            vectors[ids] -= step * np.minimum(1, weight * len(ids))[:, None] * back
    towards = layer[:, 1] - layer[:, 0]
    prior = np.log(shares.get(0, 1.0) / shares.get(1, 1.0))
    return SubwordModel((vectors @ towards).astype(np.float32), float(offset[1] - offset[0] + prior))


def fit(documents: DataFrame, label: str = "quality", most: int = 3000) -> SubwordModel:
    """Train on about ``most`` labelled documents of each label at most. Labels are 0 and 1.

    With no labelled document at all, every score is one half.
    """
    sample, shares = label_sample(documents, label, most)
    if not shares:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 0.0)
    rows = sample.select("text", F.col(label).alias("label")).toArrow().combine_chunks()
    rows = rows.take(np.argsort([hash_of(t) for t in rows["text"].to_pylist()], kind="stable"))
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy(), shares)


def hash_of(text: str) -> int:
    """An order for the sample that does not depend on how the table is stored."""
    return zlib.crc32(text.encode())


def score(documents: DataFrame, model: SubwordModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document with ``score``, the probability of label 1 (null text: as empty)."""
    return map_texts(documents, lambda part: {"score": model.score(part.column("text"))}, keep, "score double")


def marks(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that the labels table marks."""
    known = spark.read.parquet(f"{folder}/labels.parquet").where(f"doc_id is not null and {label} in (0, 1)")
    return known.groupBy("doc_id").agg(F.max(label).alias(label))


def labelled(spark: SparkSession, folder: str, documents: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the documents that the labels table marks."""
    return documents.select("doc_id", "text").join(marks(spark, folder, label), "doc_id")


def quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> SubwordModel:
    """Train on the quality labels of ``documents``, leaving out a fifth of them for measuring."""
    return fit(labelled(spark, folder, documents, "quality").where(fold(5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fifth.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from a
    score of 0.3). Repeated rows are scored each; null and empty texts get the
    share of good documents; an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = quality_model(spark, folder, documents)
    return score(documents, model, ["doc_id"]).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )

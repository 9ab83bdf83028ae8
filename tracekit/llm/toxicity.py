"""Toxicity of documents and the sentences that carry it, learned from document labels.

A sentence's probability of being toxic comes from its words. A document is toxic if any of
its sentences is (noisy-or), and that alone is compared with the document's label in training. So
sentence scores are learned though no sentence is labelled, and point at what offends.

Only words that toxic documents use far more often than chance would explain can make a sentence toxic, and
sentences without any are left out. Otherwise the many harmless sentences of a long text would add up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.quality import hash_of, labelled
from tracekit.llm.rows import fold, label_sample, map_texts

BUCKETS = 1 << 18
# How surely a word must belong to toxic documents (log-likelihood ratio; by chance, one in a million has it).
EVIDENCE = 24.0
BEGINNINGS = (4, 5)
# Mistakes are more frequent in texts that the model has not learned from.
ALLOWANCE = 3.0
SENTENCE_ENDS = flat.between_words(*b".!?\n")
# Words are made of digits, letters and whatever is not ASCII.
NOT_WORDS = flat.between_words(*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))


def sentences(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Buckets of all word features, each sentence's first feature, start and end, and each text's first sentence.

    A word's features are itself and its first characters, which inflected forms share. A beginning that goes on
    differs from the same letters as a word of their own.
    """
    low = flat.LOWER[data]
    begin, end, first = flat.runs(~SENTENCE_ENDS[data], at)
    starts, ends, _ = flat.runs(~NOT_WORDS[low], at)
    sums = flat.prefix_sums(low)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * (1 + max(BEGINNINGS)))
    own = np.searchsorted(letters, starts)
    stops = np.stack([ends, *(np.minimum(letters[own + k], ends) for k in BEGINNINGS)], axis=1)
    features = flat.span_hashes(sums, np.repeat(starts, stops.shape[1]), stops.ravel())
    features = (features + (stops < ends[:, None]).ravel().astype(np.uint64)) % np.uint64(BUCKETS)
    words_at = np.append(np.searchsorted(starts, begin), len(starts))
    return features.astype(np.int64), words_at * stops.shape[1], begin, end, first


@dataclass
class SentenceModel:
    """Weight of each word bucket, offset of a sentence, and the shift from the sample's share of toxic documents."""

    weight: np.ndarray
    offset: float
    prior: float
    # What a harmless sentence adds to a document on average, by mistake.
    noise: float = 0.0

    def score(self, part: pa.RecordBatch, least: float) -> dict:
        """Document scores, and character spans of the sentences that score ``least`` or more."""
        data, at = flat.flat(part.column("text"))
        words, words_at, begin, end, first = sentences(data, at)
        telling = np.flatnonzero(self.weight[words])
        # As in training, a word counts once in a sentence.
        owner = np.searchsorted(words_at, telling + words_at[0], "right") - 1
        owner, telling = np.unique(np.stack([owner, words[telling]]), axis=1)
        odds = np.clip(np.bincount(owner, self.weight[telling], len(begin)) + self.offset, -30, 30)
        some = np.bincount(owner, minlength=len(begin)) > 0
        clean = flat.sums_of(np.where(some, -np.log1p(np.exp(odds)), 0.0), first)
        # A long text is allowed its share of mistakes; none is left with less than a single empty sentence.
        clean = np.minimum(clean + self.noise * np.diff(first), 0) - np.log1p(np.exp(self.offset))
        toxic = np.clip(-np.expm1(clean), 1e-12, 1 - 1e-12)
        scores = 1 / (1 + (1 - toxic) / toxic * np.exp(-self.prior))
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        single = 1 / (1 + np.exp(-odds - self.prior))
        bad = np.flatnonzero(single >= least)
        text = flat.owners(first)[bad]
        spans = [letters[begin[bad]] - letters[at[text]], letters[end[bad]] - letters[at[text]], single[bad]]
        spans = pa.StructArray.from_arrays([pa.array(x) for x in spans], ["start", "stop", "score"])
        cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        return {"score": scores, "sentences": pa.ListArray.from_arrays(pa.array(cuts), spans)}


def telling_words(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The buckets that toxic documents use more often than others, beyond chance."""
    toxic, all_ = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words, label in zip(documents, labels, strict=True):
        all_[words] += 1
        toxic[words] += label
    share = labels.mean() if len(labels) else 0.0
    clean = all_ - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(toxic / (all_ * share)), 0)
        gain += np.where(clean > 0, clean * np.log(clean / (all_ * (1 - share))), 0)
    return (2 * gain > EVIDENCE) & (toxic > all_ * share)


def train(texts: pa.Array, labels: np.ndarray, shares: dict[int, float], epochs: int = 6, rate: float = 0.5) -> SentenceModel:
    """Fit word weights by gradient steps on the noisy-or of each document's sentences."""
    labels = np.asarray(labels, float)
    used = telling_words([np.unique(sentences(*flat.flat(texts.slice(k, 1)))[0]) for k in range(len(texts))], labels)
    documents, length = [], np.zeros(len(texts))
    for k in range(len(texts)):
        words, at, *_ = sentences(*flat.flat(texts.slice(k, 1)))
        length[k] = len(at) - 1
        owner = flat.owners(at)
        telling = used[words]
        pairs = np.unique(np.stack([owner[telling], words[telling]]), axis=1)
        # Sentences without telling words are left out, the others numbered anew.
        named, sentence = np.unique(pairs[0], return_inverse=True)
        documents.append((sentence, pairs[1], len(named)))
    weight, offset = np.zeros(BUCKETS), -5.0
    squares = np.full(BUCKETS, 1e-2)
    random = np.random.default_rng(5)
    for _ in range(epochs):
        for k in random.permutation(len(documents)):
            sentence, words, count = documents[k]
            if not count:
                continue
            single = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, weight[words], count) + offset, -30, 30)))
            toxic = max(-np.expm1(np.log1p(-np.minimum(single, 1 - 1e-9)).sum()), 1e-9)
            pull = single * (toxic - labels[k]) / toxic
            slope = pull[sentence]
            np.add.at(squares, words, slope**2)
            np.subtract.at(weight, words, rate * slope / np.sqrt(squares[words]))
            # Words can only add to the offence: clean ones do not make up for it.
            weight[words] = np.maximum(weight[words], 0)
            offset = min(-3.0, offset - 0.01 * rate * pull.sum())
    mistaken = 0.0
    for (sentence, words, count), label in zip(documents, labels, strict=True):
        if not label and count:
            mistaken += np.log1p(np.exp(np.bincount(sentence, weight[words], count) + offset)).sum()
    noise = mistaken / max(1.0, length[labels == 0].sum())
    prior = float(np.log(shares.get(0, 1.0) / shares.get(1, 1.0)))
    return SentenceModel(weight, float(offset), prior, ALLOWANCE * noise)


def fit(documents: DataFrame, label: str = "toxic", most: int = 3000) -> SentenceModel:
    """Train on about ``most`` labelled documents of each label (0 and 1) at most."""
    sample, shares = label_sample(documents, label, most)
    if not shares:
        return SentenceModel(np.zeros(BUCKETS), -5.0, 0.0)
    rows = sample.select("text", F.col(label).alias("label")).toArrow().combine_chunks()
    rows = rows.take(np.argsort([hash_of(t) for t in rows["text"].to_pylist()], kind="stable"))
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy(), shares)


def score(documents: DataFrame, model: SentenceModel, keep: list[str], least: float = 0.3) -> DataFrame:
    """Columns ``keep`` with ``score`` and ``sentences``: start, stop (in characters) and score of offending ones.

    A null or empty text has no sentence and a score near 0; harmless sentences do not raise a long text's score.
    Repeated rows score alike, and an empty table gives no rows. Columns of the made names are replaced.
    """
    made = "score double, sentences array<struct<start: long, stop: long, score: double>>"
    return map_texts(documents, lambda part: model.score(part, least), keep, made)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out quarter.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from a score of 0.3), and
    ``sentences``, the offending ones.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(labelled(spark, folder, documents, "toxic").where(fold(4) != 2))
    return score(documents, model, ["doc_id"]).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "sentences",
    )

"""Language of documents by character models with interpolated Kneser-Ney smoothing.

Each language has its own model of which character follows the three before it. The models
lie side by side in arrays sorted by the hash of the characters, so one lookup gives the
probabilities in all languages. A document is of the language whose model needs the
fewest bits per character. Documents that even that model finds unlikely, by a limit set on
documents kept out of the counts, are not accepted.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.rows import fold, label_sample, map_texts

ORDER = 4
DISCOUNT = 0.75
SPACE = 32


@cache
def letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """For every character the code of its lower-case letter, or a space if it is none, and whether it is a letter.

    Marks have codes too, but are no letters by themselves. Codes have 16 bits; letters beyond those share
    their lowest bits with others, but never with the space.
    """
    codes = np.full(sys.maxunicode + 1, SPACE, np.uint16)
    real = np.zeros(sys.maxunicode + 1, bool)
    for c in range(sys.maxunicode + 1):
        if (kind := unicodedata.category(chr(c))[0]) in "LM":
            code = ord(chr(c).lower()[0]) & 0xFFFF
            codes[c] = 1 if code in (0, SPACE) else code
            real[c] = kind == "L"
    return codes, real


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts with single spaces between words, and where every text begins."""
    table, real = letter_codes()
    data, at = flat.flat(texts)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = table[characters]
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    # Marks without any letter are no text in a language.
    bare = (flat.sums_of(codes != SPACE, at) > 0) & (flat.sums_of(real[characters], at) == 0)
    for k in np.flatnonzero(bare):
        codes[at[k] : at[k + 1]] = SPACE
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    keep[at[:-1][np.diff(at) > 0]] = codes[at[:-1][np.diff(at) > 0]] != SPACE
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def grams(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each character with the three before it as one number; spaces stand before a text."""
    total = codes.astype(np.uint64)
    place = np.arange(len(codes)) - np.repeat(at[:-1], np.diff(at))
    for k in range(1, ORDER):
        before = np.full(len(codes), SPACE, np.uint64)
        before[k:] = codes[:-k] if len(codes) > k else codes[:0]
        total |= np.where(place >= k, before, np.uint64(SPACE)) << np.uint64(16 * k)
    return total


@dataclass
class HashArray:
    """Rows of values found by key: hashes in order, with the place where each leading part begins."""

    keys: np.ndarray
    values: np.ndarray
    bits: np.uint64 = field(init=False)

    def __post_init__(self):
        hashes = flat.mix(self.keys)
        order = np.argsort(hashes)
        self.keys, self.values = hashes[order], self.values[order].astype(np.float32)
        width = max(4, len(order).bit_length() + 1)
        self.bits = np.uint64(64 - width)
        self.begin = np.searchsorted(self.keys >> self.bits, np.arange((1 << width) + 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for those that are not held."""
        hashes = flat.mix(keys)
        lead = hashes >> self.bits
        place, stop = self.begin[lead], self.begin[lead + np.uint64(1)]
        found = np.full(len(keys), -1, np.int32)
        left = np.flatnonzero(place < stop)
        while len(left):
            same = self.keys[place[left]] == hashes[left]
            found[left[same]] = place[left[same]]
            left = left[~same]
            place[left] += 1
            left = left[place[left] < stop[left]]
        return found


@dataclass
class Models:
    """``seen[k]``: log probabilities of what was seen with k characters before it; ``left[k]``: of contexts."""

    languages: list[str]
    seen: list[HashArray]
    left: list[HashArray]
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character in every language, and the number of characters, of each text."""
        codes, at = letters(texts)
        keys = grams(codes, at)
        logs = np.zeros((len(keys), len(self.languages)), np.float32)
        rest = np.arange(len(keys))
        for k in range(ORDER - 1, -1, -1):
            own = keys[rest] & np.uint64((1 << 16 * (k + 1)) - 1)
            place = self.seen[k].find(own)
            hit = place >= 0
            logs[rest[hit]] += self.seen[k].values[place[hit]]
            rest, own = rest[~hit], own[~hit]
            if k == 0:
                logs[rest] += np.float32(-20)
            elif len(rest):
                place = self.left[k].find(own >> np.uint64(16))
                known = place >= 0
                logs[rest[known]] += self.left[k].values[place[known]]
        size = np.diff(at)
        total = np.zeros((len(size), len(self.languages)))
        if size.any():
            total[size > 0] = np.add.reduceat(logs, at[:-1][size > 0], dtype=np.float64)
        return -total / np.maximum(size, 1)[:, None] / np.log(2), size

    def predict(self, part: pa.RecordBatch) -> dict:
        bits, size = self.bits(part.column("text"))
        if not self.languages:
            return {"lang_pred": ["und"] * len(size), "score": np.zeros(len(size)), "accepted": [False] * len(size)}
        best = bits.argmin(1)
        least = bits[np.arange(len(best)), best]
        # Evidence grows with the text, but neighbouring characters are not independent.
        odds = np.exp2(-(bits - least[:, None]) * np.minimum(size, 50)[:, None] / 2).sum(1)
        names = np.array(self.languages, object)[best]
        names[size == 0] = "und"
        return {
            "lang_pred": names.tolist(),
            "score": np.where(size > 0, 1 / odds, 0.0),
            "accepted": (size > 0) & (least <= self.limits[best]),
        }


def smooth(keys: list[np.ndarray]) -> tuple[list[HashArray], list[HashArray]]:
    """Kneser-Ney models from all four-character windows of each language."""
    seen, left = [], []
    lower = None
    counts = []  # by language and length: different windows and how often (or after how many characters) they came
    for own in keys:
        levels = [np.unique(own, return_counts=True)]
        for k in range(ORDER - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & np.uint64((1 << 16 * k) - 1), return_counts=True))
        counts.append(levels[::-1])
    for k in range(ORDER):
        every = np.unique(np.concatenate([c[k][0] for c in counts]))
        contexts = np.unique(every >> np.uint64(16)) if k else np.zeros(1, np.uint64)
        chance = np.zeros((len(every), len(keys)))
        spare = np.zeros((len(contexts), len(keys)))
        back = np.searchsorted(contexts, every >> np.uint64(16)) if k else np.zeros(len(every), np.int64)
        for n, levels in enumerate(counts):
            windows, times = levels[k]
            mine = np.searchsorted(every, windows)
            total = np.bincount(back[mine], times, len(contexts))
            kinds = np.bincount(back[mine], minlength=len(contexts))
            chance[mine, n] = (times - DISCOUNT) / total[back[mine]]
            spare[:, n] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if k:
            shorter = np.searchsorted(lower[0], every & np.uint64((1 << 16 * k) - 1))
            chance += spare[back] * lower[1][shorter]
        else:
            chance += spare[back] / (len(every) + 1)
        lower = (every, chance)
        seen.append(HashArray(every, np.log(chance)))
        left.append(HashArray(contexts, np.log(spare)))
    return seen, left


def fit(documents: DataFrame, label: str = "lang", most: int = 500) -> Models:
    """Models of all languages in ``label``, from about ``most`` documents of each.

    Every fifth of these only sets the limit of what is accepted.
    """
    sample, shares = label_sample(documents, label, most)
    languages = sorted(shares)
    if not languages:
        return Models([], [], [])
    rows = sample.select("text", F.col(label).alias("label"), (F.xxhash64("text") % 5 == 0).alias("aside")).toPandas()
    texts = {(name, aside): pa.array(list(own["text"]), pa.string()) for (name, aside), own in rows.groupby(["label", "aside"])}
    none = pa.array([], pa.string())
    models = Models(languages, *smooth([grams(*letters(texts.get((name, False), none))) for name in languages]))
    worst = [models.bits(texts.get((name, True), none))[0][:, n] for n, name in enumerate(languages)]
    models.limits = np.array([1.1 * own.max() if len(own) else np.inf for own in worst])
    return models


def identify(documents: DataFrame, models: Models, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0. Of languages that fit a text equally, the first
    by name is taken. Texts of any length are read whole, repeated rows are judged alike, and an empty table gives
    no rows. Columns of the made names are replaced.
    """
    return map_texts(documents, models.predict, keep, "lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from texts outside the held-out third."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    models = fit(documents.where(fold(3) != 1))
    found = identify(documents.select("doc_id", "text"), models, ["doc_id"])
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")

"""Passages of test items inside documents, by multi-pattern search with block shifts.

A window is ten words in a row of a test item. Texts are searched as sequences of
words from the end of a window position backwards: the last two words there look up how
far the next possible match must lie ahead, and most words are never looked at. Where
the shift is zero, those two words select a bucket of test windows, and the words of each
are compared with the text's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.rows import map_texts, stage

# Words are made of digits, letters and whatever is not ASCII.
NOT_WORDS = flat.between_words(*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
SEGMENT = 256
# Test text searched for at once, and how many such blocks a task holds at most.
BLOCK_BYTES = 8_000_000
BLOCKS_AT_ONCE = 4
SHIFT_BITS = 22


@dataclass
class Windows:
    """All test windows of one length, with their shift table and buckets.

    ``words`` holds the items' words one after the other, ``starts`` where each window begins in it.
    """

    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    length: int

    def __post_init__(self):
        length = self.length
        self.block = min(2, length)
        self.bits = np.uint64(64 - min(SHIFT_BITS, max(10, len(self.words).bit_length() + 3)))
        blocks = block_hashes(self.words, self.block)
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, np.uint8)
        for k in range(length - self.block, -1, -1):
            # From the longest shift to the shortest, so that the shortest stays.
            self.shift[blocks[self.starts + length - 1 - k] >> self.bits] = k
        suffix = blocks[self.starts + length - 1]
        order = np.argsort(suffix, kind="stable")
        self.starts, self.items, self.suffix = self.starts[order], self.items[order], suffix[order]

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the text's word that ends it, and the test window."""
        length = self.length
        blocks = block_hashes(words, self.block)
        room = np.maximum(np.diff(first) - length + 1, 0)
        parts = -(-room // SEGMENT)
        at = np.repeat(first[:-1] + length - 1 - np.cumsum(np.append(0, parts[:-1])) * SEGMENT, parts)
        at += np.arange(len(at)) * SEGMENT
        stop = np.minimum(at + SEGMENT, np.repeat(first[1:], parts))
        seen = [np.zeros(0, np.int64)]
        while len(at):
            ahead = self.shift[blocks[at] >> self.bits].astype(np.int64)
            seen.append(at[ahead == 0])
            at = at + np.maximum(ahead, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        ends = np.concatenate(seen)
        low = np.searchsorted(self.suffix, blocks[ends])
        size = np.searchsorted(self.suffix, blocks[ends], "right") - low
        ends = np.repeat(ends, size)
        window = np.repeat(low - np.cumsum(size) + size, size) + np.arange(len(ends))
        for k in range(length):
            same = words[ends - k] == self.words[self.starts[window] + length - 1 - k]
            ends, window = ends[same], window[same]
        return ends, window


def block_hashes(words: np.ndarray, block: int) -> np.ndarray:
    """For each word, a hash of it and the ``block`` - 1 before it."""
    if block == 1:
        return flat.mix(words)
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    return flat.mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def test_windows(texts: pa.Array, items: np.ndarray, size: int) -> list[Windows]:
    """The windows of ``size`` words of all items by length; a shorter item is one window."""
    data, at = flat.flat(texts)
    words, first = flat.word_hashes(data, at, NOT_WORDS)
    count = np.diff(first)
    found = []
    for length in np.unique(np.minimum(count[count > 0], size)):
        mine = count >= size if length == size else count == length
        windows = np.where(mine, count - length + 1, 0)
        begin = np.repeat(first[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        found.append(Windows(words, begin, np.repeat(items, windows), int(length)))
    return found


def mark(part: pa.RecordBatch, tests: list[Windows]) -> dict:
    """Words in test windows, added to what earlier searches of the same texts have marked."""
    data, at = flat.flat(part.column("text"))
    words, first = flat.word_hashes(data, at, NOT_WORDS)
    edge = np.zeros(len(words) + 1, np.int64)
    before = part.column("hits")
    text = np.repeat(np.arange(part.num_rows), before.value_lengths().fill_null(0).to_numpy())
    for name, step in (("start", 1), ("stop", -1)):
        np.add.at(edge, first[text] + before.flatten().field(name).to_numpy(), step)
    pairs = []
    for windows in tests:
        ends, window = windows.search(words, first)
        np.add.at(edge, ends - windows.length + 1, 1)
        np.add.at(edge, ends + 1, -1)
        pairs.append(np.stack([np.searchsorted(first, ends, "right") - 1, windows.items[window]]))
    hit = np.cumsum(edge[:-1]) > 0
    starts, stops, of = flat.runs(hit, first)
    owner = flat.owners(of)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - first[owner]), pa.array(stops - first[owner])], ["start", "stop"]
    )
    text, items = np.unique(np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1), axis=1)
    cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
    old = part.column("items").to_pylist()
    return {
        "n_words": np.diff(first),
        "n_hit": np.diff(np.concatenate([[0], np.cumsum(hit)])[first]),
        "hits": pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), spans),
        "items": [o + items[a:b].tolist() for o, a, b in zip(old, cuts[:-1], cuts[1:], strict=True)],
    }


def find_test_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Every document with the words and test items that it shares windows with.

    ``benchmark`` has ``item_id`` and ``text``. Returns the columns of ``documents`` with
    ``n_words``, ``n_hit`` (words inside windows), ``hits`` (their runs, by word position) and
    ``items`` (distinct ids); columns of these names are replaced. A null or empty text has no
    words; items without words or id are not searched for, and items that repeat count once. Texts of any length are
    searched whole, repeated rows alike, and an empty table gives no rows. The test set is shipped to the tasks in
    blocks of bounded size, and each document passes all blocks; after every few of them the documents are
    written, so that a task never holds more.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    others = [c for c in documents.columns if c not in ("n_words", "n_hit", "hits", "items")]
    made = "n_words long, n_hit long, hits array<struct<start: long, stop: long>>, items array<long>"
    found = documents.select(
        *others,
        F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("hits"),
        F.expr("cast(array() as array<long>)").alias("items"),
    )
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = pa.array(rows["text"].to_pylist(), pa.string())
        tests = test_windows(texts, rows["item_id"].to_numpy().astype(np.int64), size)
        shipped = documents.sparkSession.sparkContext.broadcast(tests)
        found = map_texts(found, lambda part, s=shipped: mark(part, s.value), others, made)
        if (block + 1) % BLOCKS_AT_ONCE == 0 and block + 1 < blocks:
            found = stage(documents.sparkSession, found, "searched")
    return found.withColumn("items", F.array_distinct("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the test items, and in which.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted ids,
    joined by commas) and ``contaminated``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_test_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

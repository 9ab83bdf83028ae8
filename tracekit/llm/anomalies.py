"""Quality rules: statistics of each text, fixed limits, and isolation forests for the rest.

Random splits isolate unusual rows in few steps. The average path length over many
small trees says how unusual a document's statistics are; the limits come from labelled rows.
Each statistic has trees of its own, as the spread of the others would hide a rare value of
one; further trees split on all of them, for unusual combinations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.quality import marks
from tracekit.llm.rows import map_texts, stage

SYMBOLS = flat.between_words(*b"#*$%&|<>")
CAPITALS = flat.between_words(*range(0x41, 0x5B))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
DEPTH = 9
# Trees that split on one statistic, and trees that split on all.
SINGLE_TREES, JOINT_TREES = 20, 50
TREE_ROWS = 256
# Columns of ``shares``.
SHARES = 5


def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value the number of equal ones of its owner, and whether it is one to count them by."""
    own = flat.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, example, which, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    counted = np.zeros(len(hashes), bool)
    counted[example] = True
    return times[which], counted


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of each text. Null has no words, as an empty text."""
    data, at = flat.flat(texts)
    solid = ~flat.WHITE[data]
    starts, ends, first = flat.runs(solid, at)
    sums = flat.prefix_sums(data)
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])

    begin, end, lines_at = flat.runs(data != 0x0A, at)
    filled = np.searchsorted(starts, begin) < np.searchsorted(starts, end)
    line_of = flat.owners(lines_at)[filled]
    _, new = distinct(flat.span_hashes(sums, begin[filled], end[filled]), line_of)

    windows, windows_at = flat.shingles(flat.span_hashes(sums, starts, ends), first, 3)
    owner = flat.owners(windows_at)
    times, _ = distinct(windows, owner)
    again = np.flatnonzero(times > 1)
    word = first[owner[again]] + again - windows_at[owner[again]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, word, 1)
    np.add.at(cover, word + 3, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return {
        "n_words": np.diff(first),
        "word_chars": total(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_of[~new], minlength=len(texts)),
        "n_repeat_words": np.diff(covered[first]),
        "n_capitals": total(CAPITALS[data]),
        "n_lines": np.bincount(line_of, minlength=len(texts)),
    }


def shares(stats: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: the statistics in proportion to the text's size."""
    words = np.maximum(stats["n_words"], 1)
    letters = np.maximum(stats["word_chars"], 1)
    return np.stack(
        [
            stats["word_chars"] / words,
            stats["n_symbols"] / words,
            stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
            stats["n_repeat_words"] / words,
            stats["n_capitals"] / letters,
        ],
        axis=1,
    )


def table_shares(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """``shares`` of stored statistics."""
    return shares({name: table.column(name).to_numpy() for name in STATISTICS})


def usual_path(n: np.ndarray) -> np.ndarray:
    """Average path length of an unsuccessful search among ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n > 1)


@dataclass
class Forest:
    """Trees as complete binary arrays: split column, split value, and path length of a row that ends there.

    ``uses`` names the columns that the trees were grown on; a document is unusual above ``limit``.
    """

    uses: list[int]
    column: np.ndarray
    value: np.ndarray
    path: np.ndarray
    rows: int
    limit: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, higher for rows that are isolated sooner."""
        rows, total = rows[:, self.uses], np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, value, path in zip(self.column, self.value, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, column[node]] >= value[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(float(usual_path(self.rows)), 1e-9))


def grow(rows: np.ndarray, uses: list[int], trees: int, size: int = TREE_ROWS, seed: int = 3) -> Forest:
    """Split random subsets of ``size`` rows at random until each row is alone or the depth is reached."""
    rows, random = rows[:, uses], np.random.default_rng(seed)
    nodes = 2 ** (DEPTH + 1) - 1
    column = np.zeros((trees, nodes), np.int64)
    value, path = np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    size = min(size, len(rows))
    for tree in range(trees):
        todo = [(0, 0, rows[random.choice(len(rows), size, replace=False)], -1.0)]
        while todo:
            node, depth, own, ended = todo.pop()
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
            if ended < 0 and (depth == DEPTH or not (high > low).any()):
                ended = depth + float(usual_path(len(own)))
            if depth == DEPTH:
                path[tree, node] = ended
                continue
            if ended >= 0:  # all that come here go left, down to the last level
                todo.append((2 * node + 1, depth + 1, own[:0], ended))
                continue
            column[tree, node] = k = random.choice(np.flatnonzero(high > low))
            value[tree, node] = split = random.uniform(low[k], high[k]) or high[k]
            right = own[:, k] >= split
            todo += [(2 * node + 1, depth + 1, own[~right], -1.0), (2 * node + 2, depth + 1, own[right], -1.0)]
    return Forest(uses, column, value, path, size)


def fit(documents: DataFrame, label: str = "quality", bad: float = 0.02, lost: float = 0.002) -> list[Forest]:
    """Grow the forests on labelled documents; all but about ``lost`` of the good ones stay below every limit.

    All labelled documents are measured (1 is good), and the limits come from all good ones. An
    isolation tree splits a few hundred rows by design; they are drawn from all documents, as many
    as the trees can hold. Bad documents make up the part ``bad`` of what the trees see: few
    enough to stand alone, enough to show how far statistics range.
    Documents that fail the fixed rules take no part. Without good documents, nothing is unusual.
    """

    known = documents.where(F.col(label).isNotNull())
    return fit_measured(measured(known, [label]), label, bad, lost)


def measured(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the statistics of texts that pass the fixed rules, with a hash to draw rows by."""

    def measure(part: pa.RecordBatch) -> dict:
        stats = statistics(part.column("text"))
        return stats | {"failed": fails(stats)}

    made = ", ".join(f"{name} long" for name in STATISTICS)
    known = documents.where("text is not null").withColumn("draw", F.xxhash64("doc_id", "text"))
    return map_texts(known, measure, [*keep, "draw"], f"{made}, failed boolean").where("not failed")


def fit_measured(rows: DataFrame, label: str, bad: float = 0.02, lost: float = 0.002) -> list[Forest]:
    """``fit`` on the labelled rows of ``measured``."""
    rows = stage(rows.sparkSession, rows.withColumn("good", F.col(label) == 1), "statistics")
    good = rows.where("good")
    count = good.count()
    if count < 2:
        return []
    every = list(range(SHARES))
    held = min(count, TREE_ROWS * (SINGLE_TREES * len(every) + JOINT_TREES))
    drawn = [
        table_shares(part.orderBy("draw", *STATISTICS).limit(n).toArrow())
        for part, n in ((good, held), (rows.where("not good"), int(bad * held)))
    ]
    seen = np.concatenate(drawn)
    forests = [grow(seen, [k], SINGLE_TREES) for k in every] + [grow(seen, every, JOINT_TREES)]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(forest.score(table_shares(batch))) for forest in forests]
            yield pa.RecordBatch.from_arrays(found, names)

    names = [f"score_{k}" for k in range(len(forests))]
    scored = good.mapInArrow(scores, ", ".join(f"{name} double" for name in names))
    most = [F.percentile_approx(name, 1 - lost / len(forests), 1_000_000) for name in names]
    for forest, limit in zip(forests, scored.agg(*most).collect()[0], strict=True):
        forest.limit = limit + 1e-9
    return forests


def fails(stats: dict[str, np.ndarray]) -> np.ndarray:
    """The fixed rules: under 50 words, or more than half of them in repeated triples."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def judge(documents: DataFrame, forests: list[Forest], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the statistics, ``anomaly`` (0 to 1), ``base_failed`` and ``kept``.

    The fixed rules fail texts under 50 words, null and empty ones included, and texts mostly made
    of repeated word triples. The others are kept unless a forest finds them unusual; ``anomaly`` is
    the highest of the forests' scores. Repeated rows are judged alike, and texts of any length in full.
    """

    def judged(part: pa.RecordBatch) -> dict:
        stats = statistics(part.column("text"))
        rows, failed = shares(stats), fails(stats)
        anomaly, kept = np.zeros(len(rows)), ~failed
        for forest in forests:
            score = forest.score(rows)
            anomaly, kept = np.maximum(anomaly, score), kept & (score <= forest.limit)
        return stats | {"anomaly": anomaly, "base_failed": failed, "kept": kept}

    made = ", ".join(f"{name} long" for name in STATISTICS) + ", anomaly double, base_failed boolean, kept boolean"
    return map_texts(documents, judged, keep, made)


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, whether it fails the fixed rules, and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # Labels are joined to the statistics, so that no text is moved.
    known = measured(documents, ["doc_id"]).join(marks(spark, folder, "quality"), "doc_id")
    forests = fit_measured(known, "quality")
    return judge(documents, forests, ["doc_id"])

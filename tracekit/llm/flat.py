"""Whole Arrow text columns as flat byte arrays, cut into words and hashed without a loop.

Every operator that reads documents inside a task starts here. A column of
texts is one byte array plus the position where each text begins, so numpy
handles all texts of a slice at once. Slices are bounded by their bytes, not
their rows, so memory does not depend on how long texts are; only a single text
longer than the bound makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# Maps each byte to itself, but A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def between_words(*keep_out: int) -> np.ndarray:
    """Table of the bytes that separate words: the given ones."""
    table = np.zeros(256, bool)
    table[list(keep_out)] = True
    return table


WHITE = between_words(*SPACES)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes at most."""
    ends = np.cumsum(np.diff(flat(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each begins (one more entry at the end). Null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if not len(column) or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(bounds, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that stay within one text.

    Returns their starts, their ends, and for each text the index of its first
    run (one more entry at the end).
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def mix(x: np.ndarray, by: int = 0xBF58476D1CE4E5B9) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(by)
    return x ^ (x >> np.uint64(29))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` hashes any stretch of bytes."""
    while len(_powers[0]) <= len(data):
        for k, base in enumerate((_BASE, _INVERSE)):
            step = np.uint64(pow(base, len(_powers[k]), 1 << 64))
            _powers[k] = np.concatenate([_powers[k], _powers[k] * step])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end; equal bytes hash alike anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, at: np.ndarray, separators: np.ndarray, lower: bool = True):
    """Hashes of all words, and for each text the index of its first word."""
    if lower:
        data = LOWER[data]
    starts, ends, first = runs(~separators[data], at)
    return span_hashes(prefix_sums(data), starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and for each text the index of its first one.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    begin = np.repeat(first[:-1] - at[:-1], count) + np.arange(at[-1])
    length = np.repeat(np.minimum(n, size), count)
    total = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        word = np.where(k < length, padded[begin + k], np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), at


def sums_of(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 for a text without any."""
    total = np.zeros(len(at) - 1, values.dtype)
    some = np.flatnonzero(np.diff(at))
    if len(some):
        total[some] = np.add.reduceat(values, at[some])
    return total


def owners(at: np.ndarray) -> np.ndarray:
    """For every value, the text that it belongs to."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))

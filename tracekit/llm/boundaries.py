"""Sets of positions that answer where the n-th one lies, in compressed containers.

Positions are grouped by their upper bits. Each group is held in whichever form is smallest: a sorted array of
16-bit numbers, a bitmap, or runs of consecutive numbers. Running counts over the containers, and within each of
them over words of the bitmap or over runs, lead from a rank to its position without unpacking the set.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16


class ArrayContainer:
    """Few positions: a sorted array."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)
        self.bytes = 2 * len(low)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.low[rank]


class BitmapContainer:
    """Many scattered positions: one bit each, with counts before every 64 of them."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int32)
        self.bytes = SPAN // 8

    def select(self, rank: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, rank, "right") - 1
        held = self.words[word].copy()
        bits = np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        wanted = (rank - self.before[word] + 1)[:, None]
        return word * 64 + np.argmax(np.cumsum(bits, axis=1, dtype=np.int32) == wanted, axis=1)


class RunContainer:
    """Positions in few unbroken runs: each run's start, with counts before every run."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.starts, self.before = low[first], first
        self.bytes = 4 * len(first)

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, "right") - 1
        return self.starts[run] + rank - self.before[run]


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form for sorted numbers below ``SPAN``."""
    runs = 1 + np.count_nonzero(np.diff(low) != 1)
    if 4 * runs <= min(2 * len(low), SPAN // 8):
        return RunContainer(low)
    return ArrayContainer(low) if 2 * len(low) <= SPAN // 8 else BitmapContainer(low)


class BoundarySet:
    """A set of positions, given in ascending order."""

    def __init__(self, positions: np.ndarray):
        upper = positions // SPAN
        first = np.flatnonzero(np.diff(upper, prepend=-1))
        self.base = upper[first] * SPAN
        self.before = np.append(first, len(positions))
        parts = zip(self.before[:-1], self.before[1:], self.base, strict=True)
        self.containers = [container(positions[a:b] - base) for a, b, base in parts]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions of the given ranks, from 0."""
        place = np.searchsorted(self.before, ranks, "right") - 1
        out = np.zeros(len(ranks), np.int64)
        for k in np.unique(place):
            mine = place == k
            out[mine] = self.base[k] + self.containers[k].select(ranks[mine] - self.before[k])
        return out

"""Repeated windows among very many different contexts of the same string.

All windows of such a crowd hold the same gram, their anchor. Windows that are equal hold it at the
same distance from their start, and so share everything that all windows within a range of distances
have in common. Contexts are therefore divided by distance, round by round. Pieces meet only if their common part
is equal, equal pieces become one, and a piece that meets no other is dropped. What remains soon fits one search.
Every context has a handful of pieces per round, however many others surround the same string.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.rows import stage

# Three rounds tell single windows of 400 bytes apart.
PARTS = 8
PIECE = "anchor long, low int, high int, first long, depth int, bytes binary, key binary, equal binary"


def digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def aligned(first: int, data: np.ndarray, length: int, gram: int) -> Iterator[dict]:
    """Runs of windows of one context that have the anchor at one place, each different window once.

    Windows that the context itself repeats come out first, without an anchor.
    """
    sums = flat.prefix_sums(data)
    begin = np.arange(len(data) - gram + 1)
    grams = flat.span_hashes(sums, begin, begin + gram)
    starts = np.arange(len(data) - length + 1)
    _, kept, which, times = np.unique(
        flat.span_hashes(sums, starts, starts + length), return_index=True, return_inverse=True, return_counts=True
    )
    again = flat.runs(times[which] > 1, np.array([0, len(starts)]))
    for a, b in zip(*again[:2], strict=True):
        yield {"first": first + a, "depth": b - a}
    kept.sort()
    width, parts = length - gram + 1, range(0, len(starts), 4096)
    views = (np.lib.stride_tricks.sliding_window_view(grams[a : a + 4095 + width], width) for a in parts)
    anchors = (starts + np.concatenate([view.argmin(1) for view in views]))[kept]
    cuts = np.flatnonzero((np.diff(kept) != 1) | (np.diff(anchors) != 0)) + 1
    for run, place in zip(np.split(kept, cuts), np.split(anchors, cuts), strict=True):
        a, b, anchor = int(run[0]), int(run[-1]), int(place[0])
        yield {
            "anchor": int(grams[anchor].view(np.int64)), "low": 0, "high": length - gram,
            "first": first + a, "depth": anchor - a, "bytes": data[a : b + length].tobytes(),
        }


def divided(piece: dict, length: int) -> Iterator[dict]:
    """The piece's windows, parted by their distance from the anchor into ``PARTS`` ranges."""
    depth, data = piece["depth"], piece["bytes"]
    step = -(-(piece["high"] - piece["low"] + 1) // PARTS)
    for low in range(piece["low"], piece["high"] + 1, step):
        high = min(low + step - 1, piece["high"])
        most, least = min(high, depth), max(low, depth - (len(data) - length))
        if least > most:
            continue
        own = data[depth - most : depth - least + length]
        name = f"{piece['anchor']} {low} {high} ".encode()
        yield {
            "anchor": piece["anchor"], "low": low, "high": high, "first": piece["first"] + depth - most, "depth": most,
            "bytes": own, "key": digest(name, data[depth - low : depth - high + length]), "equal": digest(name, b"%d " % most, own),
        }


def each(df: DataFrame, make, column: str) -> DataFrame:
    """What ``make`` gives for every row, with the row's ``row``; batches are bounded by the bytes of ``column``."""
    kind = df.schema["row"].dataType.simpleString()
    schema = pa.schema([
        ("anchor", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("first", pa.int64()), ("depth", pa.int32()),
        ("bytes", pa.binary()), ("key", pa.binary()), ("equal", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.slices(batch, column):
                owner, made = [], []
                for k, piece in enumerate(part.drop_columns(["row"]).to_pylist()):
                    new = list(make(piece))
                    made += new
                    owner += [k] * len(new)
                table = pa.RecordBatch.from_pylist(made, schema)
                rows = part.column("row").take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, *table.columns], ["row", *schema.names])

    return df.mapInArrow(run, f"row {kind}, {PIECE}")


def thin_out(
    spark: SparkSession, contexts: DataFrame, length: int, gram: int, most: int
) -> tuple[DataFrame, DataFrame]:
    """Repeated windows found on the way (``row``, ``first``, ``last``), and pieces left for a search.

    ``contexts`` hold ``row``, ``first`` and ``bytes``. The pieces hold these and ``lot``, within which
    equal windows meet; a lot has at most ``most`` bytes.
    """
    cut = each(contexts, lambda c: aligned(c["first"], np.frombuffer(c["bytes"], np.uint8), length, gram), "bytes")
    pieces = stage(spark, cut, "aligned")
    found = pieces.where("anchor is null").select("row", "first", (F.col("first") + F.col("depth") - 1).alias("last"))
    pieces = pieces.where("anchor is not null").drop("key", "equal")
    left = None
    while not pieces.isEmpty():
        parts = stage(spark, each(pieces, lambda p: divided(p, length), "bytes"), "parts")
        size = F.octet_length("bytes")
        last = F.col("first") + size - length
        kinds = parts.groupBy("key", "equal").agg(F.count("*").alias("times"), F.min(F.struct("row", "first")).alias("one"), F.max(size).alias("size"))
        kinds = stage(spark, kinds, "kinds")
        same = parts.join(kinds.where("times > 1").select("equal"), "equal").select("row", "first", last.alias("last"))
        found = found.union(same)
        crowd = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("size").alias("all")).where("kinds > 1")
        one = kinds.select("equal", "one")
        rest = parts.join(crowd, "key").join(one, "equal").where(F.struct("row", "first").eqNullSafe(F.col("one")))
        rest = stage(spark, rest.drop("equal", "one", "kinds"), "rest")
        small = rest.where(F.col("all") <= most).select("row", F.xxhash64("key").alias("lot"), "first", "bytes")
        left = small if left is None else left.union(small)
        pieces = rest.where(F.col("all") > most).drop("key", "all")
    return found, pieces.select("row", F.lit(0).cast("long").alias("lot"), "first", "bytes") if left is None else left

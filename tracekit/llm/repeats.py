"""Long byte strings that occur twice or more in a corpus, found on Burrows-Wheeler transforms.

Texts are cut so that equal strings meet and the rest never moves. The smallest
hash among the short grams of a window of ``length`` bytes depends on the window
alone; consecutive windows with the same smallest hash form one context. Contexts
are compared by hash first:

* a context that occurs twice is repeated as a whole,
* a smallest hash seen in one context only, and at one place there, has no repeated window,
* only different contexts that share their smallest hash, and contexts that hold it at
  several places, need a search. Where too many share it, they are thinned out first.

The search builds a Burrows-Wheeler transform of those contexts and expands intervals
by backward extension, breadth first. Step by step that gives the common prefixes of
neighbouring suffixes in increasing length; it stops at ``length``, when whatever has
not been parted is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.crowds import thin_out
from tracekit.llm.rows import map_texts, row_key, stage

GRAM = 64
SEARCH_BYTES = 1_000_000
CONTEXTS = pa.list_(pa.struct([(name, pa.int64()) for name in ("anchor", "context", "first", "last", "turns")]))


def contexts(texts: pa.Array, length: int) -> dict:
    """For each text its contexts: smallest hash, hash of all bytes, first and last window start.

    ``turns`` counts the places of the smallest hash that later windows of the context
    leave behind, so that it must come again: above 0, the context may repeat within itself.
    """
    data, at = flat.flat(texts)
    if len(data) < length:
        return {"contexts": pa.array([[]] * len(texts), CONTEXTS)}
    sums = flat.prefix_sums(data)
    begin = np.arange(len(data) - GRAM + 1)
    grams_here = least = flat.span_hashes(sums, begin, begin + GRAM)
    grams, width = length - GRAM + 1, 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[: len(least) - (grams - width)], least[grams - width :])
    windows = np.maximum(np.diff(at) - length + 1, 0)
    inside = np.zeros(len(least) + 1, np.int64)
    np.add.at(inside, at[:-1][windows > 0], 1)
    np.add.at(inside, (at[:-1] + windows)[windows > 0], -1)
    inside = np.cumsum(inside[:-1]) > 0
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    fresh[at[:-1][at[:-1] < len(fresh)]] = True
    starts = np.flatnonzero(fresh & inside)
    text = np.searchsorted(at, starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), at[text] + windows[text]) - 1
    whole = flat.span_hashes(sums, starts, stops + length)
    left = np.concatenate([[0], np.cumsum(grams_here[: len(least)] == least)])
    turns = left[stops] - left[starts]
    fields = [least[starts].view(np.int64), whole.view(np.int64), starts - at[text], stops - at[text], turns]
    offsets = np.searchsorted(text, np.arange(len(at))).astype(np.int32)
    named = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(CONTEXTS.value_type))
    return {"contexts": pa.ListArray.from_arrays(pa.array(offsets), named)}


def sorting(high: np.ndarray, low: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of ``high``, then ``low`` (both up to ``most``), and each position's rank.

    Where both numbers and the position fit in 64 bits they are sorted as one number, which is
    several times as fast.
    """
    n, each = len(high), np.uint64(int(most).bit_length())
    place = np.uint64(n.bit_length())
    both = (high.astype(np.uint64) << each) | low.astype(np.uint64)
    if 2 * each + place <= 64:
        both = (both << place) | np.arange(n, dtype=np.uint64)
        both.sort()
        order = (both & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int32)
        both >>= place
    else:
        order = np.argsort(both)
        both = both[order]
    rank = np.zeros(n, np.int32)
    rank[order[1:]] = np.cumsum(both[1:] != both[:-1])
    return order, rank


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes by their first ``depth`` symbols at least, by doubling the length compared."""
    n, length = len(data), 4
    padded = np.concatenate([data, np.zeros(4, data.dtype)]).astype(np.int32)
    pairs = (padded[:-1] << 9) | padded[1:]
    order, rank = sorting(pairs[:n], pairs[2 : n + 2], 1 << 18)
    while length < depth and rank[order[-1]] < n - 1:
        after = np.zeros(n, np.int32)
        after[: max(0, n - length)] = rank[length:] + 1
        order, rank = sorting(rank, after, n)
        length *= 2
    return order


def parted(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and where in it neighbours differ within their first ``length`` bytes.

    ``data`` holds symbols above 0, and one 0 at its end.
    """
    order = suffix_order(data, length + 1)
    n = len(data)
    before = data[order - 1]
    to = np.empty(n, np.int32)
    to[np.argsort(before, kind="stable")] = np.arange(n, dtype=np.int32)
    cut = np.zeros(n + 1, bool)
    cut[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    owner = np.zeros(n, np.int64)
    for _ in range(length):
        if not len(low):
            break
        size = high - low
        place = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        moved = to[place]
        owner[moved] = np.repeat(np.arange(len(low)), size) * 512 + before[place]
        moved.sort()
        mine = owner[moved]
        edge = np.flatnonzero((moved[1:] != moved[:-1] + 1) | (mine[1:] != mine[:-1])) + 1
        low, high = moved[np.append(0, edge)], moved[np.append(edge, len(moved)) - 1] + 1
        new = ~cut[high]
        cut[high[new]] = True
        low, high = low[new], high[new]
    return order, cut


def repeated_windows(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """At which bytes a window begins that occurs twice or more. Windows do not cross texts."""
    order, cut = parted(np.append(data.astype(np.int16) + 1, np.int16(0)), length)
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(data))
    whole = np.append(left >= length, False)[order]
    group = (np.cumsum(cut[:-1]) - 1)[whole]
    repeated = np.zeros(len(data), bool)
    if len(group):
        repeated[order[whole]] = np.bincount(group)[group] > 1
    return repeated


def search(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows among pieces of text, compared lot by lot.

    ``pieces`` come sorted by ``lot`` and hold ``row``, ``first`` (where the piece begins) and
    ``bytes``. Returns runs of window starts, ``first`` to ``last``.
    """
    kind = pieces.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in flat.slices(batch, "bytes", SEARCH_BYTES // 8):
                held.append(part)
                size += len(flat.flat(part.column("bytes"))[0])
                if size > SEARCH_BYTES:
                    table = pa.Table.from_batches(held)
                    lots = table["lot"].to_numpy()
                    cut = int(np.searchsorted(lots, lots[-1]))
                    yield from found(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
                    size = sum(len(flat.flat(b.column("bytes"))[0]) for b in held)
        if held:
            yield from found(pa.Table.from_batches(held))

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in table.combine_chunks().to_batches():
            data, at = flat.flat(part.column("bytes"))
            starts, ends, of = flat.runs(repeated_windows(data, at, length), at)
            text = flat.owners(of)
            shift = part.column("first").to_numpy()[text] - at[text]
            fields = [part.column("row").take(pa.array(text)), pa.array(starts + shift), pa.array(ends - 1 + shift)]
            yield pa.RecordBatch.from_arrays(fields, ["row", "first", "last"])

    return pieces.mapInArrow(run, f"row {kind}, first long, last long")


def cut_out(part: pa.RecordBatch, length: int) -> dict:
    """The bytes of the wanted contexts of each text."""
    data, at = flat.flat(part.column("text"))
    wanted = part.column("wanted")
    first, last = (wanted.flatten().field(k).to_numpy() for k in ("first", "last"))
    begin = np.repeat(at[:-1], np.diff(wanted.offsets.to_numpy())) + first
    pieces = [data[a:b].tobytes() for a, b in zip(begin, begin + last - first + length, strict=True)]
    inner = wanted.flatten()
    fields = [inner.field("lot"), inner.field("crowded"), inner.field("first"), pa.array(pieces, pa.binary())]
    offsets = pa.array((wanted.offsets.to_numpy() - wanted.offsets[0].as_py()).astype(np.int32))
    cut = pa.StructArray.from_arrays(fields, ["lot", "crowded", "first", "bytes"])
    return {"pieces": pa.ListArray.from_arrays(offsets, cut)}


def repeated_spans(spark: SparkSession, documents: DataFrame, length: int) -> DataFrame:
    """Runs of windows (``row``, ``first``, ``last`` start) whose ``length`` bytes occur elsewhere too."""
    keyed = documents.select(row_key().alias("row"), "text")
    kind = "array<struct<anchor: long, context: long, first: long, last: long, turns: long>>"
    cut = map_texts(keyed, lambda part: contexts(part.column("text"), length), ["row"], f"contexts {kind}")
    cut = stage(spark, cut.select("row", F.inline("contexts")), "contexts")

    # One row per different context; a repeated row of the table counts as often as it stands there.
    different = cut.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.max("turns").alias("turns"), F.min(F.struct("row", "first", "last")).alias("one")
    )
    different = stage(spark, different.withColumn("size", F.expr("one.last - one.first") + length), "different")
    whole = cut.join(different.where("times > 1").select("anchor", "context"), ["anchor", "context"])
    whole = whole.select("row", "first", "last")

    shared = different.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("size").alias("bytes"), F.max("turns").alias("turns"))
    shared = shared.where("kinds > 1 or turns > 0").select("anchor", (F.col("bytes") > SEARCH_BYTES).alias("crowded"))
    wanted = different.join(shared, "anchor").select(
        "one.row", F.struct(F.col("anchor").alias("lot"), "crowded", "one.first", "one.last").alias("wanted")
    )
    wanted = wanted.groupBy("row").agg(F.collect_list("wanted").alias("wanted"))
    pieces = map_texts(
        keyed.join(wanted, "row"),
        lambda part: cut_out(part, length),
        ["row"],
        "pieces array<struct<lot: long, crowded: boolean, first: long, bytes: binary>>",
    )
    pieces = stage(spark, pieces.select("row", F.inline("pieces")), "pieces")
    known, thinned = thin_out(spark, pieces.where("crowded").select("row", "first", "bytes"), length, GRAM, SEARCH_BYTES)
    pieces = pieces.where("not crowded").select("row", "lot", "first", "bytes").union(thinned)
    inside = stage(spark, search(pieces.repartition("lot").sortWithinPartitions("lot"), length), "windows")
    return whole.union(inside).union(known)


def without_repeats(
    spark: SparkSession, documents: DataFrame, length: int = 400, characters: bool = False
) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start elsewhere.

    Texts are read as UTF-8 and matches never cross documents. All copies go, the first
    one too. Returns the columns of ``documents`` with three more: ``kept`` (binary, what is left),
    ``n_removed`` and ``n_spans`` (removed stretches); columns of these names are replaced. A
    null text counts as empty; repeated rows are copies of each other. With ``characters``, a
    character goes only if all of its bytes do, so that what is left is text.
    """
    spans = repeated_spans(spark, documents, length)
    spans = spans.groupBy(F.col("row").alias("repeat_row")).agg(F.collect_list(F.struct("first", "last")).alias("repeat_spans"))
    marked = documents.withColumn("repeat_row", row_key())
    marked = marked.join(spans, "repeat_row", "left").drop("repeat_row")

    def strip(part: pa.RecordBatch) -> dict:
        data, at = flat.flat(part.column("text"))
        spans = part.column("repeat_spans")
        text = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
        depth = np.zeros(len(data) + 1, np.int64)
        if len(text):
            np.add.at(depth, at[text] + spans.flatten().field("first").to_numpy(), 1)
            np.add.at(depth, at[text] + spans.flatten().field("last").to_numpy() + length, -1)
        gone = np.cumsum(depth[:-1]) > 0
        if characters and len(data):
            letter = np.cumsum((data & 0xC0) != 0x80)
            gone = np.bincount(letter, ~gone)[letter] == 0
        sums = np.concatenate([[0], np.cumsum(gone)])[at]
        left, left_at = data[~gone].tobytes(), at - sums
        kept = [left[a:b] for a, b in zip(left_at[:-1], left_at[1:], strict=True)]
        return {"kept": kept, "n_removed": np.diff(sums), "n_spans": np.diff(flat.runs(gone, at)[2])}

    return map_texts(marked, strip, documents.columns, "kept binary, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all 400-byte strings that occur twice are taken out.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of the rest, and the
    rest as ``text``, where U+FFFD stands for what is left of a character that was cut.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(spark, documents, 400).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )

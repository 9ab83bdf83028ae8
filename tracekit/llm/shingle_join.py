"""Near-duplicate documents by an exact Jaccard join on their word shingles.

Documents meet in signature trees. A leaf holds one shingle set as a bitmap of
hashed shingles and its size; every node above holds its leaves' bitmaps
combined by OR and the range of their sizes. Two nodes can hold a linked pair
only if their sizes allow it and their bitmaps leave room for enough common
shingles, so a traversal of tree against tree drops whole blocks of pairs at once.
What is left is compared shingle by shingle.

A corpus is a forest: there is one tree for every group of documents that agree on
some minima of their hashed shingles. Enough groups are formed that a linked pair
misses all of them with a probability below 1e-9.

1. Documents with equal shingle sets become one node of the link graph.
2. In each tree every document is compared with one pivot. That joins most copies
   without forming pairs among them.
3. Trees that still hold unconnected documents are traversed, and only pairs that
   are not connected yet come out.
4. The links give connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm import flat
from tracekit.llm.components import connected
from tracekit.llm.rows import map_texts, row_key, stage

MINIMA = 3
BITS = 1024
FANOUT = 8
LEAVES = 4000
MISSED = 1e-9


def groups_needed(percent: int) -> int:
    """Groups per document at which a pair of that similarity misses all with probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** MINIMA)) if percent < 100 else 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and where every text's set begins."""
    data, at = flat.flat(texts)
    hashes, at = flat.shingles(*flat.word_hashes(data, at, flat.WHITE), words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def sketch(texts: pa.Array, words: int, groups: int) -> dict:
    """Per text: set size, set identity, bitmap, and the groups in which it meets others."""
    hashes, at = shingle_sets(texts, words)
    size = np.diff(at)
    some = np.flatnonzero(size)
    identity = [flat.sums_of(flat.mix(hashes, by), at).view(np.int64) for by in (0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
    bitmap = np.zeros((len(size), BITS), bool)
    bitmap[flat.owners(at), (hashes >> np.uint64(40)) % np.uint64(BITS)] = True
    bitmap = np.packbits(bitmap, axis=1)
    random = np.random.default_rng(11)
    keys = np.zeros((len(some), groups), np.uint64)
    for group in range(groups):
        for _ in range(MINIMA):
            flip, factor = random.integers(1, 1 << 63, 2, dtype=np.uint64)
            if len(some):
                least = np.minimum.reduceat((hashes ^ flip) * (factor | np.uint64(1)), at[some])
                keys[:, group] = flat.mix(keys[:, group] * np.uint64(31) + least + np.uint64(group))
    offsets = np.zeros(len(size) + 1, np.int32)
    np.cumsum(np.where(size > 0, groups, 0), out=offsets[1:])
    return {
        "size": size,
        "identity": pa.StructArray.from_arrays([pa.array(identity[0]), pa.array(identity[1])], ["x", "y"]),
        "bitmap": pa.array([row.tobytes() for row in bitmap], pa.binary()),
        "groups": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
    }


def compare(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of nodes whose shingle sets link, compared shingle by shingle.

    ``texts`` holds ``node``, ``row`` and ``text``, each node once. Pairs come back with both rows.
    """
    both = pairs
    # Very many pairs may share their ``b``, so its text goes to where each ``a`` is.
    for side in "ba":
        named = [F.col(c).alias(f"{c}_{side}") for c in ("row", "text")]
        both = both.join(texts.select(F.col("node").alias(side), *named), side)

    def linked(part: pa.RecordBatch) -> dict:
        sides = [shingle_sets(part.column(c), words) for c in ("text_a", "text_b")]
        (a, a_at), (b, b_at) = sides
        out = np.zeros(part.num_rows, bool)
        for k in range(part.num_rows):
            x, y = a[a_at[k] : a_at[k + 1]], b[b_at[k] : b_at[k + 1]]
            common = len(x) + len(y) - len(np.union1d(x, y))
            out[k] = 100 * common >= percent * (len(x) + len(y) - common)
        return {"linked": out}

    keep = ["a", "b", "row_a", "row_b"]
    return map_texts(both, linked, keep, "linked boolean", text="text_a").where("linked").select(keep)


class Forest:
    """Signature trees over leaves that come sorted by tree, traversed against themselves."""

    def __init__(self, tree: np.ndarray, size: np.ndarray, bitmap: np.ndarray, part: np.ndarray):
        spare = size - np.bitwise_count(bitmap).sum(1)
        self.levels = [(bitmap, size, size, spare, part, part)]
        self.below: list[np.ndarray] = []
        while len(tree) > len(np.unique(tree)):
            place = np.arange(len(tree)) - np.searchsorted(tree, tree)
            at = np.flatnonzero(place % FANOUT == 0)
            bits, low, high, spare, first, last = self.levels[-1]
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(spare, at),
                    np.minimum.reduceat(first, at),
                    np.maximum.reduceat(last, at),
                )
            )
            self.below.append(np.append(at, len(tree)))
            tree = tree[at]

    def open(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` may hold a linked pair that is not connected yet."""
        bits, low, high, spare, first, last = self.levels[level]
        apart = (first[a] != last[a]) | (first[b] != last[b]) | (first[a] != first[b])
        sizes = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        keep = np.flatnonzero(apart & sizes)
        a, b = a[keep], b[keep]
        room = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(spare[a], spare[b])
        most = np.minimum(room, np.minimum(high[a], high[b]))
        return keep[(100 + percent) * most >= percent * (low[a] + low[b])]

    def pairs(self, percent: int, block: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaf pairs that no bound excludes, in blocks, depth first, so that memory stays bounded."""
        roots = np.arange(len(self.levels[-1][1]))
        todo = [(len(self.levels) - 1, roots, roots)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > block:
                todo += [(level, a[:block], b[:block]), (level, a[block:], b[block:])]
                continue
            keep = self.open(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level == 0:
                yield a[a != b], b[a != b]
            elif len(a):
                todo.append((level - 1, *self.children(level, a, b)))

    def children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of each ``a`` and a child of its ``b``, in one array; a node meets itself and later ones."""
        at = self.below[level - 1]
        wide = at[b + 1] - at[b]
        count = (at[a + 1] - at[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        left, right = at[a][pair] + place // wide[pair], at[b][pair] + place % wide[pair]
        once = left <= right
        return left[once], right[once]


def traverse(leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that the trees leave over. ``leaves``: tree, node, size, bitmap, part.

    ``part`` numbers what is connected already. A task reads its trees in order and keeps
    no more than one tree and one Arrow batch; ``spread`` bounds the leaves of a tree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            tree = table["tree"].to_numpy()
            cut = int(np.searchsorted(tree, tree[-1])) if len(tree) else 0
            held = table.slice(cut)
            yield from search(table.slice(0, cut))
        if held is not None:
            yield from search(held)

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows < 2:
            return
        table = table.combine_chunks()
        bitmap = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        forest = Forest(table["tree"].to_numpy(), table["size"].to_numpy(), bitmap, table["part"].to_numpy())
        nodes = table["node"].to_numpy()
        for a, b in forest.pairs(percent):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return leaves.mapInArrow(run, "a long, b long")


def spread(met: DataFrame) -> DataFrame:
    """Leaves of the groups that hold unconnected documents, with groups too large for a tree divided.

    A group's largest connected part needs no pairs within itself: its leaves are dealt
    over trees, each once, and the group's other leaves go to all of these. If the
    others alone are too many, they are dealt too, and meet two by two.
    """
    parts = met.groupBy("group", "part").count()
    held = parts.groupBy("group").agg(
        F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("all"), F.count("*").alias("parts")
    )
    held = held.where("parts > 1").select(
        "group",
        F.col("main.part").alias("main"),
        F.ceil(F.col("main.count") / LEAVES).cast("int").alias("wide"),
        F.greatest(F.ceil((F.col("all") - F.col("main.count")) / LEAVES), F.lit(1)).cast("int").alias("deep"),
    )
    lot = F.xxhash64("node")
    main = F.col("part") == F.col("main")
    mine = F.when(main, F.pmod(lot, F.col("wide"))).otherwise(F.pmod(lot, F.col("deep"))).cast("int")
    across = F.when(main, F.expr("transform(sequence(0, deep - 1), d -> struct(mine as x, d as y))")).otherwise(
        F.expr("transform(sequence(0, wide - 1), w -> struct(w as x, mine as y))")
    )
    among = F.when(~main & (F.col("deep") > 1), F.expr(
        "transform(sequence(0, deep - 1), d -> struct(-1 - least(mine, d) as x, greatest(mine, d) as y))"
    )).otherwise(F.expr("cast(array() as array<struct<x: int, y: int>>)"))
    dealt = met.join(held, "group").withColumn("mine", mine).withColumn("cell", F.explode(F.concat(across, among)))
    return dealt.select(F.xxhash64("group", "cell").alias("tree"), "node", "part")


def near_duplicates(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of Jaccard similarity ``percent`` / 100 or more.

    Words are what white space separates, A-Z in lower case. Returns for each row of
    ``documents`` (columns ``doc_id`` and ``text``; others are ignored) ``row`` (its id and
    text hash), ``n_shingles`` and ``component`` (the ``row`` with the smallest id that
    links reach). Rows without words link with nothing; repeated rows share a component;
    null ids come after all others.
    """
    documents = documents.select("doc_id", "text")
    groups = groups_needed(percent)
    keyed = documents.select(row_key().alias("row"), "text")
    sketches = stage(
        spark,
        map_texts(
            keyed,
            lambda part: sketch(part.column("text"), words, groups),
            ["row"],
            "size long, identity struct<x: long, y: long>, bitmap binary, groups array<long>",
        ),
        "sketches",
    )
    one = F.min(F.struct("row", "size", "bitmap", "groups")).alias("one")
    nodes = sketches.where("size > 0").groupBy("identity").agg(one).select("identity", "one.*")
    # Numbers are shorter than rows, and every node is sent once for each of its groups. They ascend with the
    # rows, so that all groups choose their pivots in the same order: by the smallest id.
    nodes = stage(spark, nodes.orderBy("row").withColumn("node", F.monotonically_increasing_id()), "nodes")

    met = nodes.select("node", F.explode("groups").alias("group"))
    pivots = met.groupBy("group").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = stage(spark, met.join(pivots, "group"), "groups")
    # Only the texts of documents that meet others are needed; they are looked up once.
    texts = met.select("node").distinct().join(nodes.select("node", "row"), "node")
    texts = stage(spark, texts.join(keyed, "row").dropDuplicates(["row"]), "texts")
    tries = met.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    links = stage(spark, compare(tries.distinct(), texts, words, percent), "links")

    # Any grouping of connected nodes will do to skip pairs: here, each node's smallest pivot.
    parts = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("part"))
    known = met.join(parts, "node", "left").select("node", "group", F.coalesce("part", "node").alias("part"))
    leaves = spread(known).join(nodes.select("node", "size", "bitmap"), "node")
    leaves = leaves.repartition("tree").sortWithinPartitions("tree", "part", "size")
    rest = traverse(leaves.select("tree", "node", "size", "bitmap", "part"), percent)
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.union(compare(rest, texts, words, percent))

    centers = connected(spark, links.select(F.col("row_a").alias("a"), F.col("row_b").alias("b")))
    named = nodes.join(centers, nodes["row"] == centers["node"], "left").select(
        "identity", F.coalesce("center", "row").alias("component")
    )
    return sketches.join(named, "identity", "left").select(
        "row", F.col("size").alias("n_shingles"), F.coalesce("component", "row").alias("component")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of 4-word shingles, and the smallest id among its near duplicates.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``. Documents link from a Jaccard
    similarity of 0.85.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicates(spark, documents, words=4, percent=85)
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_shingles", F.col("component.doc_id").alias("component_id")
    )

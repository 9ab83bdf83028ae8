"""A hash tree over a dataset, from which any row can be proved to belong to it.

Every row is a leaf. The leaves of a source, in order, form a tree in which three neighbours at a time are hashed
into the node above, and the sources' roots form one more such tree. A row's proof holds the siblings on its way up:
hashed together with the row, level by level, they give the root again only if the row is unchanged.

The tree is as large as its leaves, so only every ``HEIGHT``-th level is stored. A proof needs the levels between: for
each aligned subtree they are computed again from its stored lowest nodes, hand out the siblings, and are dropped. Such a
subtree has at most ``FAN ** HEIGHT`` leaves, so a source that holds most rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.functions.ordering import broadcast_if_small, number_rows
from tracekit.functions.timeaxis import int_div
from tracekit.llm.rows import stage

FAN = 3
HEIGHT = 6
PATH = "array<struct<left: string, right: string>>"
# Sources known to every task; more of them join by shuffle.
MAX_BROADCAST_SOURCES = 200_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: str | Column) -> Column:
    """Hash of a row: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels(nodes: list[str], total: int, height: int) -> Iterator[list[str]]:
    """The nodes of an aligned subtree, level by level. ``total``: nodes of the whole tree on the lowest level."""
    yield nodes
    for _ in range(height):
        if total == 1:
            break
        runs = ("".join(nodes[k : k + FAN]) for k in range(0, len(nodes), FAN))
        nodes, total = [sha256(run.encode()).hexdigest() for run in runs], -(-total // FAN)
        yield nodes


def total_above(total: int, height: int) -> int:
    """Nodes of a tree ``height`` levels above a level of ``total`` nodes."""
    for _ in range(height):
        total = -(-total // FAN)
    return total


def climb(nodes: DataFrame, height: int) -> DataFrame:
    """The tops of all aligned subtrees. ``nodes``: tree, place (from 0), total, node."""

    def top(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table["total"][0].as_py()
        *_, (node,) = levels(table["node"].to_pylist(), total, height)
        row = {"tree": key[0].as_py(), "place": key[1].as_py(), "total": total_above(total, height), "node": node}
        return pa.Table.from_pylist([row])

    blocks = nodes.select("tree", "place", "total", "node").groupBy("tree", int_div("place", FAN**height).alias("block"))
    return blocks.applyInArrow(top, "tree long, place long, total long, node string")


def descend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with ``path``, their siblings up to the root, and ``top``, both taken over from the node above.

    ``above`` holds tree, place, path and top for the top of every aligned subtree.
    """
    above = above.select("tree", F.col("place").alias("block"), "path", "top")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, path {PATH}, top string"

    def hand_out(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.drop(["block"]).sort_by("place")
        rest = upper["path"][0].as_py()
        *below, _ = levels(table["node"].to_pylist(), table["total"][0].as_py(), height)
        paths = []
        for k in range(table.num_rows):
            path = []
            for nodes in below:
                first, own = k - k % FAN, k % FAN
                run = nodes[first : first + FAN]
                path.append({"left": "".join(run[:own]), "right": "".join(run[own + 1 :])})
                k //= FAN
            paths.append(path + rest)
        table = table.append_column("path", pa.array(paths, upper.schema.field("path").type))
        return table.append_column("top", pc.take(upper["top"], pa.array([0] * table.num_rows)))

    mine = nodes.withColumn("block", int_div("place", FAN**height)).groupBy("tree", "block")
    return mine.cogroup(above.groupBy("tree", "block")).applyInArrow(hand_out, schema)


def grow(spark: SparkSession, nodes: DataFrame, height: int) -> list[DataFrame]:
    """The stored levels of all trees, from their leaves to their roots."""
    stored = [nodes]
    highest = nodes.agg(F.max("total")).first()[0] or 1
    while highest > 1:
        stored.append(stage(spark, climb(stored[-1], height), "nodes"))
        highest = total_above(highest, height)
    return stored


def prove(stored: list[DataFrame], path: DataFrame, height: int) -> DataFrame:
    """The leaves with their paths. ``path`` holds what follows above each tree's root."""
    for nodes in reversed(stored[:-1]):
        path = descend(nodes, path, height)
    return path


def proved_rows(
    spark: SparkSession, rows: DataFrame, fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = ("doc_id",), height: int = HEIGHT
) -> DataFrame:
    """Columns ``keep`` of every row with ``leaf``, ``subroot``, ``root`` and ``path``.

    A leaf is the hash of ``fields``. Trees are formed per ``source``, in the order of ``doc_id``; null sources and ids
    come first, and rows with equal ids follow in the order of their leaves, so the root does not depend on how
    the table is stored. ``path`` lists, from the leaf up, the hashes to the left and to the right of the way, joined. A
    single row is its own root and has an empty path; an empty table gives no rows; null or very long fields need no
    special care, as only hashes leave the first pass.
    """
    leaves = rows.select(F.struct(*keep).alias("row"), "source", "doc_id", leaf(*fields).alias("node"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("node")]
    placed = number_rows(stage(spark, leaves, "leaves"), order, "position", materialize_input=False)
    placed = stage(spark, placed.drop("doc_id"), "placed")
    sources = placed.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("total"))
    sources = broadcast_if_small(sources.withColumnRenamed("source", "name"), MAX_BROADCAST_SOURCES)
    nodes = placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "total", "node", "row"
    )
    trees = grow(spark, nodes, height)

    subroots = trees[-1].select("tree", "node")
    count = subroots.count()
    ranked = number_rows(subroots, [F.col("tree")], "position").select(
        F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(count).cast("long").alias("total"),
        "node", F.col("tree").alias("source_tree"),
    )
    forest = grow(spark, ranked, height)
    empty = F.expr(f"cast(array() as {PATH})").alias("path")
    tops = prove(forest, forest[-1].select("*", empty, F.col("node").alias("top")), height)
    above = tops.select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.concat("node", "top").alias("top")
    )
    if len(trees) == 1:
        # Every source has one row, which is its own root.
        proved = nodes.join(above.drop("place"), "tree")
    else:
        proved = prove(trees, above, height)
    return proved.select(
        "row.*", F.col("node").alias("leaf"), F.substr("top", F.lit(1), F.lit(64)).alias("subroot"),
        F.substr("top", F.lit(65)).alias("root"), "path",
    )


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, tried on a copy that lost the line breaks of every document with an even id checksum.

    Columns: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the siblings), ``folded_root`` (from the
    tried copy's leaf) and ``verified`` (whether that is the root). Documents without line breaks verify either way.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(*FIELDS)
    text = F.replace("text", F.lit("\n"), F.lit(""))
    touched = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    tried = F.when(touched & F.col("text").contains("\n"), leaf(*FIELDS[:-1], text))
    proved = proved_rows(spark, documents.withColumn("tried", tried), keep=("doc_id", "tried"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    found = proved.withColumn("folded_root", folded(F.coalesce("tried", "leaf"), "path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

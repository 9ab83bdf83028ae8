"""Connected components of a graph held in a table, by alternating star operations.

Nothing about the graph reaches the driver but a count and a checksum. Every
round is written to the shared work folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm.rows import stage


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``center`` (the smallest node that it reaches) of all linked nodes but the centers.

    ``links`` has columns ``a`` and ``b`` of one orderable type; links may
    repeat, run either way or join a node to itself.
    """
    links = stage(spark, turned(links), "links")
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        links = stage(spark, small_star(large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("center"))


def turned(links: DataFrame) -> DataFrame:
    """Each link once, its larger node in ``a``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one (or itself)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return turned(moved.union(least))


def fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.select(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
    return row[0], row[1]

"""Stored series as sorted region files of a wide-column store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import broadcast_if_small
from ..operators.overlap import written_once

# One row of cuts per table: far below a megabyte of them is sent to every task.
MAX_BROADCAST_TABLES = 10_000


def series_cells(points: DataFrame) -> DataFrame:
    """One cell per series and tick from 0 on that has a finite value; of several values the greatest."""
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    cells = points.where((F.col("tick") >= 0) & finite).groupBy("series_id", "tick").agg(F.max("value").alias("value"))
    return cells.select(
        F.col("series_id").cast("string").alias("table_name"),
        F.col("tick").alias("row_key"),
        F.col("value").cast("string").alias("value"),
    )


def with_regions(cells: DataFrame, regions: int) -> DataFrame:
    """Add ``region``, from 1: ranges of row keys that hold about equally many of their table's cells.

    The cuts are quantiles from partial aggregates, exact to a fiftieth of a region, so no
    table is sorted to find them.
    """
    shares = [k / regions for k in range(1, regions)]
    if not shares:
        return cells.withColumn("region", F.lit(1).cast("bigint"))
    cuts = cells.groupBy("table_name").agg(
        F.array_distinct(F.percentile_approx("row_key", shares, 100 * regions)).alias("cuts")
    )
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("row_key")))
    joined = cells.join(broadcast_if_small(cuts, MAX_BROADCAST_TABLES), "table_name")
    return joined.withColumn("region", (below + 1).cast("bigint")).drop("cuts")


def write_region_files(points: DataFrame, path: str, family: str, qualifier: str, regions: int = 6) -> None:
    """Write the cells of ``points`` at ``path``, one file per table and region, in row-key order.

    Files lie in one folder per table, which a rerun replaces as a whole. They have the
    columns of ``wide_cells``, so the cell window jobs read them as they are.
    """
    cells = with_regions(written_once(series_cells(points)), regions)
    tasks = max(regions, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Regions of one table go to different tasks, each of which writes one file per table.
    task = F.pmod(F.xxhash64("table_name") % tasks + F.col("region"), F.lit(tasks)).cast("int")
    cells.select(
        F.col("table_name").alias("store_table"),
        "table_name",
        "row_key",
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.current_timestamp().alias("version"),
        "value",
        "region",
    ).repartitionById(tasks, task).sortWithinPartitions("store_table", "row_key").write.partitionBy(
        "store_table"
    ).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)

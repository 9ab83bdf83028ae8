"""Series sources: stored points on an integer time axis, and wide-column cells.

A wide-column table stores versioned cells ``(table_name, row_key, family,
qualifier, version, value)``; a read sees the newest version of each cell. The
newest version is taken with ``max(struct(version, value))``, a partial
aggregate, so cells are resolved without sorting whole rows or tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decimal_or_null

CELL = ["table_name", "row_key", "family", "qualifier"]


# The stored layout of a series point; text files hold "tick,value" per line.
SERIES_SCHEMA = "series_id bigint, tick bigint, value double"
TEXT_SERIES_SCHEMA = "tick bigint, value double"


def read_series(spark: SparkSession, path: str, extent: int, fmt: str = "parquet") -> DataFrame:
    """Read stored series points up to ``extent`` with a fixed schema.

    ``fmt='parquet'`` reads ``series_id, tick, value``; ``fmt='csv'`` reads
    headerless ``tick,value`` lines, one series per folder, with the file
    path as the series name. The tick range reaches the scan as a filter.
    """
    if fmt == "parquet":
        points = spark.read.schema(SERIES_SCHEMA).parquet(path)
    elif fmt == "csv":
        points = (
            spark.read.schema(TEXT_SERIES_SCHEMA)
            .option("mode", "FAILFAST")
            .csv(path)
            .withColumn("series", F.col("_metadata.file_path"))
        )
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return scan_series(points, extent)


def scan_series(points: DataFrame, extent: int, tick: str = "tick") -> DataFrame:
    """Points with ``0 <= tick < extent``; the range filter reaches the Parquet scan."""
    return points.where((F.col(tick) >= 0) & (F.col(tick) < extent))


def latest_cell_versions(cells: DataFrame) -> DataFrame:
    """One row per cell holding its newest version; values are copied unchanged."""
    newest = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("__v"))
    return newest.select(
        *CELL, F.col("__v.version").alias("version"), F.col("__v.value").alias("value")
    )


def scan_cell_column(
    cells: DataFrame,
    family: str,
    qualifier: str,
    extent: int | None = None,
) -> DataFrame:
    """One column of a wide-column table as a series ``(table_name, tick, raw, value)``.

    Only cells of the exact family and qualifier count, with ``0 <= row_key <
    extent`` when an extent is given. Per table and row key the newest version
    wins; ``value`` is its text with surrounding white space removed, read as
    a decimal number, or null.
    """
    cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    if extent is not None:
        cond = cond & (F.col("row_key") >= 0) & (F.col("row_key") < extent)
    newest = (
        cells.where(cond)
        .groupBy("table_name", "row_key")
        .agg(F.max(F.struct("version", "value")).alias("__v"))
    )
    return newest.select(
        "table_name",
        F.col("row_key").alias("tick"),
        F.col("__v.value").alias("raw"),
        decimal_or_null(F.col("__v.value")).alias("value"),
    )

"""Window jobs over stored series and wide-column cells.

The default parameters are those of the benchmark launchers: an extent
``E = 500000`` ticks, tumbling windows of ``ceil(E / 5)`` and sliding windows
of the same size stepping by half of it, rounded up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import broadcast_if_small
from ..operators import windows
from ..session import work_dir
from ..sinks.cells import write_region_files
from ..sinks.text import write_stamped_result as write_stamped
from ..sources import series as series_source
from . import tables

EXTENT = 500_000
SIZE = math.ceil(EXTENT / 5)
STEP = math.ceil(SIZE / 2)

# The column the cell jobs read, and the category column counted by value.
DATA_FAMILY, DATA_QUALIFIER = "random", "data"
KIND_FAMILY, KIND_QUALIFIER = "random", "kind"


def points(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.SERIES_POINTS).select("series_id", "tick", "value")


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.WIDE_CELLS)


def data_column(spark: SparkSession, folder: str, extent: int | None = EXTENT) -> DataFrame:
    return series_source.scan_cell_column(cells(spark, folder), DATA_FAMILY, DATA_QUALIFIER, extent)


# --- series ------------------------------------------------------------------


def scan_series(spark: SparkSession, folder: str, extent: int = EXTENT) -> DataFrame:
    return series_source.scan_series(points(spark, folder), extent)


def tumbling_average(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_average(scan_series(spark, folder), EXTENT, SIZE)


def sliding_average(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_average(scan_series(spark, folder), EXTENT, SIZE, STEP)


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_count(scan_series(spark, folder), EXTENT, SIZE, STEP)


def approx_window_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_quantiles(scan_series(spark, folder), EXTENT, SIZE)


def write_stamped_result(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Write the tumbling averages under a time-stamped folder and read them back."""
    prefix = prefix or work_dir(spark, "tumbling-average") + "/result-"
    path = write_stamped(tumbling_average(spark, folder), prefix)
    return spark.read.parquet(path)


def tumbling_average_series_job(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Whole series job: bounded read, tumbling averages, stamped write, read back."""
    prefix = prefix or work_dir(spark, "series-average") + "/average-"
    series = series_source.read_series(spark, tables.table_path(folder, tables.SERIES_POINTS), EXTENT)
    return spark.read.parquet(write_stamped(windows.tumbling_average(series, EXTENT, SIZE), prefix))


# --- wide-column cells -------------------------------------------------------


def latest_cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    return series_source.latest_cell_versions(cells(spark, folder))


def scan_cell_column(spark: SparkSession, folder: str) -> DataFrame:
    return data_column(spark, folder)


def tumbling_average_cells(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_average(data_column(spark, folder), EXTENT, SIZE, keys=("table_name",))


def sliding_average_cells_job(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Whole cell job: newest versions of one column, sliding averages, stamped write."""
    prefix = prefix or work_dir(spark, "cell-average") + "/average-"
    result = windows.sliding_average(data_column(spark, folder), EXTENT, SIZE, STEP, keys=("table_name",))
    return spark.read.parquet(write_stamped(result, prefix))


def sliding_count_cells_job(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Whole cell job: row keys holding the column per sliding window, stamped write."""
    prefix = prefix or work_dir(spark, "cell-count") + "/count-"
    result = windows.sliding_count(data_column(spark, folder), EXTENT, SIZE, STEP, keys=("table_name",))
    return spark.read.parquet(write_stamped(result, prefix))


def sliding_count_by_value(spark: SparkSession, folder: str) -> DataFrame:
    kinds = series_source.scan_cell_column(cells(spark, folder), KIND_FAMILY, KIND_QUALIFIER, EXTENT)
    counted = windows.sliding_count(
        kinds.select("table_name", "tick", F.col("raw").alias("value")),
        EXTENT,
        SIZE,
        STEP,
        keys=("table_name", "value"),
    )
    return counted.select("table_name", "window_start", "window_end", "value", "n")


# Each data set is averaged over fifths of its own length.
WINDOWS_PER_DATASET = 5
# Lengths of this many data sets are known to every task; more join by shuffle.
MAX_BROADCAST_DATASETS = 500_000


def average_stored_datasets(
    spark: SparkSession,
    folder: str,
    extent: int | None = None,
    size: int | None = None,
    step: int | None = None,
    family: str = DATA_FAMILY,
    qualifier: str = DATA_QUALIFIER,
    prefix: str | None = None,
) -> DataFrame:
    """Average every stored series and cell table over windows that fit its length.

    By default a window is a fifth of the data set's ticks, and windows of cell
    tables overlap by half. ``extent``, ``size`` and ``step`` then hold for all
    data sets if given. The result is written under ``prefix`` with a time
    stamp and read back: source, dataset, size, window_start, n, avg_value.
    """
    stored = cells(spark, folder)
    files = points(spark, folder).select(
        F.lit("file").alias("source"), F.col("series_id").cast("string").alias("dataset"), "tick", "value"
    )
    columns = series_source.scan_cell_column(stored, family, qualifier).select(
        F.lit("cells").alias("source"), F.col("table_name").alias("dataset"), "tick", "value"
    )
    # A column's length needs its row keys only, not the newest value of each.
    keys = stored.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        F.lit("cells").alias("source"), F.col("table_name").alias("dataset"), F.col("row_key").alias("tick")
    )
    ticks = files.select("source", "dataset", "tick").unionByName(keys).where("tick >= 0")
    lengths = ticks.groupBy("source", "dataset").agg((F.max("tick") + 1).alias("length"))
    own_size = F.expr(f"(length + {WINDOWS_PER_DATASET - 1}) div {WINDOWS_PER_DATASET}")
    lengths = lengths.withColumn("size", F.lit(size).cast("bigint") if size else own_size)
    own_step = F.when(F.col("source") == "file", F.col("size")).otherwise(F.expr("(size + 1) div 2"))
    lengths = lengths.withColumn("step", F.lit(step).cast("bigint") if step else own_step).drop("length")
    sized = files.unionByName(columns).join(
        broadcast_if_small(lengths, MAX_BROADCAST_DATASETS), ["source", "dataset"]
    )
    result = windows.window_stats(sized, ["source", "dataset", "size", "step"], extent, "size", "step")
    result = result.select("source", "dataset", "size", "window_start", "n", "avg_value")
    prefix = prefix or work_dir(spark, "dataset-averages") + "/average-"
    return spark.read.parquet(write_stamped(result, prefix))


def cell_average_default(spark: SparkSession, folder: str) -> DataFrame:
    """The launcher with no arguments: the data column's mean per table over all row keys.

    With no extent, size or step given, the whole non-negative time axis is
    one window, so each table gives one row: its first and last tick, the row
    keys holding the column and the mean of their numeric values.
    """
    col = data_column(spark, folder, extent=None).where(F.col("tick") >= 0)
    return col.groupBy("table_name").agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("avg_value"),
    )


# --- from series to cells ----------------------------------------------------


def bulk_load_series_cells(
    spark: SparkSession, folder: str, out_dir: str | None = None, regions: int = 6
) -> DataFrame:
    """Write stored series as region files, the cells that the cell window jobs read, and read them back.

    The cells lie at ``out_dir``/wide_cells.parquet, so every cell job runs on ``out_dir`` as its folder.
    """
    out_dir = out_dir or work_dir(spark, "region-files")
    path = tables.table_path(out_dir, tables.WIDE_CELLS)
    write_region_files(points(spark, folder), path, DATA_FAMILY, DATA_QUALIFIER, regions)
    return cells(spark, out_dir).select("table_name", "row_key", "region", F.col("value").cast("double").alias("value"))

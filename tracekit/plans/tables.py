"""Loading the tables a folder holds, one Parquet table per name.

The two trace logs may be there as line tables or as stored logs, split by day;
a stored log is preferred, and every trace job works from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists
from ..sources.lines import read_line_table
from ..sources.stored import read_stored, stored_lines

TASK_EVENT_LINES = "task_event_lines"
USAGE_SAMPLE_LINES = "usage_sample_lines"
EXPORT_LISTING = "export_listing"
JOB_EXCLUSIONS = "job_exclusions"
SERIES_POINTS = "series_points"
WIDE_CELLS = "wide_cells"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored_log(spark: SparkSession, folder: str, log: str) -> DataFrame | None:
    """The stored log ``task_events`` or ``task_usage`` of a folder, if it has one."""
    path = f"{folder.rstrip('/')}/{log}"
    return read_stored(spark, path, log) if path_exists(spark, path) else None


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    if stored := stored_log(spark, folder, "task_events"):
        return stored_lines(stored, "task_events")
    return read_line_table(spark, table_path(folder, TASK_EVENT_LINES))


def usage_lines(spark: SparkSession, folder: str) -> DataFrame:
    if stored := stored_log(spark, folder, "task_usage"):
        return stored_lines(stored, "task_usage")
    return read_line_table(spark, table_path(folder, USAGE_SAMPLE_LINES))

"""Loading the raw trace logs from text files into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strict_long
from ..sources.lines import read_named_lines
from ..sources.stored import LOGS, store_log, stored_rows
from . import tables


def load_trace_logs(spark: SparkSession, text_dir: str, folder: str) -> DataFrame:
    """Store both text logs under ``folder``, split by day; returns what each day holds.

    ``text_dir`` has the folders ``task_events`` and ``task_usage`` with one folder
    ``source=<log file>`` per file. Lines that fail a check are stored aside with
    the reason. Loading again gives the same tables. Every trace job then runs
    on ``folder``. Columns: log, day, n_lines, n_files, n_tasks.
    """
    days = []
    for log in LOGS:
        store_log(read_named_lines(spark, f"{text_dir}/{log}"), f"{folder}/{log}", log)
        days.append(days_of(stored_rows(tables.stored_log(spark, folder, log)), log))
    return days[0].unionByName(days[1])


def days_of(rows: DataFrame, log: str) -> DataFrame:
    """Lines, files and tasks per day, counted in one read of the rows."""
    task = F.struct(strict_long("job_id").alias("job"), strict_long("task_index").alias("task"))
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct("file_name")).alias("n_files"),
        F.count_distinct(task).alias("n_tasks"),
    )
    return counts.select(F.lit(log).alias("log"), "day", "n_lines", "n_files", "n_tasks")

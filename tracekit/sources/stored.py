"""Trace logs as stored tables: validated once, split into fields and by day.

A stored log is one folder. Usable lines lie in ``kind=stored/day=<day>`` with
every field as written; the others lie beside them in ``kind=rejected`` with
their text and the first check that they fail. Both come from one pass over the
text. A day's folder is replaced as a whole when the log is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import field, join_fields, strict_long, with_split_fields
from ..functions.timeaxis import floor_div
from ..schemas import TASK_EVENT_FIELDS, TASK_USAGE_FIELDS
from .trace import event_line_reason, usage_line_reason

DAY_MICROS = 86_400_000_000
# Per log: its fields, the first of which is the time it is stored by, and its check.
LOGS = {
    "task_events": (TASK_EVENT_FIELDS, event_line_reason),
    "task_usage": (TASK_USAGE_FIELDS, usage_line_reason),
}


def store_log(lines: DataFrame, path: str, log: str) -> None:
    """Write the lines of a log as a stored table at ``path``.

    Log files are cut by time, so a writing task meets few days and nothing is
    shuffled.
    """
    names, check = LOGS[log]
    fields = F.col("__fields")
    checked = with_split_fields(lines, "line", "__fields").withColumn("reason", check(fields))
    usable = F.col("reason").isNull()
    checked.select(
        "file_name",
        "line_no",
        *[F.when(usable, field(fields, k)).alias(name) for k, name in enumerate(names)],
        F.when(~usable, F.col("line")).alias("line"),
        "reason",
        F.when(usable, F.lit("stored")).otherwise(F.lit("rejected")).alias("kind"),
        F.when(usable, floor_div(strict_long(field(fields, 0)), DAY_MICROS)).alias("day"),
    ).write.partitionBy("kind", "day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, log: str) -> DataFrame:
    """A stored log's rows, rejected lines included: see ``kind`` and ``reason``."""
    names = [*LOGS[log][0], "line", "reason", "kind"]
    schema = ", ".join(["file_name string", "line_no bigint", *(f"{n} string" for n in names), "day bigint"])
    return spark.read.schema(schema).parquet(path)


def stored_rows(stored: DataFrame) -> DataFrame:
    """The usable lines only; whole folders of others are not read."""
    return stored.where(F.col("kind") == "stored")


def stored_lines(stored: DataFrame, log: str) -> DataFrame:
    """All lines of a stored log as they were in the text."""
    line = F.coalesce(F.col("line"), join_fields(LOGS[log][0]))
    return stored.select("file_name", "line_no", line.alias("line"))

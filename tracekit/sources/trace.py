"""Typed scans of the raw trace logs, and the lines they set aside.

Each line is split once into an array column; validation and projection read
that array, so the split is not repeated per field. Invalid lines are left out
of the scans and listed, with the first failing check, by the quarantine
functions, so a job can write both beside each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import field, is_long, strict_long, with_split_fields
from ..schemas import MAX_TIME_CHARS, RUN_FIELDS, TASK_EVENT_FIELDS, TASK_USAGE_FIELDS

_F = "__fields"

# Reasons a task-event line is unusable, in the order they are checked.
EVENT_REASONS = ["field_count", "oversized_time", "empty_task_index", "bad_number"]
# Reasons a usage line is unusable, in the order they are checked.
USAGE_REASONS = ["field_count", "bad_number"]


def event_line_reason(fields: Column) -> Column:
    """First failing check of a split task-event line, or null when it is usable."""
    return (
        F.when(F.size(fields) != len(TASK_EVENT_FIELDS), F.lit("field_count"))
        .when(F.length(field(fields, 0)) > MAX_TIME_CHARS, F.lit("oversized_time"))
        .when(field(fields, 3) == "", F.lit("empty_task_index"))
        .when(
            ~(is_long(field(fields, 0)) & is_long(field(fields, 2)) & is_long(field(fields, 3))),
            F.lit("bad_number"),
        )
    )


def usage_line_reason(fields: Column) -> Column:
    """First failing check of a split usage line, or null when it is usable."""
    keys_ok = is_long(field(fields, 0))
    for i in (1, 2, 3):
        keys_ok = keys_ok & is_long(field(fields, i))
    return F.when(F.size(fields) != len(TASK_USAGE_FIELDS), F.lit("field_count")).when(
        ~keys_ok, F.lit("bad_number")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_split_fields(lines, "line", _F)


def _apply_policy(df: DataFrame, reason: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.where(reason.isNull())
    if on_error == "fail":
        return df.where(
            F.when(
                reason.isNull(), F.lit(True)
            ).otherwise(F.raise_error(F.concat(F.lit(f"invalid {what} line ("), reason, F.lit(")"))))
        )
    raise ValueError("on_error must be 'drop' or 'fail'")


def scan_task_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines with exactly 13 fields as ``file_name, line_no`` plus 13 text columns.

    Fields are kept exactly as written: empty fields are empty strings and no
    white space is trimmed. Nothing is converted, sorted or deduplicated.
    """
    df = _with_fields(lines)
    bad = F.when(F.size(_F) != len(TASK_EVENT_FIELDS), F.lit("field_count"))
    df = _apply_policy(df, bad, on_error, "task-event")
    return df.select(
        "file_name",
        "line_no",
        *[field(F.col(_F), i).alias(name) for i, name in enumerate(TASK_EVENT_FIELDS)],
    )


def scan_task_usage(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid usage lines: period and task keys as bigint, machine and metrics as text."""
    df = _with_fields(lines)
    df = _apply_policy(df, usage_line_reason(F.col(_F)), on_error, "usage")
    cols = []
    for i, name in enumerate(TASK_USAGE_FIELDS):
        value = field(F.col(_F), i)
        cols.append((strict_long(value) if i < 4 else value).alias(name))
    return df.select("file_name", "line_no", *cols)


def typed_usage(fields: DataFrame) -> DataFrame:
    """Usable usage lines, held as text fields, with period and task keys as bigint."""
    numbers = [strict_long(c).alias(c) for c in TASK_USAGE_FIELDS[:4]]
    return fields.select("file_name", "line_no", *numbers, *TASK_USAGE_FIELDS[4:])


def valid_event_fields(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Usable task-event lines with the split fields in column ``__fields``."""
    df = _with_fields(lines)
    return _apply_policy(df, event_line_reason(F.col(_F)), on_error, "task-event")


def quarantine_event_lines(lines: DataFrame) -> DataFrame:
    """Every unusable task-event line with the first check it fails."""
    df = _with_fields(lines).withColumn("reason", event_line_reason(F.col(_F)))
    return df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def quarantine_usage_lines(lines: DataFrame) -> DataFrame:
    """Every unusable usage line with its reason; metric text is never checked."""
    df = _with_fields(lines).withColumn("reason", usage_line_reason(F.col(_F)))
    return df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def line_reasons(lines: DataFrame, log: str) -> DataFrame:
    """``(log, file_name, reason)`` for every line; usable lines get reason ``ok``."""
    fields = F.col(_F)
    reason = event_line_reason(fields) if log == "task_events" else usage_line_reason(fields)
    return _with_fields(lines).select(
        F.lit(log).alias("log"), "file_name", F.coalesce(reason, F.lit("ok")).alias("reason")
    )


def scan_run_intervals(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse run text ``(job,start,end,job,task,...)`` back into the 12 run columns.

    The first and last characters are removed and the rest split on every
    comma; position 0 is ignored. Lines without 13 fields or with bad numbers
    in positions 1-4 are dropped, or fail the job with ``on_error='fail'``.
    """
    inner = F.expr("substr(line, 2, length(line) - 2)")
    df = with_split_fields(lines, inner, _F)
    keys_ok = F.lit(True)
    for i in (1, 2, 3, 4):
        keys_ok = keys_ok & is_long(field(F.col(_F), i))
    reason = F.when(
        (F.size(_F) != len(RUN_FIELDS) + 1) | ~F.col("line").startswith("(")
        | ~F.col("line").endswith(")"),
        F.lit("field_count"),
    ).when(~keys_ok, F.lit("bad_number"))
    df = _apply_policy(df, reason, on_error, "run")
    cols = []
    for i, name in enumerate(RUN_FIELDS, start=1):
        value = field(F.col(_F), i)
        cols.append((strict_long(value) if i <= 4 else value).alias(name))
    keep = [c for c in lines.columns if c not in ("line",)]
    return df.select(*keep, *cols)

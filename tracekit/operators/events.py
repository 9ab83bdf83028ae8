"""Task-event cleaning and per-task sequencing.

A task is ``(job_id, task_index)``. Per-task steps key on that pair, so one
very large job still spreads over many tasks and executors; sequencing also
cuts each task's events into time slices, so a single very large task does
too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import field, strict_long
from ..functions.timeaxis import floor_div
from ..schemas import MAX_TIME_CHARS, SCHEDULE
from ..sources.trace import valid_event_fields

TASK = ["job_id", "task_index"]
# Order of events inside a task: time, then file order for ties.
TASK_ORDER = ["event_time", "file_name", "line_no"]

PROJECTED_EVENT_COLUMNS = [
    "file_name",
    "line_no",
    "event_time",
    "job_id",
    "task_index",
    "machine_id",
    "event_type",
    "scheduling_class",
    "priority",
    "cpu_request",
    "memory_request",
    "disk_request",
    "different_machines",
]


def drop_oversized_times(events: DataFrame) -> DataFrame:
    """Keep scanned events whose time text has at most 19 characters.

    The test is on text length only: an empty time, or a 19-digit value above
    the largest long, is kept here and fails later when converted.
    """
    return events.where(F.length("event_time") <= MAX_TIME_CHARS)


def require_task_index(events: DataFrame) -> DataFrame:
    """Keep scanned events whose task index is not the empty string (no trimming)."""
    return events.where(F.col("task_index") != "")


def project_task_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Usable event lines as the 11 columns run extraction needs, plus file order.

    missing_info and user_name are dropped; event_time, job_id and task_index
    become bigint; the other fields stay text with empty strings kept.
    """
    f = F.col("__fields")
    df = valid_event_fields(lines, on_error)
    return df.select(
        "file_name",
        "line_no",
        strict_long(field(f, 0)).alias("event_time"),
        strict_long(field(f, 2)).alias("job_id"),
        strict_long(field(f, 3)).alias("task_index"),
        field(f, 4).alias("machine_id"),
        field(f, 5).alias("event_type"),
        field(f, 7).alias("scheduling_class"),
        field(f, 8).alias("priority"),
        field(f, 9).alias("cpu_request"),
        field(f, 10).alias("memory_request"),
        field(f, 11).alias("disk_request"),
        field(f, 12).alias("different_machines"),
    )


def typed_events(fields: DataFrame) -> DataFrame:
    """Usable event lines, held as text fields, as the columns of ``project_task_events``."""
    keys = ("event_time", *TASK)
    return fields.select(*[strict_long(c).alias(c) if c in keys else c for c in PROJECTED_EVENT_COLUMNS])


# Width of the time slices a task's events are sequenced in (one hour).
SEQUENCE_SLICE_MICROS = 3_600_000_000


def sequence_task_events(events: DataFrame, slice_width: int = SEQUENCE_SLICE_MICROS) -> DataFrame:
    """Add ``seq`` (1-based position in the task), ``prev_time`` and ``prev_type``.

    Events are ordered by time, then file name and line number; repeated lines
    are separate events.

    A task's events are not gathered in one place: they are windowed per
    (task, time slice), so a task with a very large share of the events is
    spread over many slices and tasks. One row per non-empty slice (its last
    event and its size) then gives, through a small window over the slices of
    each task, the predecessor of every slice's first event and the slice's
    offset in the task. The events are shuffled once, by (task, slice), and
    the slice summaries are joined back on the same key.
    """
    sliced = events.select("*", floor_div("event_time", slice_width).alias("__slice"))
    in_slice = Window.partitionBy(*TASK, "__slice").orderBy(*TASK_ORDER)
    local = sliced.select(
        "*",
        F.row_number().over(in_slice).alias("__seq"),
        F.lag("event_time").over(in_slice).alias("__prev_time"),
        F.lag("event_type").over(in_slice).alias("__prev_type"),
    )
    # Spark may read the events again for this, as it needs fewer of their columns;
    # jobs that need no positions use ``paired_events``.
    summary = local.groupBy(*TASK, "__slice").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct(*TASK_ORDER, "event_type")).alias("__last"),
    )
    across = Window.partitionBy(*TASK).orderBy("__slice")
    carried = summary.select(
        *TASK,
        "__slice",
        F.coalesce(
            F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.lag("__last.event_time").over(across).alias("__carry_time"),
        F.lag("__last.event_type").over(across).alias("__carry_type"),
    )
    joined = local.join(carried, [*TASK, "__slice"])
    first = F.col("__seq") == 1
    return joined.select(
        *events.columns,
        (F.col("__offset") + F.col("__seq")).cast("bigint").alias("seq"),
        F.when(first, F.col("__carry_time")).otherwise(F.col("__prev_time")).alias("prev_time"),
        F.when(first, F.col("__carry_type")).otherwise(F.col("__prev_type")).alias("prev_type"),
    )


# Width of the slices in which neighbouring events are paired (one day).
PAIR_SLICE_MICROS = 86_400_000_000


def paired_events(
    events: DataFrame, start_types, end_types, slice_width: int = PAIR_SLICE_MICROS
) -> DataFrame:
    """Ending events that directly follow a start of their task, with its time in ``start_time``.

    The log is read once. Events are paired per (task, time slice) first. What
    then moves on is the pairs found and each slice's first and last event;
    the first event's predecessor is the last one of the task's slice before.
    So a task with very many events is spread over its slices, and only two
    events of each meet in one place.
    """
    in_slice = Window.partitionBy(*TASK, "__slice").orderBy(*TASK_ORDER)
    local = events.withColumn("__slice", floor_div("event_time", slice_width)).select(
        "*",
        F.lag("event_time").over(in_slice).alias("__time"),
        F.lag("event_type").over(in_slice).alias("__type"),
        F.lead("event_type").over(in_slice).isNull().alias("__last"),
    )
    ends = F.col("event_type").isin(list(end_types))
    edge = F.col("__type").isNull() | F.col("__last")
    kept = local.where(edge | (ends & F.col("__type").isin(list(start_types))))
    # Edges of a task form one group; a pair within a slice stays with its slice.
    among = Window.partitionBy(*TASK, "__group").orderBy(*TASK_ORDER)
    carried = kept.withColumn("__group", F.when(~edge, F.col("__slice"))).select(
        *events.columns,
        F.when(F.col("__type").isNull(), F.lag("event_time").over(among))
        .otherwise(F.col("__time"))
        .alias("start_time"),
        F.coalesce("__type", F.lag("event_type").over(among)).alias("__type"),
    )
    return carried.where(ends & F.col("__type").isin(list(start_types))).drop("__type")


def tied_task_events(events: DataFrame) -> DataFrame:
    """Groups of two or more events of one task at the same time.

    ``event_types`` lists the group's types in file order. The count and the
    ordered list are built with partial aggregation.
    """
    grouped = events.groupBy(*TASK, "event_time").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sort_array(F.collect_list(F.struct("file_name", "line_no", "event_type"))).alias("__evs"),
    )
    return grouped.where(F.col("n_events") >= 2).select(
        *TASK,
        "event_time",
        "n_events",
        F.transform("__evs", lambda e: e["event_type"]).alias("event_types"),
    )


def unterminated_schedules(events: DataFrame) -> DataFrame:
    """Tasks whose last event (in task order) is a schedule: runs with no end.

    The last event is a ``max`` over an ordered struct, a partial aggregate,
    so no per-task window or sort is needed.
    """
    last = F.max(F.struct(*TASK_ORDER, "event_type", "machine_id"))
    grouped = events.groupBy(*TASK).agg(last.alias("__last"), F.count(F.lit(1)).alias("n_events"))
    return grouped.where(F.col("__last.event_type") == SCHEDULE).select(
        *TASK,
        F.col("__last.event_time").alias("scheduled_at"),
        F.col("__last.machine_id").alias("machine_id"),
        "n_events",
    )

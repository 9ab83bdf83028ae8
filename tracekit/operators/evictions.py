"""Which more important task most likely pushed an evicted one off its machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strict_long
from ..functions.timeaxis import floor_div
from ..schemas import EVICT, SCHEDULE
from .overlap import within_trace, written_once

SLICE_MICROS = 86_400_000_000
EVICTION = ["job_id", "task_index", "machine_id", "evicted_at", "priority"]


def other_task(a: Column, b: Column) -> Column:
    return (a["job_id"] != b["job_id"]) | (a["task_index"] != b["task_index"])


def newest_two(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Turn ``newest`` and ``second`` of each row into the newest of its group so far.

    ``newest`` is a schedule or null, ``second`` an earlier one of another task or null.
    Afterwards they hold the latest schedule up to the row, and the latest of any
    other task than that one's. Whoever asks for the latest schedule of a task
    other than its own finds it among these two.
    """
    so_far = Window.partitionBy(*keys).orderBy(*order)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    until = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("__before", F.last("newest", ignorenulls=True).over(before))
    changed = F.when(other_task(F.col("newest"), F.col("__before")), F.col("__before"))
    seen = seen.withColumn("second", F.when(F.col("newest").isNotNull(), F.coalesce("second", changed)))
    return seen.select(
        *[c for c in rows.columns if c not in ("newest", "second")],
        *[F.last(c, ignorenulls=True).over(until).alias(c) for c in ("newest", "second")],
    )


def eviction_causes(events: DataFrame, slice_width: int = SLICE_MICROS) -> DataFrame:
    """Every different eviction with the latest more important task scheduled on its machine until then.

    ``events`` are projected task events; those of unknown time or without a
    whole-number priority take no part. Ties go to the greater priority, then the
    smaller job and task. Evictions without a cause stay, with nulls.

    A schedule is compared with the priorities that evictions on its machine
    have below its own (a trace has about a dozen), not with the evictions
    themselves. The rows of a machine and priority are searched per slice of
    time; between slices only the two newest schedules move on.
    """
    events = events.where(F.col("event_type").isin(EVICT, SCHEDULE) & within_trace("event_time"))
    events = events.withColumn("priority", strict_long("priority")).where("priority is not null")
    events = written_once(
        events.select("job_id", "task_index", "machine_id", "event_time", "priority", "event_type").distinct()
    )
    evictions = events.where(F.col("event_type") == EVICT).withColumnRenamed("event_time", "evicted_at")
    levels = evictions.groupBy("machine_id").agg(F.collect_set("priority").alias("levels"))
    schedule = F.struct("event_time", "priority", "job_id", "task_index")
    schedules = (
        events.where((F.col("event_type") == SCHEDULE) & (F.col("machine_id") != ""))
        .join(levels, "machine_id")
        .select(
            "machine_id",
            F.explode(F.filter("levels", lambda level: level < F.col("priority"))).alias("level"),
            F.col("event_time").alias("at"),
            schedule.alias("newest"),
        )
    )
    asked = evictions.select(
        "machine_id", F.col("priority").alias("level"), F.col("evicted_at").alias("at"), F.struct(*EVICTION).alias("eviction")
    )
    rows = schedules.unionByName(asked, allowMissingColumns=True)
    rows = rows.withColumn("second", F.lit(None).cast(rows.schema["newest"].dataType))
    rows = rows.withColumn("slice", floor_div("at", slice_width))
    # At one time the best schedule comes last, and evictions come after it.
    last_is_best = [
        F.col("at"),
        F.col("eviction").isNotNull(),
        F.col("newest.priority"),
        F.col("newest.job_id").desc(),
        F.col("newest.task_index").desc(),
    ]
    level = ["machine_id", "level"]
    local = written_once(newest_two(rows, [*level, "slice"], last_is_best))

    # The two newest of a slice are those of its last row: they only ever move on.
    smaller_first = [F.bitwise_not(F.col(f"newest.{c}")).alias(c) for c in ("job_id", "task_index")]
    place = F.struct("newest.event_time", "newest.priority", *smaller_first)
    ends = local.groupBy(*level, "slice").agg(F.max_by(F.struct("newest", "second"), place).alias("end"))
    ends = newest_two(ends.select(*level, "slice", "end.newest", "end.second"), level, ["slice"])
    before = Window.partitionBy(*level).orderBy("slice")
    carried = ends.select(*level, "slice", *[F.lag(c).over(before).alias(f"old_{c}") for c in ("newest", "second")])
    found = local.where("eviction is not null").join(carried, [*level, "slice"])
    choices = [F.col(c) for c in ("newest", "second", "old_newest", "old_second")]
    cause = F.coalesce(*[F.when(other_task(c, F.col("eviction")), c) for c in choices])
    return found.select("eviction.*", cause.alias("cause")).select(
        *EVICTION,
        F.col("cause.job_id").alias("by_job_id"),
        F.col("cause.task_index").alias("by_task_index"),
        F.col("cause.priority").alias("by_priority"),
        F.col("cause.event_time").alias("scheduled_at"),
    )

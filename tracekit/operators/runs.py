"""Run intervals: a schedule event directly followed, in its task, by an ending event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from ..functions.text import join_fields
from ..functions.timeaxis import floor_div, int_div
from ..schemas import RUN_END_TYPES, RUN_FIELDS, RUN_START_TYPES
from .events import TASK, paired_events


def extract_runs(
    sequenced: DataFrame,
    start_types=RUN_START_TYPES,
    end_types=RUN_END_TYPES,
) -> DataFrame:
    """One run per ending event whose immediate predecessor in its task is a start.

    ``sequenced`` comes from ``sequence_task_events``. Adjacency is strict: an
    update or a second submit in between prevents a run, and of two schedules
    in a row only the second starts one. The run's start time is the start
    event's; every other column comes from the ending event, which is why the
    predecessor is looked up with ``lag`` from that row.
    """
    runs = sequenced.where(
        F.col("prev_type").isin(list(start_types)) & F.col("event_type").isin(list(end_types))
    )
    return runs.select(
        F.col("prev_time").alias("run_start"),
        F.col("event_time").alias("run_end"),
        "job_id",
        "task_index",
        "machine_id",
        F.col("event_type").alias("end_event_type"),
        "scheduling_class",
        "priority",
        "cpu_request",
        "memory_request",
        "disk_request",
        "different_machines",
    )


def runs_from_events(events: DataFrame) -> DataFrame:
    """Projected task events straight to runs, in one pass over the events."""
    paired = paired_events(events, RUN_START_TYPES, RUN_END_TYPES)
    return paired.select(
        F.col("start_time").alias("run_start"),
        F.col("event_time").alias("run_end"),
        *[F.col("event_type").alias(c) if c == "end_event_type" else c for c in RUN_FIELDS[2:]],
    )


def run_record(prefix: str = "") -> Column:
    """The 12 run columns joined by ',' with empty fields kept in place."""
    return join_fields([f"{prefix}{c}" for c in RUN_FIELDS])


def run_line() -> Column:
    """Run text: '(' + job_id + ',' + the 12 run columns + ')'."""
    return F.concat(F.lit("("), F.col("job_id").cast("string"), F.lit(","), run_record(), F.lit(")"))


def with_run_line(runs: DataFrame) -> DataFrame:
    return runs.withColumn("line", run_line())


def sort_runs_by_job(runs: DataFrame) -> DataFrame:
    """Number runs globally by numeric job id, then task, start, end and run text."""
    lined = with_run_line(runs)
    order = ["job_id", "task_index", "run_start", "run_end", "line"]
    return number_rows(lined, [F.col(c) for c in order]).select(
        "position", "job_id", "task_index", "run_start", "run_end"
    )


def distinct_jobs(runs: DataFrame) -> DataFrame:
    """Jobs with at least one run and their number of runs."""
    return runs.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_runs"))


def run_end_type_counts(runs: DataFrame) -> DataFrame:
    """Per ending type: runs, distinct tasks, distinct jobs and zero-length runs.

    Counted in stages (per task, per job, per type), each a partial
    aggregate, so no row is expanded for the two distinct counts.
    """
    zero = F.when(F.col("run_start") == F.col("run_end"), 1).otherwise(0)
    per_task = runs.groupBy("end_event_type", *TASK).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(zero).alias("__zero")
    )
    per_job = per_task.groupBy("end_event_type", "job_id").agg(
        F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__tasks"), F.sum("__zero").alias("__zero")
    )
    return per_job.groupBy("end_event_type").agg(
        F.sum("__n").cast("bigint").alias("n_runs"),
        F.sum("__tasks").cast("bigint").alias("n_tasks"),
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("__zero").cast("bigint").alias("zero_length"),
    )


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ending type: runs, and approximate median, 90th and 99th percentile length.

    Lengths are ``run_end - run_start``. The percentiles come from mergeable
    summaries (``percentile_approx``), each a length present among the runs
    with rank error at most ``n / accuracy``.
    """
    length = F.col("run_end") - F.col("run_start")
    agg = runs.groupBy("end_event_type").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "end_event_type",
        "n_runs",
        F.col("__q")[0].alias("p50_length"),
        F.col("__q")[1].alias("p90_length"),
        F.col("__q")[2].alias("p99_length"),
    )


# The time of events after the trace ended.
AFTER_END = 2**63 - 1


def last_known_time(runs: DataFrame) -> int:
    """The latest start or end of any run within the trace; -1 if there is none."""
    times = [F.max(F.when(F.col(c) < AFTER_END, F.col(c))) for c in ("run_start", "run_end")]
    return max((t for t in runs.agg(*times).first() if t is not None), default=-1)


def machine_run_load(runs: DataFrame, extent: int, size: int) -> DataFrame:
    """Runs open on each machine per tumbling window ``[k * size, (k + 1) * size)``.

    A run ``[run_start, run_end]`` is open in every window it overlaps, within
    ``[0, extent)``. Runs are first counted per (machine, first window, last
    window), a partial aggregate, and only those counts are spread to their
    windows, so a long run costs one row per window it spans at most once per
    distinct range, not once per run.
    """
    last_window = (extent - 1) // size
    first = F.when(F.col("run_start") < 0, F.lit(0)).otherwise(int_div("run_start", size))
    last = F.least(int_div(F.greatest(F.col("run_end"), F.lit(0)), size), F.lit(last_window))
    ranged = runs.where((F.col("run_end") >= 0) & (F.col("run_start") < extent)).select(
        "machine_id", first.alias("__first"), last.alias("__last")
    )
    counted = ranged.groupBy("machine_id", "__first", "__last").agg(F.count(F.lit(1)).alias("__n"))
    spread = counted.select(
        "machine_id", "__n", F.explode(F.sequence("__first", "__last")).alias("__k")
    )
    per_window = spread.groupBy("machine_id", "__k").agg(F.sum("__n").alias("n_runs"))
    start = F.col("__k") * F.lit(size).cast("bigint")
    return per_window.select(
        "machine_id",
        start.alias("window_start"),
        (start + F.lit(size).cast("bigint")).alias("window_end"),
        F.col("n_runs").cast("bigint").alias("n_runs"),
    )


# Width of the slices in which the points of a sweep are summed (one hour).
SWEEP_SLICE_MICROS = 3_600_000_000


def peak_open_runs(runs: DataFrame, slice_width: int = SWEEP_SLICE_MICROS) -> DataFrame:
    """Per job: the most runs open at once (``peak_runs``) and the first time that many are (``peak_at``).

    A run is open from its start up to, not including, its end, so a job with
    only zero-length runs has a peak of 0 and no time. Starts count 1 and ends
    -1; the running sum over a job's times is the number of open runs. It is
    formed per (job, time slice), and each slice passes on only its sum and
    its own peak, to which the slices before it are added. A job with very many
    runs is thus swept by many tasks.
    """
    change = F.when(F.col("run_start") < F.col("run_end"), 1).otherwise(0)
    points = runs.select(
        "job_id",
        F.inline(
            F.array(
                F.struct(F.col("run_start").alias("time"), change.alias("change")),
                F.struct(F.col("run_end").alias("time"), (-change).alias("change")),
            )
        ),
    )
    points = points.groupBy("job_id", "time").agg(F.sum("change").alias("change"))
    points = points.withColumn("slice", floor_div("time", slice_width))
    running = F.sum("change").over(Window.partitionBy("job_id", "slice").orderBy("time"))
    # Of equal sums the earliest time is wanted: the greatest complement.
    best = F.struct(running.alias("open"), F.bitwise_not("time").alias("before"))
    slices = (
        points.select("job_id", "slice", "change", best.alias("best"))
        .groupBy("job_id", "slice")
        .agg(F.sum("change").alias("change"), F.max("best").alias("best"))
    )
    earlier = Window.partitionBy("job_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("best.open") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = slices.select("job_id", F.struct(total.alias("open"), "best.before").alias("peak"))
    peaks = peaks.groupBy("job_id").agg(F.max("peak").alias("peak"))
    return peaks.select(
        "job_id",
        F.col("peak.open").alias("peak_runs"),
        F.when(F.col("peak.open") > 0, F.bitwise_not("peak.before")).alias("peak_at"),
    )

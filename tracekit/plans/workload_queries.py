"""Jobs that describe the trace's workload: what runs used, how long tasks waited, what was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boundary, classes, events, evictions, neighbours, overlap, runs, waits
from ..schemas import FINISH, RUN_END_TYPES, SCHEDULE, UPDATE_PENDING, UPDATE_RUNNING
from .trace_queries import exclusions, projected_events, run_intervals, usage_samples


def run_usage_vs_request(spark: SparkSession, folder: str) -> DataFrame:
    """What each run used over its whole life beside its request, to find wrongly sized requests."""
    return overlap.run_usage_vs_request(run_intervals(spark, folder), usage_samples(spark, folder))


def peak_open_runs_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's runs open at once at its busiest moment: the capacity that it needs."""
    return runs.peak_open_runs(run_intervals(spark, folder))


def group_runs_by_usage(spark: SparkSession, folder: str, n_classes: int = 4) -> DataFrame:
    """Runs of known length in a few classes of similar length, CPU and memory use."""
    used = run_usage_vs_request(spark, folder).where("mean_cpu is not null and peak_memory is not null")
    known = used.where(overlap.within_trace("run_start", "run_end"))
    known = known.select(*boundary.RUN_KEY, "mean_cpu", "peak_memory")
    measures = {
        "log_length": F.log(F.col("run_end") - F.col("run_start")),
        "cpu": F.col("mean_cpu"),
        "memory": F.col("peak_memory"),
    }
    return classes.classified(known, measures, n_classes)


def scheduling_wait_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """How long tasks waited from submission to schedule, per priority."""
    return waits.waits_by_priority(waits.scheduling_waits(projected_events(spark, folder)))


def boundary_usage_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """How CPU rate and memory changed from the start to the end of each non-excluded run."""
    return boundary.boundary_usage_deltas(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def machine_usage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """CPU and memory in use on each machine per hour, to find busy and idle ones."""
    return overlap.machine_usage_by_hour(usage_samples(spark, folder))


def lost_work_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU hours that each job spent, and how many went into attempts that did not finish."""
    without_updates = projected_events(spark, folder).where(
        ~F.col("event_type").isin(UPDATE_PENDING, UPDATE_RUNNING)
    )
    attempts = events.paired_events(without_updates, [SCHEDULE], RUN_END_TYPES)
    return overlap.lost_work_by_job(attempts, usage_samples(spark, folder), FINISH)


def find_eviction_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each eviction the more important task that most likely took its place on the machine."""
    return evictions.eviction_causes(projected_events(spark, folder))


def slowdown_by_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose tasks need more cycles per instruction the busier their machines' other tasks are."""
    return neighbours.slowdown_by_neighbours(usage_samples(spark, folder))

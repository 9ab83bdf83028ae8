"""Trace jobs over a folder of tables: validation, runs and boundary usage.

Each function takes a session and the folder holding the tables and returns a
DataFrame; jobs that write also take or create their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boundary, events, runs, sketches
from ..session import work_dir
from ..sources import trace
from ..sources.stored import read_stored, store_log, stored_rows
from . import tables


# --- shared inputs -----------------------------------------------------------


def projected_events(spark: SparkSession, folder: str) -> DataFrame:
    """The columns run extraction needs, from a stored log or from the line table."""
    if stored := tables.stored_log(spark, folder, "task_events"):
        return events.typed_events(stored_rows(stored))
    return events.project_task_events(tables.event_lines(spark, folder))


def run_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs derived from the task-event lines (the run columns only)."""
    return runs.runs_from_events(projected_events(spark, folder))


def usage_samples(spark: SparkSession, folder: str) -> DataFrame:
    if stored := tables.stored_log(spark, folder, "task_usage"):
        return trace.typed_usage(stored_rows(stored))
    return trace.scan_task_usage(tables.usage_lines(spark, folder))


def exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.JOB_EXCLUSIONS).select("job_id")


# --- scans and validation ----------------------------------------------------


def scan_task_events(spark: SparkSession, folder: str) -> DataFrame:
    return trace.scan_task_events(tables.event_lines(spark, folder))


def scan_task_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage_samples(spark, folder)


def quarantine_event_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Event lines that run extraction cannot use, written with their reasons beside the usable ones."""
    return rejected_lines(spark, tables.event_lines(spark, folder), "task_events", out_dir)


def quarantine_usage_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Usage lines that the boundary job cannot use, written with their reasons beside the usable ones."""
    return rejected_lines(spark, tables.usage_lines(spark, folder), "task_usage", out_dir)


def rejected_lines(spark: SparkSession, lines: DataFrame, log: str, out_dir: str | None) -> DataFrame:
    path = f"{out_dir or work_dir(spark, 'validated')}/{log}"
    store_log(lines, path, log)
    stored = read_stored(spark, path, log).where("kind = 'rejected'")
    return stored.select("file_name", "line_no", "line", "reason")


def validate_trace_files(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Per log and reason: lines and distinct files; ``strict`` fails on any bad line."""
    reasons = trace.line_reasons(tables.event_lines(spark, folder), "task_events").unionByName(
        trace.line_reasons(tables.usage_lines(spark, folder), "task_usage")
    )
    per_file = reasons.groupBy("log", "reason", "file_name").agg(F.count(F.lit(1)).alias("__n"))
    summary = per_file.groupBy("log", "reason").agg(
        F.sum("__n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )
    if strict:
        bad = summary.where(F.col("reason") != "ok").agg(F.sum("n_lines")).collect()[0][0]
        if bad:
            raise ValueError(f"{bad} trace lines failed validation")
    return summary


def drop_oversized_times(spark: SparkSession, folder: str) -> DataFrame:
    scanned = trace.scan_task_events(tables.event_lines(spark, folder))
    return events.drop_oversized_times(scanned).select("file_name", "line_no", "event_time")


def require_task_index(spark: SparkSession, folder: str) -> DataFrame:
    scanned = trace.scan_task_events(tables.event_lines(spark, folder))
    return events.require_task_index(scanned).select("file_name", "line_no", "task_index")


def project_task_events(spark: SparkSession, folder: str) -> DataFrame:
    return projected_events(spark, folder)


# --- events and runs ---------------------------------------------------------


def sequence_task_events(spark: SparkSession, folder: str) -> DataFrame:
    seq = events.sequence_task_events(projected_events(spark, folder))
    return seq.select(
        "file_name",
        "line_no",
        "job_id",
        "task_index",
        "event_time",
        "event_type",
        "seq",
        "prev_time",
        "prev_type",
    )


def extract_runs(spark: SparkSession, folder: str) -> DataFrame:
    return run_intervals(spark, folder)


def tied_task_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.tied_task_events(projected_events(spark, folder))


def unterminated_schedules(spark: SparkSession, folder: str) -> DataFrame:
    return events.unterminated_schedules(projected_events(spark, folder))


def run_end_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_end_type_counts(run_intervals(spark, folder))


def sort_runs_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.sort_runs_by_job(run_intervals(spark, folder))


def distinct_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.distinct_jobs(run_intervals(spark, folder))


def exclude_jobs_runs(spark: SparkSession, folder: str) -> DataFrame:
    kept = boundary.exclude_jobs(run_intervals(spark, folder), exclusions(spark, folder))
    return kept.select("job_id", "task_index", "run_start", "run_end")


def exclude_jobs_usage(spark: SparkSession, folder: str) -> DataFrame:
    kept = boundary.exclude_jobs(usage_samples(spark, folder), exclusions(spark, folder))
    return kept.select("file_name", "line_no", "job_id", "task_index", "sample_start", "sample_end")


# --- boundary usage ----------------------------------------------------------


def join_runs_usage(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.join_runs_usage(run_intervals(spark, folder), usage_samples(spark, folder))


def match_boundary_samples(spark: SparkSession, folder: str) -> DataFrame:
    r = run_intervals(spark, folder).select(*boundary.RUN_KEY)
    s = usage_samples(spark, folder).select(
        "job_id", "task_index", "file_name", "line_no", "sample_start", "sample_end"
    )
    return boundary.match_boundary_samples(r, s).select(
        *boundary.RUN_KEY,
        "file_name",
        "line_no",
        "sample_start",
        "sample_end",
        "start_in",
        "end_in",
    )


def format_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    formatted = boundary.format_usage_records(usage_samples(spark, folder))
    return formatted.select("file_name", "line_no", "key", "payload")


def boundary_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: what each task used when its runs began and ended."""
    return boundary.boundary_usage_report(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def sort_by_run_key(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.sort_by_run_key(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def boundary_usage_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.boundary_usage_by_endpoint(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def boundary_matches_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.boundary_matches_per_run(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def runs_without_boundary_usage(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.runs_without_boundary_usage(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def excluded_job_impact(spark: SparkSession, folder: str) -> DataFrame:
    return boundary.excluded_job_impact(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )


def top_usage_jobs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return boundary.top_usage_jobs(usage_samples(spark, folder), k)


def approx_distinct_tasks_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sampled tasks per job, from a mergeable sketch."""
    return sketches.approx_distinct_per_key(
        usage_samples(spark, folder), "job_id", "task_index", estimate="est_tasks"
    )


def usage_sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered stretches between each task's usage samples."""
    return boundary.usage_sample_gaps(usage_samples(spark, folder))


def run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How long runs last, per ending type, as approximate percentiles."""
    return runs.run_duration_quantiles(run_intervals(spark, folder))


# Machine load is counted per hour.
LOAD_WINDOW_MICROS = 3_600_000_000


def machine_run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Runs open on each machine per hour, up to the last time that a run starts or ends."""
    intervals = run_intervals(spark, folder)
    return runs.machine_run_load(intervals, runs.last_known_time(intervals) + 1, LOAD_WINDOW_MICROS)

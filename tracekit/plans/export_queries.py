"""Export jobs over a folder of tables: keyed text outputs and per-job exports.

Jobs that write take their output folder from ``session.work_dir`` (under the
session's checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import before_first, between_first_and_second
from ..operators import boundary, exports
from ..operators.overlap import written_once
from ..session import path_exists, work_dir
from ..sinks import exports as export_sink
from ..sinks import text as text_sink
from ..sources.keyed import scan_keyed_lines as parse_keyed_lines
from ..sources.lines import read_text_lines
from ..sources.trace import (
    quarantine_event_lines,
    quarantine_usage_lines,
)
from ..sources.trace import scan_run_intervals as parse_run_lines
from . import tables
from .trace_queries import (
    boundary_usage_report,
    exclusions,
    projected_events,
    run_intervals,
    usage_samples,
)

# --- run text ----------------------------------------------------------------


def write_runs_text(spark: SparkSession, folder: str, out_dir: str, ordered: bool) -> None:
    text_sink.write_run_intervals(run_intervals(spark, folder), out_dir, ordered)


def events_to_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole run-extraction job: lines to runs, written as run text sorted by job.

    Invalid event lines are written beside the runs (``rejected/``) with their
    reason; the returned rows are the run text read back in file order.
    """
    out_dir = out_dir or work_dir(spark, "events-to-runs")
    quarantine_event_lines(tables.event_lines(spark, folder)).write.parquet(f"{out_dir}/rejected")
    write_runs_text(spark, folder, f"{out_dir}/runs", ordered=True)
    back = read_text_lines(spark, f"{out_dir}/runs").select("position", "line")
    parsed = parse_run_lines(back.withColumn("text", F.col("line")))
    return parsed.select(
        "position", *[c for c in parsed.columns if c not in ("position", "text")], F.col("text").alias("line")
    )


def write_run_intervals(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = work_dir(spark, "run-intervals")
    write_runs_text(spark, folder, out_dir, ordered=False)
    return read_text_lines(spark, out_dir).select("line")


def scan_run_intervals(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = work_dir(spark, "run-intervals")
    write_runs_text(spark, folder, out_dir, ordered=False)
    return parse_run_lines(read_text_lines(spark, out_dir).select("line"))


# --- keyed text --------------------------------------------------------------


def rejected_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lines of both logs, tagged with their log and first failing check."""
    events_bad = quarantine_event_lines(tables.event_lines(spark, folder))
    usage_bad = quarantine_usage_lines(tables.usage_lines(spark, folder))
    return events_bad.withColumn("log", F.lit("task_events")).unionByName(
        usage_bad.withColumn("log", F.lit("task_usage"))
    )


def boundary_usage_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship report as ``key|payload`` text in report order; read it back.

    The lines the report could not use are written beside it, in
    ``<out_dir>-rejected``. An existing target fails the job before anything
    is written.
    """
    out_dir = out_dir or work_dir(spark, "boundary-usage")
    if path_exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} already exists")
    rejected_trace_lines(spark, folder).write.mode("errorifexists").parquet(f"{out_dir}-rejected")
    report = boundary_usage_report(spark, folder)
    # The report's partitions are sorted already.
    text_sink.write_lines(report.select(F.concat("key", F.lit("|"), "payload").alias("value")), out_dir)
    return text_sink.read_ordered_lines(spark, out_dir)


def scan_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = work_dir(spark, "boundary-usage")
    boundary_usage_export(spark, folder, out_dir)
    lines = read_text_lines(spark, out_dir).select("position", "line")
    return parse_keyed_lines(lines)


def write_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Usage records as ``key|payload`` text in file order; read back with positions."""
    out_dir = work_dir(spark, "usage-records")
    records = boundary.format_usage_records(usage_samples(spark, folder))
    text_sink.write_keyed_lines(records, out_dir, [F.col("file_name"), F.col("line_no")])
    return text_sink.read_ordered_lines(spark, out_dir)


def count_keys(spark: SparkSession, folder: str) -> DataFrame:
    matches = boundary.boundary_matches(
        run_intervals(spark, folder),
        usage_samples(spark, folder),
        exclusions(spark, folder),
    )
    return exports.count_keys(boundary.format_usage_records(matches))


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report without positions, written once: the per-key sort reads it twice."""
    rows = boundary.report_rows(
        run_intervals(spark, folder), usage_samples(spark, folder), exclusions(spark, folder)
    )
    return written_once(rows)


def split_report_by_key(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One output per record key holding its payloads in report order.

    The lines and keys written are added, with the time, to the table
    ``<out_dir>-counts``.
    """
    out_dir = out_dir or work_dir(spark, "report-by-key")
    lines = report_rows(spark, folder).withColumn("line", F.concat("key", F.lit("|"), "payload"))
    # As a reader of the report's text would see them.
    parsed = lines.select(
        "sort_key",
        "sample_start",
        before_first("line", "|").alias("key"),
        between_first_and_second("line", "|").alias("payload"),
    )
    order = [F.col(c) for c in boundary.REPORT_ORDER if c != "key"]
    text_sink.split_by_key(parsed, out_dir, "key", "payload", order)
    counts = exports.count_keys(parsed).withColumn("written_at", F.current_timestamp())
    counts.write.mode("append").parquet(f"{out_dir}-counts")
    return text_sink.read_split(spark, out_dir, "key")


def split_by_key(spark: SparkSession, folder: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """One output per job (the key's text before its first '-'), payloads in report order."""
    out_dir = out_dir or work_dir(spark, "report-by-job")
    keyed = report_rows(spark, folder).withColumn("job", before_first("key", "-"))
    order = [F.col(c) for c in boundary.REPORT_ORDER]
    text_sink.split_by_key(keyed, out_dir, "job", "payload", order, mode=mode)
    return text_sink.read_split(spark, out_dir, "job")


# --- per-job exports ---------------------------------------------------------


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.EXPORT_LISTING)


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return exports.scan_manifest(listing(spark, folder))


def pending_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return exports.pending_jobs(run_intervals(spark, folder), exports.scan_manifest(listing(spark, folder)))


def distinct_job_records(spark: SparkSession, folder: str, job: int | None = None) -> DataFrame:
    return exports.distinct_job_records(run_intervals(spark, folder), job)


def bundle_runs_by_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One bundle per job, written as ``job_id|bundle`` text records."""
    out_dir = out_dir or work_dir(spark, "job-bundles")
    bundles = exports.bundle_by_job(run_intervals(spark, folder)).checkpoint(eager=True)
    text_sink.write_lines(bundles.select("line"), out_dir)
    return bundles


def pending_export_sizes(spark: SparkSession, folder: str) -> DataFrame:
    records = exports.pending_records(
        run_intervals(spark, folder), exports.scan_manifest(listing(spark, folder))
    )
    return exports.export_sizes(records)


def export_pending_jobs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every pending job's distinct records to its own output; read them back."""
    out_dir = out_dir or work_dir(spark, "job-exports")
    export_sink.export_pending_jobs(spark, run_intervals(spark, folder), listing(spark, folder), out_dir)
    return export_sink.read_job_outputs(spark, out_dir)


def own_listing(spark: SparkSession, folder: str) -> str:
    """A writable copy of the folder's export listing, for jobs that update it."""
    path = work_dir(spark, "export-listing")
    listing(spark, folder).write.parquet(path)
    return path


def refresh_export_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Export pending jobs, then replace the listing with old and newly exported ids."""
    listing_path = own_listing(spark, folder)
    out_dir = work_dir(spark, "job-exports")
    return export_sink.refresh_export_listing(spark, run_intervals(spark, folder), listing_path, out_dir)


def export_jobs_in_batches(spark: SparkSession, folder: str, batch_size: int = 1000) -> DataFrame:
    listing_path = own_listing(spark, folder)
    out_dir = work_dir(spark, "job-exports")
    return export_sink.export_jobs_in_batches(
        spark, run_intervals(spark, folder), listing_path, out_dir, batch_size
    )


__all__ = [
    "boundary_usage_export",
    "bundle_runs_by_job",
    "count_keys",
    "distinct_job_records",
    "events_to_runs",
    "export_jobs_in_batches",
    "export_pending_jobs",
    "pending_export_sizes",
    "pending_jobs",
    "projected_events",
    "refresh_export_listing",
    "scan_keyed_lines",
    "scan_manifest",
    "scan_run_intervals",
    "split_by_key",
    "split_report_by_key",
    "write_keyed_lines",
    "write_run_intervals",
]


def export_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Listing names that are malformed, repeated, or name jobs without runs."""
    return exports.audit_listing(listing(spark, folder), run_intervals(spark, folder))

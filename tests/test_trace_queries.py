"""Trace jobs against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tracekit.plans import trace_queries as q
from tracekit.plans import trace_sql as sql

from .oracle import assert_same

CASES = [
    ("scan_task_events", sql.SCAN_TASK_EVENTS_SQL),
    ("scan_task_usage", sql.SCAN_TASK_USAGE_SQL),
    ("quarantine_event_lines", sql.QUARANTINE_EVENT_LINES_SQL),
    ("quarantine_usage_lines", sql.QUARANTINE_USAGE_LINES_SQL),
    ("validate_trace_files", sql.VALIDATE_TRACE_FILES_SQL),
    ("drop_oversized_times", sql.DROP_OVERSIZED_TIMES_SQL),
    ("require_task_index", sql.REQUIRE_TASK_INDEX_SQL),
    ("project_task_events", sql.PROJECT_TASK_EVENTS_SQL),
    ("sequence_task_events", sql.SEQUENCE_TASK_EVENTS_SQL),
    ("extract_runs", sql.EXTRACT_RUNS_SQL),
    ("tied_task_events", sql.TIED_TASK_EVENTS_SQL),
    ("unterminated_schedules", sql.UNTERMINATED_SCHEDULES_SQL),
    ("run_end_type_counts", sql.RUN_END_TYPE_COUNTS_SQL),
    ("sort_runs_by_job", sql.SORT_RUNS_BY_JOB_SQL),
    ("distinct_jobs", sql.DISTINCT_JOBS_SQL),
    ("exclude_jobs_runs", sql.EXCLUDE_JOBS_RUNS_SQL),
    ("exclude_jobs_usage", sql.EXCLUDE_JOBS_USAGE_SQL),
    ("join_runs_usage", sql.JOIN_RUNS_USAGE_SQL),
    ("match_boundary_samples", sql.MATCH_BOUNDARY_SAMPLES_SQL),
    ("format_usage_records", sql.FORMAT_USAGE_RECORDS_SQL),
    ("boundary_usage_report", sql.BOUNDARY_USAGE_REPORT_SQL),
    ("sort_by_run_key", sql.SORT_BY_RUN_KEY_SQL),
    ("boundary_usage_by_endpoint", sql.BOUNDARY_USAGE_BY_ENDPOINT_SQL),
    ("boundary_matches_per_run", sql.BOUNDARY_MATCHES_PER_RUN_SQL),
    ("runs_without_boundary_usage", sql.RUNS_WITHOUT_BOUNDARY_USAGE_SQL),
    ("excluded_job_impact", sql.EXCLUDED_JOB_IMPACT_SQL),
    ("top_usage_jobs", sql.TOP_USAGE_JOBS_SQL),
    ("usage_sample_gaps", sql.USAGE_SAMPLE_GAPS_SQL),
    ("machine_run_load", sql.MACHINE_RUN_LOAD_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sf001(spark, sf001, name, reference):
    assert_same(getattr(q, name)(spark, sf001), sf001, reference)


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_odd(spark, odd, name, reference):
    assert_same(getattr(q, name)(spark, odd), odd, reference)

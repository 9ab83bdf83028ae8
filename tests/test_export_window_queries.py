"""Export and window jobs against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tracekit.plans import export_queries as eq
from tracekit.plans import export_sql as esql
from tracekit.plans import window_queries as wq
from tracekit.plans import window_sql as wsql

from .oracle import assert_same

CASES = [
    (eq.events_to_runs, esql.EVENTS_TO_RUNS_SQL),
    (eq.write_run_intervals, esql.WRITE_RUN_INTERVALS_SQL),
    (eq.scan_run_intervals, esql.SCAN_RUN_INTERVALS_SQL),
    (eq.boundary_usage_export, esql.BOUNDARY_USAGE_EXPORT_SQL),
    (eq.scan_keyed_lines, esql.SCAN_KEYED_LINES_SQL),
    (eq.write_keyed_lines, esql.WRITE_KEYED_LINES_SQL),
    (eq.count_keys, esql.COUNT_KEYS_SQL),
    (eq.split_report_by_key, esql.SPLIT_REPORT_BY_KEY_SQL),
    (eq.split_by_key, esql.SPLIT_BY_KEY_SQL),
    (eq.scan_manifest, esql.SCAN_MANIFEST_SQL),
    (eq.pending_jobs, esql.PENDING_JOBS_SQL),
    (eq.distinct_job_records, esql.DISTINCT_JOB_RECORDS_SQL),
    (eq.bundle_runs_by_job, esql.BUNDLE_RUNS_BY_JOB_SQL),
    (eq.pending_export_sizes, esql.PENDING_EXPORT_SIZES_SQL),
    (eq.export_pending_jobs, esql.EXPORT_PENDING_JOBS_SQL),
    (eq.refresh_export_listing, esql.REFRESH_EXPORT_LISTING_SQL),
    (eq.export_jobs_in_batches, esql.EXPORT_JOBS_IN_BATCHES_SQL),
    (eq.export_listing_audit, esql.EXPORT_LISTING_AUDIT_SQL),
    (wq.scan_series, wsql.SCAN_SERIES_SQL),
    (wq.tumbling_average, wsql.TUMBLING_AVERAGE_SQL),
    (wq.sliding_average, wsql.SLIDING_AVERAGE_SQL),
    (wq.sliding_count, wsql.SLIDING_COUNT_SQL),
    (wq.write_stamped_result, wsql.WRITE_STAMPED_RESULT_SQL),
    (wq.tumbling_average_series_job, wsql.TUMBLING_AVERAGE_SERIES_JOB_SQL),
    (wq.latest_cell_versions, wsql.LATEST_CELL_VERSIONS_SQL),
    (wq.scan_cell_column, wsql.SCAN_CELL_COLUMN_SQL),
    (wq.tumbling_average_cells, wsql.TUMBLING_AVERAGE_CELLS_SQL),
    (wq.sliding_average_cells_job, wsql.SLIDING_AVERAGE_CELLS_JOB_SQL),
    (wq.sliding_count_cells_job, wsql.SLIDING_COUNT_CELLS_JOB_SQL),
    (wq.sliding_count_by_value, wsql.SLIDING_COUNT_BY_VALUE_SQL),
    (wq.average_stored_datasets, wsql.AVERAGE_STORED_DATASETS_SQL),
    (wq.cell_average_default, wsql.CELL_AVERAGE_DEFAULT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_sf001(spark, sf001, job, reference):
    assert_same(job(spark, sf001), sf001, reference)


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_odd(spark, odd, job, reference):
    assert_same(job(spark, odd), odd, reference)


def test_dataset_averages_with_given_windows(spark, sf0001):
    got = wq.average_stored_datasets(spark, sf0001, extent=1000, size=400, step=200).where("source = 'file'")
    want = wq.windows.sliding_average(wq.scan_series(spark, sf0001, 1000), 1000, 400, 200)
    want = want.selectExpr("cast(series_id as string) dataset", "window_start", "n", "avg_value")
    rows = [{tuple(r) for r in df.collect()} for df in (got.select(want.columns), want)]
    assert rows[0] == rows[1] and rows[0]

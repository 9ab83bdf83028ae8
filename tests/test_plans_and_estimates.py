"""Estimates within their stated error, and physical plans free of slow paths."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from tracekit.operators.boundary import match_boundary_samples
from tracekit.plans import export_queries as eq
from tracekit.plans import trace_queries as tq
from tracekit.plans import window_queries as wq
from tracekit.plans.load_queries import days_of

from .conftest import data_root
from .oracle import duck

SLOW_PATHS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_distinct_task_estimates(spark):
    folder = str(data_root() / "sf0.1")
    got = {r.job_id: (r.est_tasks, r.n_lines) for r in tq.approx_distinct_tasks_per_job(spark, folder).collect()}
    exact = {
        r.job_id: (r.n_tasks, r.n_lines)
        for r in tq.usage_samples(spark, folder)
        .groupBy("job_id")
        .agg(F.count_distinct("task_index").alias("n_tasks"), F.count(F.lit(1)).alias("n_lines"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert max(n for n, _ in exact.values()) >= 20
    for job, (n_tasks, n_lines) in exact.items():
        est, lines = got[job]
        assert lines == n_lines
        if n_tasks < 20:
            assert est == n_tasks
        else:
            assert abs(est - n_tasks) <= 0.05 * n_tasks


def test_window_quantiles_ranks(spark, sf001):
    got = wq.approx_window_quantiles(spark, sf001).collect()
    values = duck(
        sf001,
        "SELECT series_id, (tick // 100000) * 100000 AS window_start, value FROM series_points "
        "WHERE tick >= 0 AND tick < 500000 AND value IS NOT NULL",
    )
    assert got
    for row in got:
        window = values[(values.series_id == row.series_id) & (values.window_start == row.window_start)]
        ordered = sorted(window.value.tolist())
        m = len(ordered)
        assert row.m == m
        for p, q in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(p * m)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
            assert ranks, "estimate must be a value present in the window"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * m + 1e-9


@pytest.mark.parametrize(
    "job",
    [
        tq.boundary_usage_report,
        tq.join_runs_usage,
        tq.boundary_matches_per_run,
        tq.runs_without_boundary_usage,
        tq.excluded_job_impact,
        tq.top_usage_jobs,
        tq.validate_trace_files,
        tq.unterminated_schedules,
        eq.pending_export_sizes,
        eq.bundle_runs_by_job,
        wq.sliding_average,
        wq.sliding_count_by_value,
        wq.latest_cell_versions,
    ],
    ids=lambda j: j.__name__,
)
def test_no_slow_paths(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in SLOW_PATHS:
        assert node not in text


def test_window_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(wq.tumbling_average(spark, sf0001))
    assert "ReadSchema: struct<series_id:bigint,tick:bigint,value:double>" in text
    assert "GreaterThanOrEqual(tick,0)" in text and "LessThan(tick,500000)" in text


def test_cell_scan_pushes_column_filters(spark, sf0001):
    text = plan_text(wq.scan_cell_column(spark, sf0001))
    assert "EqualTo(family,random)" in text and "EqualTo(qualifier,data)" in text
    assert "ReadSchema: struct<table_name:string,row_key:bigint,family:string,qualifier:string" in text


def test_boundary_join_is_keyed_by_bucket(spark, sf0001):
    text = plan_text(tq.match_boundary_samples(spark, sf0001))
    assert "__tier" in text and "__b" in text


def test_run_duration_quantiles_ranks(spark, sf001):
    got = tq.run_duration_quantiles(spark, sf001).collect()
    lengths = {}
    for r in tq.extract_runs(spark, sf001).collect():
        lengths.setdefault(r.end_event_type, []).append(r.run_end - r.run_start)
    assert {r.end_event_type for r in got} == set(lengths)
    for row in got:
        ordered = sorted(lengths[row.end_event_type])
        n = len(ordered)
        assert row.n_runs == n
        for p, q in ((0.5, row.p50_length), (0.9, row.p90_length), (0.99, row.p99_length)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
            assert ranks and min(abs(rank - math.ceil(p * n)) for rank in ranks) <= 0.01 * n + 1


def test_runs_are_extracted_in_one_scan(spark, sf0001):
    assert plan_text(tq.extract_runs(spark, sf0001)).count("- Scan parquet") == 1


def test_loaded_days_are_counted_in_one_read(spark):
    # Made-up rows: one comes twice, one has no file name, and the task 1-1 is in two files.
    rows = [(0, "a", "1", "1"), (0, "a", "1", "1"), (0, "b", "1", "1"), (0, None, "1", "2"), (3, "b", "2", "1")]
    stored = spark.createDataFrame(rows, "day long, file_name string, job_id string, task_index string").coalesce(2)
    days = days_of(stored, "task_usage")
    assert plan_text(days).count("- Scan ExistingRDD") + plan_text(days).count("- * Scan ExistingRDD") == 1
    assert sorted(map(tuple, days.collect())) == [("task_usage", 0, 4, 3, 2), ("task_usage", 3, 1, 1, 1)]
    assert days_of(stored.where("day > 3"), "task_usage").count() == 0


def test_a_sample_of_one_period_is_sent_to_the_join_once(spark, monkeypatch):
    first = -(2**63)
    runs = spark.createDataFrame(
        [(1, 1, 20, 25), (1, 1, 5, 31), (1, 1, 20, 25), (1, 2, first, 7)],
        "job_id long, task_index long, run_start long, run_end long",
    )
    samples = spark.createDataFrame(
        [(1, 1, 0, 10), (1, 1, 10, 20), (1, 1, 15, 25), (1, 1, 20, 30), (1, 1, 20, 30), (1, 2, first, first + 1)],
        "job_id long, task_index long, sample_start long, sample_end long",
    )
    sent, join = [], type(samples).join
    monkeypatch.setattr(type(samples), "join", lambda self, other, *on: sent.append(other) or join(self, other, *on))
    wanted = sorted(
        (*r[:2], *r[2:], *s[2:], s[2] <= r[2] <= s[3], s[2] <= r[3] <= s[3])
        for r in runs.collect()
        for s in samples.collect()
        if r[:2] == s[:2] and (s[2] <= r[2] <= s[3] or s[2] <= r[3] <= s[3])
    )
    for width in (10, 1):
        assert sorted(map(tuple, match_boundary_samples(runs, samples, bucket_width=width).collect())) == wanted
    assert sent[0].count() == samples.count()

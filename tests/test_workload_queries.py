"""Workload jobs against their reference SQL, and run classes against an exhaustive search."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracekit.operators import classes, evictions, neighbours, overlap, runs
from tracekit.plans import workload_queries as q
from tracekit.plans import workload_sql as sql

from .oracle import assert_same, duck

CASES = [
    (q.run_usage_vs_request, sql.RUN_USAGE_VS_REQUEST_SQL),
    (q.peak_open_runs_by_job, sql.PEAK_OPEN_RUNS_BY_JOB_SQL),
    (q.scheduling_wait_by_priority, sql.SCHEDULING_WAIT_BY_PRIORITY_SQL),
    (q.boundary_usage_deltas, sql.BOUNDARY_USAGE_DELTAS_SQL),
    (q.machine_usage_by_hour, sql.MACHINE_USAGE_BY_HOUR_SQL),
    (q.lost_work_by_job, sql.LOST_WORK_BY_JOB_SQL),
    (q.find_eviction_causes, sql.FIND_EVICTION_CAUSES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, odd, job, reference):
    assert assert_same(job(spark, sf001), sf001, reference) > 0
    assert_same(job(spark, odd), odd, reference)


def sum_of_distances(points: np.ndarray, labels: np.ndarray) -> float:
    groups = [points[labels == k] for k in np.unique(labels)]
    return sum(((g - g.mean(0)) ** 2).sum() for g in groups)


def test_classes_are_near_the_best_of_all_divisions(spark):
    rng = np.random.default_rng(2)
    rows = [(k, float(x), float(y)) for k, (x, y) in enumerate(np.round(rng.normal(0, 1, (9, 2)), 2))]
    frame = spark.createDataFrame(rows * 3, "id long, x double, y double")
    got = classes.classified(frame, {"mx": F.col("x"), "my": F.col("y")}, 3)
    assert got.columns == ["id", "x", "y", "class_id"]
    found = {(r.id, r.class_id) for r in got.collect()}
    assert len(found) == 9
    points = np.array([r[1:] for r in rows])
    points = (points - points.mean(0)) / points.std(0)
    best = min(sum_of_distances(points, np.array(p)) for p in itertools.product(range(3), repeat=9))
    assert sum_of_distances(points, np.array([c for _, c in sorted(found)])) <= 1.1 * best + 1e-9
    sizes = [r["count"] for r in got.groupBy("class_id").count().orderBy("class_id").collect()]
    assert sizes == sorted(sizes, reverse=True)


def test_few_or_equal_rows_share_classes(spark):
    frame = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert {r.class_id for r in classes.classified(frame, {"m": F.col("x")}, 4).collect()} == {1}
    assert classes.classified(frame.where("x > 5"), {"m": F.col("x")}, 4).count() == 0


def test_run_classes_on_stored_tables(spark, sf001):
    rows = q.group_runs_by_usage(spark, sf001).toPandas()
    points = np.stack([np.log(rows.run_end - rows.run_start), rows.mean_cpu, rows.peak_memory], axis=1)
    points = (points - points.mean(0)) / points.std(0)
    got = sum_of_distances(points, rows.class_id.to_numpy())
    means = classes.class_means(points, np.ones(len(points)), 4, starts=40, seed=9)
    best = ((points[:, None] - means) ** 2).sum(2).min(1).sum()
    assert len(rows) > 100 and got <= 1.02 * best and set(rows.class_id) == {1, 2, 3, 4}


def test_stretches_without_end_meet_each_sample_once(spark):
    hour = overlap.SLICE_MICROS
    stretches = spark.createDataFrame([(1, 1, 0, 2**63 - 1), (1, 1, 5, 5), (1, 2, 0, hour)], "job_id long, task_index long, a long, b long")
    samples = [(1, 1, k * hour - 10, k * hour + 10) for k in range(1, 40)] + [(1, 1, 3, 9 * hour), (1, 2, hour, hour + 5), (1, 2, -5, 1)]
    samples = spark.createDataFrame(samples, "job_id long, task_index long, sample_start long, sample_end long")
    pairs = overlap.overlapping(stretches, samples, "a", "b").collect()
    assert len(pairs) == 41 and sum(r.shared for r in pairs) == 39 * 20 + 9 * hour - 3 + 1


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_peak_does_not_depend_on_slices(spark, width):
    table = [(1, 0, 10), (1, 5, 12), (1, 10, 20), (1, 11, 11), (2, 4, 4), (3, -5, 2**63 - 1), (3, 7, 9), (3, 8, 9), (3, 20, 30)]
    frame = spark.createDataFrame(table, "job_id long, run_start long, run_end long")
    got = {tuple(r) for r in runs.peak_open_runs(frame, width).collect()}
    assert got == {(1, 2, 5), (2, 0, None), (3, 3, 8)}


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_causes_of_crowded_evictions_do_not_depend_on_slices(spark, width):
    """Few tasks, times and priorities on two machines, so that ties and a task's own schedules are common."""
    rng = np.random.default_rng(5)
    rows = {tuple(int(v) for v in (*rng.integers(1, [4, 3, 3, 25, 5]), rng.integers(1, 3))) for _ in range(300)}
    events = [(j, t, "" if m == 3 else f"m{m}", at, str(p), str(k)) for j, t, m, at, p, k in rows]
    events += [(1, 1, "", 9, "1", "2"), (2, 1, "", 8, "4", "1"), (1, 1, "m1", 9, "high", "2"), (1, 1, "m1", 0, "1", "2")]
    frame = spark.createDataFrame(events, "job_id long, task_index long, machine_id string, event_time long, priority string, event_type string")
    want = set()
    for j, t, m, at, p, k in events:
        if k != "2" or p == "high" or at == 0:
            continue
        causes = [
            (-s[3], -int(s[4]), s[0], s[1])
            for s in events
            if s[5] == "1" and s[2] == m != "" and int(s[4]) > int(p) and 0 < s[3] <= at and s[:2] != (j, t)
        ]
        best = min(causes, default=None)
        want.add((j, t, m, at, int(p), *((best[2], best[3], -best[1], -best[0]) if best else (None,) * 4)))
    got = [tuple(r) for r in evictions.eviction_causes(frame, width).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_long_samples_meet_all_neighbours_once(spark):
    rows = [(1, 0, 0, 10, 1.0), (1, 1, 5, 15, 2.0), (2, 0, 0, 100, 4.0), (2, 1, 20, 90, 8.0), (2, 1, 95, 105, None), (1, 0, 200, 210, 1.0)]
    rows = [(j, t, a, b, "m", rate, 1.0, k) for k, (j, t, a, b, rate) in enumerate(rows)]
    schema = "job_id long, task_index long, sample_start long, sample_end long, machine_id string, cpu_rate double, cpi double, line_hash long"
    got = {r.line_hash: r.load for r in neighbours.neighbour_loads(spark.createDataFrame(rows, schema), 10).collect()}
    want = {}
    for j, t, a, b, _, _, _, k in rows:
        shared = [(r[5] or 0) * max(0, min(b, r[3]) - max(a, r[2])) for r in rows if r[:2] != (j, t)]
        want[k] = pytest.approx(sum(shared) / (b - a))
    assert got == want


def test_slowdown_equals_all_pairs(spark, sf001, odd):
    """Means are compared by difference: some lie just where rounding to nine places turns."""
    for folder in (sf001, odd):
        got = q.slowdown_by_neighbours(spark, folder).toPandas().sort_values("job_id", ignore_index=True)
        want = duck(folder, sql.SLOWDOWN_BY_NEIGHBOURS_SQL).sort_values("job_id", ignore_index=True)
        assert len(got) > 50 and (got.mean_load > 0).any()
        pd.testing.assert_frame_equal(got, want, rtol=1e-9, atol=1e-12)

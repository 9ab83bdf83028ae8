"""Streaming handlers fed batch by batch must end with the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracekit.operators import boundary, events, runs
from tracekit.session import work_dir
from tracekit.sources import trace
from tracekit.streaming.boundary import LIVE_RUN_SCHEMA, TASK_EVENTS, TASK_USAGE, BoundaryStream
from tracekit.streaming.runs import RunStream

# Made-up event and usage files for the test: (file, [lines]); times grow by file.
EVENT_FILES = [
    ("e-00", ["10,,1,0,m1,1,u,0,0,,,,0", "20,,1,1,m2,1,u,0,0,,,,0", "30,,1,0,m1,4,u,0,0,,,,0"]),
    ("e-01", ["110,,1,1,m2,5,u,0,0,,,,0", "120,,2,0,m3,1,u,0,0,,,,0", "25,,1,1,m2,8,u,0,0,,,,0"]),
    ("e-02", ["210,,2,0,m3,2,u,0,0,,,,0", "220,,1,0,m1,1,u,0,0,,,,0", "bad line"]),
    ("e-03", ["310,,1,0,m1,3,u,0,0,,,,0", "320,,3,0,m4,1,u,0,0,,,,0"]),
    ("e-04", ["410,,3,0,m4,4,u,0,0,,,,0", "215,,2,0,m3,1,u,0,0,,,,0", "420,,2,0,m3,6,u,0,0,,,,0"]),
    ("e-05", ["510,,4,0,m5,1,u,0,0,,,,0"]),
]
METRICS = ",".join(["0.5"] * 15)
USAGE_FILES = [
    ("u-00", [f"0,30,1,0,m1,{METRICS}", f"0,50,1,1,m2,{METRICS}"]),
    ("u-01", [f"100,130,1,1,m2,{METRICS}", f"100,200,2,0,m3,{METRICS}"]),
    ("u-02", [f"200,260,2,0,m3,{METRICS}", f"200,300,1,0,m1,{METRICS}"]),
    ("u-03", [f"300,330,1,0,m1,{METRICS}", f"300,400,3,0,m4,{METRICS}"]),
    ("u-04", [f"400,430,3,0,m4,{METRICS}", f"400,430,2,0,m3,{METRICS}"]),
    # Arrives last but starts early and lasts far longer than a sample period.
    ("u-05", [f"5,9000,1,0,m1,{METRICS}", f"500,520,4,0,m5,{METRICS}"]),
]


def frame(spark, files, log=None):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return df.withColumn("log", F.lit(log)) if log else df


def batch_runs(spark):
    return runs.runs_from_events(events.project_task_events(frame(spark, EVENT_FILES)))


def test_run_stream_ends_with_batch_runs(spark):
    handler = RunStream(spark, work_dir(spark, "runs-stream-test"), late_files=1)
    for b, part in enumerate(EVENT_FILES):
        handler(frame(spark, [part]), b)
    got = handler.finish()
    assert sorted(got.collect()) == sorted(batch_runs(spark).collect())


def test_boundary_stream_ends_with_batch_report(spark):
    excluded = spark.createDataFrame([(3,)], "job_id bigint")
    handler = BoundaryStream(
        spark, work_dir(spark, "boundary-stream-test"), excluded, late_files=1, max_sample_period=50
    )
    # Usage file b and event file b - 1 arrive in batch b: events lag usage.
    for b in range(len(EVENT_FILES) + 1):
        ev = frame(spark, [EVENT_FILES[b - 1]], TASK_EVENTS) if b >= 1 else None
        us = frame(spark, [USAGE_FILES[b]], TASK_USAGE) if b < len(USAGE_FILES) else None
        parts = [p for p in (ev, us) if p is not None]
        df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        handler(df, b)
    live = handler.store.read("live_runs", handler.store.latest("live_runs"), LIVE_RUN_SCHEMA)
    assert (1, 0, 10, 30) not in [tuple(r) for r in live.collect()]
    got = handler.finish()
    report = boundary.boundary_usage_report(
        batch_runs(spark), trace.scan_task_usage(frame(spark, USAGE_FILES)), excluded
    )
    want = report.select("sort_key", "key", "payload")
    assert sorted(got.collect()) == sorted(want.collect())
    # The long, late sample meets the retired run through the archive.
    assert any(r.key == "1-0-5-9000" and r.sort_key == "1-0-10-30" for r in got.collect())


def steps_to_compute(plan) -> list[str]:
    """Names of the plan's steps, without those whose kept result is read."""
    children = plan.children()
    below = [steps_to_compute(children.apply(i)) for i in range(children.size())]
    return [plan.nodeName(), *(name for names in below for name in names)]


def test_a_batch_is_sequenced_and_matched_once(spark, monkeypatch):
    handler = BoundaryStream(
        spark, work_dir(spark, "boundary-stream-test"), spark.createDataFrame([(3,)], "job_id bigint"), late_files=1
    )
    steps, write = {}, handler.store.write

    def recorded(df, name, batch_id, **options):
        steps[name, batch_id] = steps_to_compute(df._jdf.queryExecution().withCachedData())
        write(df, name, batch_id, **options)

    monkeypatch.setattr(handler.store, "write", recorded)
    monkeypatch.setattr(handler.runs.store, "write", recorded)
    # Made-up odd lines: repeated, empty, missing, and a period that ends before it starts.
    event_files = [(name, [line for line in lines for _ in range(2)] + ["", None]) for name, lines in EVENT_FILES[1:5]]
    odd = [f"330,300,1,0,m1,{METRICS}", "", None]
    usage_files = [(name, [line for line in lines for _ in range(2)] + odd) for name, lines in USAGE_FILES[1:5]]
    for b in range(2):
        part = slice(2 * b, 2 * b + 2)
        handler(frame(spark, event_files[part], TASK_EVENTS).union(frame(spark, usage_files[part], TASK_USAGE)), b)
    for name in ("records", "samples", "events", "runs"):
        assert not {"Window", "Join", "Aggregate"} & set(steps[name, 1]), name

    got = handler.finish()
    found = runs.runs_from_events(events.project_task_events(frame(spark, event_files)))
    samples = trace.scan_task_usage(frame(spark, usage_files))
    report = boundary.boundary_usage_report(found, samples, handler.excluded)
    want = sorted(report.select("sort_key", "key", "payload").collect())
    assert want and sorted(got.collect()) == want

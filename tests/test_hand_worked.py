"""Hand-worked cases for the edge rules, compared as exact text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracekit.operators import boundary, events, exports, runs, windows
from tracekit.sinks import text as text_sink
from tracekit.sources import trace
from tracekit.sources.keyed import scan_keyed_lines

# Made-up task-event lines for the test, in file order.
EVENT_LINES = """0,,9,0,,0,u1,1,2,0.1,0.2,0.3,0
20,,9,0,71,1,u1,1,2,0.1,0.2,0.3,0
30,,9,0,71,2,u1,1,5,0.4,0.2,0.3,0
100,,9,0,72,1,u1,1,2,0.1,0.2,0.3,0
350,,9,0,72,4,u1,1,2,0.1,0.2,3e-05,
10,,9,1,73,1,u1,1,2,0.1,0.2,0.3,0
15,,9,1,73,8,u1,1,2,0.1,0.2,0.3,0
40,,9,1,73,4,u1,1,2,0.1,0.2,0.3,0
60,,10,0,75,5,u2,0,0,,,,1
5,,10,0,74,1,u2,0,0,,,,1
50,,10,0,75,1,u2,0,0,,,,1
70,,10,0,76,1,u2,0,0,,,,1
18446744073709551615,,10,0,76,4,u2,0,0,,,,1
10,,11,0,77,1,u3,2,9,0.5,0.5,0.5,0
9223372036854775807,,11,0,77,6,u3,2,9,0.5,0.5,0.5,0
10,,12,0,78,1,u4,3,1,0.6,0.6,0.6,0
10,,12,0,78,3,u4,3,1,0.6,0.6,0.6,0
10,,13,,79,1,u5,0,0,,,,0
20,,13,,79,4,u5,0,0,,,,0"""

EXPECTED_RUN_TEXT = [
    "(9,20,30,9,0,71,2,1,5,0.4,0.2,0.3,0)",
    "(9,100,350,9,0,72,4,1,2,0.1,0.2,3e-05,)",
    "(10,50,60,10,0,75,5,0,0,,,,1)",
    "(11,10,9223372036854775807,11,0,77,6,2,9,0.5,0.5,0.5,0)",
    "(12,10,10,12,0,78,3,3,1,0.6,0.6,0.6,0)",
]

# Made-up usage-sample lines for the test.
USAGE_LINES = """0,100,9,0,71,0.10,b,c,d,e,f,g,h,i,j,k,l,m,n,o
100,200,9,0,72,0.20,b,c,d,e,f,g,h,i,j,,l,m,n,
200,300,9,0,72,0.30,b,c,d,e,f,g,h,i,j,k,l,m,n,o
300,400,9,0,72,0.40,b,c,d,e,f,g,h,i,j,k,l,m,n,o
0,100,9,1,73,0.50,b,c,d,e,f,g,h,i,j,k,l,m,n,o
0,100,10,0,99,0.60,b,c,d,e,f,g,h,i,j,k,l,m,n,o
0,100,11,0,77,0.70,b,c,d,e,f,g,h,i,j,k,l,m,n,o
100,200,11,0,77,0.80,b,c,d,e,f,g,h,i,j,k,l,m,n,o
0,100,12,0,78,0.90,b,c,d,e,f,g,h,i,j,k,l,m,n,o"""

EXPECTED_REPORT = [
    "10-0-0-100|0.60,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
    "11-0-0-100|0.70,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
    "9-0-0-100|0.10,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
    "9-0-100-200|0.20,b,c,d,e,f,g,h,i,j,,l,m,n,",
    "9-0-300-400|0.40,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
    "9-0-0-100|0.10,b,c,d,e,f,g,h,i,j,k,l,m,n,o",
]


def lines_frame(spark, text, file_name="part-00000.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def hand_runs(spark):
    return runs.runs_from_events(events.project_task_events(lines_frame(spark, EVENT_LINES)))


@pytest.fixture(scope="module")
def hand_samples(spark):
    return trace.scan_task_usage(lines_frame(spark, USAGE_LINES))


@pytest.fixture(scope="module")
def excluded(spark):
    return spark.createDataFrame([(12,)], "job_id bigint")


def test_runs_text(hand_runs):
    got = sorted(r.line for r in runs.with_run_line(hand_runs).select("line").collect())
    assert got == sorted(EXPECTED_RUN_TEXT)


def test_run_text_round_trip(spark, hand_runs, scratch_dir):
    out = f"{scratch_dir}/hand-runs"
    text_sink.write_lines(runs.with_run_line(hand_runs).select("line"), out)
    back = trace.scan_run_intervals(text_sink.read_ordered_lines(spark, out).select("line"))
    cols = hand_runs.columns
    assert sorted(back.select(*cols).collect()) == sorted(hand_runs.collect())


def test_boundary_report_order(hand_runs, hand_samples, excluded):
    report = boundary.boundary_usage_report(hand_runs, hand_samples, excluded)
    got = [f"{r.key}|{r.payload}" for r in report.orderBy("position").collect()]
    assert got == EXPECTED_REPORT
    assert [r.position for r in report.orderBy("position").collect()] == list(range(1, 7))


def test_report_written_in_order(spark, hand_runs, hand_samples, excluded, scratch_dir):
    report = boundary.boundary_usage_report(hand_runs, hand_samples, excluded)
    out = f"{scratch_dir}/hand-report"
    text_sink.write_keyed_lines(report, out, [F.col("position")])
    back = text_sink.read_ordered_lines(spark, out).orderBy("position").collect()
    assert [r.line for r in back] == EXPECTED_REPORT
    with pytest.raises(Exception):
        text_sink.write_keyed_lines(report, out, [F.col("position")])
    parsed = scan_keyed_lines(text_sink.read_ordered_lines(spark, out)).orderBy("position")
    assert [f"{r.key}|{r.payload}" for r in parsed.collect()] == EXPECTED_REPORT


def test_count_and_split_keys(spark, hand_runs, hand_samples, excluded, scratch_dir):
    report = boundary.boundary_usage_report(hand_runs, hand_samples, excluded)
    counts = exports.count_keys(report).collect()[0]
    assert (counts.n_lines, counts.n_keys, counts.n_jobs) == (6, 5, 3)
    out = f"{scratch_dir}/hand-split"
    text_sink.split_by_key(report, out, "key", "payload", [F.col("position")])
    back = text_sink.read_split(spark, out, "key").collect()
    assert len({r.key for r in back}) == 5
    twice = sorted((r.position, r.payload) for r in back if r.key == "9-0-0-100")
    assert twice == [(1, "0.10,b,c,d,e,f,g,h,i,j,k,l,m,n,o"), (2, "0.10,b,c,d,e,f,g,h,i,j,k,l,m,n,o")]
    text_sink.split_by_key(report, out, "key", "payload", [F.col("position")])
    assert len(text_sink.read_split(spark, out, "key").collect()) == 6
    text_sink.split_by_key(report, out, "key", "payload", [F.col("position")], mode="append")
    assert len(text_sink.read_split(spark, out, "key").collect()) == 12


def test_pending_jobs(spark, hand_runs):
    # Made-up listing: one trailing carriage return and one name of another form.
    listing = spark.createDataFrame([("job_9",), ("job_12\r",), ("job_x",), (" job_9 ",)], "name string")
    exported = exports.scan_manifest(listing)
    assert sorted(r.job_id for r in exported.collect()) == [9, 12]
    pending = exports.pending_jobs(hand_runs, exported)
    assert sorted(r.job_id for r in pending.collect()) == [10, 11]


@pytest.mark.parametrize(
    "size,step,expected",
    [
        (4, 4, [(0, 4, 2.5), (4, 4, 6.5), (8, 1, 9.0)]),
        (4, 2, [(0, 4, 2.5), (2, 4, 4.5), (4, 4, 6.5), (6, 3, 8.0), (8, 1, 9.0)]),
        (5, 3, [(0, 5, 3.0), (3, 5, 6.0), (6, 3, 8.0)]),
        (2, 4, [(0, 2, 1.5), (4, 2, 5.5), (8, 1, 9.0)]),
    ],
)
def test_windows(spark, size, step, expected):
    series = spark.createDataFrame(
        [(1, t, float(t + 1)) for t in range(10)], "series_id bigint, tick bigint, value double"
    )
    got = windows.window_stats(series, ["series_id"], 9, size, step).orderBy("window_start")
    assert [(r.window_start, r.n, r.avg_value) for r in got.collect()] == expected
    assert all(r.window_end == r.window_start + size for r in got.collect())


@pytest.mark.parametrize(
    "text",
    [
        "9999999999999999999,,9,0,71,1,u1,1,2,0.1,0.2,0.3,0",
        ",,9,0,71,1,u1,1,2,0.1,0.2,0.3,0",
        "10,,x9,0,71,1,u1,1,2,0.1,0.2,0.3,0",
    ],
)
def test_bad_event_lines(spark, text):
    lines = lines_frame(spark, text)
    assert events.project_task_events(lines, on_error="drop").count() == 0
    with pytest.raises(Exception):
        events.project_task_events(lines, on_error="fail").collect()
    assert trace.quarantine_event_lines(lines).collect()[0].reason == "bad_number"


def test_bad_usage_and_keyed_lines(spark):
    short = lines_frame(spark, "0,100,9,0,71,0.10,b,c,d,e,f,g,h,i,j,k,l,m,n")
    assert trace.scan_task_usage(short).count() == 0
    with pytest.raises(Exception):
        trace.scan_task_usage(short, on_error="fail").collect()
    assert trace.quarantine_usage_lines(short).collect()[0].reason == "field_count"
    keyed = spark.createDataFrame([(1, "no pipe here"), (2, "k|p|rest")], "position bigint, line string")
    with pytest.raises(Exception):
        scan_keyed_lines(keyed).collect()
    kept = scan_keyed_lines(keyed, on_error="drop").collect()
    assert [(r.key, r.payload) for r in kept] == [("k", "p")]


def test_quarantine_reasons_in_order(spark):
    text = "\n".join(
        [
            "1,2,3",
            "18446744073709551615,,9,,71,1,u1,1,2,0.1,0.2,0.3,0",
            "10,,9,,71,1,u1,1,2,0.1,0.2,0.3,0",
            "10,,,0,71,1,u1,1,2,0.1,0.2,0.3,0",
            "10,,9,0,71,1,u1,1,2,0.1,0.2,0.3,0",
        ]
    )
    got = trace.quarantine_event_lines(lines_frame(spark, text)).orderBy("line_no").collect()
    assert [r.reason for r in got] == ["field_count", "oversized_time", "empty_task_index", "bad_number"]


def test_series_text_and_parquet_agree(spark, scratch_dir):
    from tracekit.sources.series import read_series

    rows = [(1, t, float(t + 1)) for t in range(10)] + [(1, -3, 5.0)]
    df = spark.createDataFrame(rows, "series_id bigint, tick bigint, value double")
    df.write.parquet(f"{scratch_dir}/series-parquet")
    df.select("tick", "value").coalesce(1).write.csv(f"{scratch_dir}/series-text")
    from_parquet = read_series(spark, f"{scratch_dir}/series-parquet", 9)
    from_text = read_series(spark, f"{scratch_dir}/series-text", 9, fmt="csv")
    a = windows.window_stats(from_parquet, ["series_id"], 9, 4, 2).drop("series_id").collect()
    b = windows.window_stats(from_text, ["series"], 9, 4, 2).drop("series").collect()
    assert sorted(a) == sorted(b)
    assert [r.window_start for r in sorted(a)] == [0, 2, 4, 6, 8]

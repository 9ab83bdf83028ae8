"""Properties checked against brute-force versions on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracekit.functions.ordering import number_rows, number_within
from tracekit.functions.timeaxis import floor_div
from tracekit.operators import boundary, windows
from tracekit.sources.lines import read_text_lines

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
TIMES = st.one_of(
    st.integers(-50, 400),
    st.sampled_from([0, 2**63 - 1, -(2**63), 2**62]),
)


@st.composite
def runs_and_samples(draw):
    runs = []
    for _ in range(draw(st.integers(0, 8))):
        a, b = sorted([draw(TIMES), draw(TIMES)])
        runs.append((draw(st.integers(1, 2)), draw(st.integers(0, 1)), a, b))
    samples = []
    for i in range(draw(st.integers(0, 10))):
        s = draw(TIMES)
        e = draw(st.one_of(st.just(s), TIMES))
        samples.append((draw(st.integers(1, 2)), draw(st.integers(0, 1)), s, e, f"s{i}"))
    if samples and draw(st.booleans()):
        samples.append(samples[0])
    return runs, samples


@SETTINGS
@given(data=runs_and_samples(), width=st.sampled_from([1, 7, 100]))
@example(data=([(1, 0, -1, 2**63 - 1)], [(1, 0, -1, 2**63 - 1, "s0")]), width=1)
def test_bucketed_match_equals_plain_join(spark, data, width):
    run_rows, sample_rows = data
    r = spark.createDataFrame(run_rows, "job_id bigint, task_index bigint, run_start bigint, run_end bigint")
    s = spark.createDataFrame(
        sample_rows, "job_id bigint, task_index bigint, sample_start bigint, sample_end bigint, tag string"
    )
    got = boundary.match_boundary_samples(r, s, bucket_width=width, max_buckets=3)
    want = []
    for jr, tr, a, b in run_rows:
        for js, ts, lo, hi, tag in sample_rows:
            if (jr, tr) == (js, ts) and (lo <= a <= hi or lo <= b <= hi):
                want.append((jr, tr, a, b, lo, hi, tag, lo <= a <= hi, lo <= b <= hi))
    cols = ["job_id", "task_index", "run_start", "run_end", "sample_start", "sample_end", "tag", "start_in", "end_in"]
    assert sorted(tuple(x) for x in got.select(*cols).collect()) == sorted(want)


@SETTINGS
@given(
    ticks=st.lists(st.tuples(st.integers(-5, 60), st.one_of(st.none(), st.floats(0, 100))), max_size=40),
    extent=st.integers(1, 60),
    size=st.integers(1, 20),
    step=st.integers(1, 25),
)
def test_sliced_windows_equal_brute_force(spark, ticks, extent, size, step):
    rows = [(1, t, v) for t, v in ticks]
    df = spark.createDataFrame(rows, "series_id bigint, tick bigint, value double")
    got = {
        (r.window_start, r.n): r.avg_value
        for r in windows.window_stats(df, ["series_id"], extent, size, step).collect()
    }
    want = {}
    for k in range(0, extent // step + 2):
        inside = [v for _, t, v in rows if 0 <= t < extent and k * step <= t < k * step + size]
        if inside:
            vals = [v for v in inside if v is not None]
            want[(k * step, len(inside))] = sum(vals) / len(vals) if vals else None
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None) == (value is None)
        if value is not None:
            assert abs(got[key] - value) <= 1e-9 * max(1.0, abs(value))


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from("abc"), st.integers(-3, 3)), max_size=40))
def test_row_numbers(spark, values):
    df = spark.createDataFrame(values, "k string, v bigint").repartition(3)
    got = number_rows(df, [F.col("k"), F.col("v")]).collect()
    assert sorted(r.position for r in got) == list(range(1, len(values) + 1))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.position)] == sorted(values)
    within = number_within(df, ["k"], [F.col("v")]).collect()
    for key in set(k for k, _ in values):
        mine = sorted((r.position, r.v) for r in within if r.k == key)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
        assert [v for _, v in mine] == sorted(v for k, v in values if k == key)


def test_floor_div_is_exact(spark):
    values = [0, 1, -1, 299, 300, -300, -301, 2**63 - 1, -(2**63), 2**62 + 7]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r.q for r in df.select(floor_div("x", 300).alias("q")).collect()]
    assert got == [v // 300 for v in values]


def test_text_line_numbers_across_splits(spark, scratch_dir):
    path = f"{scratch_dir}/many-lines"
    n = 20000
    spark.range(n).selectExpr("concat('line-', lpad(cast(id as string), 6, '0')) AS value").coalesce(
        1
    ).write.text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = read_text_lines(spark, path)
        assert back.rdd.getNumPartitions() > 1
        got = back.select("line_no", "line", "position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in got) == list(range(1, n + 1))
    assert all(r.line == f"line-{r.line_no - 1:06d}" and r.position == r.line_no for r in got)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from tracekit.plans import export_queries, trace_queries

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            report = trace_queries.boundary_usage_report(spark, sf001).collect()
            split = export_queries.split_by_key(spark, sf001).collect()
            results.append((sorted(report), sorted(split)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@SETTINGS
@given(
    events=st.lists(
        st.tuples(st.integers(0, 1), st.sampled_from([0, 1, 5, 9, 10, 11, 30, 2**63 - 1]), st.sampled_from("1248")),
        max_size=30,
    ),
    width=st.sampled_from([1, 3, 10, 1000]),
)
def test_sliced_sequencing_equals_one_window(spark, events, width):
    from tracekit.operators.events import sequence_task_events

    rows = [("f", i, t, 7, task, ty) for i, (task, t, ty) in enumerate(events)]
    df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, event_time bigint, job_id bigint, task_index bigint, event_type string"
    )
    got = {
        (r.task_index, r.line_no): (r.seq, r.prev_time, r.prev_type)
        for r in sequence_task_events(df, slice_width=width).collect()
    }
    want = {}
    for task in {t for t, _, _ in events}:
        mine = sorted((t, i, ty) for i, (tk, t, ty) in enumerate(events) if tk == task)
        for pos, (t, i, ty) in enumerate(mine):
            prev = mine[pos - 1] if pos else (None, None, None)
            want[(task, i)] = (pos + 1, prev[0], prev[2])
    assert got == want

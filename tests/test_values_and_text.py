"""Values and text that simple inputs do not hold: extreme numbers, exponents, carriage returns."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tracekit.functions.text import decimal_or_null, strict_long
from tracekit.operators.runs import last_known_time, machine_run_load
from tracekit.operators.windows import sliding_average, tumbling_average
from tracekit.session import work_dir
from tracekit.sinks.text import read_ordered_lines, write_lines

DAY = 86_400_000_000


def test_window_means_keep_tiny_large_and_undefined_values(spark):
    rows = [(1, 0, 3e-12), (1, 1, 5e-12), (1, 10, 1e29), (1, 11, 3e29), (1, 20, math.nan), (1, 30, None)]
    series = spark.createDataFrame(rows, "series_id long, tick long, value double")
    for frame in (tumbling_average(series, 100, 10), sliding_average(series, 100, 10, 10)):
        means = {r.window_start: r.avg_value for r in frame.collect()}
        assert math.isclose(means[0], 4e-12) and math.isclose(means[10], 2e29)
        assert math.isnan(means[20]) and means[30] is None


def test_numbers_in_text(spark):
    rows = [("3e-05",), ("9\r",), ("9\n",), ("9",), ("1.5E+2",), ("e5",)]
    got = spark.createDataFrame(rows, "t string").select(strict_long("t"), decimal_or_null("t")).collect()
    assert [r[0] for r in got] == [None, None, None, 9, None, None]
    assert [r[1] for r in got] == [3e-05, 9.0, 9.0, 9.0, 150.0, None]


def test_carriage_returns_stay_inside_their_line(spark):
    path = work_dir(spark, "carriage-returns")
    lines = ["a|b\rc", "d|\r", "e|f"]
    write_lines(spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1), path)
    assert [r.line for r in read_ordered_lines(spark, path).orderBy("position").collect()] == lines


def test_part_files_are_read_by_number(spark):
    path = work_dir(spark, "many-parts")
    for number in ("10001", "100000"):
        write_lines(spark.createDataFrame([(number,)], "value string").coalesce(1), f"{path}/{number}")
        fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = fs.Path(f"{path}/{number}")
        system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        part = next(s.getPath() for s in system.listStatus(folder) if s.getPath().getName().startswith("part-"))
        system.mkdirs(fs.Path(f"{path}/all"))
        assert system.rename(part, fs.Path(f"{path}/all/part-{number}-x.txt"))
    got = read_ordered_lines(spark, f"{path}/all").orderBy("position")
    assert [r.line for r in got.collect()] == ["10001", "100000"]


def test_machine_load_covers_late_and_open_runs(spark):
    rows = [("m", 40 * DAY, 40 * DAY + 5), ("m", 41 * DAY, 2**63 - 1)]
    runs = spark.createDataFrame(rows, "machine_id string, run_start long, run_end long")
    load = machine_run_load(runs, last_known_time(runs) + 1, DAY)
    assert sorted((r.window_start // DAY, r.n_runs) for r in load.collect()) == [(40, 1), (41, 1)]
    assert machine_run_load(runs.where(F.lit(False)), 0, DAY).count() == 0

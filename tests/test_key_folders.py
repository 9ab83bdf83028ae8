"""Outputs with a folder per key: names, replacement, and what they cost on a mounted disk."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tracekit.session import mounted_path, work_dir
from tracekit.sinks.exports import complete_jobs, write_job_outputs
from tracekit.sinks.text import read_split, split_by_key

KEYS = ["7", "07", "a/b=c%", "two words", "x:y?*[z]^{", "tab\t'\"#\\", "", None]


def split(df, out, partitions=3):
    split_by_key(df, out, "key", "payload", [F.col("n")], partitions=partitions)


def lines_of(spark, out):
    return sorted((r.key or "", r.position, r.payload) for r in read_split(spark, out, "key").collect())


def test_folders_are_named_as_partitions_and_cost_one_file(spark):
    rows = spark.createDataFrame([(k, f"line {k}", 1) for k in KEYS], "key string, payload string, n int")
    out, partitioned = work_dir(spark, "keys"), work_dir(spark, "keys")
    split(rows, out)
    rows.select("payload", "key").write.partitionBy("key").text(partitioned)
    folders = [{p.name for p in Path(mounted_path(spark, o)).iterdir() if p.is_dir()} for o in (out, partitioned)]
    assert folders[0] == folders[1]
    # No checksum file beside each output: creating one starts a process or two.
    assert not [p for p in Path(mounted_path(spark, out)).glob("key=*/*") if p.suffix == ".crc"]
    assert {(k, n) for k, n, _ in lines_of(spark, out)} == {(k or "", 1) for k in KEYS} | {("", 2)}


def test_only_written_keys_are_replaced_and_long_ones_stay_in_order(spark):
    out = work_dir(spark, "keys")
    first = spark.range(300).select(F.lit("long").alias("key"), F.col("id").cast("string").alias("payload"), F.col("id").alias("n"))
    other = spark.createDataFrame([("kept", None, 1), ("kept", "b", 2)], "key string, payload string, n long")
    split(first.union(other), out, partitions=5)
    wanted = [("kept", 1, ""), ("kept", 2, "b")]
    assert lines_of(spark, out) == sorted(wanted + [("long", i + 1, str(i)) for i in range(300)])
    again = first.where("n >= 100").union(spark.createDataFrame([("new", "c", 1)], "key string, payload string, n long"))
    split(again, out, partitions=4)
    assert lines_of(spark, out) == sorted([*wanted, ("new", 1, "c")] + [("long", i + 1, str(i + 100)) for i in range(200)])
    split(other.where("false"), out)
    assert len(lines_of(spark, out)) == 203


def most_tasks(spark, group, action):
    """What ``action`` returns, and the tasks of its largest stage."""
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        result = action()
    finally:
        sc._jsc.clearJobGroup()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    stages = [tracker.getStageInfo(s) for job in jobs if job for s in job.stageIds]
    return result, max(s.numTasks for s in stages if s)


def test_reading_many_outputs_takes_no_task_per_folder(spark):
    out = work_dir(spark, "keys")
    split(spark.range(60).select(F.col("id").cast("string").alias("key"), F.lit("a").alias("payload"), F.col("id").alias("n")), out)
    lines, tasks = most_tasks(spark, "read-keys", lambda: lines_of(spark, out))
    assert lines == sorted((str(i), 1, "a") for i in range(60))
    assert tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_finished_exports_are_found_without_a_task_per_job(spark):
    out = work_dir(spark, "jobs")
    records = spark.range(60).select(F.col("id").alias("job_id"), F.col("id").alias("run_start"), F.lit("a,b").alias("record"))
    write_job_outputs(records.where("job_id > 0"), out)
    done, tasks = most_tasks(spark, "find-finished", lambda: complete_jobs(spark, records, out).collect())
    assert sorted(r.job_id for r in done) == list(range(1, 60))
    assert tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Job behaviour beyond the returned rows: folders, listings, rounds and strictness."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tracekit.operators import exports
from tracekit.plans import export_queries as eq
from tracekit.plans import trace_queries as tq
from tracekit.plans import window_queries as wq
from tracekit.session import list_child_names, work_dir
from tracekit.sinks import exports as export_sink
from tracekit.sinks.text import write_stamped_result


def test_stamped_folder_name_and_no_overwrite(spark, sf0001):
    prefix = work_dir(spark, "stamp") + "/avg-"
    result = wq.tumbling_average(spark, sf0001)
    when = dt.datetime(2026, 3, 1, 12, 34, 56)
    path = write_stamped_result(result, prefix, when)
    assert path == prefix + "20260301123456"
    assert re.fullmatch(r".*avg-\d{14}", path)
    assert sorted(spark.read.parquet(path).collect()) == sorted(result.collect())
    with pytest.raises(FileExistsError):
        write_stamped_result(result, prefix, when)
    later = write_stamped_result(result, prefix, when + dt.timedelta(seconds=1))
    assert later != path


def test_batches_fill_the_listing(spark, sf001):
    listing_path = eq.own_listing(spark, sf001)
    out = work_dir(spark, "batches")
    runs = tq.run_intervals(spark, sf001)
    summary = export_sink.export_jobs_in_batches(spark, runs, listing_path, out, batch_size=10).collect()
    pending = sorted(r.job_id for r in eq.pending_jobs(spark, sf001).collect())
    assert sorted(r.job_id for r in summary) == pending
    ranks = {job: i + 1 for i, job in enumerate(pending)}
    assert all(r.batch == (ranks[r.job_id] - 1) // 10 + 1 for r in summary)
    listing = spark.read.parquet(listing_path)
    assert exports.pending_jobs(runs, exports.scan_manifest(listing)).count() == 0
    again = export_sink.export_jobs_in_batches(spark, runs, listing_path, out, batch_size=10)
    assert again.count() == 0
    back = export_sink.read_job_outputs(spark, out)
    assert back.select("job_id").distinct().count() == len(pending)


def test_refreshed_listing_leaves_nothing_pending(spark, sf001):
    listed = eq.refresh_export_listing(spark, sf001)
    assert listed.where(~F.col("name").rlike(r"^job_[0-9]+$")).count() == 0
    runs = tq.run_intervals(spark, sf001)
    assert exports.pending_jobs(runs, exports.scan_manifest(listed.select("name"))).count() == 0


def test_listing_swap_keeps_previous(spark, sf001):
    listing_path = eq.own_listing(spark, sf001)
    out = work_dir(spark, "swap")
    export_sink.refresh_export_listing(spark, tq.run_intervals(spark, sf001), listing_path, out)
    parent, name = listing_path.rsplit("/", 1)
    siblings = list_child_names(spark, parent)
    assert name in siblings
    assert any(s.startswith(f"{name}.previous-") for s in siblings)
    assert not any(s.startswith(f"{name}.next-") for s in siblings)


def test_strict_validation_fails_on_bad_lines(spark, sf0001):
    summary = tq.validate_trace_files(spark, sf0001).collect()
    assert any(r.reason != "ok" for r in summary)
    with pytest.raises(ValueError):
        tq.validate_trace_files(spark, sf0001, strict=True)


def test_events_to_runs_sets_rejected_lines_aside(spark, sf0001):
    out = work_dir(spark, "runs-job")
    runs = eq.events_to_runs(spark, sf0001, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    bad = tq.quarantine_event_lines(spark, sf0001)
    assert sorted(rejected.collect()) == sorted(bad.collect())
    positions = sorted(r.position for r in runs.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_boundary_export_refuses_existing_target_and_sets_lines_aside(spark, sf0001):
    out = work_dir(spark, "export-target")
    back = eq.boundary_usage_export(spark, sf0001, out)
    assert back.count() == tq.boundary_usage_report(spark, sf0001).count()
    rejected = spark.read.parquet(f"{out}-rejected")
    assert rejected.count() == (
        tq.quarantine_event_lines(spark, sf0001).count() + tq.quarantine_usage_lines(spark, sf0001).count()
    )
    with pytest.raises(FileExistsError):
        eq.boundary_usage_export(spark, sf0001, out)
    assert spark.read.text(out).count() == back.count()


def test_listing_survives_a_stop_between_its_renames(spark):
    path = f"{work_dir(spark, 'swap')}/listing"
    names = spark.createDataFrame([("job_7",)], "name string")
    names.write.parquet(f"{path}.next-1")
    names.where("false").write.parquet(f"{path}.previous-1")
    export_sink.settle_listing(spark, path)
    export_sink.settle_listing(spark, path)
    assert [r.name for r in spark.read.parquet(path).collect()] == ["job_7"]


def test_report_split_counts_what_it_wrote(spark, sf0001):
    out = work_dir(spark, "split")
    for _ in range(2):
        rows = eq.split_report_by_key(spark, sf0001, out)
    counts = spark.read.parquet(f"{out}-counts").collect()
    assert [(c.n_lines, c.n_keys) for c in counts] == [(rows.count(), rows.select("key").distinct().count())] * 2

"""Boundary-usage records over streams of task-event and usage files.

Both logs arrive as one stream of lines tagged with their log. Runs become
final as in ``streaming.runs``; samples may arrive before or after the runs
they match. Every (run, sample) pair is matched exactly once, in the batch
where the later of the two appears:

- runs that became final in this batch are matched with every sample held
  so far and the samples of this batch;
- runs emitted in earlier batches are matched with this batch's samples.

One join does both, and finds the samples that pending schedules still need, so
a batch's samples are shuffled once.

A sample is kept only while it can still match a run not yet emitted: a
future run ends at or after the safe time, and starts either there too or at
its task's pending schedule (the anchor), so a sample ending before the safe
time that holds no anchor time of its task is dropped.

Emitted runs (key and endpoints) stay live only while a later sample could
still hold one of their endpoints. Usage lines arrive at most ``late_files``
files late, so every later sample starts after the largest sample start of
the usage files more than ``late_files`` back, less one sample period (the
period covers files cut by sample end rather than start). Runs ending before
that bound retire from the live set; a later sample longer than
``max_sample_period`` is matched against every run emitted so far instead,
so the result stays exact either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.boundary import (
    RUN_KEY,
    TASK,
    exclude_jobs,
    exclusion_ids,
    format_usage_records,
    match_boundary_samples,
    run_sort_key,
)
from ..functions.text import strict_long, with_split_fields
from ..schemas import SAMPLE_PERIOD_MICROS
from ..sources.lines import LINE_COLUMNS
from ..sources.trace import quarantine_usage_lines, scan_task_usage
from .runs import FILE_SCHEMA, RUN_SCHEMA, RunStream, advance, safe_time_after
from .snapshots import SnapshotStore

TASK_EVENTS, TASK_USAGE = "task_events", "task_usage"

SAMPLE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("task_index", T.LongType()),
        T.StructField("sample_start", T.LongType()),
        T.StructField("sample_end", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
LIVE_RUN_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("job_id", "task_index", "run_start", "run_end")]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sort_key", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _records(matches: DataFrame) -> DataFrame:
    return matches.select(
        F.concat_ws("|", run_sort_key(), F.col("key"), F.col("payload")).alias("value")
    )


class BoundaryStream:
    """``foreachBatch`` handler for lines tagged ``log`` = task_events or task_usage.

    Writes ``records`` (text ``sort_key|key|payload``, one folder per batch)
    besides the run state of ``RunStream`` and the held ``samples``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        excluded: DataFrame,
        late_files: int = 3,
        max_sample_period: int = SAMPLE_PERIOD_MICROS,
    ):
        self.spark = spark
        self.store = SnapshotStore(spark, base)
        self.runs = RunStream(spark, base, late_files)
        self.excluded = exclusion_ids(excluded)
        self.late_files = late_files
        self.max_sample_period = max_sample_period

    def _retire_before(self, usage: DataFrame, batch_id: int) -> int | None:
        """Record usage-file progress; the time before which no later sample starts."""
        seen = self.store.read("usage_files", batch_id - 1, FILE_SCHEMA)
        fields = with_split_fields(usage, "line", "__f")
        new_files = fields.where(F.size("__f") == 20).groupBy("file_name").agg(
            F.max(strict_long(F.col("__f")[0])).alias("max_time")
        )
        merged = seen.unionByName(new_files).groupBy("file_name").agg(F.max("max_time").alias("max_time"))
        self.store.write(merged, "usage_files", batch_id)
        bound = safe_time_after(self.store.read("usage_files", batch_id, FILE_SCHEMA), self.late_files)
        if bound is None:
            return None
        return max(bound - self.max_sample_period, -(2**63))

    def _samples(self, lines: DataFrame) -> DataFrame:
        usage = exclude_jobs(scan_task_usage(lines), self.excluded)
        return format_usage_records(usage).select(*SAMPLE_STATE_SCHEMA.fieldNames())

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        lines.persist()
        events = lines.where(F.col("log") == TASK_EVENTS).select(*LINE_COLUMNS)
        usage = lines.where(F.col("log") == TASK_USAGE).select(*LINE_COLUMNS)

        seq, safe = self.runs.step(events, batch_id)
        new_runs, run_state = advance(seq)
        run_state = run_state.persist()
        new_keys = exclude_jobs(new_runs.select(*RUN_KEY), self.excluded)
        live = self.store.read("live_runs", batch_id - 1, LIVE_RUN_SCHEMA)
        held = self.store.read("samples", batch_id - 1, SAMPLE_STATE_SCHEMA)
        arrived = self._samples(usage).persist()
        span = F.col("sample_end") - F.col("sample_start")
        long_ones = arrived.where(span > self.max_sample_period)

        # A pending schedule is a run of which only the start is known.
        anchor = F.col("event_time")
        pending = run_state.where(F.col("anchor")).select(*TASK, anchor.alias("run_start"), anchor.alias("run_end"))
        runs = new_keys.withColumn("kind", F.lit("new"))
        runs = runs.unionByName(live.withColumn("kind", F.lit("live")))
        runs = runs.unionByName(pending.withColumn("kind", F.lit("pending")))
        samples = held.withColumn("for_live", F.lit(False)).unionByName(
            arrived.withColumn("for_live", span <= self.max_sample_period)
        )
        kind, old = F.col("kind"), F.col("sample_end") < F.lit(safe)
        wanted = (kind == "new") | ((kind == "live") & F.col("for_live")) | ((kind == "pending") & old)
        matched = match_boundary_samples(runs, samples).where(wanted).persist()

        records = _records(matched.where(kind != "pending"))
        if long_ones.limit(1).count():
            archive = exclude_jobs(
                self.store.read_before("runs", batch_id, RUN_SCHEMA).select(*RUN_KEY), self.excluded
            )
            records = records.unionByName(_records(match_boundary_samples(archive, long_ones)))
        self.store.write(records, "records", batch_id, fmt="text")

        retire = self._retire_before(usage, batch_id)
        still_live = live.unionByName(new_keys)
        if retire is not None:
            still_live = still_live.where(F.col("run_end") >= F.lit(retire))
        self.store.write(still_live, "live_runs", batch_id)
        self.store.write(quarantine_usage_lines(usage), "rejected_usage", batch_id)

        keep_late = held.unionByName(arrived).where(~old)
        on_anchor = matched.where(kind == "pending").select(*keep_late.columns)
        self.store.write(keep_late.unionByName(on_anchor), "samples", batch_id)
        self.store.write(run_state, "events", batch_id)
        self.store.write(new_runs, "runs", batch_id)
        for frame in (matched, arrived, run_state, seq, lines):
            frame.unpersist()

    def finish(self) -> DataFrame:
        """End of input: emit the held runs, match them with the held samples."""
        last = self.store.latest("events")
        final_runs = self.runs.held_runs().persist()
        keys = exclude_jobs(final_runs.select(*RUN_KEY), self.excluded)
        held = self.store.read("samples", last, SAMPLE_STATE_SCHEMA)
        self.store.write(_records(match_boundary_samples(keys, held)), "records", "final", fmt="text")
        self.store.write(final_runs, "runs", "final")
        final_runs.unpersist()
        return self.records()

    def records(self) -> DataFrame:
        """Every record emitted so far as ``(sort_key, key, payload)``."""
        text = self.spark.read.text(f"{self.store.base}/records").select("value")
        parts = F.split(F.col("value"), r"\|", -1)
        return text.select(
            parts[0].alias("sort_key"), parts[1].alias("key"), parts[2].alias("payload")
        )


def tag_lines(lines: DataFrame, log: str) -> DataFrame:
    return lines.select(*LINE_COLUMNS).withColumn("log", F.lit(log))

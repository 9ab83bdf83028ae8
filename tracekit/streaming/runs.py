"""Run extraction over a stream of task-event files that may hold late lines.

Files arrive in name order and are cut by event time; a line may arrive up to
``late_files`` files after the file its time belongs to. After the files seen
so far, every line with a time not above the largest time of the files more
than ``late_files`` back has arrived. Events strictly below that *safe time*
are final: no late line can come between them, so the runs they end can be
emitted for good.

State per task, kept between micro-batches, is small:

- events not yet final, and
- the last final event when it is a schedule (an ``anchor``), because the
  next event may end a run started by it. A final event of any other type
  cannot start a run and is dropped.

Each micro-batch joins the previous state with the new events, runs the same
per-task window as the batch job, emits the runs whose ending event is final
and keeps the rest. ``finish`` marks the end of input: every held event
becomes final and the remaining runs are emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.events import (
    PROJECTED_EVENT_COLUMNS,
    TASK,
    TASK_ORDER,
    project_task_events,
    sequence_task_events,
)
from ..operators.runs import extract_runs
from ..schemas import RUN_END_TYPES, RUN_START_TYPES
from ..sources.lines import LINE_COLUMNS
from ..sources.trace import quarantine_event_lines
from .snapshots import SnapshotStore

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_LONGS = {"line_no", "event_time", "job_id", "task_index"}
EVENT_STATE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in _LONGS else T.StringType())
        for c in PROJECTED_EVENT_COLUMNS
    ]
    + [T.StructField("anchor", T.BooleanType())]
)
FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("max_time", T.LongType())]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_start", T.LongType()),
        T.StructField("run_end", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("task_index", T.LongType()),
        *[
            T.StructField(c, T.StringType())
            for c in (
                "machine_id",
                "end_event_type",
                "scheduling_class",
                "priority",
                "cpu_request",
                "memory_request",
                "disk_request",
                "different_machines",
            )
        ],
    ]
)


def sequence_pool(state: DataFrame, new_events: DataFrame, safe_time: int | None) -> DataFrame:
    """Held state plus new events in task order; ``__final`` marks those no late line can precede.

    ``safe_time=None`` means the input has ended and everything is final.
    """
    pool = state.unionByName(new_events.withColumn("anchor", F.lit(False)))
    final: Column = F.lit(True) if safe_time is None else F.col("event_time") < F.lit(safe_time)
    return sequence_task_events(pool).withColumn("__final", final)


def advance(seq: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One step over a sequenced pool: ``(runs emitted, next state)``."""
    runs = extract_runs(seq.where(F.col("__final") & ~F.col("anchor")), RUN_START_TYPES, RUN_END_TYPES)

    last = seq.where(F.col("__final")).groupBy(*TASK).agg(
        F.max(F.struct(*TASK_ORDER, *[c for c in PROJECTED_EVENT_COLUMNS if c not in (*TASK, *TASK_ORDER)]))
        .alias("__last")
    )
    anchors = last.select(*TASK, "__last.*").where(F.col("event_type").isin(list(RUN_START_TYPES)))
    anchors = anchors.select(*PROJECTED_EVENT_COLUMNS).withColumn("anchor", F.lit(True))
    held = seq.where(~F.col("__final")).select(*PROJECTED_EVENT_COLUMNS).withColumn("anchor", F.lit(False))
    return runs, held.unionByName(anchors)


def safe_time_after(files: DataFrame, late_files: int) -> int | None:
    """Largest event time of the files more than ``late_files`` back, or None if too few.

    ``files`` has one row per file seen, so this collects a single number.
    """
    w = Window.orderBy(F.col("file_name").desc())
    older = files.withColumn("__r", F.row_number().over(w)).where(F.col("__r") > late_files)
    value = older.agg(F.max("max_time")).collect()[0][0]
    return value


class RunStream:
    """``foreachBatch`` handler that turns task-event lines into final runs.

    Snapshots under ``base``: ``events`` (held state), ``files`` (largest
    event time per file seen), ``runs`` (runs emitted by each batch) and
    ``rejected`` (unusable lines with their reason).
    """

    def __init__(self, spark: SparkSession, base: str, late_files: int = 3):
        self.spark = spark
        self.store = SnapshotStore(spark, base)
        self.late_files = late_files

    def step(self, lines: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Process a batch of lines; return ``(sequenced pool, safe time)``.

        Only the file progress and the rejected lines are written here. The pool is
        kept, as the runs and the next state are both taken from it; the caller frees it.
        """
        lines = lines.select(*LINE_COLUMNS)
        events = project_task_events(lines)
        seen = self.store.read("files", batch_id - 1, FILE_SCHEMA)
        new_files = events.groupBy("file_name").agg(F.max("event_time").alias("max_time"))
        files = seen.unionByName(new_files).groupBy("file_name").agg(F.max("max_time").alias("max_time"))
        self.store.write(files, "files", batch_id)
        files = self.store.read("files", batch_id, FILE_SCHEMA)
        safe = safe_time_after(files, self.late_files)
        state = self.store.read("events", batch_id - 1, EVENT_STATE_SCHEMA)
        if safe is None:
            safe = -(2**63)
        seq = sequence_pool(state, events.select(*PROJECTED_EVENT_COLUMNS), safe).persist()
        self.store.write(quarantine_event_lines(lines), "rejected", batch_id)
        return seq, safe

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        seq, _ = self.step(lines, batch_id)
        runs, next_state = advance(seq)
        self.store.write(next_state, "events", batch_id)
        self.store.write(runs, "runs", batch_id)
        seq.unpersist()

    def held_runs(self) -> DataFrame:
        """The runs still held in state, as if the input had ended."""
        state = self.store.read("events", self.store.latest("events"), EVENT_STATE_SCHEMA)
        empty = self.spark.createDataFrame([], EVENT_STATE_SCHEMA).drop("anchor")
        runs, _ = advance(sequence_pool(state, empty, None))
        return runs

    def finish(self) -> DataFrame:
        """End of input: emit the runs still held; returns every run emitted."""
        self.store.write(self.held_runs(), "runs", "final")
        return self.emitted()

    def emitted(self) -> DataFrame:
        return self.store.read_all("runs", RUN_SCHEMA)


def run_stream(
    spark: SparkSession,
    lines: DataFrame,
    base: str,
    late_files: int = 3,
    trigger: dict | None = None,
):
    """Start run extraction on a streaming DataFrame of lines; returns the query."""
    handler = RunStream(spark, base, late_files)
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", f"{base}/_checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

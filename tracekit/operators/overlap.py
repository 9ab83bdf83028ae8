"""Usage over whole stretches of a task's time: which samples share time with which stretch.

A stretch (a run or an attempt) may last minutes or weeks, a sample a few
minutes. The time axis is cut into slices; a sample stands in the slice where it
starts, once, and a stretch is sent to those of its slices in which its task
has samples at all. So every pair arises once, a long stretch is
spread over many tasks, and one that never ends costs no more rows than its
task has slices. The rare sample longer than a slice stands in a slice of its
own, which every stretch of the task visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_or_null
from ..functions.timeaxis import floor_div
from ..session import checkpoint_dir
from .runs import AFTER_END

TASK = ["job_id", "task_index"]
SLICE_MICROS = 3_600_000_000
# Below every slice number that a 64-bit time can have.
LONG_SAMPLES = -(2**62)


def distinct_samples(samples: DataFrame, metrics: list[str]) -> DataFrame:
    """Periods, task and ``metrics`` (as numbers) of scanned samples; lines with equal text count once.

    All fields of a line enter its ``line_hash``, so lines that differ in
    any field stay apart.
    """
    fields = [c for c in samples.columns if c not in ("file_name", "line_no")]
    keep = [*TASK, "sample_start", "sample_end", "machine_id"]
    read = [decimal_or_null(m).alias(m) for m in metrics]
    return samples.select(*keep, *read, F.xxhash64(*fields).alias("line_hash")).distinct()


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, for inputs that are read twice."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def overlapping(
    stretches: DataFrame, samples: DataFrame, start: str, end: str, slice_width: int = SLICE_MICROS
) -> DataFrame:
    """Pairs of a stretch and a sample of its task that share time, with ``shared``, how much.

    Touching is not sharing: the later start must lie before the earlier end.
    Columns other than the task must not clash. The samples are checkpointed, as
    they are read twice.
    """
    length = F.try_subtract("sample_end", "sample_start")
    slot = F.when(length <= slice_width, floor_div("sample_start", slice_width)).otherwise(F.lit(LONG_SAMPLES))
    placed = written_once(samples.where("sample_start < sample_end").withColumn("slot", slot))
    held = placed.groupBy(*TASK).agg(F.collect_set("slot").alias("slots"))
    # A sample that started in the slice before may still share time.
    first, last = floor_div(start, slice_width) - 1, floor_div(end, slice_width)
    visited = F.filter("slots", lambda s: (s == LONG_SAMPLES) | s.between(F.col("first"), F.col("last")))
    spread = stretches.where(F.col(start) < F.col(end)).select("*", first.alias("first"), last.alias("last"))
    spread = spread.join(held, TASK).withColumn("slot", F.explode(visited)).drop("slots", "first", "last")
    # Compared before they are subtracted, so that no time can overflow.
    from_, to = F.greatest("sample_start", start), F.least("sample_end", end)
    return spread.join(placed, [*TASK, "slot"]).where(from_ < to).drop("slot").withColumn("shared", to - from_)


def run_usage_vs_request(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """What every run used over its whole life beside what it had asked for.

    ``mean_cpu`` is weighted by the time that a sample shares with the run,
    ``peak_memory`` is the greatest ``max_memory``. Runs without samples stay;
    repeated runs are worked out once and repeated in the result.
    """
    run = [*TASK, "run_start", "run_end"]
    key = [*run, "cpu_request", "memory_request"]
    different = written_once(runs.groupBy(*key).agg(F.count(F.lit(1)).alias("times")))
    used = overlapping(different, distinct_samples(samples, ["cpu_rate", "max_memory"]), "run_start", "run_end")
    weight = F.when(F.col("cpu_rate").isNotNull(), F.col("shared"))
    used = used.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_samples"),
        (F.sum(F.col("cpu_rate") * F.col("shared")) / F.sum(weight)).alias("mean_cpu"),
        F.max("max_memory").alias("peak_memory"),
    )
    joined = different.join(used, key, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return joined.select(
        *run,
        F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        decimal_or_null("cpu_request").alias("cpu_request"),
        "mean_cpu",
        decimal_or_null("memory_request").alias("memory_request"),
        "peak_memory",
    )


def within_trace(*times: str) -> Column:
    """Whether all times are known: 0 stands for before the trace, the largest long for after it."""
    known = F.lit(True)
    for time in times:
        known = known & (F.col(time) != 0) & (F.col(time) != AFTER_END)
    return known


def lost_work_by_job(attempts: DataFrame, samples: DataFrame, finished: str) -> DataFrame:
    """Per job: attempts, those that ended in another type than ``finished``, and the CPU hours of both.

    ``attempts`` hold start_time, event_time (their end) and event_type.
    """
    known = attempts.where(within_trace("start_time", "event_time"))
    per_attempt = written_once(
        known.groupBy(*TASK, "start_time", "event_time").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("event_type") == finished, 0).otherwise(1)).alias("unfinished"),
        )
    )
    counts = per_attempt.groupBy("job_id").agg(
        F.sum("n").alias("n_attempts"), F.sum("unfinished").alias("n_unfinished")
    )
    pairs = overlapping(per_attempt, distinct_samples(samples, ["cpu_rate"]), "start_time", "event_time")
    hours = F.col("cpu_rate") * F.col("shared") / 3_600_000_000
    # Per task first, so that a job with most of the samples is summed by many tasks.
    per_task = pairs.groupBy(*TASK).agg(
        F.sum(hours * F.col("n")).alias("all"), F.sum(hours * F.col("unfinished")).alias("lost")
    )
    used = per_task.groupBy("job_id").agg(F.sum("all").alias("all"), F.sum("lost").alias("lost"))
    return counts.join(used, "job_id", "left").select(
        "job_id",
        "n_attempts",
        "n_unfinished",
        F.coalesce("all", F.lit(0.0)).alias("cpu_hours"),
        F.coalesce("lost", F.lit(0.0)).alias("unfinished_cpu_hours"),
    )


def machine_usage_by_hour(samples: DataFrame) -> DataFrame:
    """CPU and memory in use per machine and hour, averaged over the hour, and the tasks measured.

    A sample counts in the hour where it starts. Sums are formed per task first,
    which also gives the number of different tasks without expanding rows.
    """
    hour_micros = 3_600_000_000
    rows = distinct_samples(samples, ["cpu_rate", "canonical_memory"]).where("sample_end > sample_start")
    share = (F.col("sample_end") - F.col("sample_start")) / hour_micros
    per_task = rows.groupBy("machine_id", floor_div("sample_start", hour_micros).alias("hour"), *TASK).agg(
        F.sum(F.col("cpu_rate") * share).alias("cpu"), F.sum(F.col("canonical_memory") * share).alias("memory")
    )
    return per_task.groupBy("machine_id", "hour").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("cpu"), F.lit(0.0)).alias("cpu_used"),
        F.coalesce(F.sum("memory"), F.lit(0.0)).alias("memory_used"),
    )

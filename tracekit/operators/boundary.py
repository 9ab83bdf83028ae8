"""Boundary usage: the usage samples that cover each run's start or end.

A pair (run, sample) of the same task matches when the sample's closed period
``[sample_start, sample_end]`` contains the run's start or its end. This is
endpoint containment, not overlap: a sample strictly inside a long run does
not match.

The plain form joins every run of a task with every sample of it and filters,
so its cost is runs x samples per task. ``match_boundary_samples`` instead cuts
the time axis into buckets of one sample period, and the join key becomes (job,
task, tier, bucket). A sample stands in every second bucket that it touches, from
its first; an endpoint looks in its own bucket and in the one before, so it meets
each sample that holds it once. Samples are many and wide, runs few and narrow:
a sample of one period is sent once. Each kept pair is emitted from exactly one
bucket (for the start when the start matches, else for the end), so no
``distinct`` is needed and real duplicates survive.

A sample spanning ``max_buckets`` buckets or more (never the case for
well-formed samples) is not spread over its buckets: it goes to tier 1 as a
single row, where every run of its task also has one row, so it meets each of
them once. Both tiers are one join over one scan of each side; nothing is
capped or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import broadcast_if_small, number_rows
from ..functions.text import decimal_or_null, join_fields
from ..functions.timeaxis import floor_div
from ..schemas import SAMPLE_PERIOD_MICROS, USAGE_METRICS

TASK = ["job_id", "task_index"]
RUN_KEY = ["job_id", "task_index", "run_start", "run_end"]


# Largest exclusion list broadcast to every task (8 bytes per id).
MAX_BROADCAST_IDS = 4_000_000


def exclusion_ids(excluded: DataFrame) -> DataFrame:
    """The ids of a one-column exclusion table, marked for broadcast when few.

    Rows are counted as stored (repeats do no harm in an anti join), which
    for a Parquet table needs no shuffle. A list of checked size is broadcast,
    so the large side is filtered where it is read and never shuffled by job,
    which would send a very large job to one task; a longer list joins by
    shuffle, where adaptive execution splits skewed partitions.
    """
    ids = excluded.select(F.col(excluded.columns[0]).cast("bigint").alias("__excluded"))
    return broadcast_if_small(ids, MAX_BROADCAST_IDS)


def exclude_jobs(df: DataFrame, excluded: DataFrame, column: str = "job_id") -> DataFrame:
    """Rows whose job is not listed in ``excluded`` (a left anti join).

    ``excluded`` is a one-column table of ids, or the result of
    ``exclusion_ids`` to check its size once for several joins.
    """
    ids = excluded if excluded.columns == ["__excluded"] else exclusion_ids(excluded)
    return df.join(ids, df[column] == ids["__excluded"], "left_anti")


def join_runs_usage(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Every run paired with every sample of the same task, with no time condition."""
    r = runs.select(*RUN_KEY)
    s = samples.select(*TASK, "file_name", "line_no", "sample_start", "sample_end")
    return r.join(s, TASK).select(
        *RUN_KEY, "file_name", "line_no", "sample_start", "sample_end"
    )


def _contains(point: str):
    return (F.col("sample_start") <= F.col(point)) & (F.col(point) <= F.col("sample_end"))


def match_boundary_samples(
    runs: DataFrame,
    samples: DataFrame,
    bucket_width: int = SAMPLE_PERIOD_MICROS,
    max_buckets: int = 4,
) -> DataFrame:
    """Run-sample pairs where the sample holds the run's start or end.

    ``runs`` needs job_id, task_index, run_start and run_end; its other columns
    are carried along and must not clash with the sample's. Adds ``start_in``
    and ``end_in``. One row per kept pair; repeated inputs repeat the output.
    """
    run_cols = [c for c in runs.columns if c not in TASK]
    sample_cols = [c for c in samples.columns if c not in TASK]

    rb0, rb1 = floor_div("run_start", bucket_width), floor_div("run_end", bucket_width)
    # Before the first bucket there is none: null, which meets no sample.
    before0, before1 = (F.try_subtract(b, F.lit(1)) for b in (rb0, rb1))
    run_slots = F.array_distinct(
        F.array(
            *[F.struct(F.lit(0).alias("tier"), b.alias("b")) for b in (before0, rb0, before1, rb1)],
            F.struct(F.lit(1).alias("tier"), F.lit(0).cast("bigint").alias("b")),
        )
    )
    r = runs.select(
        "*", rb0.alias("__rb0"), rb1.alias("__rb1"), F.inline(run_slots).alias("__tier", "__b")
    )

    sb0, sb1 = floor_div("sample_start", bucket_width), floor_div("sample_end", bucket_width)
    # A span too large to subtract (it overflows a long) is wide by definition.
    narrow = F.coalesce(F.try_subtract(sb1, sb0) < max_buckets, F.lit(False))
    sample_slots = F.when(
        narrow,
        F.transform(
            F.sequence(sb0, sb1, F.lit(2).cast("bigint")), lambda b: F.struct(F.lit(0).alias("tier"), b.alias("b"))
        ),
    ).otherwise(F.array(F.struct(F.lit(1).alias("tier"), F.lit(0).cast("bigint").alias("b"))))
    # An inverted period holds no point, so it can never match.
    s = samples.where(F.col("sample_start") <= F.col("sample_end")).select(
        "*", F.inline(sample_slots).alias("__tier", "__b")
    )
    start_in, end_in = _contains("run_start"), _contains("run_end")

    def looks_here(bucket: str):
        return F.col("__b").isin(F.col(bucket), F.try_subtract(F.col(bucket), F.lit(1)))

    by_bucket = (start_in & looks_here("__rb0")) | (~start_in & end_in & looks_here("__rb1"))
    keep = F.when(F.col("__tier") == 0, by_bucket).otherwise(start_in | end_in)
    out_cols = [*TASK, *run_cols, *sample_cols]
    return (
        r.join(s, [*TASK, "__tier", "__b"])
        .where(keep)
        .select(*out_cols, start_in.alias("start_in"), end_in.alias("end_in"))
    )


def format_usage_records(samples: DataFrame) -> DataFrame:
    """Add ``key`` (job-task-sampleStart-sampleEnd) and ``payload`` (15 metrics by ',')."""
    return samples.withColumn(
        "key", join_fields(["job_id", "task_index", "sample_start", "sample_end"], "-")
    ).withColumn("payload", join_fields(USAGE_METRICS))


def run_sort_key():
    """job-task-runStart-runEnd as text: the report's sort order, not its visible key."""
    return join_fields(RUN_KEY, "-")


def boundary_matches(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Matches of non-excluded runs and samples, with the exclusion applied to both sides."""
    ids = exclusion_ids(excluded)
    r = exclude_jobs(runs.select(*RUN_KEY), ids)
    s = exclude_jobs(samples, ids)
    return match_boundary_samples(r, s)


# The order of the report's rows: the run's key as text, then the sample.
REPORT_ORDER = ["sort_key", "sample_start", "key", "payload"]


def report_rows(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """The flagship report's rows in no order, with the columns that order them."""
    matches = format_usage_records(boundary_matches(runs, samples, excluded))
    return matches.select(run_sort_key().alias("sort_key"), *REPORT_ORDER[1:])


def boundary_usage_report(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Flagship report: ``position, sort_key, key, payload`` in run-key text order.

    Rows are ordered by the run's key as text (so job 10 precedes job 9), then
    sample_start, key and payload, and numbered from 1. A sample matching two
    runs appears twice.
    """
    rows = report_rows(runs, samples, excluded)
    return number_rows(rows, [F.col(c) for c in REPORT_ORDER]).select("position", "sort_key", "key", "payload")


def sort_by_run_key(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Matches numbered by run key text, then sample_start, sample_end and payload."""
    matches = format_usage_records(boundary_matches(runs, samples, excluded))
    rows = matches.select(
        run_sort_key().alias("sort_key"), "sample_start", "sample_end", "payload"
    )
    order = [F.col(c) for c in ("sort_key", "sample_start", "sample_end", "payload")]
    return number_rows(rows, order).select("position", "sort_key", "sample_start", "sample_end")


def boundary_usage_by_endpoint(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Matches labelled start, end or both, with CPU rate and memory as numbers."""
    m = boundary_matches(runs, samples, excluded)
    endpoint = (
        F.when(F.col("start_in") & F.col("end_in"), "both")
        .when(F.col("start_in"), "start")
        .otherwise("end")
    )
    return m.select(
        *RUN_KEY,
        "sample_start",
        "sample_end",
        "machine_id",
        endpoint.alias("endpoint"),
        decimal_or_null("cpu_rate").alias("cpu_rate"),
        decimal_or_null("canonical_memory").alias("canonical_memory"),
    )


def boundary_matches_per_run(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per distinct non-excluded run: occurrences and samples covering start and end."""
    ids = exclusion_ids(excluded)
    distinct_runs = exclude_jobs(runs.select(*RUN_KEY), ids).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("n_runs")
    )
    s = exclude_jobs(samples.select(*TASK, "sample_start", "sample_end"), ids)
    m = match_boundary_samples(distinct_runs.select(*RUN_KEY), s)
    counts = m.groupBy(*RUN_KEY).agg(
        F.sum(F.col("start_in").cast("bigint")).alias("n_start"),
        F.sum(F.col("end_in").cast("bigint")).alias("n_end"),
    )
    return distinct_runs.join(counts, RUN_KEY, "left").select(
        *RUN_KEY,
        "n_runs",
        F.coalesce("n_start", F.lit(0)).cast("bigint").alias("n_start"),
        F.coalesce("n_end", F.lit(0)).cast("bigint").alias("n_end"),
    )


def boundary_usage_deltas(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per distinct non-excluded run: CPU rate and memory at its start and end, and their change.

    Of the samples that hold the start, the one that starts last counts; of
    those that hold the end, the one that ends first: where two samples meet at an
    endpoint, that is the one on the run's side. Ties go to the line that comes
    first in the log. Both are found as the least of an ordered struct, a
    partial aggregate. Runs without such samples stay, with nulls.
    """
    ids = exclusion_ids(excluded)
    distinct_runs = exclude_jobs(runs.select(*RUN_KEY), ids).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("n_runs")
    )
    wanted = ["file_name", "line_no", "cpu_rate", "canonical_memory"]
    s = exclude_jobs(samples.select(*TASK, "sample_start", "sample_end", *wanted), ids)
    matches = match_boundary_samples(distinct_runs, s)
    # The complement of a time orders the latest first and never overflows.
    latest = F.struct(F.bitwise_not("sample_start").alias("order"), *wanted)
    earliest = F.struct(F.col("sample_end").alias("order"), *wanted)
    best = matches.groupBy(*RUN_KEY).agg(
        F.min(F.when(F.col("start_in"), latest)).alias("at_start"),
        F.min(F.when(F.col("end_in"), earliest)).alias("at_end"),
    )
    read = distinct_runs.join(best, RUN_KEY, "left").select(
        *RUN_KEY,
        "n_runs",
        decimal_or_null("at_start.cpu_rate").alias("start_cpu"),
        decimal_or_null("at_end.cpu_rate").alias("end_cpu"),
        decimal_or_null("at_start.canonical_memory").alias("start_memory"),
        decimal_or_null("at_end.canonical_memory").alias("end_memory"),
    )
    return read.select(
        *RUN_KEY,
        "n_runs",
        "start_cpu",
        "end_cpu",
        (F.col("end_cpu") - F.col("start_cpu")).alias("cpu_change"),
        "start_memory",
        "end_memory",
        (F.col("end_memory") - F.col("start_memory")).alias("memory_change"),
    )


def runs_without_boundary_usage(
    runs: DataFrame, samples: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Non-excluded runs with no sample on either endpoint, and whether the task has samples."""
    per_run = boundary_matches_per_run(runs, samples, excluded)
    bare = per_run.where((F.col("n_start") == 0) & (F.col("n_end") == 0)).select(*RUN_KEY)
    tasks = samples.select(*TASK).distinct().withColumn("has_samples", F.lit(True))
    return bare.join(tasks, TASK, "left").select(
        *RUN_KEY, F.coalesce("has_samples", F.lit(False)).alias("has_samples")
    )


def excluded_job_impact(runs: DataFrame, samples: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per excluded job id: its runs, its usage rows and its distinct sampled tasks."""
    ids = excluded.select(F.col(excluded.columns[0]).cast("bigint").alias("job_id"))
    listed = broadcast_if_small(ids, MAX_BROADCAST_IDS)
    run_counts = (
        runs.join(listed, "job_id", "left_semi").groupBy("job_id").agg(F.count(F.lit(1)).alias("n_runs"))
    )
    per_task = (
        samples.join(listed, "job_id", "left_semi")
        .groupBy(*TASK)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    sample_counts = per_task.groupBy("job_id").agg(
        F.sum("__n").alias("n_samples"), F.count(F.lit(1)).alias("n_tasks")
    )
    return (
        ids.join(run_counts, "job_id", "left")
        .join(sample_counts, "job_id", "left")
        .select(
            "job_id",
            F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
            F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
            F.coalesce("n_tasks", F.lit(0)).cast("bigint").alias("n_tasks"),
        )
    )


def top_usage_jobs(samples: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most usage rows (ties by smaller id), with their share.

    Rows per task are counted first, so the largest job is summed from partial
    counts rather than gathered; the limit is the report's own top-k.
    """
    per_task = samples.groupBy(*TASK).agg(F.count(F.lit(1)).alias("__n"))
    per_job = per_task.groupBy("job_id").agg(
        F.sum("__n").alias("n_lines"), F.count(F.lit(1)).alias("n_tasks")
    )
    total = per_job.agg(F.sum("n_lines")).scalar()
    top = per_job.orderBy(F.col("n_lines").desc(), F.col("job_id")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("job_id"))).cast("bigint"),
    )
    return ranked.select(
        "rank",
        "job_id",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_tasks").cast("bigint").alias("n_tasks"),
        (F.col("n_lines") / total).cast("double").alias("share"),
    )


def usage_sample_gaps(samples: DataFrame) -> DataFrame:
    """Stretches of a task's time not covered by any of its usage samples.

    Samples of a task are ordered by start then end; a gap opens when a
    sample starts after the latest end seen so far. Each gap row holds the
    task, ``gap_start`` (that latest end), ``gap_end`` (the next start) and
    ``gap_length``. Gaps explain runs whose endpoints no sample covers.
    """
    w = Window.partitionBy(*TASK).orderBy("sample_start", "sample_end")
    covered = F.max("sample_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ordered = samples.select(*TASK, "sample_start", "sample_end").withColumn("__covered", covered)
    gaps = ordered.where(F.col("sample_start") > F.col("__covered"))
    return gaps.select(
        *TASK,
        F.col("__covered").alias("gap_start"),
        F.col("sample_start").alias("gap_end"),
        (F.col("sample_start") - F.col("__covered")).alias("gap_length"),
    )

"""Resumable per-job exports.

Outputs live under one folder as ``job_id=<id>/part-*.txt``, one record per
line in (run_start, record) order. All pending jobs are written by a single
partitioned write with dynamic partition overwrite: each job's folder is
replaced as a whole, so a job left half-written by an earlier, stopped run is
rewritten rather than appended to.

On restart, a job output already on disk counts as complete when its line
count, byte count and content checksum all equal what the job should hold;
such jobs are skipped and the rest (missing or partial) are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from ..operators.exports import pending_records, scan_manifest
from ..session import checkpoint_dir, list_child_names, path_exists, rename_path, work_dir
from .text import read_split, split_by_key, split_lines

JOB_KEY = "job_id"


def _fingerprint(df: DataFrame, text: str) -> DataFrame:
    return df.groupBy(JOB_KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.octet_length(text)).alias("__bytes"),
        F.sum(F.xxhash64(text).cast("decimal(38,0)")).alias("__hash"),
    )


def read_job_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Written job outputs as ``(job_id, position, record)``."""
    back = read_split(spark, out_dir, JOB_KEY, "record")
    return back.select(F.col(JOB_KEY).cast("bigint").alias(JOB_KEY), "position", "record")


def complete_jobs(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Job ids whose output on disk already equals what ``records`` says it should hold."""
    if not path_exists(spark, out_dir):
        return records.select(JOB_KEY).where(F.lit(False))
    # Sums do not depend on the lines' order, so they are read without numbering them.
    lines = split_lines(spark, out_dir, JOB_KEY).withColumn(JOB_KEY, F.col(JOB_KEY).cast("bigint"))
    on_disk = _fingerprint(lines, "line")
    wanted = _fingerprint(records, "record")
    same = ["__n", "__bytes", "__hash"]
    return wanted.join(on_disk, [JOB_KEY, *same], "inner").select(JOB_KEY)


def write_job_outputs(records: DataFrame, out_dir: str) -> None:
    """Write each job's records to its own folder, replacing that folder if present."""
    split_by_key(records, out_dir, JOB_KEY, "record", [F.col("run_start"), F.col("record")])


def export_pending_jobs(
    spark: SparkSession, runs: DataFrame, listing: DataFrame, out_dir: str
) -> DataFrame:
    """Write the distinct records of every pending job; return the pending job ids.

    Pending means: the job has runs and is not in ``listing``. Outputs already
    complete from an earlier run are detected and skipped; partial ones are
    replaced.
    """
    checkpoint_dir(spark)
    records = pending_records(runs, scan_manifest(listing)).checkpoint(eager=True)
    # Found once: the sort that writes the rest reads its input twice.
    done = complete_jobs(spark, records, out_dir).checkpoint(eager=True)
    todo = records.join(done, JOB_KEY, "left_anti")
    write_job_outputs(todo, out_dir)
    return records.select(JOB_KEY).distinct()


def write_listing(names: DataFrame, listing_path: str) -> None:
    """Replace the listing at ``listing_path`` with ``names`` in one swap.

    The new listing is written beside the old one first; only when that write
    has finished is the old listing moved aside and the new one renamed into
    place. A run that stops between the two leaves the new listing beside its
    place, where ``settle_listing`` finds it.
    """
    spark = names.sparkSession
    staged = f"{listing_path}.next-{_token()}"
    names.write.mode("errorifexists").parquet(staged)
    if path_exists(spark, listing_path):
        rename_path(spark, listing_path, f"{listing_path}.previous-{_token()}")
    rename_path(spark, staged, listing_path)


def settle_listing(spark: SparkSession, listing_path: str) -> None:
    """Finish a listing's replacement that an earlier run left between its two renames."""
    if path_exists(spark, listing_path):
        return
    folder, _, name = listing_path.rpartition("/")
    for other in list_child_names(spark, folder or "."):
        staged = f"{folder}/{other}" if folder else other
        if other.startswith(f"{name}.next-") and path_exists(spark, f"{staged}/_SUCCESS"):
            rename_path(spark, staged, listing_path)
            return


def refresh_export_listing(
    spark: SparkSession, runs: DataFrame, listing_path: str, out_dir: str
) -> DataFrame:
    """Export pending jobs, then rewrite the listing as old ids plus the jobs exported.

    The listing is replaced only after every output is complete; if the
    export fails the old listing stays as it was.
    """
    settle_listing(spark, listing_path)
    listing = spark.read.parquet(listing_path)
    exported = export_pending_jobs(spark, runs, listing, out_dir)
    ids = scan_manifest(listing).unionByName(exported).distinct()
    names = ids.select(JOB_KEY, F.concat(F.lit("job_"), F.col(JOB_KEY).cast("string")).alias("name"))
    staged_ids = names.checkpoint(eager=True)
    write_listing(staged_ids.select("name"), listing_path)
    return staged_ids


def export_jobs_in_batches(
    spark: SparkSession,
    runs: DataFrame,
    listing_path: str,
    out_dir: str,
    batch_size: int = 1000,
) -> DataFrame:
    """Export pending jobs ``batch_size`` at a time, appending each batch to the listing.

    Batch ``b`` holds the pending jobs ranked ``(b-1)*B+1 .. b*B`` by ascending
    id. The records of all pending jobs are staged once, partitioned by
    batch, so each round reads only its own batch. After a batch's outputs
    are written its names are appended to the listing; a restart therefore
    resumes with the jobs still pending. Returns ``(job_id, batch, n_records)``.
    """
    settle_listing(spark, listing_path)
    listing = spark.read.parquet(listing_path)
    checkpoint_dir(spark)
    records = pending_records(runs, scan_manifest(listing)).checkpoint(eager=True)
    jobs = number_rows(records.select(JOB_KEY).distinct(), [F.col(JOB_KEY)], "__rank")
    batches = jobs.select(
        JOB_KEY, (F.floor((F.col("__rank") - 1) / batch_size) + 1).cast("bigint").alias("batch")
    )
    stage_dir = work_dir(spark, "export-batches")
    batched = records.join(batches, JOB_KEY)
    # In ranges, so that a batch is a file or a few and not one from every task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batched = batched.repartitionByRange(parts, "batch", JOB_KEY, "run_start")
    batched.write.partitionBy("batch").parquet(stage_dir)
    # Read with the known schema: with nothing pending no file carries one.
    staged = spark.read.schema(batched.schema).parquet(stage_dir)
    summary = (
        staged.groupBy(JOB_KEY, "batch")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .checkpoint(eager=True)
    )
    last = summary.agg(F.max("batch")).collect()[0][0] or 0
    for b in range(1, last + 1):
        batch_records = staged.where(F.col("batch") == b).drop("batch")
        write_job_outputs(batch_records, out_dir)
        names = (
            summary.where(F.col("batch") == b)
            .select(F.concat(F.lit("job_"), F.col(JOB_KEY).cast("string")).alias("name"))
        )
        names.write.mode("append").parquet(listing_path)
    return summary.select(JOB_KEY, "batch", F.col("n_records").cast("bigint").alias("n_records"))


def _token() -> str:
    return uuid.uuid4().hex[:12]

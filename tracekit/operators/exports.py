"""Per-job records, the export listing, and pending-job selection.

A job's record is the 12 run columns joined by ',' (no job prefix, no
parentheses). The export listing names exported jobs as ``job_<id>``; its
names are trimmed and only that exact form counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import broadcast_if_small
from ..functions.text import before_first, strict_long, strip_space
from .runs import run_record

LISTING_NAME = r"^job_[0-9]+\z"


def job_records(runs: DataFrame) -> DataFrame:
    """``(job_id, run_start, record)`` for every run, repeats kept."""
    return runs.select("job_id", "run_start", run_record().alias("record"))


def scan_manifest(listing: DataFrame, column: str = "name") -> DataFrame:
    """Distinct exported job ids from listing names ``job_<digits>`` (trimmed)."""
    name = strip_space(column)
    ids = strict_long(F.substr(name, F.lit(5)))
    return (
        listing.select(F.when(name.rlike(LISTING_NAME), ids).alias("job_id"))
        .where(F.col("job_id").isNotNull())
        .distinct()
    )


# Largest listing of exported ids broadcast to every task (8 bytes per id).
MAX_BROADCAST_IDS = 4_000_000


def _exported_ids(exported: DataFrame) -> DataFrame:
    return broadcast_if_small(exported.select("job_id"), MAX_BROADCAST_IDS)


def pending_jobs(runs: DataFrame, exported: DataFrame) -> DataFrame:
    """Jobs with at least one run whose id is not among ``exported`` ids."""
    jobs = runs.select("job_id").distinct()
    return jobs.join(_exported_ids(exported), "job_id", "left_anti")


def pending_records(runs: DataFrame, exported: DataFrame) -> DataFrame:
    """Distinct ``(job_id, run_start, record)`` of jobs not yet exported.

    The anti join runs before the distinct, so exported jobs cost nothing
    beyond the scan. ``run_start`` is the record's first field, so keeping it
    does not change which records are distinct.
    """
    return job_records(runs).join(_exported_ids(exported), "job_id", "left_anti").distinct()


def distinct_job_records(runs: DataFrame, job: int | None = None) -> DataFrame:
    """``(job_id, record, n)``: each distinct record of a job and its occurrences."""
    recs = job_records(runs)
    if job is not None:
        recs = recs.where(F.col("job_id") == F.lit(job).cast("bigint"))
    return recs.groupBy("job_id", "record").agg(F.count(F.lit(1)).alias("n"))


def bundle_by_job(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per job: its records ordered by start then text, joined by newlines.

    The records are ordered by a range-partitioned sort (external, spills),
    so a very large job is sorted across many tasks. Each task joins its
    share of a job into one ordered chunk; the chunks of a job, a handful,
    are then joined in partition order. A bundle is one value by
    definition, so a job's bundle must fit in one row; use the per-job export
    for jobs too large for that.
    """
    spark = runs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("job_id"), F.col("run_start"), F.col("record")]
    ordered = job_records(runs).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    chunks = ordered.groupBy("job_id", F.spark_partition_id().alias("__part")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sort_array(F.collect_list(F.struct("run_start", "record"))).alias("__recs"),
    )
    chunks = chunks.select(
        "job_id",
        "__part",
        "__n",
        F.array_join(F.transform("__recs", lambda r: r["record"]), "\n").alias("__text"),
    )
    grouped = chunks.groupBy("job_id").agg(
        F.sum("__n").cast("bigint").alias("n_records"),
        F.sort_array(F.collect_list(F.struct("__part", "__text"))).alias("__chunks"),
    )
    bundle = F.array_join(F.transform("__chunks", lambda c: c["__text"]), "\n")
    return grouped.select("job_id", "n_records", bundle.alias("bundle")).withColumn(
        "line", F.concat(F.col("job_id").cast("string"), F.lit("|"), F.col("bundle"))
    )


def count_keys(report: DataFrame) -> DataFrame:
    """Lines, distinct keys and distinct job prefixes of a keyed report.

    Lines are counted per key first (a partial aggregate), so the distinct
    counts then run over one row per key rather than over every line.
    """
    per_key = report.groupBy("key").agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_distinct(before_first("key", "-")).alias("n_jobs"),
    )


def export_sizes(records: DataFrame) -> DataFrame:
    """Per job: distinct records and the UTF-8 bytes of its output (one newline each)."""
    return records.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.octet_length("record") + 1).cast("bigint").alias("n_bytes"),
    )


def audit_listing(listing: DataFrame, runs: DataFrame, column: str = "name") -> DataFrame:
    """Listing names that need attention before the next export.

    One row per distinct listed name (as stored) with the first issue found:
    ``invalid_name`` when the trimmed name is not ``job_<digits>`` fitting 64
    bits, ``repeated`` when its trimmed form is listed more than once, and
    ``no_runs`` when it names a job without runs. ``n`` is how often the
    trimmed form is listed. Names without an issue are left out.
    """
    trimmed = strip_space(column)
    named = listing.select(
        F.col(column).alias("name"),
        trimmed.alias("__trimmed"),
        F.when(trimmed.rlike(LISTING_NAME), strict_long(F.substr(trimmed, F.lit(5)))).alias("job_id"),
    )
    counts = named.groupBy("name", "__trimmed", "job_id").agg(F.count(F.lit(1)).alias("__rows"))
    per_trimmed = counts.groupBy("__trimmed").agg(F.sum("__rows").alias("n"))
    with_runs = runs.select("job_id").distinct().withColumn("__has_runs", F.lit(True))
    joined = counts.join(per_trimmed, "__trimmed").join(with_runs, "job_id", "left")
    issue = (
        F.when(F.col("job_id").isNull(), F.lit("invalid_name"))
        .when(F.col("n") > 1, F.lit("repeated"))
        .when(F.col("__has_runs").isNull(), F.lit("no_runs"))
    )
    return joined.select(
        "name", "job_id", F.col("n").cast("bigint").alias("n"), issue.alias("issue")
    ).where(F.col("issue").isNotNull())

"""Text and partitioned writers, with readers that return lines in written order.

Ordered writes rely on how Spark writes a globally sorted DataFrame: ``orderBy``
range-partitions the rows, task ``i`` holds the ``i``-th range in order and
writes ``part-<i>...``, so reading part files in name order and their lines in
order gives the sort order back. For partitioned (per-key) outputs the sort
starts with the key, so the writer needs no extra sort and a large key spread
over several tasks still comes back in order from its part files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.runs import run_line
from ..session import checkpoint_dir, mounted_path, path_exists
from ..sources.lines import number_lines, read_splits, read_text_lines
from .folders import fill_new_folders, read_folders


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame of text as part files, in its current order."""
    lines.write.mode(mode).text(path, lineSep="\n")


def write_ordered_lines(
    df: DataFrame, line: Column, order: list, path: str, mode: str = "errorifexists"
) -> None:
    """Write ``line`` for each row, part files in name order following ``order``.

    The default mode refuses an existing target and leaves it untouched.
    """
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path, lineSep="\n")


def write_run_intervals(runs: DataFrame, path: str, ordered: bool = True) -> None:
    """Write runs as ``(job,start,end,job,task,...)`` text that the run reader accepts.

    With ``ordered`` the lines follow numeric job id, then start, then text;
    the default mode refuses an existing target.
    """
    lined = runs.withColumn("line", run_line())
    if ordered:
        # The sort samples its input before shuffling it; checkpointing the
        # runs first keeps that from deriving them from the events twice.
        checkpoint_dir(runs.sparkSession)
        lined = lined.checkpoint(eager=True)
        order = [F.col("job_id"), F.col("run_start"), F.col("line")]
        write_ordered_lines(lined, F.col("line"), order, path)
    else:
        write_lines(lined.select("line"), path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output as ``(position, line)``, part files taken in name order."""
    return read_text_lines(spark, path).select("position", "line")


def write_keyed_lines(
    records: DataFrame, path: str, order: list, key: str = "key", payload: str = "payload"
) -> None:
    """Write ``key|payload`` lines in ``order``; fails if ``path`` exists."""
    line = F.concat(F.col(key), F.lit("|"), F.col(payload))
    write_ordered_lines(records, line, order, path)


def split_by_key(
    df: DataFrame,
    path: str,
    key: str,
    payload: str,
    order: list,
    mode: str = "overwrite",
    partitions: int | None = None,
) -> None:
    """One output folder ``<key>=<value>`` per key, holding its payload lines in ``order``.

    ``mode='overwrite'`` replaces only the outputs of keys being written
    (dynamic partition overwrite), so a rerun gives the same content and other
    keys' outputs are kept; ``mode='append'`` adds to existing outputs.
    Rows are range-partitioned on the key and ``order`` into ``partitions``
    ranges (default: the session's shuffle partitions), so a large key spans
    several tasks whose part files, in name order, keep the order. If writing
    stops, some keys may have part of their output; writing again replaces it.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    # An explicit range partitioning is kept as planned (adaptive execution
    # does not merge it), so many keys are written by many tasks at once;
    # the cost of a per-key output is mostly its folder and file, not bytes.
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key), *order]
    rows = df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
    root = mounted_path(df.sparkSession, path) if mode == "overwrite" else None
    if root:
        checkpoint_dir(df.sparkSession)
        # Null and empty keys share a folder.
        name, line = F.nullif(F.col(key).cast("string"), F.lit("")), F.col(payload).cast("binary")
        place = F.monotonically_increasing_id()
        rows = rows.select(key, name.alias("__name"), line.alias("__line"), place.alias("__place"))
        # What is left are rows of keys whose outputs must be replaced.
        rows = fill_new_folders(rows, root, key).checkpoint(eager=True).sortWithinPartitions(key, "__place")
        rows = rows.select(F.col("__line").cast("string").alias("value"), key)
    else:
        rows = rows.select(F.col(payload).alias("value"), key)
    writer = rows.write.mode(mode).partitionBy(key)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(path, lineSep="\n")


def split_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Lines of a per-key output with their key as text, not numbered yet."""
    root = mounted_path(spark, path)
    if root and path_exists(spark, path):
        return read_folders(spark, root, key)
    return read_splits(spark, path, f"value string, {key} string", [key])


def read_split(spark: SparkSession, path: str, key: str, payload: str = "payload") -> DataFrame:
    """Read a per-key output back as ``(key, position, payload)``; keys stay text."""
    lines = number_lines(split_lines(spark, path, key), [key], small_files=True)
    return lines.select(key, "position", F.col("line").alias(payload))


def stamp(now: _dt.datetime | None = None) -> str:
    """Local wall-clock time as 14 digits ``yyyyMMddHHmmss``."""
    return (now or _dt.datetime.now()).strftime("%Y%m%d%H%M%S")


def write_stamped_result(
    df: DataFrame, prefix: str, now: _dt.datetime | None = None, fmt: str = "parquet"
) -> str:
    """Write ``df`` once under ``prefix`` + ``yyyyMMddHHmmss`` and return that path.

    The time is taken once, when the job starts; a folder that already exists
    is never written into.
    """
    path = f"{prefix}{stamp(now)}"
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists")
    df.write.mode("errorifexists").format(fmt).save(path)
    return path

"""Raw line sources: where a log's text lines come from, with their file position.

Every trace scan works on a DataFrame of ``(file_name, line_no, line)``. Two
sources produce it:

- ``read_line_table``: a columnar table that already stores one row per line.
- ``read_text_lines``: plain text files. ``line_no`` is exact and 1-based per
  file, computed without moving the lines: each input split is counted with a
  partial aggregate (one row per split), the split offsets are summed over that
  small table and joined back. A text split is read in file order, so a row's
  index inside its split plus the split's offset is its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table with columns file_name, line_no, line."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_text_lines(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    group_by: list[str] | None = None,
) -> DataFrame:
    """Read text files as ``(file_name, line_no, line, position[, group columns])``.

    ``line_no`` counts lines within a file. ``position`` counts lines across
    all files taken in the order of their names (part files by number), restarting for each value of ``group_by``
    (for example the partition column of a partitioned text output). Pass a
    ``schema`` such as ``"value string, job string"`` to read partition columns
    as text instead of letting Spark infer their type.
    """
    groups = list(group_by or [])
    return number_lines(read_splits(spark, path, schema, groups), groups)


def read_splits(spark: SparkSession, path: str, schema: str | None, groups: list[str]) -> DataFrame:
    """Lines of text files as ``(line, *groups, file_name, __block)``, where a split begins at ``__block``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        *[F.col(g) for g in groups],
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
    )


def number_lines(lines: DataFrame, groups: list[str], small_files: bool = False) -> DataFrame:
    """Number the lines that ``read_splits`` gives, as ``read_text_lines`` describes.

    The lines of a split must follow each other in one partition. With ``small_files``
    they are first gathered in few files of the checkpoint folder: opening many small
    files costs more than their lines, and numbering reads them twice.
    """
    raw = lines.withColumn("__mid", F.monotonically_increasing_id())
    if small_files:
        spark = lines.sparkSession
        checkpoint_dir(spark)
        raw = raw.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint(eager=True)
    splits = raw.groupBy("file_name", "__block", *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    in_file = Window.partitionBy("file_name").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Part files go by number: as text, part-100000 would come before part-10001.
    part = F.regexp_extract("file_name", r"part-(\d+)[^/]*\z", 1).try_cast("bigint")
    in_folder = [F.regexp_replace("file_name", r"[^/]*\z", ""), part, F.col("file_name"), F.col("__block")]
    in_group = Window.partitionBy(*groups).orderBy(*in_folder).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("__file_off", F.coalesce(F.sum("__n").over(in_file), F.lit(0)))
    splits = splits.withColumn("__group_off", F.coalesce(F.sum("__n").over(in_group), F.lit(0)))
    # One row per input split. Outputs with a file per key have many, so whether to
    # broadcast them is left to the optimizer, which sees their size.
    joined = raw.join(splits.drop("__n", *groups), ["file_name", "__block"])
    index = F.col("__mid") - F.col("__first") + 1
    return joined.select(
        "file_name",
        (F.col("__file_off") + index).cast("bigint").alias("line_no"),
        "line",
        (F.col("__group_off") + index).cast("bigint").alias("position"),
        *groups,
    )


def read_named_lines(spark: SparkSession, path: str, name: str = "source") -> DataFrame:
    """Text logs stored in one folder ``<name>=<log file>`` each, as ``(file_name, line_no, line)``.

    A log may be split over several part files; its lines are numbered through.
    """
    lines = read_text_lines(spark, path, schema=f"value string, {name} string", group_by=[name])
    return lines.select(F.col(name).alias("file_name"), F.col("position").alias("line_no"), "line")

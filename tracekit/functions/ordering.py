"""Dense row numbers over a global order, without funnelling rows into one task.

``Window.orderBy(...)`` with no partition moves every row into a single task.
Here the rows are range-partitioned and sorted instead, the sorted result is
checkpointed so that partition contents are fixed, and each row's number is its
partition's offset plus its index inside the partition. The offsets table has
one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_PID = "__pid"
_MID = "__mid"


def number_rows(
    df: DataFrame, order: list, name: str = "position", materialize_input: bool = True
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ascending ``order``.

    Rows equal in every ``order`` column get consecutive numbers in an order
    that is fixed once the sorted data is checkpointed; include enough columns
    in ``order`` to make it total when that matters.

    A global sort runs its input twice: once to sample range bounds and once
    to shuffle. ``materialize_input`` (on by default) checkpoints the input
    first, so the work that produces it (a join of large tables, a window
    over a whole log) is done once; turn it off for an input that is a plain
    scan.
    """
    checkpoint_dir(df.sparkSession)
    if materialize_input:
        df = df.checkpoint(eager=True)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    return _number_sorted(ordered, name)


def _number_sorted(ordered: DataFrame, name: str) -> DataFrame:
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _MID, F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.drop("__n")), _PID)
    return numbered.withColumn(
        name, (F.col("__offset") + F.col(_MID) - F.col("__first") + 1).cast("bigint")
    ).drop(_PID, _MID, "__first", "__offset")


def number_within(df: DataFrame, keys: list[str], order: list, name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``keys`` group.

    Rows are numbered globally by ``keys`` then ``order``; a group's first
    number comes from a partial aggregate, so a very large group is spread over
    many tasks rather than sorted in one.
    """
    key_cols = [F.col(k) for k in keys]
    numbered = number_rows(df, [*key_cols, *order], "__global")
    starts = numbered.groupBy(*keys).agg(F.min("__global").alias("__start"))
    cond = _null_safe_equal(numbered, starts, keys)
    joined = numbered.join(starts.withColumnsRenamed({k: f"__k_{k}" for k in keys}), cond)
    return joined.withColumn(name, (F.col("__global") - F.col("__start") + 1).cast("bigint")).drop(
        "__global", "__start", *[f"__k_{k}" for k in keys]
    )


def _null_safe_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    return cond


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first (one small job over the lookup table), so the
    broadcast side has a checked size; a larger table is returned unmarked
    and joins by shuffle instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

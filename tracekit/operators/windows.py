"""Tumbling and sliding window statistics over an integer time axis.

Window ``k >= 0`` covers ``[k * step, k * step + size)``. Only ticks in
``[0, extent)`` count. Empty windows are omitted and partial trailing windows
kept. ``n`` counts rows (nulls and repeats included); ``avg_value`` is the mean
of non-null values, null when there are none.

Sliding windows are computed by slicing rather than by copying every row into
each of its windows: a tick's windows form a contiguous range ``first..last``,
so rows are first summed per ``(keys, first, last)`` with partial aggregation,
and only those few partial sums are expanded to their windows and merged. With
``size == step`` (tumbling) each tick has exactly one window and the second
step is skipped. Means are sums of doubles over the count of non-null values, so
tiny and very large values count in full and NaN gives NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeaxis import int_div, window_range


def window_stats(
    df: DataFrame,
    keys: list[str],
    extent: int | None,
    size: int | str,
    step: int | str,
    value: str | None = "value",
    tick: str = "tick",
) -> DataFrame:
    """Per ``keys`` and window: ``window_start, window_end, n`` and, with a value, ``avg_value``.

    ``size`` and ``step`` are numbers, or names of key columns that hold them for
    each key. Without an ``extent`` all ticks from 0 count.
    """
    if any(isinstance(length, int) and length <= 0 for length in (size, step)):
        raise ValueError("window size and step must be positive")
    rows = df.where((F.col(tick) >= 0) & (F.col(tick) < extent) if extent is not None else F.col(tick) >= 0)
    tumbling = size == step
    size, step = (F.col(length) if isinstance(length, str) else length for length in (size, step))
    sums = [F.count(F.lit(1)).alias("__n")]
    if value is not None:
        sums += [F.count(value).alias("__nv"), F.sum(F.col(value).cast("double")).alias("__sum")]

    if tumbling:
        per_window = rows.groupBy(*keys, int_div(tick, step).alias("__k")).agg(*sums)
    else:
        first, last = window_range(tick, size, step)
        sliced = (
            rows.withColumn("__first", first)
            .withColumn("__last", last)
            .where(F.col("__first") <= F.col("__last"))
            .groupBy(*keys, "__first", "__last")
            .agg(*sums)
        )
        spread = sliced.withColumn("__k", F.explode(F.sequence("__first", "__last")))
        merged = [F.sum("__n").alias("__n")]
        if value is not None:
            merged += [F.sum("__nv").alias("__nv"), F.sum("__sum").alias("__sum")]
        per_window = spread.groupBy(*keys, "__k").agg(*merged)

    start = F.col("__k") * F.lit(step).cast("bigint")
    out = [
        *keys,
        start.alias("window_start"),
        (start + F.lit(size).cast("bigint")).alias("window_end"),
        F.col("__n").cast("bigint").alias("n"),
    ]
    if value is not None:
        out.append(
            F.when(F.col("__nv") > 0, F.col("__sum") / F.col("__nv")).alias("avg_value")
        )
    return per_window.select(*out)


def tumbling_average(series: DataFrame, extent: int, size: int, keys=("series_id",)) -> DataFrame:
    return window_stats(series, list(keys), extent, size, size)


def sliding_average(
    series: DataFrame, extent: int, size: int, step: int, keys=("series_id",)
) -> DataFrame:
    return window_stats(series, list(keys), extent, size, step)


def sliding_count(
    series: DataFrame, extent: int, size: int, step: int, keys=("series_id",)
) -> DataFrame:
    return window_stats(series, list(keys), extent, size, step, value=None)


def window_quantiles(
    series: DataFrame,
    extent: int,
    size: int,
    keys=("series_id",),
    probabilities=(0.5, 0.95),
    accuracy: int = 10000,
    value: str = "value",
    tick: str = "tick",
) -> DataFrame:
    """Approximate quantiles of non-null values per key and tumbling window.

    ``percentile_approx`` keeps a mergeable summary per group, so a large
    window is summarised in pieces; its rank error is at most ``m / accuracy``
    and each answer is a value present in the window. ``m`` is exact.
    """
    rows = series.where((F.col(tick) >= 0) & (F.col(tick) < extent) & F.col(value).isNotNull())
    k = int_div(tick, size)
    agg = rows.groupBy(*keys, k.alias("__k")).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("__q"),
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select(
        *keys,
        (F.col("__k") * F.lit(size).cast("bigint")).alias("window_start"),
        F.col("m").cast("bigint").alias("m"),
        *[F.col("__q")[i].alias(name) for i, name in enumerate(names)],
    )

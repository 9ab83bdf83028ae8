"""Mergeable sketches for estimates that must stay cheap on very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(
    df: DataFrame, key: str, item: str, lg_config_k: int = 14, estimate: str = "est"
) -> DataFrame:
    """Estimated distinct ``item`` values per ``key``, plus the exact row count.

    Uses an HLL sketch (``hll_sketch_agg``), which merges partial sketches, so
    a key holding a large share of the rows is sketched in many tasks. With
    ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    counts are held as exact coupon lists and come back exact.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_config_k)).cast("double").alias(estimate),
        F.count(F.lit(1)).alias("n_lines"),
    )

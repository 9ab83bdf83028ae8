"""Readers of keyed text: ``key|payload`` lines and export listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import before_first, between_first_and_second
from ..operators.exports import scan_manifest

__all__ = ["scan_keyed_lines", "scan_manifest"]


def scan_keyed_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Split ``key|payload`` lines: key before the first '|', payload up to the second.

    A line without '|' is never read as a key with an empty payload: it fails
    the job by default, or is dropped with ``on_error='drop'``. Other columns
    of ``lines`` (such as ``position``) are kept.
    """
    has_pipe = F.col("line").contains("|")
    if on_error == "drop":
        lines = lines.where(has_pipe)
    elif on_error == "fail":
        lines = lines.where(
            F.when(has_pipe, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("keyed line without '|': "), F.col("line")))
            )
        )
    else:
        raise ValueError("on_error must be 'fail' or 'drop'")
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(
        *keep,
        before_first("line", "|").alias("key"),
        between_first_and_second("line", "|").alias("payload"),
    )

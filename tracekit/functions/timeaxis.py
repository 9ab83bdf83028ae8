"""Exact integer arithmetic on time axes held as bigint.

Times stay integers end to end: dividing as double would misplace values near
bucket edges once they pass 2**53, and adding to them can overflow under ANSI
mode, so these helpers never add to a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col


def int_div(a: str | Column, d: int) -> Column:
    """Integral division truncating toward zero (SQL ``div``), as bigint."""
    return F.call_function("div", col(a), F.lit(d).cast("bigint"))


def floor_div(x: str | Column, d: int) -> Column:
    """floor(x / d) for bigint ``x`` and positive ``d``, exact for every long."""
    v = col(x)
    # For negative v, -(v + 1) is in range even for the smallest long.
    return F.when(v >= 0, int_div(v, d)).otherwise(-int_div(-(v + 1), d) - 1)


def window_range(tick: str | Column, size: int, step: int) -> tuple[Column, Column]:
    """First and last window index holding ``tick`` (a tick >= 0).

    Window ``k`` covers ``[k * step, k * step + size)``. When ``step > size`` a
    tick can fall between windows; then first > last and it belongs to none.
    """
    t = col(tick)
    last = int_div(t, step)
    first = F.when(t < size, F.lit(0).cast("bigint")).otherwise(int_div(t - F.lit(size), step) + 1)
    return first, last

"""How long tasks wait between submission and schedule, with exact ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_within
from ..schemas import SCHEDULE, SUBMIT, UPDATE_PENDING
from .events import paired_events
from .overlap import within_trace


def scheduling_waits(events: DataFrame) -> DataFrame:
    """``priority`` and ``wait`` of every schedule event whose task was submitted before it.

    Updates while pending do not end a wait, so they are taken out before events
    are paired. Waits from before or after the trace have no known length.
    """
    paired = paired_events(events.where(F.col("event_type") != UPDATE_PENDING), [SUBMIT], [SCHEDULE])
    known = paired.where(within_trace("start_time", "event_time"))
    return known.select("priority", (F.col("event_time") - F.col("start_time")).alias("wait"))


def waits_by_priority(waits: DataFrame) -> DataFrame:
    """Per priority: waits, their median and 90th percentile (waits that occur), and the longest.

    Waits are numbered by a global sort, so a priority that holds most of them
    is ranked by many tasks.
    """
    ranked = number_within(waits, ["priority"], [F.col("wait")], "rank")
    totals = ranked.groupBy("priority").agg(F.count(F.lit(1)).alias("n_waits"), F.max("wait").alias("longest_wait"))
    median = F.expr("(n_waits + 1) div 2")
    high = F.expr("(9 * n_waits + 9) div 10")
    wanted = ranked.join(totals, "priority").where((F.col("rank") == median) | (F.col("rank") == high))
    return wanted.groupBy("priority", "n_waits", "longest_wait").agg(
        F.max(F.when(F.col("rank") == median, F.col("wait"))).alias("median_wait"),
        F.max(F.when(F.col("rank") == high, F.col("wait"))).alias("p90_wait"),
    ).select("priority", "n_waits", "median_wait", "p90_wait", "longest_wait")

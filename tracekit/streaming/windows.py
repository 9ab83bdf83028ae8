"""Window averages maintained over streams.

``tumbling_average_stream``: a streaming aggregation of count, non-null
count and sum per (key, window), run in update mode so each micro-batch
emits only the windows it changed. The sink merges those rows into a
per-batch result snapshot; the aggregation state lives in Spark's state
store, so a restart from the checkpoint neither loses nor double counts.

``sliding_cell_average_stream``: cell versions arrive in any order and a
newer version replaces an older one. Each micro-batch leaves the newest version of
every cell that it brought, under its batch number, so a repeated batch replaces
itself. The averages are taken over the newest versions of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeaxis import int_div
from ..operators.windows import sliding_average
from ..sources.series import latest_cell_versions, scan_cell_column
from .snapshots import SnapshotStore


def _totals_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            *keys,
            T.StructField("k", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("nv", T.LongType()),
            T.StructField("total", T.DoubleType()),
        ]
    )


def _finish(totals: DataFrame, keys: list[str], size: int, step: int) -> DataFrame:
    start = F.col("k") * F.lit(step).cast("bigint")
    return totals.where(F.col("n") > 0).select(
        *keys,
        start.alias("window_start"),
        (start + F.lit(size).cast("bigint")).alias("window_end"),
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("nv") > 0, F.col("total") / F.col("nv")).alias("avg_value"),
    )


class _MergeTotals:
    """Sink: replace changed windows in the running totals snapshot."""

    def __init__(self, spark: SparkSession, base: str, keys: list[str], schema: T.StructType):
        self.store = SnapshotStore(spark, base)
        self.keys = keys
        self.schema = schema

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        previous = self.store.read("totals", batch_id - 1, self.schema)
        ident = [*self.keys, "k"]
        kept = previous.join(changed.select(*ident), ident, "left_anti")
        self.store.write(kept.unionByName(changed.select(*self.schema.fieldNames())), "totals", batch_id)

    def result(self) -> DataFrame:
        return self.store.read("totals", self.store.latest("totals"), self.schema)


def tumbling_average_stream(
    points: DataFrame,
    base: str,
    extent: int,
    size: int,
    key: str = "series_id",
    tick: str = "tick",
    value: str = "value",
    trigger: dict | None = None,
):
    """Start the streaming tumbling average; returns ``(query, result)``.

    ``result()`` gives the current averages as ``(key, window_start,
    window_end, n, avg_value)``.
    """
    spark = points.sparkSession
    key_type = dict(points.dtypes)[key]
    key_field = T.StructField(key, T._parse_datatype_string(key_type))
    schema = _totals_schema([key_field])
    rows = points.where((F.col(tick) >= 0) & (F.col(tick) < extent))
    agg = rows.groupBy(F.col(key), int_div(tick, size).alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(value).alias("nv"),
        F.coalesce(F.sum(F.col(value).cast("double")), F.lit(0.0)).alias("total"),
    )
    sink = _MergeTotals(spark, base, [key], schema)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{base}/_checkpoint")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    query = writer.start()
    return query, lambda: _finish(sink.result(), [key], size, size)


# --- newest cell versions -----------------------------------------------------

_CELL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def sliding_cell_average_stream(
    cells: DataFrame,
    base: str,
    family: str,
    qualifier: str,
    extent: int,
    size: int,
    step: int,
    trigger: dict | None = None,
):
    """Start the streaming sliding average of one cell column; returns ``(query, result)``."""
    store = SnapshotStore(cells.sparkSession, base)
    picked = cells.where(
        (F.col("family") == family)
        & (F.col("qualifier") == qualifier)
        & (F.col("row_key") >= 0)
        & (F.col("row_key") < extent)
    )

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        store.write(latest_cell_versions(batch).select(*_CELL_SCHEMA.fieldNames()), "cells", batch_id)

    def result() -> DataFrame:
        column = scan_cell_column(store.read_all("cells", _CELL_SCHEMA), family, qualifier, extent)
        return sliding_average(column, extent, size, step, keys=("table_name",))

    writer = picked.writeStream.foreachBatch(keep_newest).option("checkpointLocation", f"{base}/_checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), result

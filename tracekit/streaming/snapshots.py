"""Batch-numbered snapshots for ``foreachBatch`` jobs that keep their own state.

A micro-batch ``b`` reads the snapshots written by batch ``b - 1`` and writes
its own under ``<base>/<name>/batch=<b>``, overwriting whatever a failed
earlier attempt of the same batch left there. Spark's streaming checkpoint
records which batches committed, so after a stop the next attempt replays
the uncommitted batch from the previous snapshot: state and outputs are
updated exactly once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import list_child_names, path_exists


class SnapshotStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str, batch_id: int | str) -> str:
        return f"{self.base}/{name}/batch={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int | str, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(self.path(name, batch_id))

    def read(self, name: str, batch_id: int | str, schema: StructType) -> DataFrame:
        """The snapshot ``name`` of ``batch_id``, or an empty frame when there is none."""
        path = self.path(name, batch_id)
        missing = batch_id is None or (isinstance(batch_id, int) and batch_id < 0)
        if missing or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, name: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
        """Every batch of an append-only output, as one frame."""
        path = f"{self.base}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(fmt).load(path).select(*schema.fieldNames())

    def latest(self, name: str) -> int | None:
        """The highest numbered batch holding snapshot ``name``, or None."""
        ids = [
            int(child.split("=", 1)[1])
            for child in list_child_names(self.spark, f"{self.base}/{name}")
            if child.startswith("batch=") and child.split("=", 1)[1].isdigit()
        ]
        return max(ids) if ids else None

    def read_before(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Every numbered batch of ``name`` below ``batch_id``, pruned by folder."""
        path = f"{self.base}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(path)
        return df.where(F.col("batch").try_cast("bigint") < batch_id).select(*schema.fieldNames())

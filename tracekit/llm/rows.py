"""Row identity, staging and bounded label samples shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracekit.llm.flat import slices
from tracekit.session import work_dir


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Identity of a document that holds even where ids repeat or are null; null ids come last in order."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def fold(modulus: int) -> Column:
    """The document's fold, 0 to ``modulus`` - 1, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(0))


def label_sample(documents: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[Any, float]]:
    """About ``most`` rows of each value of ``label`` at most, and the share of its rows taken.

    Rows are chosen by a hash, so nothing is sorted or gathered to choose. Rows
    without a label or a text are left out.
    """
    known = documents.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    share = {r[label]: min(1.0, most / r["count"]) for r in known.groupBy(label).count().collect()}
    spot = (F.xxhash64("doc_id", "text") % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    keep = F.lit(False)
    for value, part in share.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (spot < F.lit(part)))
    return known.where(keep), share


def map_texts(
    df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, Any]], keep: list[str], new: str, text: str = "text"
) -> DataFrame:
    """Columns ``keep`` of every row, with the columns that ``compute`` makes from slices of rows.

    ``new`` is the schema of the made columns, as text. A made column replaces a
    kept one of the same name.
    """
    made = StructType.fromDDL(new)
    kept = [c for c in keep if c not in made.names]
    out = StructType([df.schema[c] for c in kept] + made.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(made)
        for batch in batches:
            for part in slices(batch, text):
                values = compute(part)
                columns = [part.column(c) for c in kept]
                columns += [v if isinstance(v := values[f.name], pa.Array) else pa.array(v, f.type) for f in types]
                yield pa.RecordBatch.from_arrays(columns, out.names)

    return df.mapInArrow(run, out)


def keep_where(df: DataFrame, test: Callable[[pa.RecordBatch], Any], text: str = "text") -> DataFrame:
    """The rows for which ``test`` is true, told slice by slice; all columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(test(part), pa.bool_()))

    return df.mapInArrow(run, df.schema)

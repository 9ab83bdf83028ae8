"""How tasks fare beside the other tasks on their machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeaxis import floor_div
from .overlap import LONG_SAMPLES, distinct_samples, written_once

# The usual length of a usage sample.
PERIOD_MICROS = 300_000_000
SAMPLE = ["job_id", "task_index", "sample_start", "sample_end", "line_hash"]


def neighbour_loads(samples: DataFrame, slice_width: int = PERIOD_MICROS) -> DataFrame:
    """Add ``load``: the CPU rate of other tasks on the machine, weighted by the time they share.

    ``samples`` come from ``distinct_samples`` with ``cpu_rate`` and ``cpi``. A sample looks for
    neighbours in the slices where those may start, so it meets about as many as
    run on the machine at once. The rare sample longer than a slice is met by all others
    of its machine; such a pair counts for both, so the long one need not look for them.
    """
    length = F.col("sample_end").cast("double") - F.col("sample_start")
    samples = written_once(samples.withColumn("length", length).withColumn("long", length > slice_width))
    slot = F.when(F.col("long"), F.lit(LONG_SAMPLES)).otherwise(floor_div("sample_start", slice_width))
    first, last = floor_div("sample_start", slice_width) - 1, floor_div("sample_end", slice_width)
    nearby = F.when(~F.col("long"), F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    own = [*SAMPLE, "cpu_rate", "length", "long"]
    near = samples.select("machine_id", slot.alias("slot"), F.struct(*own).alias("b"))
    looking = samples.select(
        "machine_id", F.explode(F.concat(nearby, F.array(F.lit(LONG_SAMPLES)))).alias("slot"), F.struct(*own).alias("a")
    )
    from_ = F.greatest("a.sample_start", "b.sample_start")
    to = F.least("a.sample_end", "b.sample_end")
    others = (F.col("a.job_id") != F.col("b.job_id")) | (F.col("a.task_index") != F.col("b.task_index"))
    pairs = looking.join(near, ["machine_id", "slot"]).where(others & (from_ < to))
    pairs = pairs.withColumn("shared", to.cast("double") - from_)

    def counted(mine: str, theirs: str):
        rate = F.coalesce(F.col(f"{theirs}.cpu_rate"), F.lit(0.0))
        load = rate * (F.col("shared") / F.col(f"{mine}.length"))
        return F.struct(*[F.col(f"{mine}.{c}").alias(c) for c in SAMPLE], load.alias("load"))

    both = F.array(counted("a", "b"), counted("b", "a"))
    met = F.when(F.col("b.long") & ~F.col("a.long"), both).otherwise(F.array(counted("a", "b")))
    loads = pairs.select(F.explode(met).alias("one")).select("one.*")
    # Every sample also stands for itself, without load: no second join finds those alone.
    rows = samples.select(*SAMPLE, F.lit(0.0).alias("load"), "cpi").unionByName(loads, allowMissingColumns=True)
    return rows.groupBy(*SAMPLE).agg(F.sum("load").alias("load"), F.max("cpi").alias("cpi"))


def slowdown_by_neighbours(samples: DataFrame) -> DataFrame:
    """Per job: whether its tasks need more cycles per instruction the busier their neighbours are.

    Samples without a number of cycles are neighbours only. ``correlation`` is null when
    cycles or load do not vary; sums of doubles that differ in their last digits count as equal.
    """
    known = samples.where((F.col("sample_end") > F.col("sample_start")) & (F.col("machine_id") != ""))
    known = distinct_samples(known, ["cpu_rate", "cycles_per_instruction"])
    loads = neighbour_loads(known.withColumnRenamed("cycles_per_instruction", "cpi")).where("cpi is not null")

    def varies(c: str):
        return F.max(c) - F.min(c) > 1e-12 * F.max(F.abs(c))

    # Spark's own ``corr`` stops with an error where a job has one sample.
    correlation = F.try_divide(F.covar_pop("cpi", "load"), F.stddev_pop("cpi") * F.stddev_pop("load"))
    return loads.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("cpi").alias("mean_cpi"),
        F.avg("load").alias("mean_load"),
        F.when(varies("cpi") & varies("load"), correlation).alias("correlation"),
    )

"""Classes of similar rows by their measures, found on a summary and settled on all rows.

Rows are first summed per cell of a grid over their measures. The grid has a
fixed number of cells, so the summary stays small however many rows there are;
a search from many starting points on it finds good class means. Those are
then improved over all rows until the sum of distances hardly falls.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .overlap import written_once

# Cells per measure; outliers share the outermost ones.
CELLS = 24
CELL_WIDTH = 0.25
STARTS = 60


def standardised(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """``df`` with each measure shifted and scaled to mean 0 and deviation 1 (0 where it does not vary)."""
    named = df.select("*", *[m.alias(name) for name, m in measures.items()])
    row = named.agg(*[f(n) for n in measures for f in (F.avg, F.stddev_pop)]).first()
    for k, name in enumerate(measures):
        mean, deviation = row[2 * k], row[2 * k + 1]
        scaled = (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
        named = named.withColumn(name, scaled)
    return named


def class_means(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, seed: int = 3) -> np.ndarray:
    """Means of ``k`` classes of weighted points with the least sum of distances over many starts."""
    random = np.random.default_rng(seed)
    best, found = np.inf, points[:k]
    for _ in range(starts):
        # Each further mean is drawn among the points far from those chosen before.
        means = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(means) < min(k, len(points)):
            far = weights * ((points[:, None] - means) ** 2).sum(2).min(1)
            if not far.sum() > 0:
                break
            means = np.vstack([means, points[random.choice(len(points), p=far / far.sum())]])
        total = np.inf
        while True:
            distance = ((points[:, None] - means) ** 2).sum(2)
            own = distance.argmin(1)
            before, total = total, float(weights @ distance.min(1))
            if not total < before * (1 - 1e-6):
                break
            sizes = np.bincount(own, weights, len(means))
            sums = np.stack([np.bincount(own, weights * x, len(means)) for x in points.T], axis=1)
            means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], means)
        if total < best:
            best, found = total, means
    return found


def nearest(measures: list[str], means: np.ndarray) -> Column:
    """Distance to the nearest mean and its index, as a struct."""
    options = []
    for k, mean in enumerate(means):
        distance = sum(((F.col(m) - float(x)) ** 2 for m, x in zip(measures, mean, strict=True)), F.lit(0.0))
        options.append(F.struct(distance.alias("distance"), F.lit(k).alias("class")))
    return F.array_min(F.array(*options))


def classified(df: DataFrame, measures: dict[str, Column], k: int) -> DataFrame:
    """``df`` with ``class_id``, 1 for the largest of ``k`` classes of rows with similar ``measures``.

    Rows with equal measures share a class. With fewer than ``k`` different
    rows there are fewer classes. ``df`` is read several times and is written
    to the checkpoint folder first.
    """
    names = list(measures)
    rows = written_once(standardised(df, measures))
    half = CELLS // 2
    cells = [F.greatest(F.lit(-half), F.least(F.lit(half - 1), F.floor(F.col(n) / CELL_WIDTH))) for n in names]
    grid = rows.groupBy(*[c.alias(f"cell_{n}") for c, n in zip(cells, names, strict=True)]).agg(
        F.count(F.lit(1)).alias("weight"), *[F.avg(n).alias(n) for n in names]
    )
    summary = grid.select(*names, "weight").orderBy(*names).toPandas().to_numpy(float)
    if not len(summary):
        return df.withColumn("class_id", F.lit(None).cast("bigint"))
    means = class_means(summary[:, :-1], summary[:, -1], k)
    least = np.inf
    while True:
        placed = rows.select(*names, nearest(names, means).alias("near"))
        found = placed.groupBy("near.class").agg(
            F.sum("near.distance").alias("distance"), F.count(F.lit(1)).alias("n"), *[F.avg(m).alias(m) for m in names]
        ).collect()
        total = sum(r["distance"] for r in found)
        if total >= least * 0.999:
            break
        least, settled, sizes = total, means.copy(), {r["class"]: r["n"] for r in found}
        for r in found:
            means[r["class"]] = [r[m] for m in names]
    order = sorted(sizes, key=lambda c: -sizes[c])
    rank = F.create_map(*[F.lit(x) for k, c in enumerate(order) for x in (c, k + 1)])
    numbered = rows.withColumn("class_id", rank[nearest(names, settled)["class"]].cast("bigint"))
    return numbered.drop(*names)

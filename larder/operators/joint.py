"""Many k-means fits on one table, in a fixed number of passes over it.

MLlib fits each model on a weighted sample in which rows far from the mean are
more likely (a coreset), so the sample's cost follows that of all rows. Every
pass over the table then serves all fits at once: it assigns each row to its
nearest centre under every fit, and returns sizes, costs and sums per centre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.kmeans import estimator

#: Expected rows of the sample. Tables with fewer rows are taken whole, each row with weight 1.
SAMPLE_ROWS = 50_000
#: Passes that move the kept centres to the means of all their rows, at most, and the gain below which they end.
PASSES = 5
LEAST_GAIN = 1e-3


def coreset(df: DataFrame, vector_col: str, rows: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """About ``rows`` rows with a ``weight`` each, standing for all of ``df``.

    A row's odds are half its share of the rows and half its share of the
    squared distance to the mean; its weight is what it then stands for.
    """
    if df.isEmpty():
        return df.select(vector_col, F.lit(1.0).alias("weight"))
    x = F.col(vector_col)
    norm = F.aggregate(F.transform(vector_to_array(x), lambda v: v * v), F.lit(0.0), lambda a, b: a + b)
    n, squares, mean = df.agg(F.count("*"), F.sum(norm), Summarizer.mean(x)).first()
    centre = F.lit(mean.toArray().tolist())
    far = F.aggregate(F.zip_with(vector_to_array(x), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    spread = squares - n * float(mean.dot(mean))
    odds = F.lit(rows / 2 / n) + (far * (rows / 2 / spread) if spread > 0 else F.lit(rows / 2 / n))
    return df.select(vector_col, F.least(F.lit(1.0), odds).alias("odds")).where(F.rand(seed) < F.col("odds")).select(vector_col, (1 / F.col("odds")).alias("weight"))


@dataclass
class Centres:
    """The centres of one fit, and what their rows add up to."""

    points: np.ndarray  # centres x features
    sizes: np.ndarray
    cost: float = 0.0
    sums: np.ndarray | None = None  # of the rows at each centre
    squares: np.ndarray | None = None  # of their squared lengths

    def moved(self) -> np.ndarray:
        """The means of each centre's rows; a centre without rows stays."""
        return np.where(self.sizes[:, None] > 0, self.sums / np.maximum(self.sizes, 1)[:, None], self.points)


def fit_sample(sample: DataFrame, specs: Sequence[tuple[int, int]], vector_col: str, parallel: int = 8) -> list[np.ndarray]:
    """Centres of one MLlib fit for each (k, seed) on a weighted sample, several at a time."""

    def centres(spec: tuple[int, int]) -> np.ndarray:
        return np.array(estimator(*spec, vector_col).setWeightCol("weight").fit(sample).clusterCenters())

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(centres, specs))


def _rows(df: DataFrame, vector_col: str, work: Callable[[np.ndarray], Iterator[tuple]], schema: str, types: list[pa.DataType]) -> DataFrame:
    """Apply ``work`` to the table's rows as matrices; it yields rows of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*work(x)), types)], names)

    return df.select(vector_to_array(F.col(vector_col)).alias("x")).mapInArrow(run, schema)


def assign(df: DataFrame, vector_col: str, fits: Sequence[np.ndarray]) -> list[Centres]:
    """Assign every row to its nearest centre under each fit, in one pass over ``df``."""

    def work(x: np.ndarray) -> Iterator[tuple]:
        lengths = (x * x).sum(axis=1)
        for i, points in enumerate(fits):
            nearest = ((points * points).sum(axis=1) - 2 * (x @ points.T)).argmin(axis=1)
            costs = ((x - points[nearest]) ** 2).sum(axis=1)
            for c in np.unique(nearest).tolist():
                at = nearest == c
                yield i, c, int(at.sum()), float(costs[at].sum()), float(lengths[at].sum()), x[at].sum(axis=0).tolist()

    schema = "fit INT, centre INT, n BIGINT, cost DOUBLE, squares DOUBLE, sums ARRAY<DOUBLE>"
    types = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.float64())]
    parts = _rows(df, vector_col, work, schema, types)
    totals = parts.groupBy("fit", "centre").agg(F.sum("n"), F.sum("cost"), F.sum("squares"), Summarizer.sum(array_to_vector("sums")))
    made = [Centres(p, np.zeros(len(p), np.int64), 0.0, np.zeros(p.shape), np.zeros(len(p))) for p in fits]
    for fit, centre, n, cost, squares, sums in totals.collect():
        made[fit].sizes[centre], made[fit].squares[centre], made[fit].sums[centre] = n, squares, sums.toArray()
        made[fit].cost += cost
    return made


def best_fits(df: DataFrame, vector_col: str, sample: DataFrame, ks: Sequence[int], seeds: Sequence[int]) -> list[Centres]:
    """For each k the cheapest of the seeds' fits on ``sample``, judged and improved on all of ``df``.

    One pass gives the exact cost of all fits. The kept ones then move to the
    means of their rows, together, while any of them gains.
    """
    every = assign(df, vector_col, fit_sample(sample, [(k, s) for k in ks for s in seeds], vector_col))
    best = [min(every[i : i + len(seeds)], key=lambda f: f.cost) for i in range(0, len(every), len(seeds))]
    for _ in range(PASSES):
        moved = assign(df, vector_col, [f.moved() for f in best])
        gains = [1 - new.cost / old.cost if old.cost > 0 else 0.0 for old, new in zip(best, moved)]
        best = [new if new.cost < old.cost else old for old, new in zip(best, moved)]
        if max(gains, default=0) < LEAST_GAIN:
            break
    return best


def silhouettes(df: DataFrame, vector_col: str, fits: Sequence[Centres]) -> list[float | None]:
    """Mean silhouette of each fit under squared Euclidean distance, in one pass; None with one cluster.

    The mean squared distance of a row to a cluster follows from the cluster's
    size, sum and squared lengths. The only row of a cluster scores 0.
    """
    filled = [np.flatnonzero(f.sizes > 0) for f in fits]
    parts = [(f.points, at, f.sizes[at], f.sums[at] / f.sizes[at][:, None], f.squares[at] / f.sizes[at]) for f, at in zip(fits, filled)]

    def work(x: np.ndarray) -> Iterator[tuple]:
        lengths = (x * x).sum(axis=1)
        row = np.arange(len(x))
        for i, (points, at, sizes, means, squares) in enumerate(parts):
            total = 0.0
            if len(at) > 1:
                nearest = np.searchsorted(at, ((points * points).sum(axis=1) - 2 * (x @ points.T)).argmin(axis=1))
                apart = np.maximum(lengths[:, None] + squares - 2 * (x @ means.T), 0)
                own = apart[row, nearest] * sizes[nearest] / np.maximum(sizes[nearest] - 1, 1)
                apart[row, nearest] = np.inf
                other = apart.min(axis=1)
                most = np.maximum(own, other)
                total = float(np.where((sizes[nearest] > 1) & (most > 0), (other - own) / np.where(most > 0, most, 1), 0).sum())
            yield i, total

    sums = dict(map(tuple, _rows(df, vector_col, work, "fit INT, total DOUBLE", [pa.int32(), pa.float64()]).groupBy("fit").agg(F.sum("total")).collect()))
    return [sums[i] / int(f.sizes.sum()) if len(at) > 1 else None for i, (f, at) in enumerate(zip(fits, filled))]

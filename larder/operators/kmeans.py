"""k-means with MLlib, plus exact cost and best-of-seeds restarts.

MLlib's k-means (k-means|| initialisation, at most 20 iterations, tolerance
1e-4) is kept as is. A fixed seed does not make it reach the same optimum on
every partitioning, so :func:`fit_best` can fit several seeds and keep the
lowest cost. The cost is always recomputed from the final centres: the sum
over rows of the squared Euclidean distance to the nearest centre. (MLlib's
``trainingCost`` is measured before the last centre update.)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
SEEDS = (42, 43, 44)
MAX_ITER = 20
TOL = 1e-4
CLUSTER = "cluster"


def estimator(k: int, seed: int, features_col: str) -> KMeans:
    # Left to choose between its two layouts of the rows, MLlib goes through the table once more for each fit.
    return KMeans(
        k=k, seed=seed, maxIter=MAX_ITER, tol=TOL, initMode="k-means||", initSteps=2, solver="row",
        distanceMeasure="euclidean", featuresCol=features_col, predictionCol=CLUSTER,
    )


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    """The centres as an ``array<array<double>>`` literal (k x d numbers)."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def squared_distance(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def cost_to_assigned(df: DataFrame, vector_col: str, cluster_col: str,
                     centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance of each row to the centre it is assigned to."""
    x = vector_to_array(F.col(vector_col), "float64")
    c = F.element_at(centres_literal(centres), F.col(cluster_col) + 1)
    return squared_distance(x, c)


@dataclass
class Fit:
    seed: int
    model: KMeansModel
    cost: float
    sizes: dict[int, int]

    @property
    def centres(self) -> list[list[float]]:
        return [list(map(float, c)) for c in self.model.clusterCenters()]


def fit(df: DataFrame, k: int, seed: int, features_col: str) -> KMeansModel:
    return estimator(k, seed, features_col).fit(df)


def fit_many(df: DataFrame, specs: Sequence[tuple[int, int]], features_col: str) -> list[Fit]:
    """Fit one model per (k, seed). One pass then gives all of them their exact costs and cluster sizes.

    ``df`` should be cheap to read, such as a written table. MLlib keeps the
    vectors of each fit in memory itself. It must not be given a persisted table:
    then it keeps none, and checks and unpacks every row again in each iteration.

    Fits of a table with fewer partitions than the cluster has cores run at
    the same time. Those of a larger one follow each other, so that
    memory holds its vectors once.
    """
    from concurrent.futures import ThreadPoolExecutor

    from larder.operators.joint import assign

    parallel = df.sparkSession.sparkContext.defaultParallelism // max(1, df.rdd.getNumPartitions())
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(specs)))) as pool:
        models = list(pool.map(lambda ks: fit(df, ks[0], ks[1], features_col), specs))
    found = assign(df, features_col, [np.array(m.clusterCenters()) for m in models])
    return [
        Fit(seed=seed, model=m, cost=float(c.cost), sizes={i: n for i, n in enumerate(c.sizes.tolist()) if n})
        for (_, seed), m, c in zip(specs, models, found)
    ]


def fit_best(df: DataFrame, k: int, seeds: Sequence[int], features_col: str) -> tuple[Fit, list[Fit]]:
    """Fit every seed and keep the lowest cost (ties: the first seed given)."""
    fits = fit_many(df, [(k, s) for s in seeds], features_col)
    best = min(fits, key=lambda f: (f.cost, list(seeds).index(f.seed)))
    return best, fits

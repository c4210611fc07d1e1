"""Clustering quality: silhouette under squared Euclidean distance, and sweeps over k.

The silhouette uses MLlib's ``ClusteringEvaluator``, which needs no pairwise
join: the mean squared distance from a point to a cluster follows from the
cluster's size, mean vector and sum of squared norms, so one aggregate per
cluster and one pass over the rows suffice. A singleton cluster's points score
0; fewer than two clusters is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joint import best_fits, coreset, silhouettes
from larder.operators.kmeans import CLUSTER
from larder.workspace import staged


def silhouette(scored: DataFrame, features_col: str, cluster_col: str = CLUSTER) -> tuple[float, int]:
    """(mean silhouette, non-empty clusters) of ``scored``."""
    n_clusters = scored.select(cluster_col).distinct().count()
    if n_clusters < 2:
        raise ValueError(f"silhouette needs at least two clusters, found {n_clusters}")
    return silhouette_of(scored, features_col, cluster_col), n_clusters


def silhouette_of(scored: DataFrame, features_col: str, cluster_col: str) -> float:
    """Mean silhouette of rows in at least two clusters."""
    evaluator = ClusteringEvaluator(
        featuresCol=features_col, predictionCol=cluster_col, metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(scored.withColumn(cluster_col, F.col(cluster_col).cast("double"))))


def sweep(df: DataFrame, ks: Sequence[int], seeds: Sequence[int], features_col: str, with_silhouette: bool):
    """One kept fit per k: (k, centres, wssse, silhouette or None).

    Each k is fitted with every seed on one weighted sample, and the fit that costs
    least over all rows is kept, so no k is reported from a poor local optimum.
    The number of passes over ``df`` does not depend on ks or seeds.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sample = staged(coreset(df, features_col), "coreset").persist(StorageLevel.MEMORY_AND_DISK)
        fits = best_fits(df, features_col, sample, ks, seeds)
        sample.unpersist()
        scores = silhouettes(df, features_col, fits) if with_silhouette else [None] * len(fits)
        return [(k, len(f.points), f.cost, s) for k, f, s in zip(ks, fits, scores)]
    finally:
        df.unpersist()

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from larder.operators import joint
from larder.operators.evaluation import silhouette_of
from larder.operators.kmeans import fit_best


@pytest.fixture(scope="module")
def points(spark):
    """Groups of unequal size and a few far rows, in eight dimensions."""
    rng = np.random.default_rng(6)
    groups = [rng.normal(rng.normal(0, 6, 8), s, (n, 8)) for n, s in ((3000, 1), (900, 0.5), (80, 2), (20, 0.1))]
    x = np.concatenate((*groups, rng.normal(0, 80, (5, 8))))
    rows = [(p,) for p in x.tolist()]
    return spark.createDataFrame(rows, "a array<double>").select(array_to_vector("a").alias("x")).cache(), x


def test_sampled_fits_cost_as_little_as_full_ones(points):
    df, x = points
    sample = joint.coreset(df, "x", rows=600).cache()
    n, weight = sample.agg(F.count("*"), F.sum("weight")).first()
    assert 400 < n < 700 and 0.8 < weight / len(x) < 1.2
    for k, fit in zip((2, 4, 7), joint.best_fits(df, "x", sample, [2, 4, 7], [42, 43, 44])):
        assert fit.cost <= 1.05 * fit_best(df, k, [42, 43, 44], "x")[0].cost
        far = ((x[:, None] - fit.points) ** 2).sum(axis=2)
        assert fit.cost == pytest.approx(far.min(axis=1).sum())
        assert fit.sizes.tolist() == np.bincount(far.argmin(axis=1), minlength=k).tolist()


def test_small_tables_are_taken_whole(points):
    sample = joint.coreset(points[0], "x", rows=10**9)
    assert sample.where("weight = 1").count() == len(points[1])


def test_silhouettes_equal_those_of_the_evaluator(spark, points):
    df, x = points
    fits = joint.assign(df, "x", [x[[0, 3500]], x[[0, 1, 3950, -1]], x[:1]])
    found = joint.silhouettes(df, "x", fits)
    assert found[2] is None
    for fit, score in zip(fits[:2], found):
        nearest = ((x[:, None] - fit.points) ** 2).sum(axis=2).argmin(axis=1)
        scored = spark.createDataFrame(list(zip(x.tolist(), nearest.tolist())), "a array<double>, cluster int").select(array_to_vector("a").alias("x"), "cluster")
        assert score == pytest.approx(silhouette_of(scored, "x", "cluster"), abs=1e-9)


def test_equal_rows_and_no_rows(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 9, "a array<double>").select(array_to_vector("a").alias("x"))
    fit = joint.best_fits(same, "x", joint.coreset(same, "x").cache(), [3], [1])[0]
    assert fit.cost == 0 and fit.sizes.sum() == 9
    assert joint.coreset(same.limit(0), "x").count() == 0

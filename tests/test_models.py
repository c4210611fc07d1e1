"""k-means, silhouette and model persistence against brute force on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from larder.operators import joint, kmeans
from larder.operators.evaluation import silhouette
from larder.operators.kmeans import SEEDS, fit_best
from larder.plans.mart_jobs import stored_clusters


def _planted(spark, n=250, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10], [10, 10, 10]], dtype=float)
    labels = rng.integers(0, 5, n)
    points = centres[labels] + rng.normal(0, 0.3, (n, 3))
    rows = [(f"p{i}", int(labels[i]), Vectors.dense(points[i].tolist())) for i in range(n)]
    return spark.createDataFrame(rows, ["_id", "planted", "scaled_features"]), points, labels


def _brute_silhouette(points, labels):
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_planted_clusters_are_recovered(spark):
    df, points, labels = _planted(spark)
    best, fits = fit_best(df, 5, SEEDS, "scaled_features")
    assert len(fits) == 3 and best.cost == min(f.cost for f in fits)
    pred = {r["_id"]: r["cluster"] for r in best.model.transform(df).collect()}
    # Same grouping as planted, whatever the numbering.
    pairs = {(int(labels[i]), pred[f"p{i}"]) for i in range(len(points))}
    assert len(pairs) == 5
    centres = np.array(best.centres)
    nearest = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert all(pred[f"p{i}"] == nearest[i] for i in range(len(points)))
    cost = ((points - centres[nearest]) ** 2).sum()
    assert best.cost == pytest.approx(cost, rel=1e-9)


def test_fits_leave_it_to_mllib_to_keep_vectors(spark, monkeypatch):
    df, _, _ = _planted(spark)
    seen, fit = [], kmeans.fit
    monkeypatch.setattr(kmeans, "fit", lambda df, *spec: seen.append(df.storageLevel) or fit(df, *spec))
    fit_best(df, 5, SEEDS, "scaled_features")
    assert len(seen) == 3 and not any(level.useMemory or level.useDisk for level in seen)


def test_all_fits_are_judged_in_one_pass(spark, monkeypatch):
    df, _, _ = _planted(spark)
    passes, assign = [], joint.assign
    monkeypatch.setattr(joint, "assign", lambda df, column, fits: passes.append(len(fits)) or assign(df, column, fits))
    _, fits = fit_best(df, 5, SEEDS, "scaled_features")
    assert passes == [3]
    for fit in fits:
        sizes = fit.model.transform(df).groupBy("cluster").count().collect()
        assert fit.sizes == {r["cluster"]: r["count"] for r in sizes}


def test_silhouette_matches_pairwise(spark):
    df, points, labels = _planted(spark, n=120)
    scored = df.withColumnRenamed("planted", "cluster")
    s, n = silhouette(scored, "scaled_features")
    assert n == 5
    assert s == pytest.approx(_brute_silhouette(points, labels), rel=1e-9)


def test_silhouette_needs_two_clusters(spark):
    df, _, _ = _planted(spark, n=20)
    with pytest.raises(ValueError):
        silhouette(df.withColumn("cluster", df["planted"] * 0), "scaled_features")


def test_fewer_points_than_centres(spark):
    rows = [(Vectors.dense([float(i), 0.0]),) for i in range(3)] * 4
    df = spark.createDataFrame(rows, ["scaled_features"])
    best, _ = fit_best(df, 5, (42,), "scaled_features")
    assert len(best.centres) == 3


def test_stored_clusters_do_not_pass_through_the_driver(spark, small_dir):
    points = spark.read.parquet(f"{small_dir}/product_docs.parquet").select("_id")
    plan = points.join(stored_clusters(spark, small_dir), "_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

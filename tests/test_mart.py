"""The clean mart, training and scoring on the smallest catalogue tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.plans import mart_jobs, models
from larder.plans.marts import clean_mart
from larder.sources.tables import feature_names


@pytest.fixture(scope="module")
def mart(spark, small_dir):
    return clean_mart(spark, small_dir)


def test_mart_has_no_missing_values(spark, small_dir, mart):
    features = feature_names(spark, small_dir)
    assert mart.repaired.columns == ["_id", *features]
    bad = mart.repaired.where(
        F.greatest(*[(F.col(f).isNull() | F.isnan(f)).cast("int") for f in features]) == 1
    ).count()
    assert bad == 0
    ids = mart.repaired.select("_id")
    assert ids.count() == ids.distinct().count()


def test_in_range_values_are_unchanged(spark, small_dir, mart):
    features = feature_names(spark, small_dir)
    filled = {r["_id"]: r for r in mart.filled.collect()}
    for r in mart.repaired.collect():
        for f in features:
            v = filled[r["_id"]][f]
            if 0 <= v <= 1000:
                assert r[f] == v
            else:
                assert r[f] == mart.medians[f]


def test_scoring_uses_nearest_centre(spark, small_dir):
    model = models.saved_model(spark, small_dir)
    arrays = models.scaled_arrays(model, clean_mart(spark, small_dir).repaired, ("_id",))
    scored = {r["_id"]: r["cluster"] for r in mart_jobs.score_table(spark, small_dir).collect()}
    centres = np.array([np.asarray(c) for c in model.stages[2].clusterCenters()])
    for r in arrays.collect():
        x = np.array(r["scaled"])
        d = ((centres - x) ** 2).sum(1)
        best = int(np.flatnonzero(d == d.min())[0])
        if scored[r["_id"]] != best:
            assert math.isclose(d[scored[r["_id"]]], d.min(), rel_tol=1e-9)


def test_reloaded_model_scores_the_same(spark, small_dir):
    rows = mart_jobs.save_and_reload_model(spark, small_dir).collect()
    assert rows and all(r["cluster_before"] == r["cluster_after"] for r in rows)


def test_slices_are_disjoint_and_complete(spark, small_dir, mart):
    counts = mart_jobs.slice_row_counts(spark, small_dir).collect()
    assert all(0 <= r["slice"] < 30 for r in counts)
    assert sum(r["rows"] for r in counts) == mart.repaired.count()


def test_sliced_scoring_equals_whole_table(spark, small_dir, scratch):
    from larder.operators.slicing import materialize_slices
    from larder.sources.stores import upsert
    from larder.streaming.slices import open_store, score_slices

    model = models.saved_model(spark, small_dir)
    repaired = clean_mart(spark, small_dir).repaired
    stored = spark.read.parquet(f"{small_dir}/cluster_assignments.parquet").select("_id", "cluster")
    path = materialize_slices(repaired, f"{scratch}/mart")
    store = open_store(spark, f"{scratch}/store", stored)
    score_slices(spark, path, model, store, "a", stop_after=4)
    assert len([t for t in store.tags() if t.startswith("slice:")]) == 4
    # A restart opens the store again and resumes at the first uncommitted slice.
    store = score_slices(spark, path, model, open_store(spark, f"{scratch}/store", stored), "a")
    want = upsert(stored, models.score(model, repaired, ("_id",)), "_id")
    got = sorted(tuple(r) for r in store.read().select("_id", "cluster").collect())
    assert got == sorted(tuple(r) for r in want.select("_id", "cluster").collect())


def test_cluster_profiles_match_pandas(spark, small_dir):
    profiles = mart_jobs.cluster_profiles(spark, small_dir).toPandas()
    scored = mart_jobs.score_table(spark, small_dir).toPandas()
    mart = clean_mart(spark, small_dir).repaired.toPandas().merge(scored, on="_id")
    features = feature_names(spark, small_dir)
    want = mart.groupby("cluster")[features].mean()
    sizes = mart.groupby("cluster").size()
    assert len(profiles) == len(want) * len(features)
    for r in profiles.itertuples():
        assert r.rows == sizes[r.cluster]
        assert math.isclose(r.mean, want.loc[r.cluster, r.column_name], rel_tol=1e-9, abs_tol=1e-9)

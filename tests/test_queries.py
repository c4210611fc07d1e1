"""Laws that results of whole jobs keep, on the smallest tables."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.operators.features import SCALED
from larder.plans import catalogue, mart_jobs, marts, models
from larder.sources.tables import feature_names


def _one(df):
    return df.first().asDict()


@pytest.fixture(scope="module")
def points(spark, small_dir):
    """The mart in the saved model's standardised space, with clusters and centres."""
    model = models.saved_model(spark, small_dir)
    rows = model.transform(marts.clean_mart(spark, small_dir).repaired).collect()
    x = np.array([r[SCALED].toArray() for r in rows])
    return x, np.array([r["cluster"] for r in rows]), np.array(model.stages[2].clusterCenters())


def test_cost_equals_a_sum_over_the_nearest_centres(spark, small_dir, points):
    x, _, centres = points
    got = _one(mart_jobs.kmeans_cost(spark, small_dir))
    assert (got["k"], got["rows"]) == (5, len(x))
    assert got["wssse"] == pytest.approx(((x[:, None] - centres[None]) ** 2).sum(2).min(1).sum())


def test_silhouette_equals_all_pairs(spark, small_dir, points):
    x, cluster, _ = points
    d = ((x[:, None] - x[None]) ** 2).sum(2)
    each = []
    for i, c in enumerate(cluster):
        own = cluster == c
        a = d[i, own].sum() / max(1, own.sum() - 1)
        b = min(d[i, cluster == o].mean() for o in set(cluster) - {c})
        each.append((b - a) / max(a, b) if own.sum() > 1 else 0.0)
    assert _one(mart_jobs.silhouette_score(spark, small_dir))["silhouette"] == pytest.approx(np.mean(each))


def test_fits_cover_their_rows(spark, small_dir):
    mart = marts.clean_mart(spark, small_dir).repaired.count()
    training = marts.clean_training_rows(spark, small_dir).count()
    best = mart_jobs.kmeans_best_of_seeds(spark, small_dir).collect()
    assert sum(r["n_rows"] for r in mart_jobs.train_model(spark, small_dir).collect()) == mart
    assert sum(r["n_rows"] for r in best) == mart and best[0]["seed"] in (42, 43, 44)
    assert sum(r["n_rows"] for r in mart_jobs.fit_kmeans(spark, small_dir).collect()) == training
    assert sum(r["rows"] for r in mart_jobs.training_cluster_counts(spark, small_dir).collect()) == training


def test_sweeps_have_a_row_for_each_k(spark, small_dir, monkeypatch):
    monkeypatch.setattr(mart_jobs, "SWEEP_KS", [2, 4])
    elbow = {r["k"]: r["wssse"] for r in mart_jobs.elbow_sweep(spark, small_dir).collect()}
    sweep = {r["k"]: (r["wssse"], r["silhouette"]) for r in mart_jobs.silhouette_sweep(spark, small_dir).collect()}
    assert elbow.keys() == sweep.keys() == {2, 4} and elbow[4] < elbow[2]
    assert all(sweep[k][0] == pytest.approx(elbow[k]) and -1 <= sweep[k][1] <= 1 for k in elbow)


def test_mart_slices_hold_the_mart(spark, small_dir):
    names = feature_names(spark, small_dir)
    mart = {r["_id"]: [r[n] for n in names] for r in marts.clean_mart_rows(spark, small_dir).collect()}
    sliced = mart_jobs.materialize_mart_slices(spark, small_dir).collect()
    assert {r["_id"]: r["nutrients"] for r in sliced} == mart and len(sliced) == len(mart)
    one = {r["_id"] for r in mart_jobs.read_slice(spark, small_dir, 7).collect()}
    assert one == {r["_id"] for r in sliced if r["slice"] == 7}
    assert mart_jobs.read_slice(spark, small_dir, 99).count() == 0
    assert all(r["present"] for r in mart_jobs.feature_schema_check(spark, small_dir).collect())


def test_new_scores_leave_stored_ones(spark, small_dir):
    stored = {r["_id"]: r["cluster"] for r in spark.read.parquet(f"{small_dir}/cluster_assignments.parquet").collect()}
    got = {r["_id"]: r["cluster"] for r in mart_jobs.score_new_docs(spark, small_dir).collect()}
    new = {r["_id"] for r in mart_jobs.unscored_docs(spark, small_dir).collect()}
    assert got.keys() == stored.keys() | new and all(got[i] == c for i, c in stored.items())


def test_export_rows_without_outliers(spark, small_dir):
    rows = [r["nutrients"] for r in marts.drop_empty_products(spark, small_dir).collect()]
    assert all(any(v is not None for v in r) and not any(v is not None and math.isnan(v) for v in r) for r in rows)
    filled = np.array([[v or 0.0 for v in r] for r in rows])
    medians = np.sort(filled, axis=0)[(len(filled) + 1) // 2 - 1]
    want = np.where((filled < 0) | (filled > 1000), medians, filled)
    got = np.array([r["nutrients"] for r in marts.replace_outliers_median(spark, small_dir).collect()])
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert marts.fill_missing_zero(spark, small_dir).count() == marts.clean_training_rows(spark, small_dir).count() == len(rows)


def test_food_groups_sum_to_the_scored_products(spark, small_dir):
    scored = mart_jobs.score_export_products(spark, small_dir).count()
    assert marts.export_to_mart(spark, small_dir).count() == scored
    rows = mart_jobs.cluster_food_groups(spark, small_dir).collect()
    by_group = Counter()
    for r in rows:
        by_group[r["food_group"]] += r["products"]
    assert sum(by_group.values()) == scored and all(by_group[r["food_group"]] == r["group_products"] for r in rows)


def test_typical_products_are_the_nearest(spark, small_dir):
    cluster = {r["_id"]: r["cluster"] for r in spark.read.parquet(f"{small_dir}/cluster_assignments.parquet").collect()}
    groups = defaultdict(dict)
    for r in mart_jobs.standardize_features(spark, small_dir).collect():
        if r["_id"] in cluster:
            groups[cluster[r["_id"]]][r["_id"]] = np.array(r["scaled"])
    want = set()
    for c, rows in groups.items():
        centre = np.mean(list(rows.values()), axis=0)
        near = sorted((round(float(np.linalg.norm(x - centre)), 6), i) for i, x in rows.items())[:10]
        want |= {(c, n, i) for n, (_, i) in enumerate(near, 1)}
    got = mart_jobs.cluster_typical_products(spark, small_dir).collect()
    assert {(r["cluster"], r["rank"], r["_id"]) for r in got} == want


def test_tab_separated_delivery(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/product_export.parquet").schema
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet").collect()
    got = {r["line_id"]: r for r in catalogue.load_tsv_export(spark, small_dir).collect()}
    data = {r["line_id"]: next(csv.reader([r["value"]], delimiter="\t")) for r in lines if r["value"].strip() and r["value"] != "\t".join(schema.names)}
    assert got.keys() == data.keys()
    for i, fields in data.items():
        assert got[i]["code"] == (fields[0] or None)
        assert got[i]["values_read"] <= sum(f != "" for f in fields[:209])


def test_word_counts_by_file(spark, scratch):
    df = spark.createDataFrame([("n/a.txt", "x y"), ("n/a.txt", "x"), ("b", "x\rz")], "file_name STRING, value STRING")
    df.write.partitionBy("file_name").text(f"{scratch}/files")
    got = {tuple(r) for r in catalogue.word_count_files(spark, f"{scratch}/files").collect()}
    assert got == {("n/a.txt", "x", 2), ("n/a.txt", "y", 1), ("b", "x", 1), ("b", "z", 1)}

"""Stops half-way through a write, and runs on a changed mart or model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder.operators.slicing import materialize_slices
from larder.plans import catalogue, models
from larder.plans.marts import clean_mart
from larder.sources.tables import ASSIGNMENTS, read_table
from larder.streaming.slices import open_store, score_slices


def _unfinished(folder: str) -> None:
    """A folder as Spark leaves it when a write stops: only its temporary part."""
    os.makedirs(f"{folder}/_temporary/0")


def _copied(spark, small_dir, scratch) -> str:
    for name in ("product_docs", "feature_columns", "cluster_assignments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_a_mart_without_its_medians_is_built_again(spark, small_dir, scratch):
    base = _copied(spark, small_dir, scratch)
    whole = clean_mart(spark, base)
    most = lambda mart: mart.repaired.agg(F.max("energy_kj_100g")).first()[0]
    largest = most(whole)
    os.rename(f"{whole.folder}/medians", f"{whole.folder}/medians-before")
    _unfinished(f"{whole.folder}/medians")
    again = clean_mart(spark, base)
    assert again.medians == whole.medians and len(again.medians) == 121
    assert most(again) == largest <= 1000


def test_a_stopped_training_leaves_the_saved_model(spark, small_dir, scratch):
    path = f"{scratch}/model"
    _unfinished(f"{path}/half/pipeline/metadata")
    _unfinished(f"{path}/training")
    assert models.saved_folder(spark, path) is None
    first = models.train(spark, small_dir, path, seeds=(42,))
    kept = models.saved_folder(spark, path)
    _unfinished(f"{path}/later/pipeline/metadata")
    assert models.saved_folder(spark, path) == kept
    assert models.saved_medians(spark, path) == first.medians
    models.train(spark, small_dir, path, seeds=(43,))
    assert models.saved_folder(spark, path) != kept


def test_another_model_scores_every_slice_again(spark, small_dir, scratch):
    mart = clean_mart(spark, small_dir).repaired
    path = materialize_slices(mart, f"{scratch}/sliced")
    stored = spark.createDataFrame([("other", 9)], "_id STRING, cluster INT")
    for k in (2, 4):
        model = models.train(spark, small_dir, f"{scratch}/model{k}", seeds=(42,), k=k).model
        store = score_slices(spark, path, model, open_store(spark, f"{scratch}/store", stored), f"k{k}")
        want = {r["_id"]: r["cluster"] for r in models.score(model, mart, ("_id",)).collect()}
        assert {r["_id"]: r["cluster"] for r in store.read().collect()} == want | {"other": 9}


def test_ingest_replaces_one_table(spark, small_dir):
    export = spark.read.parquet(f"{small_dir}/product_export.parquet")
    for _ in range(2):
        assert tuple(catalogue.ingest_export(spark, small_dir).first()) == (export.count(),) * 2
    assert catalogue.raw_products(spark, small_dir).read().exceptAll(export).count() == 0
    lines = catalogue.load_tsv_export(spark, small_dir)
    raw = catalogue.raw_products(spark, small_dir).read()
    assert raw.schema == export.schema and raw.count() == lines.count()


def test_stopped_scoring_goes_on_where_it_ended(spark, small_dir, scratch):
    mart = clean_mart(spark, small_dir).repaired
    path = materialize_slices(mart.where("pmod(xxhash64(_id), 30) != 4"), f"{scratch}/sliced")
    model = models.saved_model(spark, small_dir)
    stored = read_table(spark, small_dir, ASSIGNMENTS)
    once = score_slices(spark, path, model, open_store(spark, f"{scratch}/once", stored))
    assert once.last_commit() <= 4  # the first rows, the empty slice, and few writes for all others
    for stop in (1, 7, None):
        store = score_slices(spark, path, model, open_store(spark, f"{scratch}/stopped", stored), stop_after=stop, together=5)
        assert len(store.tags()) == {1: 2, 7: 9, None: 31}[stop]
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, once.read().collect()))

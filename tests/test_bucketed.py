import random

import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from larder.plans.predictions import receive_predictions
from larder.sources import bucketed
from larder.sources.bucketed import BucketedStore

SCHEMA = StructType().add("k", StringType()).add("v", IntegerType())


def rows(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def content(store):
    found = [tuple(r) for r in store.read().collect()]
    assert len(found) == len(dict(found))
    return dict(found)


def test_upserts_equal_a_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(bucketed, "MANY_CHANGES", 3)
    rng = random.Random(4)
    expected = {f"k{i}": i for i in range(200)}
    store = BucketedStore(spark, f"{scratch}/a", "k", SCHEMA, buckets=4)
    assert not store.exists()
    store.load(rows(spark, expected))
    branch = store.branch(f"{scratch}/b")
    for n in range(6):
        changes = {f"k{rng.randint(0, 260)}": rng.choice([None, n]) for _ in range(rng.choice([0, 40]))}
        branch.upsert(rows(spark, changes), tag=f"n{n}")
        expected |= changes
        assert content(branch) == expected
    assert content(store) == {f"k{i}": i for i in range(200)}
    again = BucketedStore(spark, f"{scratch}/b", "k", SCHEMA, buckets=4)
    assert content(again) == expected and "n5" in again.tags()


def test_unpublished_changes_are_not_read(spark, scratch, monkeypatch):
    store = BucketedStore(spark, scratch, "k", SCHEMA, buckets=4)
    store.load(rows(spark, {"a": 1, "b": 2}))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(BucketedStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.upsert(rows(spark, {"a": 7}))
    store.upsert(rows(spark, {"b": 3}))
    assert content(store) == {"a": 1, "b": 3}


def test_reading_shuffles_nothing(spark, small_dir):
    plan = receive_predictions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan

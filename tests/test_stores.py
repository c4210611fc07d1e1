"""Versioned tables, upserts and the restartable slice scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.sources.stores import VersionedTable, upsert


def _as_dict(df):
    return {r["_id"]: r["cluster"] for r in df.collect()}


def test_upsert_is_idempotent(spark, scratch):
    stored = spark.createDataFrame([("a", 0), ("b", 1)], "_id STRING, cluster INT")
    batch = spark.createDataFrame([("b", 2), ("c", 3)], "_id STRING, cluster INT")
    once = upsert(stored, batch, "_id")
    twice = upsert(once, batch, "_id")
    assert _as_dict(once) == _as_dict(twice) == {"a": 0, "b": 2, "c": 3}


def test_sliced_table_rewrites_only_touched_slices(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="_id", n_slices=4)
    rows = spark.createDataFrame([(f"id{i}", i % 5) for i in range(40)], "_id STRING, cluster INT")
    table.commit(rows, tag="init")
    before = table.state()
    sliced = rows.withColumn("s", F.pmod(F.xxhash64("_id"), F.lit(4)))
    one = sliced.where("s = 1").drop("s").withColumn("cluster", F.lit(9))
    table.commit(one, tag="slice:1", slices=[1])
    after = table.state()
    assert before[0] == after[0] and before[2] == after[2] and before[1] != after[1]
    got = _as_dict(table.read())
    assert len(got) == 40
    assert {k for k, v in got.items() if v == 9} == {r["_id"] for r in one.collect()}
    # A second handle reads the same state from the commit log.
    again = VersionedTable(spark, f"{scratch}/t", key="_id", n_slices=4)
    assert again.tags() == {"init", "slice:1"} and _as_dict(again.read()) == got


def test_versions_keep_old_files(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/v")
    table.commit(spark.createDataFrame([("a", 1)], "_id STRING, cluster INT"))
    first = table.state()[0][0]
    table.commit(table.read().withColumn("cluster", F.lit(2)))
    assert table.state()[0] != [first]
    assert spark.read.parquet(first).first()["cluster"] == 1
    assert table.read().first()["cluster"] == 2


def test_append_adds_without_rewriting(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/q")
    table.append(spark.createDataFrame([(1, "a")], "post_id BIGINT, reason STRING"), tag="epoch:0")
    table.append(spark.createDataFrame([(2, "b")], "post_id BIGINT, reason STRING"), tag="epoch:1")
    assert len(table.state()[0]) == 2
    assert sorted(r["post_id"] for r in table.read().collect()) == [1, 2]
    table.commit(spark.createDataFrame([(3, "c")], "post_id BIGINT, reason STRING"))
    assert [r["post_id"] for r in table.read().collect()] == [3]

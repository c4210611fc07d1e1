"""Targets of sources and the words taken to meet them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm import mixing


def shared_out(sizes, weights, share=1.5, most=2):
    """Targets by handing out and resharing until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def corpus():
    rng = random.Random(2)
    names = ["b", "a", "é", "Z", "zz", None, "empty"]
    rows = []
    for i in range(3000):
        source = rng.choices(names, [900, 30, 200, 60, 5, 80, 10])[0]
        words = 0 if source == "empty" else min(int(rng.paretovariate(1.2) * 5), 3000)
        rows.append((i, "w\t\n" * words if words else rng.choice([None, "", " "]), source, i % 7))
    return rows


def sizes_by_source(rows):
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    return sizes


@pytest.mark.parametrize("liking", [None, "copies + 1"])
def test_words_taken_come_near_the_targets(spark, liking):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = mixing.mix(docs, preference=liking and F.expr(liking)).select("doc.*", "size", "target", "source_size", F.col("`copies`").alias("n")).collect()
    want, sizes = shared_out(sizes_by_source(rows), mixing.WEIGHTS), sizes_by_source(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source]) and 0 <= r.n <= 2
        taken[r.source] += r.size * r.n
        largest[r.source] = max(largest[r.source], r.size)
    assert len(got) == len(rows)
    if liking is None:
        assert all(abs(taken[s] - want[s]) <= largest[s] for s in want)


def test_reruns_agree_and_copies_are_rows(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string, copies int")
    count = lambda df: sorted(map(tuple, df.groupBy("doc_id").count().collect()))
    once = count(mixing.mixed_documents(docs))
    assert once == count(mixing.mixed_documents(docs.repartition(13)))
    assert once == sorted((r.doc_id, r.copies) for r in mixing.mix(docs).select("doc.doc_id", F.col("copies")).collect() if r.copies)


def test_no_documents_and_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r.copies for r in mixing.mix(blank).collect()] == [0, 0]


@pytest.mark.parametrize("doc_id", ["null", "doc_id % 3"])
def test_missing_and_repeated_ids_and_a_column_named_copy(spark, doc_id):
    rows = [(i, " ".join([f"w{i}"] * (1 + i % 5)), "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("doc_id", F.expr(doc_id).cast("long"))
    got = mixing.mix(docs).groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 5 for r in got.collect())
    mixed = mixing.mixed_documents(docs.withColumn("Copy", F.lit("x")))
    assert mixed.columns == ["doc_id", "text", "source", "copy"] and {r[0] for r in mixed.select("copy").distinct().collect()} == {1, 2}

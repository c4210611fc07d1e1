"""Quality scores on documents that the model has not seen."""

import zlib

import pytest
from pyspark.sql import functions as F

from larder.llm import quality


def ranked_right(rows):
    """Share of pairs of a good and a bad document in which the good one scores higher."""
    good, bad = ([r.score for r in rows if r.truth == t] for t in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_documents_are_told_apart(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = quality.quality_report(spark, large_dir).join(labels.select("doc_id", F.col("quality").alias("truth")), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert ranked_right(unseen) > 0.98
    assert sum(r.predicted == r.truth for r in unseen) / len(unseen) > 0.95


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", "x" * 200_000, "words of text"] * 3
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = "doc_id long, quality int"
    for marks in ([], [(1, None)], [(i, 1) for i in range(12)], [(i, i % 2) for i in range(12)]):
        model = quality.train(docs, spark.createDataFrame(marks, labels))
        rows = quality.score_quality(docs, model).collect()
        assert len(rows) == 12 and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == pytest.approx(rows[1].score)
    assert quality.keep_good(docs, spark.createDataFrame([(0, 1), (1, 1), (3, 1)], labels)).columns == docs.columns

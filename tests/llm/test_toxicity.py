"""Toxicity scores on documents that the chain has not seen."""

from pyspark.sql import functions as F

from larder.llm import toxicity


def test_held_out_documents_are_told_apart(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = toxicity.toxicity_report(spark, large_dir).join(labels.select("doc_id", F.col("toxic").alias("truth")), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    caught = [r.predicted for r in unseen if r.truth == 1]
    alarms = [r.predicted for r in unseen if r.truth == 0]
    assert sum(caught) >= 0.75 * len(caught) and sum(alarms) <= 0.01 * len(alarms)


def test_odd_texts_and_labels(spark):
    texts = [None, "", "!" * 100_000, "You fool, you", "a kind word", "fool " * 9] * 10
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rude string")
    marks = "doc_id long, loud int, rude int"
    for rows in ([], [(1, 0, None)], [(i, 0, 1) for i in range(60)], [(i, int(i % 6 == 2), int("fool" in (t or ""))) for i, t in enumerate(texts)]):
        chain = toxicity.train(docs, spark.createDataFrame(rows, marks), ["loud", "rude"])
        got = toxicity.score_categories(docs, chain)
        assert got.columns == ["doc_id", "text", "loud", "rude"]
        scores = {r.text: r.rude for r in got.collect()}
        assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores["You fool, you"], scores["fool " * 9]) > 0.5 > max(scores["a kind word"], scores[None], scores["!" * 100_000])

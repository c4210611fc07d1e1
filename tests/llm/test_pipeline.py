"""The whole pipeline on small made-up documents, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import decontamination

ITEM = " ".join(f"Question{i}" for i in range(20))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    good = [" ".join(word() for _ in range(rng.randint(40, 120))) for _ in range(80)]
    bad = [" ".join(f"{word().upper()}!!$$" for _ in range(60)) for _ in range(20)]
    texts = good + bad + [good[0], f"{good[1]} again", f"{good[2]} {ITEM}", f"{good[3]} jo@example.com", "w " * 30_000, None, ""]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return rows, [(i, int(i < 80), 0) for i in range(100)] + [(3000, None, None)]


@pytest.fixture
def base(spark, scratch):
    rows, labels = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_does_its_part(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    mix = corpus_pipeline.run(spark, base).collect()
    ids = {r.doc_id for r in mix}
    assert len(corpus_pipeline.STAGES) == 5
    assert not ids & set(range(80, 100)), "bad texts stay out"
    assert not {100, 102} & ids, "exact copies and contaminated texts stay out"
    assert all("jo@" not in (r.text or "") for r in mix)
    assert len(ids & set(range(80))) > 50
    assert [c for c in docs.columns] == list(mix[0].asDict())[:5]


def test_stages_take_no_documents_and_further_columns(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    wide = docs.select("*", *(F.lit(1).alias(c) for c in ("doc", "body", "score", "items", "copies", "id", "size", "spans", "component_id")))
    for table in (docs.limit(0), wide.where("doc_id > 95")):
        for name, stage in corpus_pipeline.STAGES:
            made = stage(spark, table, base)
            assert made.columns[: len(table.columns)] == table.columns, name
            made.collect()


def test_a_document_with_one_short_quote_stays(spark, base):
    text = f"{ITEM} " + "z " * 900
    docs = spark.createDataFrame([(1, text, None, None, 1)], SCHEMA)
    items = spark.read.parquet(f"{base}/benchmark.parquet")
    assert decontamination.remove_contaminated(docs, items).collect() == docs.collect()

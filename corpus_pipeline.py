"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, base), where `base` is the folder of the tables,
and returns the documents it keeps. The caller writes a stage's result and reads
it back as the next stage's input; run() does so under spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import decontamination, mixing, personal_data, quality, simhash
from larder.workspace import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{base}/labels.parquet"))


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group whose fingerprints chain together."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_test_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold passages of the test items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's documents as often as its target asks; repeats are rows."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_first_of_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, base), "corpus")
    return docs

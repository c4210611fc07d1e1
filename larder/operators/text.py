"""Word frequencies of text columns.

Words are split as in :func:`larder.functions.text.split_words`; counting is a
``groupBy`` whose partial aggregation folds repeated words inside each task
before the shuffle, so a very frequent word (or the empty word) costs one
record per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import split_words


def explode_words(c: Column) -> Column:
    return F.explode(split_words(c))


def word_count(df: DataFrame, column: str = "value") -> DataFrame:
    """(word, count) over all non-null values of ``column``."""
    return (
        df.where(F.col(column).isNotNull())
        .select(explode_words(F.col(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word in binary order, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a distributed top-n (``TakeOrderedAndProject``):
    each task keeps only its best ``n`` rows.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")

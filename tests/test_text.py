"""Word splitting and counting."""

from __future__ import annotations

from larder.operators.text import top_words, word_count


def test_split_keeps_empty_edges(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("\t\x0b",), ("x y z",)], "value STRING")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    assert got == {"": 5, "a": 1, "b": 1, "x y": 1, "z": 1}


def test_word_count_of_example(spark):
    df = spark.createDataFrame([("red apple",), ("green apple",), ("green tea is green",)], "value STRING")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    assert got == {"red": 1, "apple": 2, "green": 3, "tea": 1, "is": 1}


def test_top_words_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word STRING, count BIGINT")
    got = [(r["rank"], r["word"]) for r in top_words(counts, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]

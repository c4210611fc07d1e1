"""Parsing of document and post bodies. All bodies are made up for the test."""

from __future__ import annotations

import math

from larder.functions.codes import code_status
from larder.functions.numbers import reads_as_number
from larder.plans.predictions import checked_posts, valid_records
from larder.sources.docs import field_problems, nutrient_values, parse_product_docs, with_object
from pyspark.sql import functions as F

BODIES = {
    "plain": ('{"a": 1, "b": "2.5", "c": null}', [1.0, 2.5, None]),
    "space": ('\n\t\r {"a": -3e1} \n', [-30.0, None, None]),
    "repeated": ('{"a": 1, "b": 7, "a": " 4 "}', [4.0, 7.0, None]),
    "large": ('{"a": 1E400, "b": true, "c": [1]}', [math.inf, None, None]),
    "texts": ('{"a": "n/a", "b": "NaN", "c": "12\u0085"}', [None, None, None]),
    "empty": ("{}", [None, None, None]),
    "nested": ('{"a": 1, "b": " 2.5", "x": {"y": 1, "y": 2}, "a": 3, "c": {"y": 1, "y": 2}}', [3.0, 2.5, None]),
}
NO_OBJECTS = ["[1]", '{"a": 1', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "3", "", " ", None, '"{}"']


def _docs(spark):
    rows = [(k, b) for k, (b, _) in BODIES.items()] + [(f"bad{i}", b) for i, b in enumerate(NO_OBJECTS)]
    return spark.createDataFrame(rows, "_id STRING, body STRING")


def test_one_object_parses_whatever_surrounds_or_repeats(spark):
    got = parse_product_docs(_docs(spark)).select("_id", nutrient_values(["a", "b", "c"]).alias("v")).collect()
    assert {r["_id"]: r["v"] for r in got} == {k: v for k, (_, v) in BODIES.items()}


def test_fields_are_read_once_not_once_for_each_feature(spark):
    names = [f"n{i}" for i in range(50)]
    plan = parse_product_docs(_docs(spark)).select(nutrient_values(names))._jdf.queryExecution().optimizedPlan().toString()
    # The features are looked up among numbers that transform_values has read.
    assert "transform_values(map_filter(" in plan.split("\n")[0]


def test_only_text_that_is_no_number_is_a_problem(spark):
    parsed = parse_product_docs(_docs(spark))
    got = {tuple(r) for r in field_problems(parsed, ["a", "b", "c"]).collect()}
    assert got == {("large", "b"), ("large", "c"), ("texts", "a"), ("texts", "c"), ("nested", "c")}


def test_a_filter_on_the_result_does_not_parse_again(spark):
    parsed = with_object(_docs(spark)).where("doc is not null and size(doc) > 1")
    # Once as VARIANT values, and as texts where that fails.
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_posts_with_space_and_repeated_extra_fields(spark):
    bodies = [
        '\n\t[{"_id": "a", "cluster": 1}]',
        '[{"_id": "b", "cluster": 2, "x": 1, "x": 2}, {"_id": "c", "cluster": 0}]',
        '[{"_id": "d", "cluster": 1}] x',
        '[{"_id": "e", "cluster": 1, "cluster": "2"}]',
        '[{"_id": "f", "cluster": 3, "x": {"y": 1, "y": 2}}, {"_id": "g", "_id": "h", "cluster": 4}]',
        '[{"_id": "i", "cluster": 3, "x": [{"y": 1, "y": 2}]}, 5]',
    ]
    posts = spark.createDataFrame([(i, 0, None, b) for i, b in enumerate(bodies)], "post_id BIGINT, slice_index INT, received_at TIMESTAMP, body STRING")
    checked = checked_posts(posts)
    assert {r["post_id"]: r["reason"] for r in checked.collect()} == {0: None, 1: None, 2: "not_array", 3: "bad_record", 4: None, 5: "bad_record"}
    assert sorted(r["_id"] for r in valid_records(checked).collect()) == ["a", "b", "c", "f", "h"]


def test_line_ends_beyond_ascii_are_not_white_space(spark):
    df = spark.createDataFrame([("123\u0085",), ("123 ",), (" 123\n",), ("12 \u0085",)], "v STRING")
    got = [tuple(r) for r in df.select(code_status(F.col("v")), reads_as_number(F.col("v"))).collect()]
    assert got == [("not_digits", False), ("not_digits", False), ("valid", True), ("not_digits", False)]

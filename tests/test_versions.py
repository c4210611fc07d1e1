"""Product versions, barcodes and keys on made-up export rows."""

from __future__ import annotations

import datetime as dt

from larder.operators.versions import apart_by_code, duplicate_codes, invalid_codes, key_status, latest_versions

T1 = dt.datetime(2020, 1, 1)
T2 = dt.datetime(2021, 1, 1)
SCHEMA = "code STRING, last_modified_t BIGINT, last_modified_datetime TIMESTAMP, rev INT, product_name STRING, x INT"
ROWS = [
    (" 001 ", 1, T1, 1, "old", 1),
    ("001", 2, T2, 1, "new", 2),
    ("001", 2, T2, 1, None, 3),
    ("002", 1, T1, None, "a", 4),
    ("002", 1, T1, 3, "a", 5),
    (None, 1, T1, 1, "n", 6),
    ("  ", 1, T1, 1, "b", 7),
    ("12a", 1, T1, 1, "c", 8),
]


def test_latest_version_per_code(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["code"]: (r["product_name"], r["x"], r["versions"]) for r in latest_versions(df, with_count=True).collect()}
    assert got == {"001": ("new", 2, 3), "002": ("a", 5, 2), "12a": ("c", 8, 1)}


def test_invalid_codes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r["x"], r["reason"]) for r in invalid_codes(df).collect())
    assert got == [(6, "null"), (7, "blank"), (8, "not_digits")]


def test_duplicates_and_keys(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    dup = {r["code"]: (r["rows"], r["versions"]) for r in duplicate_codes(df).collect()}
    assert dup == {"001": (3, 2), "002": (2, 1)}
    status = {r["x"]: (r["code"], r["status"]) for r in key_status(df).collect()}
    assert status[1] == ("001", "duplicate")
    assert status[6] == (None, "missing")
    assert status[7] == ("", "missing")
    assert status[8] == ("12a", "keyed")


def test_whole_rows_are_not_sorted_to_find_their_status(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), (None, "d")], "code STRING, x STRING")
    plan = key_status(df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan


def test_rows_with_a_code_of_their_own_are_told_apart_without_a_shuffle(spark):
    codes = [str(i) for i in range(300)] + [f" {i} " for i in range(0, 300, 3)] + [None, "  "]
    alone, others = apart_by_code(spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code STRING, x INT"))
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["code"] for r in alone.collect()) == sorted(str(i) for i in range(300) if i % 3)
    assert sorted(r["x"] for r in others.collect()) == [*range(0, 300, 3), *range(300, 402)]

"""Validation and application of prediction posts on made-up bodies."""

from __future__ import annotations

import datetime as dt

from larder.plans.predictions import apply_posts, checked_posts, decoded_records

T = dt.datetime(2026, 1, 1)
# Made-up posts: one per rule of the validator.
POSTS = [
    (1, 0, T, '[{"_id": "a", "cluster": 1}, {"_id": "b", "cluster": 2, "extra": true}]'),
    (2, 0, T, '[{"_id": "a", "cluster": "3"}]'),
    (3, 1, T, '[{"_id": "c", "cluster": 2.5}]'),
    (4, 1, T, '[{"_id": null, "cluster": 1}]'),
    (5, 1, T, '[{"_id": "c"}]'),
    (6, 2, T, '[]'),
    (7, 2, T, '{"_id": "c", "cluster": 1}'),
    (8, 2, T, '[{"_id": "d", "cluster": 1}, {"_id": "d", "cluster": 2}]'),
    (9, 3, T, '[{"_id": "d", "cluster": 4}, {"_id": "d", "cluster": 4}]'),
    (10, 3, T, '[{"_id": "a", "cluster": 0}'),
    (11, 3, T, '[{"_id": "b", "cluster": 3.0}]'),
    (12, 4, T, '[{"_id": "a", "cluster": 1}, {"_id": "b", "cluster": 2, "extra": true}]'),
    (13, 4, T, '[1, 2]'),
]
SCHEMA = "post_id BIGINT, slice_index INT, received_at TIMESTAMP, body STRING"


def test_verdicts(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA)
    got = {r["post_id"]: r["reason"] for r in checked_posts(posts).collect()}
    assert got == {
        1: None, 2: "bad_record", 3: "bad_record", 4: "bad_record", 5: "bad_record", 6: None,
        7: "not_array", 8: "conflict", 9: None, 10: "not_array", 11: "bad_record", 12: None, 13: "bad_record",
    }


def test_decoded_rows_keep_conflicts_and_repeats(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA)
    rows, rejected = decoded_records(posts)
    got = sorted((r["post_id"], r["_id"], r["cluster"]) for r in rows.collect())
    assert got == [(1, "a", 1), (1, "b", 2), (8, "d", 1), (8, "d", 2), (9, "d", 4), (9, "d", 4),
                   (12, "a", 1), (12, "b", 2)]
    assert {r["post_id"] for r in rejected.collect()} == {2, 3, 4, 5, 7, 10, 11, 13}


def test_later_posts_win(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA)
    store = spark.createDataFrame([("a", 7), ("z", 5)], "_id STRING, cluster INT")
    got = {r["_id"]: r["cluster"] for r in apply_posts(store, checked_posts(posts)).collect()}
    assert got == {"a": 1, "b": 2, "d": 4, "z": 5}

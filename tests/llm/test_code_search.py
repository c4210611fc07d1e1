"""Nearest binary codes, against comparing every query with every row."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm.code_search import nearest_codes, sign_code


@pytest.mark.parametrize("rows", [700, 4])
def test_same_neighbours_as_a_full_comparison(spark, rows):
    rng = random.Random(rows)
    signed = lambda code: code - (1 << 64 if code >> 63 else 0)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [(i, rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([0, 0, 3, 9]))) & (1 << 64) - 1) for i in range(rows)]
    queries = codes[::9] + [(-1, rng.getrandbits(64))]
    table = lambda c: spark.createDataFrame([(i, signed(x)) for i, x in c] + [(None, 5), (5000, None)], "id long, code long")
    got = {}
    for r in nearest_codes(table(codes), table(queries)).collect():
        got.setdefault(r.query_id, {})[r.neighbour_rank] = (r.distance, r.neighbour_id)
    for i, code in queries:
        want = sorted(((code ^ c).bit_count(), j) for j, c in codes)[:10]
        assert got[i] == dict(enumerate(want, 1))
    assert len(got) == len(queries)


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, code long")
    assert nearest_codes(none, none).count() == 0
    assert nearest_codes(none, spark.createDataFrame([(1, 2)], "id long, code long")).count() == 0


def test_sign_codes(spark):
    vectors = [[0.5, -1.0, 0.0, float("nan"), 2.0], [1.0] * 64, [-1.0] * 63 + [1.0, 2.0, 0.5], [], None, [None, 1.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, v array<float>")
    got = dict(rows.select("i", sign_code(F.col("v"))).collect())
    assert got == {0: 0b10001, 1: -1, 2: 0b11 - (1 << 63), 3: None, 4: None, 5: 0b10}

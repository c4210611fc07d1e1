"""The cleaner's order of steps on small hand-worked tables."""

from __future__ import annotations

import math
import random

import pytest

from larder.operators import quantiles
from larder.operators.cleaning import clean, replace_outliers
from larder.operators.quantiles import column_medians, exact_quantiles, sign_counts

# Made-up nutrient rows covering each rule of the cleaner.
ROWS = [
    ("e1", "10", 1000.0),
    ("e2", "20", None),
    ("e3", "-1", 5.0),
    ("e4", "1000.5", None),
    ("e5", None, None),
    ("e6", "n/a", None),
    ("e7", None, float("nan")),
    ("e8", "30", 2000.0),
    ("e9", "n/a", 0.0),
    ("e10", "40", float("nan")),
]
EXPECTED = {
    "e1": (10.0, 1000.0),
    "e2": (20.0, 0.0),
    "e3": (20.0, 5.0),
    "e4": (20.0, 0.0),
    "e8": (30.0, 0.0),
    "e9": (0.0, 0.0),
    "e10": (40.0, 0.0),
}


def test_hand_worked_cleaning(spark):
    df = spark.createDataFrame(ROWS, "_id STRING, a_100g STRING, `b-c_100g` DOUBLE")
    out = clean(df, ["a_100g", "b-c_100g"], keep=("_id",))
    assert out.medians == {"a_100g": 20.0, "b-c_100g": 0.0}
    got = {r["_id"]: (r["a_100g"], r["b-c_100g"]) for r in out.repaired.collect()}
    assert got == EXPECTED


def test_nan_kept_when_not_missing(spark):
    df = spark.createDataFrame([("x", float("nan")), ("y", None)], "_id STRING, v DOUBLE")
    out = clean(df, ["v"], keep=("_id",), nan_is_missing=False)
    assert {r["_id"]: r["v"] for r in out.repaired.collect()} == {"x": 0.0}


def test_median_is_a_value_of_the_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v DOUBLE")
    assert column_medians(df, ["v"]) == {"v": 2.0}


def test_median_of_no_rows_is_null(spark):
    df = spark.createDataFrame([], "v DOUBLE")
    assert column_medians(df, ["v"]) == {"v": None}
    assert column_medians(df, ["v"], exact=False) == {"v": None}


def test_median_out_of_range_is_used_as_is(spark):
    df = spark.createDataFrame([(5.0,), (2000.0,), (3000.0,)], "v DOUBLE")
    medians = column_medians(df, ["v"])
    assert medians == {"v": 2000.0}
    assert [r["v"] for r in replace_outliers(df, medians).collect()] == [5.0, 2000.0, 2000.0]


def test_bounds_are_kept(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (-0.5,), (1000.01,)], "v DOUBLE")
    out = replace_outliers(df, {"v": 7.0}).collect()
    assert [r["v"] for r in out] == [0.0, 1000.0, 7.0, 7.0]


@pytest.mark.parametrize("p", [0.01, 0.25, 0.5, 0.75, 0.999])
def test_exact_quantiles_match_sorting(spark, p):
    # Many ties and a long tail, so brackets are both open and closed.
    values = [0.0] * 3000 + [float(i % 97) for i in range(2500)] + [i * 1.5 for i in range(1500)]
    df = spark.createDataFrame([(v, (v * 7) % 13) for v in values], "a DOUBLE, b DOUBLE").repartition(7)
    got = exact_quantiles(df, ["a", "b"], [p], accuracy=200)
    for col, idx in (("a", 0), ("b", 1)):
        column = sorted(v if idx == 0 else (v * 7) % 13 for v in values)
        want = column[max(1, math.ceil(p * len(column) - 1e-9)) - 1]
        assert got[col][0] == want, (col, p)


def test_text_cells_read_as_numbers(spark):
    from pyspark.sql import functions as F

    from larder.functions.numbers import text_to_double

    # Made-up cell texts, junk included.
    cells = [" 12.5 ", "1e3", "-.5", "+7", "NaN", " nan", "n/a", "12,5", "<0.5", "", "  ", "Infinity", "1d", "traces"]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r["v"] for r in df.select(text_to_double(F.col("c")).alias("v")).collect()]
    assert got[:4] == [12.5, 1000.0, -0.5, 7.0]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:] == [None] * 8


def test_exact_quantiles_on_random_columns(spark):

    rng = random.Random(11)
    for trial in range(4):
        n = rng.randint(1, 3000)
        values = [round(rng.choice([0.0, rng.uniform(-5, 5), rng.expovariate(0.1)]), 2) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").repartition(rng.randint(1, 9))
        probs = [rng.random() for _ in range(3)]
        got = exact_quantiles(df, ["v"], probs, accuracy=rng.choice([50, 1000, 10000]))["v"]
        column = sorted(values)
        want = [column[max(1, math.ceil(p * n - 1e-9)) - 1] for p in probs]
        assert got == want, (trial, n, probs)


def test_large_brackets_are_narrowed_first(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MOST_VALUES", 5)
    rng = random.Random(9)
    values = [rng.choice([0.0, rng.gauss(0, 1), rng.gauss(5, 100)]) for _ in range(4000)]
    df = spark.createDataFrame([(v, -v) for v in values], "a DOUBLE, b DOUBLE")
    got = quantiles.exact_quantiles(df, ["a", "b"], [0.1, 0.5, 0.93], accuracy=50)
    for name, column in (("a", values), ("b", [-v for v in values])):
        assert got[name] == [sorted(column)[math.ceil(p * 4000) - 1] for p in (0.1, 0.5, 0.93)]


def test_only_columns_whose_median_is_not_zero_are_sketched(spark, monkeypatch):
    sketched, sketch = [], quantiles._sketch
    monkeypatch.setattr(quantiles, "_sketch", lambda df, cols, *a: sketched.extend(cols) or sketch(df, cols, *a))
    rows = [(float(i % 3 == 0), float(i - 50), -1.0 if i < 50 else 0.0, float(i), None) for i in range(101)]
    df = spark.createDataFrame(rows, "sparse double, both double, low double, full double, empty double")
    assert column_medians(df, df.columns) == {"sparse": 0.0, "both": 0.0, "low": 0.0, "full": 50.0, "empty": None}
    assert sketched == ["full"]


def test_zero_medians_are_found_without_a_row_for_each_cell(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "long_values", None)
    df = spark.createDataFrame([(0.0, -1.0), (float("nan"), 0.0), (0.0, 0.0), (-2.0, None)], "a DOUBLE, b DOUBLE")
    assert column_medians(df, ["a", "b"]) == {"a": 0.0, "b": 0.0}


def test_signs_are_counted_from_one_array_of_all_columns(spark):
    nan = float("nan")
    rows = [(None, -1.0, 0), (nan, 0.0, None), (None, -0.0, 3), (-5.0, None, -2)]
    counts = sign_counts(spark.createDataFrame(rows, "a DOUBLE, `b.c` DOUBLE, d INT"), ["a", "b.c", "d"])
    assert sorted(map(tuple, counts.collect())) == [(0, 2, 1, 0), (1, 3, 1, 2), (2, 3, 1, 1)]
    assert "MapInArrow signs(cells#" in counts._jdf.queryExecution().executedPlan().toString()

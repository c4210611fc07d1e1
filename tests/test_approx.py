"""Approximate statistics stay within their stated error; ingest counts agree."""

from __future__ import annotations

import math
import os

import numpy as np

from larder.plans import catalogue, profile
from larder.plans.marts import export_filled
from tests.conftest import data_root


def _rank_ok(sorted_values: np.ndarray, value: float, p: float, slack: float) -> bool:
    n = len(sorted_values)
    target = max(1, math.ceil(p * n - 1e-9))
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approx_medians_and_quartiles_within_rank_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    filled, cols = export_filled(spark, base)
    data = filled.toPandas()
    n = len(data)
    medians = {r["column_name"]: r["median"] for r in profile.nutrient_medians_approx(spark, base).collect()}
    quartiles = {r["column_name"]: r for r in profile.approx_nutrient_quartiles(spark, base).collect()}
    for c in cols:
        column = np.sort(data[c].to_numpy())
        assert _rank_ok(column, medians[c], 0.5, 0.001 * n), c
        q = quartiles[c]
        assert q["q1"] <= q["q2"] <= q["q3"]
        for p, v in ((0.25, q["q1"]), (0.5, q["q2"]), (0.75, q["q3"])):
            assert _rank_ok(column, v, p, 0.001 * n), (c, p)


def test_approx_distinct_codes_within_five_percent(spark):
    base = os.path.join(data_root(), "sf0.1")
    row = profile.approx_distinct_codes(spark, base).first()
    export = spark.read.parquet(os.path.join(base, "product_export.parquet")).select("code").toPandas()
    codes = export["code"].dropna().str.strip()
    codes = codes[codes != ""]
    assert row["rows"] == len(codes)
    assert abs(row["distinct_codes"] - codes.nunique()) <= 0.05 * codes.nunique()


def test_ingest_reads_and_writes_every_row(spark, small_dir):
    row = catalogue.ingest_export(spark, small_dir).first()
    n = spark.read.parquet(os.path.join(small_dir, "product_export.parquet")).count()
    assert row["rows_read"] == row["rows_written"] == n

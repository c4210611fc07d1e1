import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from larder.operators.versions import value_changes
from larder.plans import catalogue
from larder.plans.monitoring import model_fit_by_month
from larder.sources.tables import DOCS, EXPORT, nutrient_columns, read_table
from tests.conftest import duck

CHANGES_SQL = r"""
WITH v AS (
  SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_datetime AS t, max(fat_100g) FILTER (WHERE NOT isnan(fat_100g)) AS v
  FROM product_export GROUP BY ALL),
w AS (SELECT *, lag(v) OVER o AS b, row_number() OVER o AS n FROM v WHERE code <> '' WINDOW o AS (PARTITION BY code ORDER BY t))
SELECT code, b, v FROM w WHERE n > 1 AND v IS DISTINCT FROM b
"""


def test_changes_of_made_up_versions(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        (" a", day(2), 1.0, "5"), ("a ", day(1), None, "n/a"), ("a", day(2), 3.0, None), ("a", day(3), 3.0, " 5.0"),
        ("b", day(1), 0.0, "1"), ("b", day(4), -0.0, "NaN"), ("b", day(5), math.nan, None), ("c", day(1), 1.0, "1"), (None, day(1), 1.0, "1"), (" ", day(2), 2.0, "1"),
    ]
    df = spark.createDataFrame(rows * 2, "code string, last_modified_datetime timestamp, x double, `y-z` string")
    got = sorted((r.code, r.changed_at.day, r.column_name, r.value_before, r.value_after) for r in value_changes(df, ["x", "y-z"]).collect())
    assert got == [("a", 2, "x", None, 3.0), ("a", 2, "y-z", None, 5.0), ("b", 4, "y-z", 1.0, None), ("b", 5, "x", 0.0, None)]


def test_changes_equal_sql(spark, mid_dir):
    got = catalogue.nutrient_changes(spark, mid_dir)
    assert got.columns == ["code", "changed_at", "column_name", "value_before", "value_after"]
    mine = sorted((r.code, str(r.value_before), str(r.value_after)) for r in got.where("column_name = 'fat_100g'").collect())
    want = duck(mid_dir, ["product_export"]).execute(CHANGES_SQL).fetchall()
    assert mine == sorted((c, str(b), str(v)) for c, b, v in want) and len(mine) > 20
    assert {r[0] for r in got.select("column_name").distinct().collect()} <= set(nutrient_columns(read_table(spark, mid_dir, EXPORT)))


def test_fit_by_month(spark, small_dir):
    rows = sorted(model_fit_by_month(spark, small_dir).collect())
    assert all(r.month.day == 1 and r.trained == (r.month < dt.date(2026, 7, 1)) for r in rows)
    trained = sum(r.products for r in rows if r.trained)
    # Standardised over these very products: each of the features that vary adds n - 1.
    spread = sum(r.products * r.spread for r in rows if r.trained)
    assert spread / (trained - 1) == pytest.approx(round(spread / (trained - 1)), abs=1e-6)
    assert all(0 <= r.cost for r in rows) and sum(r.products * r.cost for r in rows if r.trained) < spread
    months = read_table(spark, small_dir, DOCS).select(F.trunc("imported_at", "month")).distinct().count()
    assert len(rows) <= months

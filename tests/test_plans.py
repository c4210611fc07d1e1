"""Physical plans: no Python row functions, partial aggregation, pruned slice reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder.operators.slicing import materialize_slices, read_slice
from larder.plans import catalogue, predictions, profile
from larder.plans.marts import clean_mart

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_stay_in_the_jvm(spark, small_dir):
    frames = [
        catalogue.word_counts(spark, small_dir),
        catalogue.duplicate_code_report(spark, small_dir),
        predictions.rejected_posts(spark, small_dir),
        predictions.upsert_change_summary(spark, small_dir),
        profile.nutrient_fill_rates(spark, small_dir),
        clean_mart(spark, small_dir).repaired,
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:500]


def test_word_count_aggregates_before_the_shuffle(spark, small_dir):
    plan = _plan(catalogue.word_counts(spark, small_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_posts_are_checked_without_a_shuffle(spark, small_dir):
    plan = _plan(predictions.rejected_posts(spark, small_dir))
    assert "Exchange" not in plan


def test_slice_read_prunes_partitions(spark, small_dir, scratch):
    mart = clean_mart(spark, small_dir).repaired
    path = materialize_slices(mart, os.path.join(scratch, "mart"))
    plan = _plan(read_slice(spark, path, 3))
    assert "PartitionFilters: [isnotnull(slice" in plan and "= 3)" in plan


def test_medians_take_one_grouped_aggregate_per_pass(spark, small_dir):
    from larder.operators.quantiles import long_values

    filled = clean_mart(spark, small_dir).filled
    cols = filled.columns[1:]
    grouped = long_values(filled, cols).groupBy("i").agg(F.percentile_approx("v", [0.5], 100))
    plan = _plan(grouped)
    assert plan.count("percentile_approx") >= 1 and "Generate posexplode" in plan

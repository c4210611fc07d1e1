"""Access to the catalogue tables stored as Parquet under one folder.

Every table lives at ``<base>/<name>.parquet``. Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT = "product_export"
DOCS = "product_docs"
ASSIGNMENTS = "cluster_assignments"
POSTS = "prediction_posts"
LINES = "text_lines"
FEATURES = "feature_columns"
NUTRIENT_SUFFIX = "_100g"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def feature_names(spark: SparkSession, base: str) -> list[str]:
    """The model's ordered input list, read from ``feature_columns``.

    The list is the model's fixed metadata (one row per feature), so it is
    brought to the driver to build column expressions. Positions must be
    0..n-1 without gaps or repeats.
    """
    rows = (
        read_table(spark, base, FEATURES)
        .select(F.col("position").cast("long"), "column_name")
        .orderBy("position")
        .collect()
    )
    names = [r["column_name"] for r in rows]
    if [r["position"] for r in rows] != list(range(len(rows))):
        raise ValueError("feature_columns positions must be 0..n-1 without gaps")
    if len(set(names)) != len(names):
        raise ValueError("feature_columns names must be unique")
    return names


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """``feature_columns`` as (position BIGINT, column_name STRING)."""
    return read_table(spark, base, FEATURES).select(
        F.col("position").cast("long").alias("position"), "column_name"
    )


def nutrient_columns(df: DataFrame, suffix: str = NUTRIENT_SUFFIX) -> list[str]:
    """Names of the columns ending in ``suffix``, in source order."""
    return [c for c in df.columns if c.endswith(suffix)]

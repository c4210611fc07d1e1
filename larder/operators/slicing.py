"""Splitting a keyed table into disjoint slices for piecewise processing.

A row's slice depends on its key alone (a 64-bit hash modulo the number of
slices), so the same data always gives the same slices, slices are disjoint
and together complete, and a key keeps its slice across runs. The stored
table is partitioned by slice, so reading one slice lists and scans only that
slice's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.stores import slice_of

N_SLICES = 30


def assign_slices(df: DataFrame, key: str = "_id", n: int = N_SLICES) -> DataFrame:
    return df.withColumn("slice", slice_of(F.col(key), n))


def materialize_slices(df: DataFrame, path: str, key: str = "_id", n: int = N_SLICES) -> str:
    """Write ``df`` partitioned by slice to ``path``; returns ``path``."""
    # Rebalanced, so that a slice is a few files rather than one from every task.
    sliced = assign_slices(df, key, n).hint("rebalance", "slice")
    sliced.write.mode("overwrite").partitionBy("slice").parquet(path)
    return path


def read_slice(spark: SparkSession, path: str, index: int) -> DataFrame:
    """Rows of slice ``index`` without the tag; an unknown index gives no rows."""
    return spark.read.parquet(path).where(F.col("slice") == index).drop("slice")

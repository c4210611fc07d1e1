"""Plain text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files at ``path`` (line breaks removed)."""
    return spark.read.text(path)

"""Profiling wide tables: counts, summary statistics, fill rates.

Statistics over many columns are computed on a long ``(i, ...)`` form, one
row per cell, grouped by column index. Generated code then stays small
whatever the table's width, the table is scanned once, and the final merge
is spread over tasks by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from larder.functions.numbers import nan_text, reads_as_number
from larder.operators.cleaning import q
from larder.operators.quantiles import long_values


def column_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, column_name, position) for ``cols``; a table the size of the schema."""
    return df.sparkSession.createDataFrame(
        [(i, c, i) for i, c in enumerate(cols)], "i INT, column_name STRING, position BIGINT"
    )


def _named(stats: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach names to per-index stats; columns without rows still appear."""
    return F.broadcast(column_names(df, cols)).join(stats, "i", "left").drop("i")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev (null below two rows), min and max per column.

    Unlike ``DataFrame.describe`` the values are typed doubles, not strings.
    """
    stats = long_values(df, cols).groupBy("i").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return _named(stats, df, cols).withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def fill_rates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, present, numeric, nan, unreadable and fill rate.

    ``numeric`` counts doubles other than NaN and text that reads as a decimal
    number after trimming; ``nan`` counts NaN and the text ``NaN`` in any case.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    kinds = []
    for c in cols:
        x, t = q(c), types[c]
        if isinstance(t, StringType):
            num, nan = reads_as_number(x), nan_text(x)
        elif isinstance(t, NumericType):
            num, nan = ~F.isnan(x), F.isnan(x)
        else:
            num, nan = F.lit(False), F.lit(False)
        # 1 numeric, 2 NaN, 3 unreadable; null cells are left out.
        kinds.append(F.when(x.isNotNull(), F.when(num, 1).when(nan, 2).otherwise(3)))
    long = (
        df.select(F.posexplode(F.array(*kinds)).alias("i", "kind"))
        .where(F.col("kind").isNotNull())
        .select(F.col("i").cast("int").alias("i"), "kind")
    )
    stats = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("kind") == 1, 1)).alias("numeric"),
        F.count(F.when(F.col("kind") == 2, 1)).alias("nan"),
    )
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return (
        _named(stats, df, cols)
        .crossJoin(rows)
        .select(
            "column_name",
            "rows",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("present", "numeric", "nan")],
        )
        .withColumn("unreadable", F.col("present") - F.col("numeric") - F.col("nan"))
        .withColumn("fill_rate", F.when(F.col("rows") > 0, F.col("numeric") / F.col("rows")))
    )


def unreadable_text_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for text cells that are neither numbers nor NaN.

    Only text columns are looked at. Values are kept exactly as stored. The
    unpivot emits only bad cells, and partial aggregation folds repeats before
    the shuffle.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    text_cols = [c for c in cols if isinstance(types[c], StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "column_name STRING, value STRING, rows BIGINT")
    names = F.array(*[F.lit(c) for c in text_cols])
    v = F.col("value")
    long = (
        df.select(F.posexplode(F.array(*[q(c) for c in text_cols])).alias("i", "value"))
        .where(v.isNotNull() & ~reads_as_number(v) & ~nan_text(v))
        .select(F.element_at(names, F.col("i") + 1).alias("column_name"), "value")
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def outlier_counts(df: DataFrame, cols: Sequence[str], lo: float, hi: float) -> DataFrame:
    """Per column: how many values are below ``lo`` and above ``hi``."""
    stats = long_values(df, cols).groupBy("i").agg(
        F.count(F.when(F.col("v") < lo, 1)).alias("below"),
        F.count(F.when(F.col("v") > hi, 1)).alias("above"),
    )
    return _named(stats, df, cols).select(
        "column_name", "position",
        F.coalesce("below", F.lit(0)).cast("long").alias("below"),
        F.coalesce("above", F.lit(0)).cast("long").alias("above"),
    )


def preview_rows(df: DataFrame, n: int = 10, key: str | None = None) -> DataFrame:
    """The first ``n`` rows; ordered by ``key`` (a distributed top-n) for a repeatable result."""
    return (df.orderBy(key) if key else df).limit(n)

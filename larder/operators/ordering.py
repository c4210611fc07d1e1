"""Running maxima over a global order without gathering rows in one task.

A running maximum over all rows ordered by an id is usually written as a
window with no partition, which Spark executes in a single task. Here the id
range is cut into buckets at approximate quantiles of the id, so each bucket
holds a bounded share of rows. A window per bucket gives the running maximum
inside the bucket; the maximum of all earlier buckets comes from a table with
one row per bucket, small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str = "prior_max",
              buckets: int = BUCKETS) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique. The first row gets null.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, probs, 10 * buckets).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    bound_col = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<long>")
    with_bucket = df.withColumn("_bucket", F.size(F.filter(bound_col, lambda b: b < F.col(order_col))))
    per_bucket = with_bucket.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.withColumn("_inside", F.max(value_col).over(inside))
        .join(F.broadcast(before), "_bucket")
        .withColumn(out, F.greatest("_inside", "_before"))
        .drop("_bucket", "_inside", "_before")
    )

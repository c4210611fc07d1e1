"""Connected components of a graph of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.workspace import staged


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id that occurs in a link.

    `links` has two columns of ids; direction, repeats and links of an id to
    itself do not matter. `component` is the smallest id that can be reached.
    Each round hangs neighbours onto the smallest id next to them, once upwards
    and once downwards, until nothing changes. That takes rounds in the order
    of the logarithm of the longest chain. Rounds are written tables, so a lost
    executor repeats one round at most.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    now = staged(pairs.where("high > low").distinct(), "components")
    seen = _signature(now)
    while seen[0]:
        both = now.select(F.col("high").alias("at"), F.col("low").alias("next")).unionAll(now.select("low", "high"))
        least = both.groupBy("at").agg(F.least(F.min("next"), F.first("at")).alias("least"))
        up = both.where("next > at").join(least, "at").select(F.col("next").alias("high"), F.col("least").alias("low"))
        up = up.distinct()
        lowest = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = staged(down.unionAll(lowest).distinct(), "components")
        before, seen = seen, _signature(now)
        if before == seen:
            break
    roots = now.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(roots)

"""Exact nearest neighbours among binary codes by multi-index hashing.

Codes are cut into segments, and each segment's value is a key to the codes that
have it. A query looks up its own segments, then all values that differ in one
bit, in two, and so on. Once a of m segments have been searched up to radius r and
the others up to r - 1, every code within m * r + a - 1 bits of the query has been
seen, so a query is done once its kth neighbour is that close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.workspace import staged

NEIGHBOURS = 10
#: One id in so many is a query of the report.
QUERY_STEP = 20
#: Parts of the rows that share a code, from which the smallest ids are taken first.
SALTS = 64
#: Radius from which segments are searched one by one. Below it they hold few
#: values, and all go together.
SINGLE_RADIUS = 3


def sign_code(vector: Column) -> Column:
    """64 signs of a vector as a long; null without components.

    Bit i is set if the component at position i is above 0. Longer vectors are
    folded: each component flips the bit at its position modulo 64. Null and NaN
    components flip none.
    """
    flip = lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)).otherwise(0)
    return F.when(F.size(vector) > 0, F.aggregate(F.transform(vector, flip), F.lit(0).cast("long"), lambda code, bit: code.bitwiseXOR(bit)))


def segments(n_codes: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; about as many values as there are codes."""
    m = round(64 / min(32, max(8, math.log2(n_codes + 1))))
    edges = [64 * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _steps(parts: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Radii with the segments to search next, from one up to before another."""
    for radius in range(max(w for _, w in parts) + 1):
        if radius < SINGLE_RADIUS:
            yield radius, 0, len(parts)
        else:
            yield from ((radius, i, i + 1) for i in range(len(parts)))


def _part(code: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def _smallest_ids(codes: DataFrame, k: int) -> DataFrame:
    """Each code with its k smallest ids; parts of a frequent code are cut down first."""
    number = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy("id"))
    salted = codes.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    some = salted.withColumn("n", number("code", "salt")).where(F.col("n") <= k)
    few = some.withColumn("n", number("code")).where(F.col("n") <= k)
    return few.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of `codes` nearest to each row of `queries` in Hamming distance.

    Both have columns id and code (64 bits as a long). Returns query_id,
    neighbour_rank (from 1), neighbour_id and distance. Ties go to the smaller
    id. A query that is itself in `codes` finds itself. Rows without id or code
    neither search nor are found; with fewer than k rows each query finds all.
    """
    known = "id is not null and code is not null"
    index = staged(_smallest_ids(codes.where(known).select("id", "code"), k), "code-search")
    n_codes, n_rows = index.agg(F.count("*"), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    parts = segments(n_codes)
    cut = lambda code: F.array(*(F.struct(F.lit(i).alias("segment"), _part(F.col(code), *p).alias("key")) for i, p in enumerate(parts)))
    keyed = staged(index.select(F.inline(cut("code")), F.col("code").alias("found"), F.col("ids")[0].alias("first")), "code-search")
    waiting = staged(queries.where(known).where(F.lit(n_codes > 0)).select(F.col("code").alias("query")).distinct(), "code-search")
    best = done = None
    nearest_first = Window.partitionBy("query").orderBy("distance", "first")
    for radius, first, end in _steps(parts):
        flips = [(i, [sum(1 << b for b in bits) for bits in combinations(range(parts[i][1]), radius)]) for i in range(first, end)]
        looked_up = [
            waiting.select(
                "query", F.lit(i).alias("segment"), _part(F.col("query"), *parts[i]).alias("own"), F.explode(F.lit(masks).cast("array<bigint>")).alias("flip")
            )
            for i, masks in flips
            if masks
        ]
        if not looked_up:
            continue
        probes = looked_up[0]
        for more in looked_up[1:]:
            probes = probes.unionAll(more)
        probes = probes.select("query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("key"))
        apart = F.col("query").bitwiseXOR(F.col("found"))
        # A code counts where it is first seen: in the first of its closest segments.
        gaps = F.array(*(F.bit_count(_part(apart, *p)) for p in parts))
        fresh = (F.array_min(gaps) == radius) & (F.array_position(gaps, F.lit(radius)) == F.col("segment") + 1)
        # Spark takes the probes for few, as it can't tell how many values each query looks up.
        seen = probes.join(keyed.hint("shuffle_hash"), ["segment", "key"]).where(fresh)
        seen = seen.select("query", "found", "first", F.bit_count(apart).alias("distance"))
        if best is not None:
            seen = seen.unionAll(best)
        best = staged(seen.withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k).drop("n"), "code-search")
        sure = len(parts) * radius + end - 1
        near = best.join(index, F.col("found") == F.col("code")).groupBy("query").agg(
            F.sum(F.when(F.col("distance") <= sure, F.size("ids")).otherwise(0)).alias("n"), F.count("*").alias("codes")
        )
        near = near.where((F.col("n") >= min(k, n_rows)) | (F.col("codes") == n_codes)).select("query")
        finished = staged(best.join(near, "query", "left_semi"), "code-search")
        done = finished if done is None else done.unionAll(finished)
        waiting = staged(waiting.join(near, "query", "left_anti"), "code-search")
        best = best.join(near, "query", "left_anti")
        if waiting.isEmpty():
            break
    rows = done.unionAll(best).join(index, F.col("found") == F.col("code")).select("query", "distance", F.explode("ids").alias("neighbour_id"))
    order = Window.partitionBy("query").orderBy("distance", "neighbour_id")
    rows = rows.withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k)
    asked = queries.where(known).select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    return asked.join(rows, "query").select("query_id", "neighbour_rank", "neighbour_id", "distance")


def nearest_vector_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings by sign code, for every id divisible by 20, among all."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    codes = staged(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")), "code-search")
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_STEP == 0))

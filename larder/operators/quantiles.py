"""Per-column quantiles of wide tables, approximate and exact.

Columns are first turned into a long ``(i, v)`` form (column index, value)
by an in-stage ``inline`` over an array of structs, then grouped by column.
Grouping by column keeps generated code small whatever the width, and the
final merge of the column sketches is spread over tasks instead of one.

Approximate quantiles use Spark's mergeable ``percentile_approx`` sketch; its
rank error is at most ``n / accuracy``.

Exact quantiles first count each column's negative values and zeros. Most columns
are mostly zero, and where the answer falls among the zeros it is settled. For the
others the sketch brackets each answer, and only the values inside the bracket
are counted, so no task ever holds a whole column:

1. Per column, ``n`` and the approximate quantiles at ``p - d`` and ``p + d``,
   with ``d`` twice the sketch's rank error. The exact ``p``-quantile lies
   between the two. When they are equal, that value is the answer and the
   column needs no second pass.
2. For the open brackets only, each value is mapped to a null marker when it
   lies below the bracket and to itself when it lies inside, and counted per
   (bracket, value); partial aggregation folds repeats before the shuffle. A
   running sum per bracket, with the below-marker first, gives each value's
   rank, and the answer is the first value whose rank reaches
   ``ceil(p * n)``. The bracket table is broadcast; its size is the number of
   columns times the number of probabilities, fixed by the schema.
   A bracket that may hold very many values is narrowed by further sketches of
   its inside first, so the ranking of one bracket stays small on any table.
3. If a bracket ever misses the answer, that column is searched again over
   its whole range, so the result is always exact.

The exact ``p``-quantile is the smallest value ``v`` such that at least
``ceil(p * n)`` values are ``<= v`` (``percentile_disc``): 1, 2, 3, 4 give 2
for the median, and the answer is always a value of the column. Nulls are
ignored; a column without values gives null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
# Sketch accuracy used only to bracket exact answers: coarser sketches are
# cheaper to build, and the bracket (at most about 4n/accuracy values per
# column) is then counted exactly.
BRACKET_ACCURACY = 2000
# Values inside a bracket up to which one task ranks them. A bracket with more is
# narrowed first, by the places of GRID, as often as it takes.
MOST_VALUES = 1_000_000
GRID = [i / 100 for i in range(101)]


def _ref(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, v): one row per non-null cell, ``i`` the column's index in ``cols``.

    ``posexplode`` over an array of the columns runs inside the scan's stage;
    no shuffle is involved.
    """
    cells = F.array(*[_ref(c).cast("double") for c in cols])
    return (
        df.select(F.posexplode(cells).alias("i", "v"))
        .where(F.col("v").isNotNull())
        .withColumn("i", F.col("i").cast("int"))
    )


def _sketch(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int) -> dict[int, tuple]:
    rows = (
        long_values(df, cols)
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(probs), accuracy).alias("q"))
        .collect()
    )
    return {r["i"]: (r["n"], list(r["q"])) for r in rows}


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Approximate quantiles of each column at ``probs``."""
    cols = list(cols)
    found = _sketch(df, cols, probs, accuracy) if cols else {}
    return {c: (found[i][1] if i in found else [None] * len(probs)) for i, c in enumerate(cols)}


def _target_rank(p: float, n: int) -> int:
    return max(1, math.ceil(p * n - 1e-9))


def sign_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, n, below, zeros): how many values column ``i`` of ``cols`` has, how many are negative and how many zero."""

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0).flatten()
            present = cells.is_valid().to_numpy(zero_copy_only=False).reshape(-1, len(cols))
            v = cells.to_numpy(zero_copy_only=False).reshape(-1, len(cols))  # null is NaN here, neither negative nor zero
            counts = [np.arange(len(cols), dtype=np.int32), *(np.count_nonzero(x, axis=0) for x in (present, v < 0, v == 0))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts], ["i", "n", "below", "zeros"])

    # One array goes to Python several times faster than as many columns do.
    values = df.select(F.array(*[_ref(c).cast("double") for c in cols]).alias("cells"))
    parts = values.mapInArrow(signs, "i INT, n BIGINT, below BIGINT, zeros BIGINT")
    return parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("n", "below", "zeros")])


def _among_zeros(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> tuple[set[tuple[int, int]], list[int]]:
    """(column, probability) pairs whose exact quantile is 0, and the columns with values that have others."""
    zero, others = set(), []
    for r in sign_counts(df, cols).where("n > 0").collect():
        found = {(r["i"], j) for j, p in enumerate(probs) if r["below"] < _target_rank(p, r["n"]) <= r["below"] + r["zeros"]}
        zero |= found
        if len(found) < len(probs):
            others.append(r["i"])
    return zero, sorted(others)


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = BRACKET_ACCURACY
) -> dict[str, list[float | None]]:
    """Exact (``percentile_disc``) quantiles of each column at ``probs``."""
    cols, probs = list(cols), list(probs)
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    if not cols:
        return result
    zero, others = _among_zeros(df, cols, probs)
    for i, j in zero:
        result[cols[i]][j] = 0.0
    if not others:
        return result
    margin = 2.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = {others[i]: found for i, found in _sketch(df, [cols[i] for i in others], edges, accuracy).items()}

    open_brackets = []  # (i, j, lo, hi, target)
    large = max((n for n, _ in sketch.values()), default=0) * 4 / accuracy > MOST_VALUES
    for i, (n, e) in sketch.items():
        for j, p in enumerate(probs):
            lo, hi = e[2 * j], e[2 * j + 1]
            if (i, j) in zero:
                continue
            if lo == hi:
                result[cols[i]][j] = float(lo)
            else:
                open_brackets.append((i, j, float(lo), float(hi), _target_rank(p, n)))

    missed = _search(df, cols, _narrowed(df, cols, open_brackets) if large else open_brackets, result)
    if missed:
        wide = [(i, j, float("-inf"), float("inf"), t) for (i, j, _, _, t) in missed]
        if _search(df, cols, _narrowed(df, cols, wide), result):
            raise RuntimeError("exact quantile search failed")
    return result


def _marked(df: DataFrame, cols: list[str], brackets: list[tuple]) -> DataFrame:
    """(k, target, v) for values up to the end of bracket k; v is null below its start."""
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(k, i, lo, hi, t) for k, (i, j, lo, hi, t) in enumerate(brackets)],
        "k INT, i INT, lo DOUBLE, hi DOUBLE, target LONG",
    )
    wanted = sorted({b[0] for b in brackets})
    sub = [cols[i] for i in wanted]
    remap = F.element_at(F.array(*[F.lit(i) for i in wanted]), F.col("i") + 1)
    vals = long_values(df, sub).withColumn("i", remap)
    return (
        vals.join(F.broadcast(table), "i")
        .where(F.col("v") <= F.col("hi"))
        .select("k", "target", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v"))
    )


def _narrowed(df: DataFrame, cols: list[str], brackets: list[tuple]) -> list[tuple]:
    """The same brackets, each with at most MOST_VALUES values inside or a single one."""
    done: dict[int, tuple] = {}
    left = dict(enumerate(brackets))
    while left:
        keys = list(left)
        inside = _marked(df, cols, list(left.values())).groupBy("k").agg(
            F.count("v").alias("n"), F.count(F.when(F.col("v").isNull(), 1)).alias("below"),
            F.percentile_approx("v", GRID, DEFAULT_ACCURACY).alias("q"),
        )
        found = {keys[r["k"]]: r for r in inside.collect()}
        for k in keys:
            i, j, lo, hi, target = left[k]
            r = found.get(k)
            if r is None or r["n"] <= MOST_VALUES or lo == hi or not r["below"] < target <= r["below"] + r["n"]:
                done[k] = left.pop(k)
                continue
            at = (target - r["below"]) / r["n"] * (len(GRID) - 1)
            new = r["q"][max(0, math.floor(at) - 1)], r["q"][min(len(GRID) - 1, math.ceil(at) + 1)]
            left[k] = (i, j, *new, target)
            if new == (lo, hi):
                done[k] = left.pop(k)
    return [done[k] for k in range(len(brackets))]


def _search(df: DataFrame, cols: list[str], brackets: list[tuple], result: dict) -> list[tuple]:
    """Resolve brackets in place; return those whose answer lay outside."""
    if not brackets:
        return []
    counts = _marked(df, cols, brackets).groupBy("k", "target", "v").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hits = (
        counts.withColumn("rank", F.sum("c").over(running))
        .groupBy("k")
        .agg(
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("below"),
            F.min(F.when(F.col("v").isNotNull() & (F.col("rank") >= F.col("target")), F.col("v"))).alias("v"),
        )
        .collect()
    )
    hit = {r["k"]: r for r in hits}
    missed = []
    for k, (i, j, lo, hi, t) in enumerate(brackets):
        r = hit.get(k)
        if r is not None and r["v"] is not None and r["below"] < t:
            result[cols[i]][j] = float(r["v"])
        else:
            missed.append((i, j, lo, hi, t))
    return missed


def column_medians(
    df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int | None = None
) -> dict[str, float | None]:
    """Median of each column: exact by default, else ``percentile_approx``."""
    if exact:
        q = exact_quantiles(df, cols, [0.5], accuracy or BRACKET_ACCURACY)
    else:
        q = approx_quantiles(df, cols, [0.5], accuracy or DEFAULT_ACCURACY)
    return {c: v[0] for c, v in q.items()}

"""Cleaning a wide nutrient table for clustering.

The cleaner runs in a fixed order, and the order matters:

1. keep the key and the nutrient columns (by suffix, by position or by an
   explicit ordered list);
2. read every nutrient as a double (junk text becomes null);
3. drop rows in which every nutrient is missing (null, and NaN unless told
   otherwise);
4. fill the remaining null and NaN cells with 0;
5. compute each column's median over the filled rows, outliers still present
   (so a mostly empty column has median 0);
6. replace values below 0 or above 1000 with the column median. The bounds
   are strict: 0 and 1000 stay. The median is not clamped, so a median that
   is itself out of range is used as is.

Every step is one projection or one filter over all columns, so Catalyst
sees one flat plan; only the medians (one number per column) reach the
driver, where they become literals of the repair projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import numeric_value
from larder.operators.quantiles import column_medians

LOWER_BOUND = 0.0
UPPER_BOUND = 1000.0
# Accuracy of the approximate median used by the mart when exact mode is off.
MART_ACCURACY = 1000


def q(name: str) -> Column:
    """Column reference that is safe for names with dots or hyphens."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_from_position(df: DataFrame, start: int, key: str | None = None) -> DataFrame:
    """Keep ``key`` and every column from zero-based position ``start`` on."""
    return df.select(*([q(key)] if key else []), *[q(c) for c in df.columns[start:]])


def select_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` and ``features`` in the given order; a missing feature is an error."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing[:5]}{'...' if len(missing) > 5 else ''}")
    return df.select(*[q(c) for c in keep], *[q(f) for f in features])


def cast_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read every column in ``cols`` as a double; unreadable text becomes null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: numeric_value(q(c), types[c]) for c in cols})


def drop_all_missing(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = True) -> DataFrame:
    """Drop rows in which every column of ``cols`` is missing."""
    if not cols:
        return df.limit(0)
    if nan_is_missing:
        values = [F.nanvl(q(c), F.lit(None).cast("double")) for c in cols]
    else:
        values = [q(c) for c in cols]
    return df.where(F.coalesce(*values).isNotNull())


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0.0 in ``cols``."""
    return df.withColumns({c: F.coalesce(F.nanvl(q(c), F.lit(0.0)), F.lit(0.0)) for c in cols})


def outlier(c: Column, lo: float = LOWER_BOUND, hi: float = UPPER_BOUND) -> Column:
    return (c < lo) | (c > hi)


def replace_outliers(
    df: DataFrame,
    medians: dict[str, float | None],
    lo: float = LOWER_BOUND,
    hi: float = UPPER_BOUND,
) -> DataFrame:
    """Replace values outside ``[lo, hi]`` with the column's median.

    Columns whose median is null (no rows) are left as they are.
    """
    return df.withColumns(
        {
            c: F.when(outlier(q(c), lo, hi), F.lit(float(m))).otherwise(q(c))
            for c, m in medians.items()
            if m is not None
        }
    )


@dataclass
class Cleaned:
    """Result of :func:`clean`: the filled table, the medians and the repaired table."""

    filled: DataFrame
    medians: dict[str, float | None]
    repaired: DataFrame
    features: list[str] = field(default_factory=list)
    folder: str | None = None  # where the tables are kept, if they are


def prepare(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    nan_is_missing: bool = True,
) -> DataFrame:
    """Steps 1-4: select, read as doubles, drop empty rows, fill zeros."""
    features = list(features)
    t = select_features(df, features, keep)
    t = cast_double(t, features)
    t = drop_all_missing(t, features, nan_is_missing)
    return fill_zero(t, features)


def clean(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    exact: bool = True,
    accuracy: int | None = None,
    nan_is_missing: bool = True,
    lo: float = LOWER_BOUND,
    hi: float = UPPER_BOUND,
    medians: dict[str, float | None] | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> Cleaned:
    """Run the whole cleaner. Pass ``medians`` to reuse fitted ones instead of refitting.

    ``stage`` (for example :func:`larder.workspace.staged`) materialises the
    filled table once before the median passes and the repair read it.
    """
    features = list(features)
    filled = prepare(df, features, keep, nan_is_missing)
    if stage is not None:
        filled = stage(filled)
    if medians is None:
        medians = column_medians(filled, features, exact=exact, accuracy=accuracy)
    repaired = replace_outliers(filled, medians, lo, hi)
    return Cleaned(filled=filled, medians=medians, repaired=repaired, features=features)

"""Feature vectors and standardisation with MLlib.

Features are packed in an explicit order (the model's input list), never in
the input's column order. Packing fails on null, NaN, text or missing
columns instead of producing a row. Standardisation centres each feature on
its mean and divides by its sample standard deviation; a constant feature
becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

FEATURES = "features"
SCALED = "scaled_features"


def check_features(df: DataFrame, features: Sequence[str]) -> list[tuple[str, bool, str | None]]:
    """(name, present, type) of each feature in ``df``; names compare case-sensitively."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in features:
        t = types.get(f)
        out.append((f, t is not None, t.simpleString().upper() if t is not None else None))
    return out


def require_numeric_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise when a feature is absent from ``df`` or not numeric."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f for f in features if f not in types]
    wrong = [f for f in features if f in types and not isinstance(types[f], NumericType)]
    if missing or wrong:
        raise ValueError(f"features missing: {missing[:5]}; features not numeric: {wrong[:5]}")


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, packed in the given order."""
    require_numeric_features(df, features)
    return assembler(features).transform(df)


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=True, withStd=True)


def fit_scaler(assembled: DataFrame) -> StandardScalerModel:
    return scaler().fit(assembled)


def as_array(col: str, name: str | None = None):
    return vector_to_array(F.col(col), "float64").alias(name or col)

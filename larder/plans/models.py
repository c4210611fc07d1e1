"""Training, saving, loading and applying the clustering model.

The model is an MLlib ``PipelineModel`` of three stages: a vector assembler
that fixes the feature order, a standard scaler (mean and sample standard
deviation) and k-means. It is saved together with the medians of the mart it
was trained on and its exact training cost, under the session's checkpoint
folder, so scoring jobs load exactly what training produced.

Every training writes a folder of its own. A row in the ``training`` table,
written last, makes it the saved model, so a training that stops half-way
leaves the earlier model in place.

Repeated fits (several seeds, sweeps over k) read the standardised mart from
a table written once to the run folder instead of recomputing its lineage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.operators.features import FEATURES, SCALED, as_array, assembler, fit_scaler, require_numeric_features
from larder.operators.kmeans import CLUSTER, SEEDS, Fit, fit_best
from larder.plans.marts import clean_mart
from larder.sources.tables import feature_names
from larder.workspace import checkpoint_root, staged, temporary_tables

K = 5
TRAINING_SCHEMA = "version INT, folder STRING, seed INT, k INT, cost DOUBLE"


@dataclass
class Trained:
    path: str
    model: PipelineModel
    fit: Fit
    features: list[str]
    medians: dict


def model_folder(spark: SparkSession, base: str) -> str:
    """Where the model trained on the tables under ``base`` is kept.

    The folder is keyed by a fingerprint of the input files, so changed
    inputs get a new model instead of a stale one.
    """
    from larder.plans.marts import fingerprint
    from larder.sources.tables import DOCS, FEATURES, table_path

    tag = fingerprint(spark, [table_path(base, DOCS), table_path(base, FEATURES)], base.rstrip("/"))
    return f"{checkpoint_root(spark)}/larder/models/{tag}"


def standardise(spark: SparkSession, mart: DataFrame, features: list[str], keep: tuple[str, ...], job: str):
    """Fit the scaler on ``mart`` and write the standardised rows once.

    Returns (assembler, scaler model, standardised frame read back from the
    written table).
    """
    require_numeric_features(mart, features)
    asm = assembler(features)
    assembled = asm.transform(mart.select(*keep, *[F.col(f"`{f}`") for f in features]))
    scaler_model = fit_scaler(assembled)
    scaled = scaler_model.transform(assembled).select(*keep, SCALED)
    return asm, scaler_model, staged(scaled, job)


def train(spark: SparkSession, base: str, path: str | None = None, seeds=SEEDS, k: int = K,
          mart=None) -> Trained:
    """Clean the mart, standardise, fit k-means (best of ``seeds``) and save.

    Saving replaces any model already at ``path``.
    """
    features = feature_names(spark, base)
    cleaned = mart or clean_mart(spark, base, exact=True, features=features)
    with temporary_tables(spark):
        asm, scaler_model, scaled = standardise(spark, cleaned.repaired, features, (), "train")
        best, _ = fit_best(scaled, k, seeds, SCALED)
    model = PipelineModel(stages=[asm, scaler_model, best.model])
    path = path or model_folder(spark, base)
    version, _ = _latest(spark, path)
    folder = f"{path}/{uuid.uuid4().hex}"
    model.write().save(f"{folder}/pipeline")
    spark.createDataFrame(
        [(f, cleaned.medians.get(f)) for f in features], "column_name STRING, median DOUBLE"
    ).coalesce(1).write.parquet(f"{folder}/medians")
    spark.createDataFrame(
        [(version + 1, folder, best.seed, len(best.centres), best.cost)], TRAINING_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{path}/training")
    return Trained(path=path, model=model, fit=best, features=features, medians=cleaned.medians)


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the last finished training at ``path``; (0, None) without one."""
    try:
        rows = spark.read.schema(TRAINING_SCHEMA).parquet(f"{path}/training").select("version", "folder").collect()
    except AnalysisException:
        rows = []
    return max(map(tuple, rows), default=(0, None))


def saved_folder(spark: SparkSession, path: str) -> str | None:
    """Where the model saved at ``path`` lies: another folder after every training."""
    return _latest(spark, path)[1]


def load(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(f"{saved_folder(spark, path)}/pipeline")


def saved_medians(spark: SparkSession, path: str) -> dict[str, float]:
    """The medians that outliers had when the model saved at ``path`` was trained."""
    return dict(map(tuple, spark.read.parquet(f"{saved_folder(spark, path)}/medians").collect()))


def saved_model(spark: SparkSession, base: str) -> PipelineModel:
    """The model saved for ``base``, training and saving it first when there is none."""
    path = model_folder(spark, base)
    if saved_folder(spark, path) is None:
        train(spark, base, path)
    return load(spark, path)


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` plus ``cluster`` for every row; fails when a model feature is missing."""
    features = model_features(model)
    require_numeric_features(df, features)
    return model.transform(df).select(*keep, F.col(CLUSTER).cast("int").alias(CLUSTER))


def centre_rows(spark: SparkSession, fit: Fit) -> DataFrame:
    return spark.createDataFrame(
        [(i, int(fit.sizes.get(i, 0)), c) for i, c in enumerate(fit.centres)],
        "cluster INT, n_rows BIGINT, center ARRAY<DOUBLE>",
    )


def scaled_arrays(model: PipelineModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Rows standardised with the model's own scaler, as arrays."""
    asm, scaler_model = model.stages[0], model.stages[1]
    return scaler_model.transform(asm.transform(df)).select(*keep, as_array(SCALED, "scaled"))


__all__ = ["FEATURES", "SCALED", "Trained", "train", "load", "saved_model", "score", "centre_rows"]

"""Keeping a catalogue up to date with later deliveries of its export.

The catalogue holds the latest full row of every code, and a second store the
cluster of every product. Both are bucketed by code, so a delivery costs what
it changes, and reading them together shuffles neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from larder.operators.cleaning import clean
from larder.operators.versions import ORDER_FIELDS, latest_versions
from larder.plans import models
from larder.sources.bucketed import BucketedStore
from larder.sources.tables import EXPORT, feature_names, read_table
from larder.sources.tsv import parse_tsv_lines
from larder.workspace import run_folder, staged, temporary_tables

CLUSTERS = StructType().add("code", StringType()).add("cluster", IntegerType())


def _narrow(rows: DataFrame, features: list[str]) -> DataFrame:
    return rows.select("code", *[f"`{f}`" for f in features])


def open_catalogue(spark: SparkSession, base: str, folder: str) -> tuple[BucketedStore, BucketedStore]:
    """The catalogue and its clusters in ``folder``; filled from the export, and a model trained, the first time."""
    export, features = read_table(spark, base, EXPORT), feature_names(spark, base)
    catalogue = BucketedStore(spark, f"{folder}/catalogue", "code", export.schema)
    clusters = BucketedStore(spark, f"{folder}/clusters", "code", CLUSTERS)
    if not catalogue.exists():
        catalogue.load(latest_versions(export))
    if not clusters.exists():
        with temporary_tables(spark):
            mart = clean(_narrow(catalogue.read(), features), features, keep=("code",), stage=lambda rows: staged(rows, "refresh"))
            trained = models.train(spark, base, f"{folder}/model", mart=mart)
            clusters.load(models.score(trained.model, mart.repaired, ("code",)))
    return catalogue, clusters


def newer_versions(catalogue: DataFrame, delivery: DataFrame) -> DataFrame:
    """The latest version of each delivered code that the catalogue lacks or holds an older one of.

    ``change`` is ``new`` or ``updated``. Of versions that tie, the catalogue's stays.
    """
    version = F.struct(*ORDER_FIELDS)
    known = catalogue.select("code", version.alias("_known"))
    found = latest_versions(delivery).join(known, "code", "left").where(F.col("_known").isNull() | (version > F.col("_known")))
    return found.withColumn("change", F.when(F.col("_known").isNull(), "new").otherwise("updated")).drop("_known")


def apply_delivery(
    spark: SparkSession, catalogue: BucketedStore, clusters: BucketedStore, delivery: DataFrame, model_path: str
) -> DataFrame:
    """Bring the catalogue up to date and score what changed with the saved model and medians.

    Returns (code, change) of the new and updated products. Clusters are stored
    before the catalogue: a run that stops in between finds the same changes again.
    """
    model, medians = models.load(spark, model_path), models.saved_medians(spark, model_path)
    features = models.model_features(model)
    newer = staged(newer_versions(catalogue.read(), delivery), "refresh")
    cleaned = clean(_narrow(newer, features), features, keep=("code",), medians=medians)
    scored = models.score(model, cleaned.repaired, ("code",))
    # A version without any nutrient value has no cluster, whatever the one before had.
    clusters.upsert(newer.select("code").join(scored, "code", "left"))
    catalogue.upsert(newer)
    return newer.select("code", "change")


def refresh_catalogue(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Apply the delivered lines to the catalogue: each code, what changed, and its cluster before and after.

    With the folder of an earlier run, the delivery meets the catalogue that
    run left; a delivery that was applied changes nothing more.
    """
    folder = folder or run_folder(spark, "catalogue")
    catalogue, clusters = open_catalogue(spark, base, folder)
    before = staged(clusters.read().withColumnRenamed("cluster", "cluster_before"), "refresh")
    lines = read_table(spark, base, "export_lines").select("value")
    changes = apply_delivery(spark, catalogue, clusters, parse_tsv_lines(lines, catalogue.schema).select("row.*"), f"{folder}/model")
    products = catalogue.read().select("code", "last_modified_datetime")
    joined = products.join(clusters.read(), "code", "left").join(before, "code", "left").join(changes, "code", "left")
    return joined.select("code", F.coalesce("change", F.lit("unchanged")).alias("change"), "last_modified_datetime", "cluster_before", "cluster")

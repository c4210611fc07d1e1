"""Whether the saved model still fits what is imported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.cleaning import clean
from larder.operators.features import SCALED
from larder.operators.kmeans import CLUSTER, cost_to_assigned
from larder.plans import models
from larder.plans.marts import clean_mart
from larder.plans.streams import NEW_SINCE
from larder.sources.docs import nutrient_frame, parse_product_docs
from larder.sources.tables import DOCS, read_table
from larder.workspace import run_folder


def model_fit_by_month(spark: SparkSession, base: str, since: datetime = NEW_SINCE) -> DataFrame:
    """How near the products of each month lie to a model trained on those imported before ``since``.

    All documents are cleaned with the medians saved with the model. ``cost`` is
    the mean squared distance to the nearest centre, ``spread`` that to the
    origin: a cost that rises while the spread does not calls for retraining.
    """
    path = f"{run_folder(spark, 'model_fit')}/model"
    model = models.train(spark, base, path, mart=clean_mart(spark, base, before=since)).model
    features = models.model_features(model)
    docs = nutrient_frame(parse_product_docs(read_table(spark, base, DOCS), ("imported_at",)), features, key="imported_at")
    cleaned = clean(docs, features, keep=("imported_at",), medians=models.saved_medians(spark, path))
    scored = model.transform(cleaned.repaired)
    centres = [list(map(float, c)) for c in model.stages[2].clusterCenters()]
    origin = [[0.0] * len(features)] * len(centres)
    day = F.to_date(F.to_utc_timestamp("imported_at", F.current_timezone()))
    each = scored.select(
        F.trunc(day, "month").alias("month"),
        (F.col("imported_at") < F.lit(since)).alias("trained"),
        cost_to_assigned(scored, SCALED, CLUSTER, origin).alias("spread"),
        cost_to_assigned(scored, SCALED, CLUSTER, centres).alias("cost"),
    )
    return each.groupBy("month").agg(
        F.max("trained").alias("trained"), F.count("*").alias("products"), F.avg("spread").alias("spread"), F.avg("cost").alias("cost")
    )

"""Jobs over the clean mart: documents, features, scoring and slices.

The clean mart is built from the raw document collection by
:func:`larder.plans.marts.clean_mart` with exact medians. Scoring jobs load
the model that training saved (training it first if there is none yet).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.evaluation import silhouette, sweep
from larder.operators.features import FEATURES, SCALED, as_array, assemble, check_features, fit_scaler
from larder.operators.kmeans import SEEDS, fit_best
from larder.operators.slicing import read_slice as read_stored_slice
from larder.plans import models
from larder.plans.marts import MART_FILLED_LONG_SQL, clean_mart, clean_training, export_mart, mart_slices, parsed_docs
from larder.functions.variants import is_number, is_text, text_of
from larder.sources.docs import field_problems, nutrient_values, parse_product_docs, with_object
from larder.operators.versions import latest_versions
from larder.sources.records import write_json_lines
from larder.sources.stores import VersionedTable
from larder.sources.tables import ASSIGNMENTS, DOCS, EXPORT, feature_names, read_table
from larder.workspace import run_folder, staged, temporary_tables

SWEEP_KS = list(range(2, 15))


def _mart(spark: SparkSession, base: str):
    features = feature_names(spark, base)
    return clean_mart(spark, base, exact=True, features=features), features


# ----- documents --------------------------------------------------------------

def quarantine_bad_docs(spark: SparkSession, base: str) -> DataFrame:
    """Documents that do not parse, or whose nutrient fields hold non-numbers."""
    features = feature_names(spark, base)
    with_doc = with_object(read_table(spark, base, DOCS).select("_id", "body"))
    unparseable = with_doc.where(F.col("doc").isNull()).select(
        "_id", F.lit(None).cast("string").alias("field"), F.lit("unparseable").alias("reason")
    )
    bad_fields = field_problems(with_doc.where(F.col("doc").isNotNull()), features).select(
        "_id", "field", F.lit("not_a_number").alias("reason")
    )
    return unparseable.unionByName(bad_fields)


def doc_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every top-level field of the parsed documents, how often, with which kinds of value."""
    parsed = parsed_docs(spark, base)
    fields = parsed.select(F.explode("doc").alias("field", "value"))
    return (
        fields.groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count(F.when(is_number(F.col("value")), 1)).alias("numbers"),
            F.count(F.when(is_text(F.col("value")), 1)).alias("strings"),
        )
        .withColumn("other", F.col("documents") - F.col("numbers") - F.col("strings"))
    )


def parse_docs(spark: SparkSession, base: str) -> DataFrame:
    """Each document that parses, with its nutrients as one ordered array; null where there is no number."""
    return parsed_docs(spark, base).select("_id", nutrient_values(feature_names(spark, base)).alias("nutrients"))


# ----- mart shape and features -----------------------------------------------

def feature_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Per model feature: is it a mart column, and of which type. Fails when one is missing or not numeric."""
    cleaned, features = _mart(spark, base)
    checks = check_features(cleaned.repaired, features)
    bad = [n for n, p, t in checks if not p or t not in ("DOUBLE", "FLOAT", "INT", "BIGINT", "SMALLINT", "TINYINT")]
    if bad:
        raise ValueError(f"mart lacks numeric features: {bad[:5]}")
    rows = [(i, n, p, t) for i, (n, p, t) in enumerate(checks)]
    return spark.createDataFrame(rows, "position BIGINT, column_name STRING, present BOOLEAN, data_type STRING")


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Each mart row's features as one ordered array of doubles."""
    cleaned, features = _mart(spark, base)
    return assemble(cleaned.repaired, features).select("_id", as_array(FEATURES))


def fit_scaler_params(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over the mart.

    The fitted scaler is saved in the model folder of these tables.
    """
    cleaned, features = _mart(spark, base)
    model = fit_scaler(assemble(cleaned.repaired, features))
    model.write().overwrite().save(f"{models.model_folder(spark, base)}/scaler")
    mean, std = model.mean.toArray(), model.std.toArray()
    rows = [(i, f, float(mean[i]), float(std[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "position BIGINT, column_name STRING, mean DOUBLE, stddev DOUBLE")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Each mart row's features centred and scaled, as an array."""
    cleaned, features = _mart(spark, base)
    assembled = assemble(cleaned.repaired, features)
    model = fit_scaler(assembled)
    return model.transform(assembled).select("_id", as_array(SCALED, "scaled"))


def mart_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Each mart row as one JSON object, written as JSON Lines and read back."""
    cleaned, features = _mart(spark, base)
    return write_json_lines(spark, cleaned.repaired, run_folder(spark, "mart_json"))


# ----- model ------------------------------------------------------------------

def train_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the model; one row per centre with its size and coordinates."""
    trained = models.train(spark, base, models.model_folder(spark, base))
    return models.centre_rows(spark, trained.fit)


def fit_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """k-means (k=5) on the standardised training table from the export."""
    training = clean_training(spark, base, exact=True)
    with temporary_tables(spark):
        _, _, scaled = models.standardise(spark, training.repaired, training.features, (), "fit_kmeans")
        best, _ = fit_best(scaled, models.K, SEEDS, SCALED)
    return models.centre_rows(spark, best)


def _scaled_mart(spark: SparkSession, base: str, job: str):
    cleaned, features = _mart(spark, base)
    return models.standardise(spark, cleaned.repaired, features, ("_id",), job)[2]


def kmeans_best_of_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Fits with seeds 42, 43 and 44; the centres of the cheapest."""
    with temporary_tables(spark):
        best, _ = fit_best(_scaled_mart(spark, base, "best_of_seeds"), models.K, SEEDS, SCALED)
    rows = [(best.seed, i, int(best.sizes.get(i, 0)), best.cost, c) for i, c in enumerate(best.centres)]
    return spark.createDataFrame(rows, "seed INT, cluster INT, n_rows BIGINT, cost DOUBLE, center ARRAY<DOUBLE>")


def elbow_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Training cost for k = 2..14 on the standardised mart (best of seeds 42, 43, 44 per k)."""
    with temporary_tables(spark):
        fits = sweep(_scaled_mart(spark, base, "elbow"), SWEEP_KS, SEEDS, SCALED, with_silhouette=False)
    rows = [(k, n, c) for k, n, c, _ in fits]
    return spark.createDataFrame(rows, "k INT, centres INT, wssse DOUBLE")


def silhouette_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Cost and silhouette for k = 2..14 on the standardised mart (the fits of elbow_sweep)."""
    with temporary_tables(spark):
        fits = sweep(_scaled_mart(spark, base, "silhouette_sweep"), SWEEP_KS, SEEDS, SCALED, with_silhouette=True)
    rows = [(k, c, s) for k, _, c, s in fits]
    return spark.createDataFrame(rows, "k INT, wssse DOUBLE, silhouette DOUBLE")


def score_table(spark: SparkSession, base: str) -> DataFrame:
    """Each mart product's cluster under the saved model."""
    model = models.saved_model(spark, base)
    cleaned, _ = _mart(spark, base)
    return models.score(model, cleaned.repaired, ("_id",))


def kmeans_cost(spark: SparkSession, base: str) -> DataFrame:
    """Cost of the saved model over the mart standardised with the model's own scaler."""
    from larder.operators.kmeans import cost_to_assigned

    model = models.saved_model(spark, base)
    cleaned, _ = _mart(spark, base)
    km = model.stages[2]
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    scored = model.transform(cleaned.repaired)
    return scored.agg(
        F.sum(cost_to_assigned(scored, SCALED, "cluster", centres)).alias("wssse"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(len(centres)).cast("int").alias("k"), F.coalesce("wssse", F.lit(0.0)).alias("wssse"), "rows")


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette of the scored mart, standardised by the model's scaler, which was fitted on it."""
    model = models.saved_model(spark, base)
    cleaned, _ = _mart(spark, base)
    s, n = silhouette(model.transform(cleaned.repaired).select(SCALED, "cluster"), SCALED)
    return spark.createDataFrame([(s, n)], "silhouette DOUBLE, n_clusters INT")


def save_and_reload_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save (replacing), load, and score the mart with both models."""
    path = f"{run_folder(spark, 'reload')}/model"
    trained = models.train(spark, base, path)
    loaded = models.load(spark, path)
    cleaned, _ = _mart(spark, base)
    before = models.score(trained.model, cleaned.repaired, tuple(cleaned.repaired.columns)).withColumnRenamed("cluster", "cluster_before")
    return models.score(loaded, before, ("_id", "cluster_before")).withColumnRenamed("cluster", "cluster_after")


def training_cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the cleaned training table per cluster of the saved model."""
    model = models.saved_model(spark, base)
    training = clean_training(spark, base, exact=True)
    return models.score(model, training.repaired, ()).groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))


def score_export_products(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of the latest version of each export product, written to a table."""
    model = models.saved_model(spark, base)
    cleaned = export_mart(spark, base, exact=True)
    scored = models.score(model, cleaned.repaired, ("code",))
    path = f"{run_folder(spark, 'export_scores')}/scores"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predictions_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Scored products as ``{"_id", "cluster"}`` JSON records, written as JSON Lines."""
    scored = score_table(spark, base)
    return write_json_lines(spark, scored.select("_id", "cluster"), run_folder(spark, "predictions_json"))


# ----- store and slices ---------------------------------------------------------

def stored_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster store, to be joined by sorting.

    Its file is small enough for Spark to send the store to every task through the
    driver, but it holds as many ids as there are products.
    """
    return read_table(spark, base, ASSIGNMENTS).select("_id", "cluster").hint("merge")


def unscored_docs(spark: SparkSession, base: str) -> DataFrame:
    """Mart products without a stored cluster, with their import time."""
    cleaned, _ = _mart(spark, base)
    stored = stored_clusters(spark, base).select("_id")
    docs = read_table(spark, base, DOCS).select("_id", "imported_at")
    return cleaned.repaired.select("_id").join(stored, "_id", "left_anti").join(docs, "_id")


def score_new_docs(spark: SparkSession, base: str) -> DataFrame:
    """Score the unscored products and insert them into a copy of the store."""
    model = models.saved_model(spark, base)
    cleaned, _ = _mart(spark, base)
    store = VersionedTable(spark, f"{run_folder(spark, 'score_new')}/store")
    store.commit(read_table(spark, base, ASSIGNMENTS).select("_id", "cluster"))
    new = cleaned.repaired.join(store.read().select("_id").hint("merge"), "_id", "left_anti")
    store.append(models.score(model, new, ("_id",)))
    return store.read()


def materialize_mart_slices(spark: SparkSession, base: str) -> DataFrame:
    """The clean mart as stored in slices: each product's slice and its nutrients as one ordered array."""
    cleaned, features = _mart(spark, base)
    stored = spark.read.parquet(mart_slices(spark, cleaned))
    return stored.select("_id", F.col("slice").cast("int").alias("slice"), F.array(*[F.col(f"`{f}`") for f in features]).alias("nutrients"))


def read_slice(spark: SparkSession, base: str, index: int = 0) -> DataFrame:
    """One slice of the stored mart, without its tag (slice 0 by default)."""
    return read_stored_slice(spark, mart_slices(spark, _mart(spark, base)[0]), index)


def slice_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored mart rows per slice."""
    return spark.read.parquet(mart_slices(spark, _mart(spark, base)[0])).groupBy(F.col("slice").cast("int").alias("slice")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# ----- the same results stated as DuckDB SQL, used by the tests --------------------------

QUARANTINE_BAD_DOCS_SQL = r"""
WITH d AS (
  SELECT _id, CASE WHEN json_valid(body) THEN body END AS body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM product_docs),
f AS (
  SELECT d._id, e.key AS field, e.type, json_extract_string(e.value, '$') AS text
  FROM d, json_each(CASE WHEN d.is_object THEN d.body ELSE '{}' END) e
  WHERE e.key IN (SELECT column_name FROM feature_columns))
SELECT _id, NULL::VARCHAR AS field, 'unparseable' AS reason FROM d WHERE NOT is_object
UNION ALL
SELECT _id, field, 'not_a_number' AS reason FROM f
WHERE type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND NOT (type = 'VARCHAR'
           AND regexp_full_match(text, '\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*'))
"""

DOC_FIELD_COUNTS_SQL = r"""
WITH d AS (
  SELECT CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body ELSE '{}' END AS body
  FROM product_docs)
SELECT e.key AS field, count(*) AS documents,
       count(*) FILTER (WHERE e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (WHERE e.type = 'VARCHAR') AS strings,
       count(*) FILTER (WHERE e.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')) AS other
FROM d, json_each(d.body) e
GROUP BY e.key
"""

FIT_SCALER_SQL = f"""
WITH {MART_FILLED_LONG_SQL}
SELECT position, column_name, avg(v) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS stddev
FROM mr GROUP BY position, column_name
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {MART_FILLED_LONG_SQL}
SELECT _id, list(v ORDER BY position) AS features FROM mr GROUP BY _id
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {MART_FILLED_LONG_SQL},
s AS (SELECT column_name, avg(v) AS mean, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(v) END AS sd
      FROM mr GROUP BY column_name)
SELECT mr._id, list(CASE WHEN s.sd = 0 THEN 0.0 ELSE (mr.v - s.mean) / s.sd END ORDER BY mr.position) AS scaled
FROM mr JOIN s ON mr.column_name = s.column_name
GROUP BY mr._id
"""

UNSCORED_DOCS_SQL = f"""
WITH {MART_FILLED_LONG_SQL}
SELECT k._id, p.imported_at FROM kept k JOIN product_docs p ON p._id = k._id
WHERE NOT EXISTS (SELECT 1 FROM cluster_assignments a WHERE a._id = k._id)
"""


def cluster_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean cleaned value of every nutrient per cluster of the saved model, with the cluster's size.

    Describes what each cluster stands for. The mart is unpivoted in-stage and
    grouped by (cluster, nutrient), so the aggregate has k x 121 groups.
    """
    model = models.saved_model(spark, base)
    cleaned, features = _mart(spark, base)
    scored = model.transform(cleaned.repaired).withColumn("cluster", F.col("cluster").cast("int"))
    names = F.array(*[F.lit(f) for f in features])
    with_cluster = scored.select("cluster", F.posexplode(F.array(*[F.col(f"`{f}`") for f in features])).alias("i", "v"))
    return with_cluster.groupBy("cluster", "i").agg(F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean")).select(
        "cluster", F.element_at(names, F.col("i") + 1).alias("column_name"), "rows", "mean"
    )


def cluster_food_groups(spark: SparkSession, base: str) -> DataFrame:
    """How many export products of each food group every cluster gathers."""
    columns = ("code", "last_modified_datetime", "rev", "product_name", "pnns_groups_1")
    groups = latest_versions(read_table(spark, base, EXPORT).select(*columns)).select("code", F.col("pnns_groups_1").alias("food_group"))
    pairs = score_export_products(spark, base).join(groups, "code").groupBy("food_group", "cluster").agg(F.count("*").alias("products"))
    return pairs.withColumn("group_products", F.sum("products").over(Window.partitionBy("food_group")))


def cluster_typical_products(spark: SparkSession, base: str, most: int = 10) -> DataFrame:
    """The products nearest to the centre of every stored cluster, with their names, so that a person can name it."""
    path = f"{run_folder(spark, 'typical_products')}/table"
    with temporary_tables(spark):
        points = staged(standardize_features(spark, base).join(stored_clusters(spark, base), "_id"), "typical_points")
        means = points.groupBy("cluster").agg(Summarizer.mean(array_to_vector("scaled")).alias("mean"))
        centres = means.select("cluster", vector_to_array("mean").alias("centre"))
        far = F.aggregate(F.zip_with("scaled", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
        near = points.join(centres, "cluster").select("cluster", "_id", F.round(F.sqrt(far), 6).alias("distance"))
        rank = F.row_number().over(Window.partitionBy("cluster").orderBy("distance", "_id"))
        near.withColumn("rank", rank).where(F.col("rank") <= most).write.parquet(path)
    docs = read_table(spark, base, DOCS).select("_id", "body").join(spark.read.parquet(path), "_id")
    name = F.try_element_at("doc", F.lit("product_name"))
    named = parse_product_docs(docs, ("cluster", "rank", "_id", "distance"))
    return named.select("cluster", "rank", "_id", F.when(is_text(name), text_of(name)).alias("product_name"), "distance")

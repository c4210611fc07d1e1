"""Receiving cluster predictions and applying them to the cluster store.

Prediction posts arrive as JSON arrays of ``{"_id", "cluster"}`` records.
Valid posts are applied in arrival (``post_id``) order, each record replacing
or inserting the cluster of its ``_id``. Because a later post always wins,
the final store is computed without a sequential loop: per ``_id``, the
cluster of the valid post with the greatest ``post_id`` naming it, else the
stored cluster. That is one partial aggregate and one join on ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from larder.operators.ordering import prior_max
from larder.plans.marts import fingerprint
from larder.sources.bucketed import BucketedStore
from larder.sources.posts import records_of, with_verdicts
from larder.sources.stores import VersionedTable
from larder.sources.tables import ASSIGNMENTS, POSTS, read_table, table_path
from larder.workspace import checkpoint_root, run_folder


def checked_posts(posts: DataFrame) -> DataFrame:
    """Posts with their verdict (``reason``), element count and checked records."""
    return with_verdicts(posts.select("post_id", "slice_index", "received_at", "body")).drop("body")


def valid_records(checked: DataFrame) -> DataFrame:
    """(post_id, _id, cluster) of every record of every valid post."""
    return records_of(checked.where(F.col("reason").isNull()))


def latest_clusters(records: DataFrame) -> DataFrame:
    """(_id, cluster, post_id) of the latest post naming each ``_id``.

    Within a valid post one ``_id`` has one cluster, so the value is unique.
    ``max_by`` aggregates partially before the shuffle, so an ``_id`` named
    by many posts costs one record per task.
    """
    return records.groupBy("_id").agg(
        F.max_by("cluster", "post_id").alias("cluster"), F.max("post_id").alias("post_id")
    )


def apply_posts(store: DataFrame, checked: DataFrame) -> DataFrame:
    """The store after applying every valid post in ``post_id`` order."""
    latest = latest_clusters(valid_records(checked)).select("_id", F.col("cluster").alias("_new"))
    return (
        store.select("_id", "cluster")
        .join(latest, "_id", "full_outer")
        .select("_id", F.coalesce("_new", "cluster").cast("int").alias("cluster"))
    )


def decoded_records(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of posts without a bad record, rejected posts with reasons)."""
    checked = checked_posts(posts)
    decodable = F.col("reason").isNull() | (F.col("reason") == "conflict")
    rows = records_of(checked.where(decodable)).select("post_id", "_id", F.col("cluster").cast("int"))
    rejected = checked.where(~decodable).select("post_id", "reason")
    return rows, rejected


def decode_prediction_posts(spark: SparkSession, base: str) -> DataFrame:
    """Typed (post_id, _id, cluster) records of every post without a bad record.

    Rejected post ids and reasons are written to a quarantine table.
    """
    rows, rejected = decoded_records(read_table(spark, base, POSTS))
    VersionedTable(spark, run_folder(spark, "post_quarantine")).commit(rejected.select("post_id", "reason"))
    return rows


def rejected_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts the receiver must reject, with the first reason found."""
    checked = checked_posts(read_table(spark, base, POSTS))
    return checked.where(F.col("reason").isNotNull()).select("post_id", "reason")


def receive_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The cluster store after applying all valid posts to the stored assignments.

    The assignments are stored in buckets once. Each run starts a store from
    them, adds the clusters that the posts bring, and keeps the rejected posts;
    the returned frame reads the store back.
    """
    checked = checked_posts(read_table(spark, base, POSTS))
    folder = run_folder(spark, "cluster_store")
    VersionedTable(spark, f"{folder}/rejected").commit(
        checked.where(F.col("reason").isNotNull()).select("post_id", "reason")
    )
    store = stored_assignments(spark, base).branch(f"{folder}/store")
    store.upsert(latest_clusters(valid_records(checked)))
    return store.read()


def stored_assignments(spark: SparkSession, base: str) -> BucketedStore:
    """The given cluster assignments in buckets by ``_id``, written once for the same files."""
    key = fingerprint(spark, [table_path(base, ASSIGNMENTS)])
    schema = StructType().add("_id", StringType()).add("cluster", IntegerType())
    store = BucketedStore(spark, f"{checkpoint_root(spark)}/larder/assignments/{key}", "_id", schema)
    if not store.exists():
        store.load(read_table(spark, base, ASSIGNMENTS).select("_id", F.col("cluster").cast("int")))
    return store


def upsert_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many ids applying the posts inserts, changes, leaves unchanged or leaves untouched."""
    checked = checked_posts(read_table(spark, base, POSTS))
    stored = read_table(spark, base, ASSIGNMENTS).select("_id", F.col("cluster").alias("_old"))
    latest = latest_clusters(valid_records(checked)).select("_id", F.col("cluster").alias("_new"))
    outcome = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("untouched"))
        .when(F.col("_new") != F.col("_old"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    counts = stored.join(latest, "_id", "full_outer").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("ids")
    )
    names = spark.createDataFrame([("inserted",), ("changed",), ("unchanged",), ("untouched",)], "outcome STRING")
    return F.broadcast(names).join(counts, "outcome", "left").select(
        "outcome", F.coalesce("ids", F.lit(0)).cast("long").alias("ids")
    )


def slice_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per scoring slice: posts, accepted posts, records accepted, last post and time."""
    per_post = checked_posts(read_table(spark, base, POSTS))
    return per_post.groupBy("slice_index").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("records"))), F.lit(0)).cast("long").alias("records"),
        F.max("post_id").alias("last_post_id"),
        F.max("received_at").alias("last_received"),
    )


def out_of_order_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts received earlier than some post that arrived before them."""
    posts = read_table(spark, base, POSTS).select("post_id", "received_at")
    return prior_max(posts, "post_id", "received_at").where(
        F.col("received_at") < F.col("prior_max")
    ).select("post_id", "received_at", "prior_max")


def orphan_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Stored assignments whose document is gone from the raw collection."""
    docs = read_table(spark, base, "product_docs").select("_id")
    return read_table(spark, base, ASSIGNMENTS).select("_id", "cluster").join(docs, "_id", "left_anti")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Stored products per cluster, old-model clusters included."""
    return read_table(spark, base, ASSIGNMENTS).groupBy("cluster").agg(F.count(F.lit(1)).alias("products"))


# ----- the same results stated as DuckDB SQL, used by the tests --------------------------

# Posts with their verdict: not an array, a bad record, or a conflict.
_POST_CHECKS = r"""
p AS (
  SELECT post_id, slice_index, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
  FROM prediction_posts),
e AS (SELECT post_id, unnest(json_extract(CASE WHEN is_array THEN body ELSE '[]' END, '$[*]')) AS el FROM p),
r AS (
  SELECT post_id,
         COALESCE(json_type(el) = 'OBJECT' AND json_type(el, '$._id') = 'VARCHAR'
                  AND json_type(el, '$.cluster') IN ('BIGINT', 'UBIGINT'), false) AS ok,
         json_extract_string(el, '$._id') AS _id,
         TRY_CAST(json_extract_string(el, '$.cluster') AS INTEGER) AS cluster
  FROM e),
bad AS (SELECT post_id FROM r GROUP BY post_id HAVING bool_or(NOT ok)),
conflict AS (SELECT DISTINCT post_id FROM r GROUP BY post_id, _id HAVING count(DISTINCT cluster) > 1),
verdict AS (
  SELECT p.*, CASE WHEN NOT is_array THEN 'not_array'
                   WHEN post_id IN (SELECT post_id FROM bad) THEN 'bad_record'
                   WHEN post_id IN (SELECT post_id FROM conflict) THEN 'conflict' END AS reason
  FROM p)
"""

REJECTED_POSTS_SQL = f"""
WITH {_POST_CHECKS}
SELECT post_id, reason FROM verdict WHERE reason IS NOT NULL
"""

DECODED_POSTS_SQL = f"""
WITH {_POST_CHECKS}
SELECT r.post_id, r._id, r.cluster FROM r
WHERE r.post_id IN (SELECT post_id FROM verdict WHERE reason IS NULL OR reason = 'conflict')
"""

RECEIVE_PREDICTIONS_SQL = f"""
WITH {_POST_CHECKS},
latest AS (
  SELECT _id, arg_max(cluster, post_id) AS cluster FROM r
  WHERE post_id IN (SELECT post_id FROM verdict WHERE reason IS NULL)
  GROUP BY _id)
SELECT COALESCE(l._id, a._id) AS _id, COALESCE(l.cluster, a.cluster) AS cluster
FROM cluster_assignments a FULL OUTER JOIN latest l ON a._id = l._id
"""

SLICE_PROGRESS_SQL = f"""
WITH {_POST_CHECKS}
SELECT slice_index, count(*) AS posts, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       COALESCE(sum(CASE WHEN reason IS NULL THEN json_array_length(body) END), 0) AS records,
       max(post_id) AS last_post_id, max(received_at) AS last_received
FROM verdict GROUP BY slice_index
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH {_POST_CHECKS},
latest AS (
  SELECT _id, arg_max(cluster, post_id) AS cluster FROM r
  WHERE post_id IN (SELECT post_id FROM verdict WHERE reason IS NULL)
  GROUP BY _id),
o AS (
  SELECT CASE WHEN a._id IS NULL THEN 'inserted' WHEN l._id IS NULL THEN 'untouched'
              WHEN a.cluster <> l.cluster THEN 'changed' ELSE 'unchanged' END AS outcome
  FROM cluster_assignments a FULL OUTER JOIN latest l ON a._id = l._id),
names AS (SELECT * FROM (VALUES ('inserted'), ('changed'), ('unchanged'), ('untouched')) t(outcome))
SELECT names.outcome, count(o.outcome) AS ids FROM names LEFT JOIN o ON names.outcome = o.outcome
GROUP BY names.outcome
"""

OUT_OF_ORDER_POSTS_SQL = r"""
WITH w AS (
  SELECT post_id, received_at,
         max(received_at) OVER (ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM prediction_posts)
SELECT post_id, received_at, prior_max FROM w WHERE received_at < prior_max
"""

CLUSTER_SIZES_SQL = """
SELECT cluster, count(*) AS products FROM cluster_assignments GROUP BY cluster
"""

ORPHAN_ASSIGNMENTS_SQL = """
SELECT a._id, a.cluster FROM cluster_assignments a
WHERE NOT EXISTS (SELECT 1 FROM product_docs d WHERE d._id = a._id)
"""

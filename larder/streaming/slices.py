"""Scoring the mart slice by slice into the cluster store, resumable after a stop.

The mart is stored partitioned by slice and the store is sliced by the same
hash of ``_id``, so mart slice ``i`` only ever touches store slice ``i``.
All slices are scored with the saved model in one distributed job (scoring is
a pure function of the row and the model); then the clusters are upserted
into their store slices, several in one write. Each slice is committed by a log row of its own, whose
tag names the slice and the run. A restarted run skips the tagged slices and resumes at the first
uncommitted one. A run with another mart or model has another name and scores
every slice again. Empty slices are skipped, never taken
as the end of the work; any error stops the run with that error.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.operators.slicing import N_SLICES
from larder.sources.stores import VersionedTable, upsert
from larder.workspace import finished


STORE_SCHEMA = "_id STRING, cluster INT"
#: Slices upserted in one write: what a stopped run does again at most.
TOGETHER = 10


def open_store(spark: SparkSession, folder: str, initial: DataFrame) -> VersionedTable:
    store = VersionedTable(spark, folder, key="_id", n_slices=N_SLICES)
    if "init" not in store.tags():
        store.commit(initial.select("_id", F.col("cluster").cast("int")), tag="init")
    return store


def _scored_slices(spark: SparkSession, mart_path: str, model: PipelineModel, scored_path: str) -> set[int]:
    """Score the whole stored mart once, written partitioned by slice; returns the non-empty slices.

    Scoring is one distributed job over all slices. A complete earlier output
    (its ``_SUCCESS`` marker present) is reused, so a restart does not rescore.
    """
    from larder.plans.models import score

    if not finished(spark, scored_path):
        mart = spark.read.parquet(mart_path)
        score(model, mart, ("_id", "slice")).hint("rebalance", "slice").write.mode("overwrite").partitionBy("slice").parquet(scored_path)
    try:
        return {r[0] for r in spark.read.parquet(scored_path).select(F.col("slice").cast("int")).distinct().collect()}
    except AnalysisException:  # an empty mart
        return set()


def score_slices(spark: SparkSession, mart_path: str, model: PipelineModel, store: VersionedTable,
                 run: str = "", stop_after: int | None = None, together: int = TOGETHER) -> VersionedTable:
    """Upsert every mart slice's clusters into ``store``, and commit each slice.

    ``run`` names this mart and model. Slices that the same run has committed
    are skipped, so a restarted run resumes at the first uncommitted slice.
    ``together`` slices are written at once and then committed by one append to
    the log. ``stop_after`` ends the run after that many slices, as a stop would.
    """
    scored_path = f"{store.root}_scored/{run or 'run'}"
    present = _scored_slices(spark, mart_path, model, scored_path)
    # Listed once; each group of slices below is a partition filter on it.
    scored = spark.read.parquet(scored_path) if present else None
    done = store.tags()
    tags = {i: f"slice:{i}:{run}" for i in range(N_SLICES)}
    waiting = [i for i in tags if tags[i] not in done][:stop_after]
    if empty := [tags[i] for i in waiting if i not in present]:
        store.mark(*empty)
    filled = [i for i in waiting if i in present]
    for start in range(0, len(filled), together):
        group = filled[start:start + together]
        changes = scored.where(F.col("slice").isin(group)).drop("slice")
        stored = store.read(group, schema=STORE_SCHEMA)
        store.commit(upsert(stored, changes, "_id"), slices=group, tags={i: tags[i] for i in group})
    return store

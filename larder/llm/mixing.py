"""Mix sources to target weights with Pareto order sampling.

Every source gets a target number of words. Its documents are taken as whole
copies as often as the target covers the source, and the rest of the target is
filled by sampling: documents are ranked by random odds divided by the odds of
their inclusion probability, and the first ones are taken until the target is
met. Random numbers come from the documents' ids, so a rerun takes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.workspace import staged

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Times that the mix takes any source or document at most.
MAX_COPIES = 2
SEED = 42
#: Parts of a source's ranking whose words are added up; only the part with the
#: cut is looked at document by document.
RANK_PARTS = 1 << 14

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """Add each source's target words.

    Targets follow the weights but for sources that this would take more than
    `max_copies` times: those stop there, and the others share what is left.
    That is one water level for all: the highest that any number of stopped
    sources, in the order in which they stop, leaves for the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("stop", F.col("source_size") * float(max_copies))
    stopped = F.coalesce(F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - stopped) / others
    levelled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least("stop", F.greatest(F.col("level") * F.col("weight"), F.lit(0.0)))
    return levelled.withColumn("target", target).drop("weight", "stop", "level")


def _copies(max_copies: int) -> tuple[Column, Column]:
    """Certain whole copies of a document, and its rank for one more (null: none)."""
    expected = F.least(F.lit(float(max_copies)), F.col("ratio") * F.col("preference"))
    chance = expected - F.floor(expected)
    uniform = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform)
    rank = F.when(chance > 0, F.struct((odds * (1 - chance) / chance).alias("odds"), F.col("id")))
    return F.floor(expected), rank


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    preference: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the documents as a struct `doc`, with size (words), source_size,
    target (both of the source) and copies. Within a source, `preference` (above
    0) makes documents likelier in proportion; all are equal by default. Null
    texts have no words; a null source is a source, last in order. Documents
    are told apart by id and text together, so ids may be missing or repeat; rows equal
    in both are taken alike. A source's taken words miss its target by less than one
    document's size, unless preferences leave too few documents below
    `max_copies`. An empty table gives an empty mix.
    """
    rows = docs.select(
        F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"),
        F.xxhash64(doc_id, text).alias("id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("liking"),
    )
    sizes = staged(rows.drop("doc"), "mix")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    mean = F.when(F.col("liked") > 0, F.col("liked") / F.col("source_size")).otherwise(1.0)
    targets = staged(
        source_targets(totals, weights, share, max_copies).select(
            F.col("source").alias("name"), "source_size", "target", ratio.alias("ratio"), mean.alias("mean")
        ),
        "mix",
    )
    whole, rank = _copies(max_copies)

    def placed(table: DataFrame, sources: DataFrame) -> DataFrame:
        joined = table.join(sources, F.col("source").eqNullSafe(F.col("name")), "left")
        return joined.withColumn("preference", F.col("liking") / F.col("mean")).withColumns({"whole": whole, "rank": rank})

    # Odds from 0 to infinity as parts from 0 to RANK_PARTS.
    odds = F.col("rank.odds")
    ranked = placed(sizes, targets).withColumn("part", F.floor(odds / (1 + odds) * RANK_PARTS))
    parts = ranked.groupBy("name", "part").agg(
        F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("sure"), F.sum("size").alias("words")
    )
    source_rows = Window.partitionBy("name")
    so_far = source_rows.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("target") - F.sum("sure").over(source_rows)
    reach = F.sum(F.when(F.col("part").isNotNull(), F.col("words"))).over(so_far)
    cuts = (
        parts.withColumns({"room": room, "reach": reach})
        .where("part is not null and reach - words < room")
        .groupBy("name")
        .agg(F.max_by(F.struct("part", (F.col("room") - F.col("reach") + F.col("words")).alias("left")), "part").alias("cut"))
    )
    cuts = staged(cuts.select(F.col("name").alias("cut_name"), "cut.*").withColumnRenamed("part", "cut_part"), "mix")
    within = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_name")) & (F.col("part") == F.col("cut_part")))
        .withColumn("reach", F.sum("size").over(within))
        .withColumn("taken", F.col("reach") - F.col("size") / 2 <= F.col("left"))
        .groupBy("cut_name", "cut_part")
        .agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("last"))
    )
    limits = staged(targets.join(last, F.col("name").eqNullSafe(F.col("cut_name")), "left").drop("cut_name"), "mix")
    before = F.floor(odds / (1 + odds) * RANK_PARTS) < F.col("cut_part")
    more = F.coalesce(before | F.coalesce(F.col("rank") <= F.col("last"), F.lit(False)), F.lit(False))
    return placed(rows, limits).select(
        "doc", "size", "source_size", "target", (F.col("whole") + more.cast("int")).alias("copies")
    )


def mixed_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The mix itself: each document as many times as taken, numbered by `copy` from 1.

    An input column of that name gives way.
    """
    taken = mix(docs, **columns).where("copies > 0")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"]
    return taken.select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def mix_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )

"""Prediction posts: JSON arrays of ``{"_id", "cluster"}`` records.

A post is valid when its body is a JSON array whose every element is an
object with ``_id`` a non-null JSON string and ``cluster`` a JSON integer
(a string such as ``"3"``, a fraction, null or an absent cluster is bad).
Extra fields are ignored. A valid post that names one ``_id`` with two
different clusters is a conflict; equal repeats are fine.

Each body is parsed once into VARIANT values, and the verdict of a post is computed
inside its own row with array functions: no shuffle and no grouping by post
is needed. Records are exploded only where they are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.variants import starts_with

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
RECORD_SCHEMA = "_id STRING, cluster INT"


def _record(e: Column) -> Column:
    """Typed view of one array element with its checks."""
    id_v = F.try_variant_get(e, "$._id", "variant")
    cl_v = F.try_variant_get(e, "$.cluster", "variant")
    cluster = F.try_variant_get(cl_v, "$", "int")
    ok = (
        F.schema_of_variant(e).startswith("OBJECT")
        & (F.schema_of_variant(id_v) == "STRING")
        & F.schema_of_variant(cl_v).isin(*INTEGER_KINDS)
        & cluster.isNotNull()
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.try_variant_get(id_v, "$", "string").alias("_id"),
        cluster.alias("cluster"),
    )


def with_verdicts(posts: DataFrame) -> DataFrame:
    """Posts plus ``_records`` (checked elements), ``records`` (count) and ``reason``.

    ``reason`` is null for a valid post, else the first of ``not_array``,
    ``bad_record`` and ``conflict`` that applies.
    """
    # Read as the only element of an array, since a parser that reads a value
    # alone ignores what follows it. explode keeps filters on the result from
    # repeating the parse below it.
    alone = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    is_array = starts_with(F.col("body"), "[")
    out = posts.select("*", F.explode(F.array(F.when(is_array, F.try_parse_json(alone)))).alias("_whole"))
    whole = F.col("_whole")
    elements = F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "array<variant>"))
    # VARIANT can't hold an object that repeats a key, at any depth. Such posts are read as
    # texts first, and of each object only the two fields that count.
    texts = F.when(is_array & whole.isNull(), F.from_json(alone, "array<array<string>>"))
    record = lambda text: F.when(text.startswith("{"), F.to_variant_object(F.from_json(text, "_id variant, cluster variant")))
    objects = F.when(F.size(texts) == 1, F.transform(texts[0], record))
    out = out.select("*", F.explode(F.array(F.transform(F.coalesce(elements, objects), _record))).alias("_records")).drop("_whole")
    recs = F.col("_records")
    ids = F.size(F.array_distinct(F.transform(recs, lambda r: r["_id"])))
    pairs = F.size(F.array_distinct(F.transform(recs, lambda r: F.struct(r["_id"], r["cluster"]))))
    reason = (
        F.when(recs.isNull(), F.lit("not_array"))
        .when(~F.forall(recs, lambda r: r["ok"]), F.lit("bad_record"))
        .when(pairs > ids, F.lit("conflict"))
    )
    return out.withColumn("records", F.size(recs)).withColumn("reason", reason)


def records_of(checked: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per element of the checked posts: ``keep`` columns, ``_id``, ``cluster``."""
    return checked.select(*keep, F.inline(F.col("_records"))).select(*keep, "_id", "cluster")

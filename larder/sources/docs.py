"""The raw document collection: one JSON object per product.

A document body parses when it is one JSON object, with or without JSON white
space around it. Nutrient fields may hold JSON numbers or strings; a JSON null
counts as absent. Each body is parsed once into a map from field names to
VARIANT values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.numbers import nan_text, reads_as_number
from larder.functions.variants import from_text, is_number, is_text, last_values, number_of, starts_with, text_of


def with_object(df: DataFrame, body: str = "body", name: str = "doc") -> DataFrame:
    """Add the parsed fields of ``body``, null when it is not one JSON object.

    The body is read as the only element of an array, since a parser that reads
    an object alone ignores what follows it. ``explode`` keeps filters on the
    result from repeating the parse below it.
    """
    alone = F.concat(F.lit("["), F.col(body), F.lit("]"))
    # VARIANT values can't hold an object that repeats a key; text can.
    texts = F.transform(F.from_json(alone, "array<map<string,string>>"), lambda fields: F.transform_values(last_values(fields), lambda _, v: from_text(v)))
    parsed = F.when(starts_with(F.col(body), "{"), F.coalesce(F.from_json(alone, "array<map<string,variant>>"), texts))
    rows = df.select("*", F.explode(F.array(parsed)).alias("_objects"))
    fields = F.when(F.size("_objects") == 1, last_values(F.col("_objects")[0]))
    return rows.select(*[f"`{c}`" for c in df.columns], F.explode(F.array(fields)).alias(name))


def parse_product_docs(docs: DataFrame, keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Documents whose body is a JSON object, with the parsed ``doc`` column."""
    return with_object(docs.select(*keep, "body")).where(F.col("doc").isNotNull()).select(*keep, "doc")


def nutrient_values(features: list[str]) -> Column:
    """One double per feature in order, from ``doc``; null where there is no number.

    A document's own fields are read as numbers once, then dealt out: it has far
    fewer of them than there are features.
    """
    numbers = F.transform_values(F.map_filter("doc", lambda name, _: name.isin(features)), lambda _, value: number_of(value))
    in_order = lambda found: F.transform(F.lit(features), lambda name: F.try_element_at(found, name))
    return F.transform(F.array(numbers), in_order)[0]


def nutrient_frame(parsed: DataFrame, features: list[str], key: str = "_id") -> DataFrame:
    """Key plus one double column per feature, read from the parsed documents."""
    values = parsed.select(key, F.explode(F.array(nutrient_values(features))).alias("_values"))
    return values.select(key, *[F.col("_values")[i].alias(f) for i, f in enumerate(features)])


def field_problems(parsed: DataFrame, features: list[str], key: str = "_id") -> DataFrame:
    """(key, field) pairs whose value is present but neither a number nor number text."""
    value = F.col("value")
    fine = is_number(value) | (is_text(value) & (reads_as_number(text_of(value)) | nan_text(text_of(value))))
    fields = F.transform(F.lit(features), lambda name: F.struct(name.alias("field"), F.try_element_at("doc", name).alias("value")))
    return parsed.select(key, F.inline(fields)).where((F.schema_of_variant(value) != "VOID") & ~fine).select(key, "field")


#: Sources whose documents may hold a field as a number here and as text there.
MIXED_FORMATS = ("json", "mongodb")


def read_collection(spark: SparkSession, fmt: str, fields: list[str], path: str | None = None, **options: str) -> DataFrame:
    """``_id`` and some fields of a document collection, through any Spark data source.

    ``fmt`` is ``parquet``, ``orc`` or ``json`` for files, or a connector's format name
    (such as ``mongodb``) with its options; connection settings come from the
    caller, never from code. From MIXED_FORMATS every field is read as text, so
    no value is lost to a type inferred from others, and nothing is inferred. A
    field that the source lacks is null.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt in MIXED_FORMATS:
        reader = reader.schema(StructType([StructField(name, StringType()) for name in ("_id", *fields)]))
    df = reader.load(path) if path is not None else reader.load()
    if "_id" not in df.columns:
        raise ValueError("a document collection needs an _id column")
    present = set(df.columns)
    return df.select("_id", *[(F.col(f"`{f}`") if f in present else F.lit(None).cast("double")).alias(f) for f in fields])

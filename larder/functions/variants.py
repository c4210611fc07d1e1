"""Values of parsed JSON.

Objects are maps from field names to VARIANT values. A field that an object
repeats has its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.numbers import reads_as_number


def starts_with(body: Column, sign: str) -> Column:
    """True when ``sign`` is the first character after JSON white space."""
    return body.rlike(rf"^[ \t\n\r]*\{sign}")


def last_values(fields: Column) -> Column:
    """The map ``fields`` without earlier values of repeated keys."""
    entries = F.map_entries(fields)
    repeated_later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])
    unique = F.map_from_entries(F.filter(entries, lambda e, i: ~repeated_later(e, i)))
    return F.when(F.size(F.array_distinct(F.map_keys(fields))) < F.size(fields), unique).otherwise(fields)


def from_text(value: Column) -> Column:
    """The VARIANT of a JSON value that was read as text, without its quotes.

    A text that reads as a number becomes one. An object or array that VARIANT
    can't hold becomes an empty one: its kind is kept, its content is not.
    """
    bare = value.rlike(r"(?s)^(-?[0-9.]+([eE][+-]?[0-9]+)?|true|false|[\[{].*)$")
    empty = F.when(value.startswith("{"), F.parse_json(F.lit("{}"))).when(value.startswith("["), F.parse_json(F.lit("[]")))
    read = F.coalesce(F.when(bare, F.try_parse_json(value)), empty, value.cast("variant"))
    return F.when(value.isNull(), F.parse_json(F.lit("null"))).otherwise(read)


def is_number(value: Column) -> Column:
    """True for a JSON number, whatever its size."""
    kind = F.schema_of_variant(value)
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def text_of(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def number_of(value: Column) -> Column:
    """A JSON number, or a JSON string that reads as a decimal number; else null."""
    text = F.when(is_text(value), text_of(value))
    return F.when(is_number(value), F.try_variant_get(value, "$", "double")).when(reads_as_number(text), text.try_cast("double"))

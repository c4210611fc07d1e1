"""JSON records: one JSON object per row, stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json_lines(spark: SparkSession, records: DataFrame, folder: str, key: str = "_id") -> DataFrame:
    """Write each row of ``records`` as one JSON object line and read the lines back.

    Returns ``(key, json)``: the key taken from each written object and the
    object's text exactly as written.
    """
    path = f"{folder}/records"
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("json"))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines records with an explicit schema.

    Inference is avoided on purpose: it drops fields that are null everywhere,
    orders columns alphabetically and reads ``NaN`` written as text as a string.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def parse_json_column(df: DataFrame, column: str, schema: str, strict: bool = False) -> DataFrame:
    """Replace a JSON text column by its parsed struct; ``strict`` fails on a malformed record."""
    options = {"mode": "FAILFAST"} if strict else {}
    return df.withColumn(column, F.from_json(F.col(column), schema, options))

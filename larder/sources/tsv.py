"""Tab-separated text with a header line.

Reading tolerates ragged rows the way Spark's CSV reader does in PERMISSIVE
mode: a short row is padded with nulls and the fields of a long row beyond the
schema are dropped. Quoting is off, because exports replace tabs and line
breaks inside values by spaces instead of quoting them. Empty fields read as
null. Passing an explicit schema keeps code-like text such as barcodes with
leading zeros as text; schema inference turns ``0012`` into ``12``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _reader(spark: SparkSession):
    return (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated text with a header using an explicit schema."""
    return _reader(spark).schema(schema).csv(path)


def parse_tsv_lines(lines: DataFrame, schema: StructType, value: str = "value") -> DataFrame:
    """Lines of text as rows: adds ``row``, a struct of the schema's columns.

    Header lines and lines of white space only are left out. Double quotes
    around a field are removed, and may hold tabs. A value that does not read as
    its column's type is null, as are empty and missing fields.
    """
    header = "\t".join(schema.names)
    data = lines.where((F.col(value) != header) & F.col(value).rlike(r"\S"))
    fields = F.from_csv(value, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), {"sep": "\t", "mode": "PERMISSIVE"})
    return data.select("*", F.explode(F.array(fields)).alias("row"))


def infer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated text with a header, inferring column types from the data."""
    return _reader(spark).option("inferSchema", "true").csv(path)


def tsv_text(df: DataFrame) -> DataFrame:
    """Every column as text: timestamps in a fixed format, tabs and line breaks as spaces."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        text = F.date_format(c, TIMESTAMP_FORMAT) if isinstance(f.dataType, TimestampType) else c.cast("string")
        # Numbers and times never hold a tab or a line break; there are many of them.
        plain = isinstance(f.dataType, (NumericType, TimestampType))
        cols.append((text if plain else F.regexp_replace(text, "[\\t\\r\\n]", " ")).alias(f.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text, a header line at the top of each file, nulls empty."""
    (
        tsv_text(df)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    )

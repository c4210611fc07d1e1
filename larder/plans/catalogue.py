"""Jobs over the raw catalogue export: ingest, keys, versions and text.

Each function takes ``(spark, base)`` and returns a DataFrame. Jobs that
write put their tables under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.profiling import preview_rows
from larder.operators.text import explode_words, top_words, word_count
from larder.operators.versions import apart_by_code, duplicate_codes, invalid_codes, key_status, latest_versions, value_changes
from larder.sources.stores import VersionedTable
from larder.sources.tables import EXPORT, LINES, nutrient_columns, read_table, table_path
from larder.sources.text import read_lines
from larder.sources.tsv import parse_tsv_lines
from larder.workspace import checkpoint_root, run_folder, staged, temporary_tables


def raw_products(spark: SparkSession, base: str) -> VersionedTable:
    """The raw product table of the catalogue under ``base``; one table, whatever is loaded into it."""
    name = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:20]
    return VersionedTable(spark, f"{checkpoint_root(spark)}/larder/raw_products/{name}")


def ingest(spark: SparkSession, rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace ``table`` with every row of an export, read from any format.

    Rows are written unchanged; nothing is deduplicated. ``rows_read`` is
    counted while writing (``observe``), and ``rows_written`` by reading the
    committed table back.
    """
    seen = Observation("ingest")
    table.commit(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    read = seen.get["rows"]
    written = table.read().count()
    return spark.createDataFrame([(read, written)], "rows_read BIGINT, rows_written BIGINT")


def ingest_export(spark: SparkSession, base: str) -> DataFrame:
    """Load the export into the raw product table and report rows read and written."""
    source = table_path(base, EXPORT)
    schema = spark.read.parquet(source).schema
    return ingest(spark, spark.read.schema(schema).parquet(source), raw_products(spark, base))


def load_tsv_export(spark: SparkSession, base: str) -> DataFrame:
    """Load a delivery of tab-separated lines into the raw product table, replacing it.

    Returns one row per data line: some of its columns, and how many of all
    columns have a value. The number of rows read is kept beside the table.
    """
    schema = read_table(spark, base, EXPORT).schema
    parsed = staged(parse_tsv_lines(read_table(spark, base, "export_lines").select("line_id", "value"), schema).drop("value"), "tsv")
    table = raw_products(spark, base)
    report = ingest(spark, parsed.select("row.*"), table)
    report.write.mode("append").parquet(f"{table.root}_loads")
    filled = F.aggregate(F.array(*[F.col(f"row.`{c}`").isNotNull().cast("int") for c in schema.names]), F.lit(0), lambda n, x: n + x)
    shown = ("code", "product_name", "last_modified_t", "energy_kcal_100g", "carbohydrates_total_100g")
    return parsed.select("line_id", *[f"row.{c}" for c in shown], filled.alias("values_read"))


def preview_export(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A few rows of the export, in full."""
    return preview_rows(read_table(spark, base, EXPORT), n)


def export_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each product code, with the number of rows the code has.

    The full latest row of every code is written to a table; the summary
    columns are returned.
    """
    export = read_table(spark, base, EXPORT)
    latest = latest_versions(export, with_count=True)
    path = f"{run_folder(spark, 'latest_versions')}/table"
    latest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("code", "last_modified_datetime", "rev", "product_name", "versions")


def nutrient_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every nutrient value that changed between two versions of a product, as stored."""
    export = read_table(spark, base, EXPORT)
    return value_changes(export, nutrient_columns(export))


def duplicate_code_report(spark: SparkSession, base: str) -> DataFrame:
    """Codes with more than one export row."""
    return duplicate_codes(read_table(spark, base, EXPORT))


def invalid_codes_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Export rows whose code is missing or not all digits; written in full to a quarantine table."""
    bad = invalid_codes(read_table(spark, base, EXPORT))
    path = f"{run_folder(spark, 'code_quarantine')}/table"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("code", "last_modified_t", "reason")


def assign_product_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every export row with its key status; keyed rows and rejects go to their own tables."""
    folder = run_folder(spark, "product_keys")
    with temporary_tables(spark):
        # Most codes occur once. Their rows go to the raw table directly; only the others are shuffled.
        alone, others = apart_by_code(read_table(spark, base, EXPORT))
        alone.withColumn("status", F.lit("keyed")).write.parquet(f"{folder}/table=raw")
        status = key_status(others)
        table = F.when(F.col("status") == "keyed", "raw").otherwise("rejects")
        status.withColumn("table", table).write.mode("append").partitionBy("table").parquet(folder)
    shown = status.select("code", "last_modified_t", "status")
    return spark.read.schema(shown.schema).parquet(folder).select(*shown.columns)


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in the text lines."""
    return word_count(read_table(spark, base, LINES).select("value"), "value")


def word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in each text file, for files in folders named ``file_name=<name>``."""
    lines = read_lines(spark, folder)
    return lines.select("file_name", explode_words(F.col("value")).alias("word")).groupBy("file_name", "word").agg(F.count("*").alias("count"))


def word_count_top20(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most frequent words of the text lines."""
    return top_words(word_counts(spark, base), 20)


# ----- the same results stated as DuckDB SQL, used by the tests --------------------------

# Runs of ASCII white space split words; empty edge pieces are kept.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f\v]+')) AS word
      FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_TOP20_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f\v]+')) AS word
            FROM text_lines WHERE value IS NOT NULL)
      GROUP BY word)
ORDER BY count DESC, word ASC
LIMIT 20
"""

DUPLICATE_CODE_REPORT_SQL = r"""
WITH c AS (
  SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_t, last_modified_datetime
  FROM product_export)
SELECT code, count(*) AS rows, count(DISTINCT last_modified_t) AS versions,
       min(last_modified_datetime) AS first_modified, max(last_modified_datetime) AS last_modified
FROM c WHERE code IS NOT NULL AND code <> ''
GROUP BY code HAVING count(*) > 1
"""

INVALID_CODES_SQL = r"""
SELECT code, last_modified_t,
       CASE WHEN code IS NULL THEN 'null'
            WHEN regexp_replace(code, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
            ELSE 'not_digits' END AS reason
FROM product_export
WHERE code IS NULL OR NOT regexp_full_match(regexp_replace(code, '^\s+|\s+$', '', 'g'), '[0-9]+')
"""

PRODUCT_KEYS_SQL = r"""
WITH c AS (SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_t FROM product_export),
n AS (SELECT code, count(*) AS n FROM c WHERE code <> '' GROUP BY code)
SELECT c.code, c.last_modified_t,
       CASE WHEN c.code IS NULL OR c.code = '' THEN 'missing'
            WHEN n.n = 1 THEN 'keyed' ELSE 'duplicate' END AS status
FROM c LEFT JOIN n ON c.code = n.code
"""

LATEST_VERSIONS_SQL = r"""
WITH c AS (
  SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, last_modified_datetime, rev, product_name
  FROM product_export),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_datetime DESC,
                                rev DESC NULLS LAST, product_name DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY code) AS versions
  FROM c WHERE code <> '')
SELECT code, last_modified_datetime, rev, product_name, versions FROM r WHERE rn = 1
"""

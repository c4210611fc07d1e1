"""The cleaned tables every other job starts from.

Two cleaners share one implementation (:mod:`larder.operators.cleaning`):

* the **training cleaner** reads the catalogue export, keeps the 121 nutrient
  columns (those ending in ``_100g``, which start at position 88) and cleans
  them without a key, since every column of the training table is a feature;
* the **mart cleaner** reads the raw document collection, keeps ``_id`` and
  the model's features, and cleans them the same way.

Both read text cells as numbers, drop rows with no readable nutrient (null or
NaN everywhere), fill zeros, take medians over the filled rows and replace
out-of-range values with them. Each computes its own medians, so training and
scoring can use different ones (see ``training_scoring_median_drift``).

``export_mart`` applies the mart cleaner to the latest version of each export
product, keyed by barcode.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.operators.cleaning import (
    MART_ACCURACY,
    Cleaned,
    cast_double,
    clean,
    drop_all_missing,
    prepare,
    q,
    replace_outliers,
    select_features,
    select_from_position,
)
from larder.operators.quantiles import column_medians
from larder.operators.slicing import materialize_slices
from larder.operators.versions import latest_versions
from larder.sources.retention import RetainedVersions
from larder.sources.docs import nutrient_frame, parse_product_docs, read_collection
from larder.sources.tables import DOCS, EXPORT, feature_names, nutrient_columns, read_table, table_path
from larder.workspace import checkpoint_root, finished, run_folder, staged, temporary_tables


#: Part of every stored table's key. Raise it when a cleaning rule changes, so
#: that tables cleaned by the old rule are not used again.
RULES = 2
#: Import times up to which the earlier versions of a growing mart reach.
VERSION_DATES = (datetime(2026, 4, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc))
#: Position of the export's first nutrient column; the others follow it.
FIRST_NUTRIENT = 88


def export_nutrients(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """The export and its nutrient columns, in export order."""
    export = read_table(spark, base, EXPORT)
    return export, nutrient_columns(export)


def _stage(job: str):
    return lambda df: staged(df, job)


def export_cleaned(spark: SparkSession, base: str, exact: bool = True) -> Cleaned:
    """The export's nutrients cleaned without a key: filled rows, medians, repaired rows.

    Materialised once per input fingerprint, like the mart.
    """
    export, cols = export_nutrients(spark, base)
    key = "export-" + fingerprint(spark, [table_path(base, EXPORT)], f"{exact}|{','.join(cols)}")
    return _materialised(spark, key, cols, lambda: prepare(export, cols), exact)


def export_filled(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Export rows with at least one readable nutrient, zeros filled in."""
    cleaned = export_cleaned(spark, base)
    return cleaned.filled, cleaned.features


def export_kept(spark: SparkSession, base: str) -> DataFrame:
    """Export rows that carry at least one readable nutrient (nutrients only)."""
    export, cols = export_nutrients(spark, base)
    typed = cast_double(select_features(export, cols), cols)
    return drop_all_missing(typed, cols)


def clean_training(spark: SparkSession, base: str, exact: bool = True, accuracy: int | None = None) -> Cleaned:
    """The training table: the export's nutrients, cleaned, without a key."""
    if accuracy is None:
        return export_cleaned(spark, base, exact=exact)
    export, cols = export_nutrients(spark, base)
    return clean(export, cols, exact=exact, accuracy=accuracy, stage=_stage("training_filled"))


def docs_before(spark: SparkSession, base: str, before: datetime | None = None) -> DataFrame:
    """The raw documents, or only those imported before a point in time."""
    docs = read_table(spark, base, DOCS)
    return docs if before is None else docs.where(F.col("imported_at") < F.lit(before))


def parsed_docs(spark: SparkSession, base: str, before: datetime | None = None) -> DataFrame:
    return parse_product_docs(docs_before(spark, base, before))


def mart_input(spark: SparkSession, base: str, features: list[str], before: datetime | None = None) -> DataFrame:
    """``_id`` and every feature as a double, for documents that parse."""
    return nutrient_frame(parsed_docs(spark, base, before), features)


def mart_filled(spark: SparkSession, base: str, features: list[str]) -> DataFrame:
    """Mart rows with at least one readable nutrient, zeros filled in."""
    return prepare(mart_input(spark, base, features), features, keep=("_id",))


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A digest of the files under ``paths`` (name, size, modification time).

    Lists the files as rows, without reading them, and folds them into one row
    in the executors (a sum of per-file hashes, which does not depend on order),
    so the driver receives two numbers however many files there are.
    """
    h = hashlib.sha1(f"{RULES}|{extra}".encode())
    for p in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        row = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("s"),
        ).first()
        h.update(f"{p}|{row['n']}|{row['s']}".encode())
    return h.hexdigest()[:20]


def _materialised(spark: SparkSession, key: str, features: list[str], build, exact: bool) -> Cleaned:
    """Filled table and medians kept under ``marts/<key>``, built by ``build()`` when absent or unfinished."""
    folder = f"{checkpoint_root(spark)}/larder/marts/{key}"
    try:
        stored = spark.read.schema("column_name STRING, median DOUBLE").parquet(f"{folder}/medians").collect()
    except AnalysisException:
        stored = []
    found = {r["column_name"]: r["median"] for r in stored}
    # The medians are written last, in one file: a row for each feature marks a complete table.
    if sorted(found) == sorted(features):
        filled = spark.read.parquet(f"{folder}/filled")
    else:
        build().write.mode("overwrite").parquet(f"{folder}/filled")
        filled = spark.read.parquet(f"{folder}/filled")
        found = column_medians(filled, features, exact=exact, accuracy=None if exact else MART_ACCURACY)
        spark.createDataFrame(
            [(f, found.get(f)) for f in features], "column_name STRING, median DOUBLE"
        ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/medians")
    return Cleaned(filled=filled, medians=found, repaired=replace_outliers(filled, found), features=features, folder=folder)


def clean_mart(
    spark: SparkSession, base: str, exact: bool = True, features: list[str] | None = None,
    medians: dict | None = None, before: datetime | None = None,
) -> Cleaned:
    """The clean mart: ``_id`` plus the model's features, with no nulls.

    Exact medians by default; ``exact=False`` uses the approximate median at
    the mart's accuracy setting (1000). The filled table and its medians are
    materialised once under the checkpoint folder, keyed by a fingerprint of
    the input files, and reused by every later job on the same inputs. With
    ``before``, only documents imported before that time count.
    """
    features = features or feature_names(spark, base)
    if medians is not None:
        raw = mart_input(spark, base, features, before)
        return clean(raw, features, keep=("_id",), medians=medians, stage=_stage("mart_filled"))
    key = "mart-" + fingerprint(spark, [table_path(base, DOCS)], f"{exact}|{before}|{','.join(features)}")
    return _materialised(
        spark, key, features, lambda: prepare(mart_input(spark, base, features, before), features, keep=("_id",)), exact
    )


def mart_slices(spark: SparkSession, cleaned: Cleaned) -> str:
    """The folder of a stored clean mart in slices by ``_id``, written when absent or unfinished."""
    path = f"{cleaned.folder}/slices"
    if not finished(spark, path):
        materialize_slices(cleaned.repaired, path)
    return path


def export_mart(spark: SparkSession, base: str, exact: bool = True) -> Cleaned:
    """The latest version of each export product, cleaned like the mart, keyed by ``code``."""
    features = feature_names(spark, base)
    export = read_table(spark, base, EXPORT)
    narrow = export.select("code", "last_modified_datetime", "rev", "product_name", *[f"`{f}`" for f in features])
    latest = latest_versions(narrow)
    return clean(latest, features, keep=("code",), exact=exact,
                 accuracy=None if exact else MART_ACCURACY, stage=_stage("export_mart_filled"))


def clean_mart_rows(spark: SparkSession, base: str) -> DataFrame:
    """The clean mart with exact medians: ``_id`` plus the model's features."""
    return clean_mart(spark, base, exact=True).repaired


def clean_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned training table: the export's nutrients, no key."""
    return clean_training(spark, base, exact=True).repaired


def fill_missing_zero(spark: SparkSession, base: str) -> DataFrame:
    """Export rows with a readable nutrient, nutrients only, null and NaN filled with 0."""
    return export_filled(spark, base)[0]


def _nutrient_array(df: DataFrame, cols: list[str], missing=None) -> DataFrame:
    return df.select(F.array(*[F.nanvl(q(c), F.lit(missing).cast("double")) for c in cols]).alias("nutrients"))


def drop_empty_products(spark: SparkSession, base: str) -> DataFrame:
    """The nutrients of export rows that have any, as one array in table order."""
    export = select_from_position(read_table(spark, base, EXPORT), FIRST_NUTRIENT)
    return _nutrient_array(drop_all_missing(cast_double(export, export.columns), export.columns), export.columns)


def replace_outliers_median(spark: SparkSession, base: str) -> DataFrame:
    """The same rows with missing values 0 and values outside 0 to 1000 replaced by their column's median."""
    cleaned = export_cleaned(spark, base)
    return _nutrient_array(cleaned.repaired, cleaned.features)


def export_to_mart(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of each export product, cleaned like the mart, keyed by ``code``."""
    return export_mart(spark, base, exact=True).repaired


def mart_from_collection(
    spark: SparkSession, features: list[str], fmt: str, path: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Build and store the clean mart of a document collection that any Spark source holds.

    ``fmt``, ``path`` and ``options`` go to the source (see ``read_collection``).
    Returns the stored products, each with its features as one ordered array.
    """
    docs = read_collection(spark, fmt, features, path, **(options or {}))
    folder = f"{run_folder(spark, 'collection_mart')}/slices"
    with temporary_tables(spark):
        cleaned = clean(docs, features, keep=("_id",), exact=True, stage=_stage("collection"))
        materialize_slices(cleaned.repaired, folder)
    stored = spark.read.schema(cleaned.repaired.schema).parquet(folder)
    return stored.select("_id", F.array(*[q(f) for f in features]).alias("nutrients"))


def build_version(versions: RetainedVersions, mart: DataFrame, features: list[str]) -> int:
    """Clean a mart's input with medians of its own and store it in slices as the next version."""
    with temporary_tables(versions.spark):
        cleaned = clean(mart, features, keep=("_id",), exact=True, stage=_stage("mart_version"))
        return versions.add(lambda path: materialize_slices(cleaned.repaired, path))


def version_totals(versions: RetainedVersions, column: str) -> list[tuple[int, int, float]]:
    """(version, rows, sum of a column) of each version in storage, as read from there."""
    totals = []
    for version in versions.stored():
        rows = versions.spark.read.schema(f"`{column}` DOUBLE").parquet(versions.path(version))
        totals.append((version, *rows.agg(F.count("*"), F.coalesce(F.sum(q(column)), F.lit(0.0))).first()))
    return totals


def mart_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Which marts are stored while the collection grows and two readers come and go.

    The mart is built from the documents before each of VERSION_DATES, then
    from all. The first reader keeps the first mart until all are built; the second
    leaves the second mart before the third is built. One row per moment
    (after each build, and after the first reader left) and stored version.
    """
    features = feature_names(spark, base)
    versions = RetainedVersions(spark, "mart_versions")
    seen = []

    def build(before: datetime | None) -> int:
        return build_version(versions, mart_input(spark, base, features, before), features)

    def look(moment: int) -> None:
        seen.extend((moment, *total) for total in version_totals(versions, "energy_100g"))

    first, second = VERSION_DATES
    with versions.reading(build(first)):
        look(1)
        with versions.reading(build(second)):
            look(2)
        build(None)
        look(3)
    look(4)
    return spark.createDataFrame(seen, "moment INT, version INT, products BIGINT, energy_total DOUBLE")


# ----- the same results stated as DuckDB SQL, used by the tests --------------------------

# Mart cells in long form (_id, column_name, position, v): documents that are
# JSON objects, each feature read as a double (numbers as is, number text
# parsed, NaN text as NaN, anything else null), rows with no readable value
# dropped, null and NaN filled with 0.
MART_FILLED_LONG_SQL = r"""
d AS (SELECT _id, CASE WHEN json_valid(body) THEN body END AS body FROM product_docs),
obj AS (SELECT _id, body FROM d WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'),
cells AS (
  SELECT obj._id, fc.column_name, fc.position,
         json_type(obj.body, '$."' || fc.column_name || '"') AS t,
         json_extract_string(obj.body, '$."' || fc.column_name || '"') AS s
  FROM obj CROSS JOIN feature_columns fc),
typed AS (
  SELECT _id, column_name, position,
         CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s AS DOUBLE)
              WHEN t = 'VARCHAR'
                   AND regexp_full_match(s, '\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*')
              THEN TRY_CAST(regexp_replace(s, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS d
  FROM cells),
kept AS (SELECT _id FROM typed GROUP BY _id HAVING count(*) FILTER (WHERE d IS NOT NULL AND NOT isnan(d)) > 0),
mf AS (
  SELECT t._id, t.column_name, t.position, CASE WHEN t.d IS NULL OR isnan(t.d) THEN 0.0 ELSE t.d END AS v
  FROM typed t SEMI JOIN kept k ON t._id = k._id),
mmed AS (SELECT column_name, percentile_disc(0.5) WITHIN GROUP (ORDER BY v) AS m FROM mf GROUP BY column_name),
mr AS (
  SELECT mf._id, mf.column_name, mf.position, CASE WHEN mf.v < 0 OR mf.v > 1000 THEN mmed.m ELSE mf.v END AS v
  FROM mf JOIN mmed ON mf.column_name = mmed.column_name)
"""

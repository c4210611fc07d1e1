"""Exploration of the catalogue export: shape, medians, statistics, fill rates.

Each function takes ``(spark, base)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.codes import trimmed_code
from larder.operators.cleaning import LOWER_BOUND, MART_ACCURACY, UPPER_BOUND
from larder.operators.profiling import describe, fill_rates, outlier_counts, unreadable_text_values
from larder.operators.quantiles import approx_quantiles, column_medians
from larder.operators.text import word_count
from larder.plans.marts import (
    MART_FILLED_LONG_SQL,
    clean_mart,
    export_cleaned,
    export_filled,
    export_kept,
    export_nutrients,
    parsed_docs,
)
from larder.sources.tables import DOCS, EXPORT, NUTRIENT_SUFFIX, feature_names, read_table


def _median_rows(spark: SparkSession, cols: list[str], medians: dict) -> DataFrame:
    return spark.createDataFrame(
        [(c, i, medians.get(c)) for i, c in enumerate(cols)],
        "column_name STRING, position BIGINT, median DOUBLE",
    )


def nutrient_medians_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact median of each export nutrient after the zero-fill, outliers still present."""
    cleaned = export_cleaned(spark, base)
    return _median_rows(spark, cleaned.features, cleaned.medians)


def nutrient_medians_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median of each export nutrient after the zero-fill (accuracy 1000)."""
    filled, cols = export_filled(spark, base)
    return _median_rows(spark, cols, column_medians(filled, cols, exact=False, accuracy=MART_ACCURACY))


def approx_nutrient_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of each export nutrient after the zero-fill."""
    filled, cols = export_filled(spark, base)
    qs = approx_quantiles(filled, cols, [0.25, 0.5, 0.75], accuracy=10000)
    return spark.createDataFrame(
        [(c, *qs[c]) for c in cols], "column_name STRING, q1 DOUBLE, q2 DOUBLE, q3 DOUBLE"
    )


def outlier_replacement_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per nutrient: exact median and how many values fall below 0 or above 1000."""
    cleaned = export_cleaned(spark, base)
    filled, cols, medians = cleaned.filled, cleaned.features, cleaned.medians
    med = _median_rows(spark, cols, medians).select("column_name", "median")
    counts = outlier_counts(filled, cols, LOWER_BOUND, UPPER_BOUND)
    return (
        counts.join(med, "column_name")
        .select("column_name", "median", "below", "above", (F.col("below") + F.col("above")).alias("replaced"))
    )


def describe_nutrients(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics per nutrient, after the zero-fill and after outlier repair."""
    cleaned = export_cleaned(spark, base)
    filled, cols, repaired = cleaned.filled, cleaned.features, cleaned.repaired
    parts = [
        describe(d, cols).select(F.lit(stage).alias("stage"), "column_name", "n", "mean", "stddev", "min", "max")
        for stage, d in (("filled", filled), ("repaired", repaired))
    ]
    return parts[0].unionByName(parts[1])


def nutrient_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    """How many cells of each export nutrient are present, numeric, NaN or unreadable."""
    export, cols = export_nutrients(spark, base)
    return fill_rates(export, cols)


def unparseable_text_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct text values of nutrient columns that do not read as numbers."""
    export, cols = export_nutrients(spark, base)
    return unreadable_text_values(export, cols)


def export_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns, nutrient columns and the first nutrient's position."""
    export = read_table(spark, base, EXPORT)
    names = export.columns
    positions = [i for i, c in enumerate(names) if c.endswith(NUTRIENT_SUFFIX)]
    first = positions[0] if positions else None
    return export.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(names)).cast("int").alias("columns"),
        F.lit(len(positions)).cast("int").alias("nutrient_columns"),
        F.lit(first).cast("int").alias("first_nutrient_position"),
    )


def approx_distinct_codes(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct trimmed codes (HyperLogLog++, 1% target error)."""
    code = trimmed_code(F.col("code"))
    return (
        read_table(spark, base, EXPORT)
        .select(code.alias("code"))
        .where(F.col("code") != "")
        .agg(F.approx_count_distinct("code", 0.01).alias("distinct_codes"), F.count(F.lit(1)).alias("rows"))
    )


def training_scoring_median_drift(spark: SparkSession, base: str) -> DataFrame:
    """Exact medians of the training cleaner next to those of the mart cleaner."""
    features = feature_names(spark, base)
    training = export_cleaned(spark, base)
    missing = [f for f in features if f not in training.features]
    if missing:
        raise ValueError(f"export lacks features {missing[:5]}")
    train = training.medians
    score = clean_mart(spark, base, exact=True, features=features).medians
    rows = []
    for f in features:
        a, b = train.get(f), score.get(f)
        rows.append((f, a, b, None if a is None or b is None else a != b))
    return spark.createDataFrame(
        rows, "column_name STRING, training_median DOUBLE, scoring_median DOUBLE, differs BOOLEAN"
    )


def _count(df: DataFrame, source: str, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), F.lit(stage).alias("stage"), "rows"
    )


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows read and kept by each cleaning stage, for the export and the documents."""
    features = feature_names(spark, base)
    parts = [
        _count(read_table(spark, base, EXPORT), "export", "read"),
        _count(export_kept(spark, base), "export", "kept"),
        _count(read_table(spark, base, DOCS), "docs", "read"),
        _count(parsed_docs(spark, base), "docs", "parsed"),
        _count(clean_mart(spark, base, exact=True, features=features).filled, "docs", "kept"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingredient_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies of the export's ingredient lists."""
    return word_count(read_table(spark, base, EXPORT).select("ingredients_text"), "ingredients_text")


# ----- the same results stated as DuckDB SQL, used by the tests --------------------------

# A cell reads as a number (or NaN) when its trimmed text is a decimal number
# (or NaN in any case); double cells are compared through their text form.
_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_NAN = r"\s*(?i:nan)\s*"
_NUMBER_OR_NAN = r"\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan))\s*"

INGREDIENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(ingredients_text, '[ \t\n\r\f\v]+')) AS word
      FROM product_export WHERE ingredients_text IS NOT NULL)
GROUP BY word
"""

NUTRIENT_FILL_RATES_SQL = rf"""
WITH u AS (
  SELECT * FROM (SELECT COLUMNS('.*_100g$')::VARCHAR FROM product_export)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
s AS (
  SELECT column_name, count(*) AS rows, count(v) AS present,
         count(*) FILTER (WHERE regexp_full_match(v, '{_NUMBER}')) AS numeric,
         count(*) FILTER (WHERE regexp_full_match(v, '{_NAN}')) AS nan
  FROM u GROUP BY column_name)
SELECT column_name, rows, present, numeric, nan, present - numeric - nan AS unreadable,
       CASE WHEN rows > 0 THEN numeric / rows END AS fill_rate
FROM s
"""

# The export's text nutrient columns.
UNPARSEABLE_TEXT_VALUES_SQL = rf"""
WITH u AS (
  SELECT * FROM (SELECT sugars_100g, vitamin_c_100g, ph_100g, alcohol_100g,
                        fruits_vegetables_nuts_estimate_from_ingredients_100g, melissic_acid_100g,
                        acidity_100g, carbohydrates_total_100g FROM product_export)
  UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, value, count(*) AS rows FROM u
WHERE NOT regexp_full_match(value, '{_NUMBER}') AND NOT regexp_full_match(value, '{_NAN}')
GROUP BY column_name, value
"""

# Export rows with a readable nutrient, null and NaN filled with 0, in long form.
_FILLED_LONG = rf"""
raw AS (SELECT row_number() OVER () AS rid, COLUMNS('.*_100g$')::VARCHAR FROM product_export),
u AS (SELECT * FROM raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('.*_100g$')))),
t AS (SELECT rid, column_name,
             CASE WHEN regexp_full_match(v, '{_NUMBER_OR_NAN}')
                  THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS d
      FROM u),
kept_export AS (
  SELECT rid FROM t GROUP BY rid HAVING count(*) FILTER (WHERE d IS NOT NULL AND NOT isnan(d)) > 0),
f AS (SELECT t.column_name, CASE WHEN t.d IS NULL OR isnan(t.d) THEN 0.0 ELSE t.d END AS v
      FROM t SEMI JOIN kept_export ON t.rid = kept_export.rid)
"""

NUTRIENT_MEDIANS_EXACT_SQL = f"""
WITH {_FILLED_LONG}
SELECT f.column_name, fc.position, percentile_disc(0.5) WITHIN GROUP (ORDER BY f.v) AS median
FROM f JOIN feature_columns fc ON fc.column_name = f.column_name
GROUP BY f.column_name, fc.position
"""

OUTLIER_REPLACEMENT_COUNTS_SQL = f"""
WITH {_FILLED_LONG}
SELECT column_name, percentile_disc(0.5) WITHIN GROUP (ORDER BY v) AS median,
       count(*) FILTER (WHERE v < 0) AS below, count(*) FILTER (WHERE v > 1000) AS above,
       count(*) FILTER (WHERE v < 0 OR v > 1000) AS replaced
FROM f GROUP BY column_name
"""

EXPORT_SHAPE_SQL = r"""
SELECT (SELECT count(*) FROM product_export) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'product_export')::INTEGER AS columns,
       (SELECT count(*) FROM information_schema.columns
         WHERE table_name = 'product_export' AND column_name LIKE '%\_100g' ESCAPE '\')::INTEGER AS nutrient_columns,
       (SELECT min(ordinal_position) - 1 FROM information_schema.columns
         WHERE table_name = 'product_export' AND column_name LIKE '%\_100g' ESCAPE '\')::INTEGER
         AS first_nutrient_position
"""

DESCRIBE_NUTRIENTS_SQL = f"""
WITH {_FILLED_LONG},
med AS (SELECT column_name, percentile_disc(0.5) WITHIN GROUP (ORDER BY v) AS m FROM f GROUP BY column_name),
r AS (SELECT f.column_name, CASE WHEN f.v < 0 OR f.v > 1000 THEN med.m ELSE f.v END AS v
      FROM f JOIN med ON f.column_name = med.column_name)
SELECT 'filled' AS stage, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max FROM f GROUP BY column_name
UNION ALL
SELECT 'repaired' AS stage, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max FROM r GROUP BY column_name
"""

TRAINING_SCORING_MEDIAN_DRIFT_SQL = f"""
WITH {_FILLED_LONG}, {MART_FILLED_LONG_SQL},
tmed AS (SELECT column_name, percentile_disc(0.5) WITHIN GROUP (ORDER BY v) AS m FROM f GROUP BY column_name)
SELECT fc.column_name, tmed.m AS training_median, mmed.m AS scoring_median,
       CASE WHEN tmed.m IS NULL OR mmed.m IS NULL THEN NULL ELSE tmed.m <> mmed.m END AS differs
FROM feature_columns fc
LEFT JOIN tmed ON tmed.column_name = fc.column_name
LEFT JOIN mmed ON mmed.column_name = fc.column_name
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {_FILLED_LONG}, {MART_FILLED_LONG_SQL}
SELECT 'export' AS source, 'read' AS stage, (SELECT count(*) FROM product_export) AS rows
UNION ALL SELECT 'export', 'kept', (SELECT count(*) FROM kept_export)
UNION ALL SELECT 'docs', 'read', (SELECT count(*) FROM product_docs)
UNION ALL SELECT 'docs', 'parsed', (SELECT count(*) FROM obj)
UNION ALL SELECT 'docs', 'kept', (SELECT count(*) FROM kept)
"""

"""Jobs whose result SQL can state, compared with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from larder.plans import catalogue, mart_jobs, predictions, profile
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_root, duck

TABLES = ["product_export", "product_docs", "cluster_assignments", "prediction_posts", "text_lines", "feature_columns"]

CASES = [
    ("word_count", catalogue.word_counts, catalogue.WORD_COUNT_SQL, ["word", "count"]),
    ("word_count_top20", catalogue.word_count_top20, catalogue.WORD_COUNT_TOP20_SQL, ["rank", "word", "count"]),
    ("ingredient_word_count", profile.ingredient_word_count, profile.INGREDIENT_WORD_COUNT_SQL, ["word", "count"]),
    ("duplicate_code_report", catalogue.duplicate_code_report, catalogue.DUPLICATE_CODE_REPORT_SQL,
     ["code", "rows", "versions", "first_modified", "last_modified"]),
    ("invalid_codes_quarantine", catalogue.invalid_codes_quarantine, catalogue.INVALID_CODES_SQL,
     ["code", "last_modified_t", "reason"]),
    ("assign_product_keys", catalogue.assign_product_keys, catalogue.PRODUCT_KEYS_SQL,
     ["code", "last_modified_t", "status"]),
    ("export_latest_versions", catalogue.export_latest_versions, catalogue.LATEST_VERSIONS_SQL,
     ["code", "last_modified_datetime", "rev", "product_name", "versions"]),
    ("nutrient_fill_rates", profile.nutrient_fill_rates, profile.NUTRIENT_FILL_RATES_SQL,
     ["column_name", "rows", "present", "numeric", "nan", "unreadable", "fill_rate"]),
    ("unparseable_text_values", profile.unparseable_text_values, profile.UNPARSEABLE_TEXT_VALUES_SQL,
     ["column_name", "value", "rows"]),
    ("nutrient_medians_exact", profile.nutrient_medians_exact, profile.NUTRIENT_MEDIANS_EXACT_SQL,
     ["column_name", "position", "median"]),
    ("outlier_replacement_counts", profile.outlier_replacement_counts, profile.OUTLIER_REPLACEMENT_COUNTS_SQL,
     ["column_name", "median", "below", "above", "replaced"]),
    ("export_shape", profile.export_shape, profile.EXPORT_SHAPE_SQL,
     ["rows", "columns", "nutrient_columns", "first_nutrient_position"]),
    ("rejected_posts", predictions.rejected_posts, predictions.REJECTED_POSTS_SQL, ["post_id", "reason"]),
    ("decode_prediction_posts", predictions.decode_prediction_posts, predictions.DECODED_POSTS_SQL,
     ["post_id", "_id", "cluster"]),
    ("receive_predictions", predictions.receive_predictions, predictions.RECEIVE_PREDICTIONS_SQL, ["_id", "cluster"]),
    ("slice_progress", predictions.slice_progress, predictions.SLICE_PROGRESS_SQL,
     ["slice_index", "posts", "accepted", "records", "last_post_id", "last_received"]),
    ("upsert_change_summary", predictions.upsert_change_summary, predictions.UPSERT_CHANGE_SUMMARY_SQL,
     ["outcome", "ids"]),
    ("out_of_order_posts", predictions.out_of_order_posts, predictions.OUT_OF_ORDER_POSTS_SQL,
     ["post_id", "received_at", "prior_max"]),
    ("cluster_sizes", predictions.cluster_sizes, predictions.CLUSTER_SIZES_SQL, ["cluster", "products"]),
    ("orphan_assignments", predictions.orphan_assignments, predictions.ORPHAN_ASSIGNMENTS_SQL, ["_id", "cluster"]),
    ("quarantine_bad_docs", mart_jobs.quarantine_bad_docs, mart_jobs.QUARANTINE_BAD_DOCS_SQL, ["_id", "field", "reason"]),
    ("doc_field_counts", mart_jobs.doc_field_counts, mart_jobs.DOC_FIELD_COUNTS_SQL,
     ["field", "documents", "numbers", "strings", "other"]),
    ("fit_scaler", mart_jobs.fit_scaler_params, mart_jobs.FIT_SCALER_SQL, ["position", "column_name", "mean", "stddev"]),
    ("describe_nutrients", profile.describe_nutrients, profile.DESCRIBE_NUTRIENTS_SQL,
     ["stage", "column_name", "n", "mean", "stddev", "min", "max"]),
    ("training_scoring_median_drift", profile.training_scoring_median_drift,
     profile.TRAINING_SCORING_MEDIAN_DRIFT_SQL, ["column_name", "training_median", "scoring_median", "differs"]),
    ("stage_row_counts", profile.stage_row_counts, profile.STAGE_ROW_COUNTS_SQL, ["source", "stage", "rows"]),
    ("assemble_features", mart_jobs.assemble_features, mart_jobs.ASSEMBLE_FEATURES_SQL, ["_id", "features"]),
    ("standardize_features", mart_jobs.standardize_features, mart_jobs.STANDARDIZE_FEATURES_SQL, ["_id", "scaled"]),
    ("unscored_docs", mart_jobs.unscored_docs, mart_jobs.UNSCORED_DOCS_SQL, ["_id", "imported_at"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql, columns):
    base = os.path.join(data_root(), folder)
    con = duck(base, TABLES)
    assert_same(spark_rows(job(spark, base), columns), duck_rows(con, sql, columns), name)

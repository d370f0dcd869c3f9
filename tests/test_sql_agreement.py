"""Every job with a DuckDB statement of its result returns the same rows as DuckDB.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys, rows tied on every ordering column).
"""

from __future__ import annotations

import importlib
import os

import pytest

import oracle

JOBS_WITH_SQL = [
    ("ingest", "ingest_feed_a"), ("ingest", "ingest_feed_b"),
    ("merge", "merge_customer_batch"), ("merge", "restart_merge_after_stop"),
    ("training_reports", "churn_rate_by_segment"), ("training_reports", "churn_rate_by_tenure_band"),
    ("training_reports", "dedupe_training_keep_first"), ("training_reports", "null_counts"),
    ("training_reports", "describe_numeric"), ("training_reports", "imputation_medians"),
    ("training_reports", "column_modes"), ("training_reports", "value_counts"),
    ("training_reports", "numeric_histograms"), ("training_reports", "density_curves"),
    ("training_reports", "correlation_matrix"), ("training_reports", "duplicate_customer_keys"),
    ("training_reports", "training_label_balance"),
    ("model_reports", "confusion_matrix"), ("model_reports", "classification_metrics"),
    ("model_reports", "roc_curve"), ("model_reports", "roc_auc"),
    ("model_reports", "precision_recall_curve"), ("model_reports", "select_best_model"),
    ("model_reports", "model_metrics_table"), ("model_reports", "score_calibration_bins"),
    ("model_reports", "top_decile_lift"),
    ("feed_reports", "weekly_feed_volume"), ("feed_reports", "feed_overlap_summary"),
    ("feed_reports", "top_keys_by_rows"), ("feed_reports", "feed_disagreements"),
    ("feed_reports", "distinct_values"), ("feed_reports", "drop_duplicate_rows"),
    ("quality", "duplicate_row_surplus"), ("quality", "range_violations"),
    ("quality", "unexpected_category_values"), ("quality", "table_contract_violations"),
    ("quality", "required_columns_check"), ("quality", "numeric_type_check"),
    ("quality", "validation_by_source"), ("quality", "validate_customer_batch"),
    ("feed_reports", "distinct_counts"), ("feed_reports", "column_profile"),
    ("quality", "quarantine_summary"), ("model_reports", "metric_trend_by_run"),
    ("features", "prepare_feature_table"), ("features", "normalize_categories"),
    ("features", "impute_missing_values"), ("features", "trim_outliers"),
    ("features", "threshold_flags"), ("features", "standard_scale"),
    ("features", "dummy_encode"), ("features", "fitted_one_hot_encode"),
    ("publish", "publish_predictions"), ("publish", "unscored_customers"),
    ("publish", "orphan_predictions"), ("publish", "retention_target_list"),
    ("publish", "prediction_summary_by_contract"), ("publish", "preview_published_rows"),
    ("write_reports", "table_write_history"), ("write_reports", "latest_write_per_table"),
    ("write_reports", "weekly_write_audit"),
    ("history", "upsert_customer_master"), ("history", "customer_master_history"),
    ("history", "withdraw_weekly_batch"), ("weekly", "table_row_count_report"),
    ("monitoring", "score_shift_by_week"), ("monitoring", "customer_key_variants"),
    ("monitoring", "newly_at_risk_customers"), ("monitoring", "feature_drift_report"),
    ("monitoring", "batch_distribution_report"), ("monitoring", "weekly_batch_changes"),
    ("model_reports", "model_metrics_by_segment"),
    ("retention", "build_training_table"), ("retention", "published_score_outcomes"),
    ("retention", "customer_survival_curves"), ("retention", "expected_customer_revenue"),
    ("erasure", "erase_customers"),
]

# Jobs whose per-key picks meet ties in the odd tables.
TIE_SENSITIVE = {"merge_customer_batch", "feed_disagreements", "upsert_customer_master",
                 "customer_master_history", "withdraw_weekly_batch", "publish_predictions", "prepare_feature_table",
                 "newly_at_risk_customers", "feature_drift_report", "batch_distribution_report",
                 "weekly_batch_changes", "model_metrics_by_segment", "dummy_encode",
                 "build_training_table", "published_score_outcomes", "expected_customer_revenue",
                 "customer_survival_curves", "erase_customers"}


def _check(spark, data_dir, module, name):
    mod = importlib.import_module(f"ebbtide.plans.{module}")
    df = getattr(mod, name)(spark, data_dir)
    cols = df.columns
    sql = getattr(mod, f"{name.upper()}_SQL")
    con = oracle.duck(data_dir)
    oracle.assert_same_rows(oracle.rows_of_spark(df, cols), oracle.rows_of_sql(con, sql, cols))


@pytest.mark.parametrize("module,name", JOBS_WITH_SQL, ids=[n for _, n in JOBS_WITH_SQL])
def test_matches_sql_small(spark, small_dir, module, name):
    _check(spark, small_dir, module, name)


@pytest.mark.parametrize("module,name", [j for j in JOBS_WITH_SQL if j[1] in TIE_SENSITIVE],
                         ids=sorted(TIE_SENSITIVE, key=[n for _, n in JOBS_WITH_SQL].index))
def test_matches_sql_odd(spark, data_root, module, name):
    odd = f"{data_root}/odd"
    if not os.path.exists(f"{odd}/feed_a_extract.parquet"):
        pytest.skip("no odd tables")
    _check(spark, odd, module, name)


WEEK_JOBS = [("feed_reports", "weekly_feed_volume"), ("write_reports", "weekly_write_audit"),
             ("history", "upsert_customer_master")]


@pytest.mark.parametrize("module,name", WEEK_JOBS, ids=[n for _, n in WEEK_JOBS])
def test_weeks_do_not_depend_on_the_session_time_zone(spark, small_dir, module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        _check(spark, small_dir, module, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

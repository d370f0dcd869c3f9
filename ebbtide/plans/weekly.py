"""The weekly batch: ingest both feeds, merge, validate, prepare features,
score, publish, export and report.

Every stage replaces its own tables (the master table replaces the batch's
partition), so a run stopped at any stage is finished by running the job
again: the tables end as after one clean run and no append is repeated.
Validation findings are written but never stop the job.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ebbtide import presets as P
from ebbtide.plans import features as feature_jobs
from ebbtide.plans import ingest, merge, publish, quality, training
from ebbtide.session import fresh_work_dir
from ebbtide.sources import feeds
from ebbtide.sources.tables import TableStore

log = logging.getLogger(__name__)


def run_weekly(spark: SparkSession, data_dir: str, store: TableStore,
               predictions: str = "score", jdbc_url: str | None = None,
               jdbc_table: str = "prediction_output") -> DataFrame:
    """Run every stage in dependency order; returns the published output.

    ``predictions="score"`` scores the batch with the saved model (training
    it first when the store has none); ``"stored"`` publishes the prediction
    rows of an earlier scoring run instead.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        # Training reads only the training extract, so it runs alongside the
        # batch stages and is waited for just before scoring.
        model = (pool.submit(training.ensure_model, spark, data_dir, store)
                 if predictions == "score" else None)
        ingest.run_ingest(store, feeds.conform_feed_a(feeds.read_feed_a(spark, data_dir)),
                          P.T_FEED_A_STAGING)
        ingest.run_ingest(store, feeds.conform_feed_b(feeds.read_feed_b(spark, data_dir)),
                          P.T_FEED_B_STAGING)
        batch = merge.run_merge(store)
        store.overwrite(quality.validate_batch(batch), P.T_FINDINGS)
        store.overwrite(feature_jobs.feature_table(batch), P.T_FEATURES)
        if model is not None:
            model.result()
            store.overwrite(training.score_batch(store, batch), P.T_PREDICTIONS)
            preds = store.read(P.T_PREDICTIONS)
        else:
            preds = publish.store_prediction_rows(spark, data_dir, store)
    output = publish.publish(store, batch, preds)
    publish.export_csv(output, store.path("exports.prediction_output_csv"))
    if jdbc_url:
        publish.export_external(output, jdbc_url, jdbc_table)
    report = row_count_report(store)
    store.overwrite(report, "datamart.table_row_counts")
    return output


def row_count_report(store: TableStore) -> DataFrame:
    """Rows of every table the weekly job writes (footer counts, no data scan)."""
    spark = store.spark
    rows = []
    for name in P.WEEKLY_TABLES:
        if name in (P.T_FEED_A_STAGING, P.T_FEED_B_STAGING):
            n = store.count(name, {ingest.STATUS: ingest.KEPT})
        else:
            n = store.count(name)
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def weekly_scoring_job(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """The weekly batch end to end; returns the published output."""
    store = store or TableStore(spark, fresh_work_dir(spark, "weekly"))
    return run_weekly(spark, data_dir, store, predictions="score")


def table_row_count_report(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Row count of every table after one weekly run on empty tables.

    The run publishes the stored prediction rows of an earlier scoring run.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "row-counts"))
    run_weekly(spark, data_dir, store, predictions="stored")
    return store.read("datamart.table_row_counts")


TABLE_ROW_COUNT_REPORT_SQL = f"""
SELECT 'raw.feed_a_staging' AS table_name, (SELECT count(*) FROM ({ingest.INGEST_FEED_A_SQL}))::BIGINT AS row_count
UNION ALL SELECT 'raw.feed_b_staging', (SELECT count(*) FROM ({ingest.INGEST_FEED_B_SQL}))
UNION ALL SELECT 'raw.customer_batch', (SELECT count(*) FROM ({merge.MERGE_CUSTOMER_BATCH_SQL}))
UNION ALL SELECT 'raw.customer_master', (SELECT count(*) FROM ({merge.MERGE_CUSTOMER_BATCH_SQL}))
UNION ALL SELECT 'datamart.customer_features', (SELECT count(*) FROM ({feature_jobs.PREPARE_FEATURE_TABLE_SQL}))
UNION ALL SELECT 'datamart.churn_predictions', (SELECT count(*) FROM prediction_rows)
UNION ALL SELECT 'datamart.prediction_output', (SELECT count(*) FROM ({publish.PUBLISH_PREDICTIONS_SQL}))
"""

"""Publishing predictions and the reports on the published output.

Publishing is a left join of stored predictions to the merged batch on the
exact-text key: every batch row stays, unmatched rows get NULL predictions
and a key with several predictions appears once per prediction. Both sides
grow with the data, so the join is left to the planner (sort-merge, with
adaptive skew handling) rather than forced to a broadcast, and it is written
so that a key with many predictions can be split across tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators.dedupe import pick_per_key
from ebbtide.plans.merge import MERGE_CUSTOMER_BATCH_SQL, merge_customer_batch
from ebbtide.session import fresh_work_dir
from ebbtide.sources import files
from ebbtide.sources.feeds import load_table
from ebbtide.sources.jdbc import write_external
from ebbtide.sources.tables import TableStore

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = P.RECORD_COLUMNS + ["source", "Churn", "Churn_Probability"]


def read_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of an earlier scoring run."""
    return load_table(spark, data_dir, "prediction_rows").select(
        "CustomerID", "Churn_Prediction", "Churn_Confidence")


def predicted_keys(predictions: DataFrame) -> DataFrame:
    """Distinct keys with at least one prediction row (combined map-side)."""
    return predictions.select(P.KEY).distinct()


def attach_predictions(batch: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join of predictions to batch rows, written as matched plus unmatched.

    One key may hold many prediction rows. Adaptive execution can split a
    skewed partition on either side of an inner join but only on the left of
    a left outer join, so matched rows come from an inner join and batch rows
    without any prediction from an anti join against the distinct predicted
    keys. The result equals the left join.
    """
    preds = predictions.select(P.KEY, F.col("Churn_Prediction").alias("Churn"),
                               F.col("Churn_Confidence").alias("Churn_Probability"))
    matched = batch.join(preds, P.KEY, "inner")
    unmatched = batch.join(predicted_keys(predictions), P.KEY, "left_anti").select(
        *batch.columns, F.lit(None).cast("string").alias("Churn"),
        F.lit(None).cast("double").alias("Churn_Probability"))
    return matched.select(*OUTPUT_COLUMNS).unionByName(unmatched.select(*OUTPUT_COLUMNS))


def publish(store: TableStore, batch: DataFrame, predictions: DataFrame) -> DataFrame:
    """Replace the published output table; returns it as stored."""
    n_out = store.overwrite(attach_predictions(batch, predictions), P.T_OUTPUT)
    log.info("published %d rows (batch %d, predictions %d)", n_out,
             store.count(P.T_BATCH), store.count(P.T_PREDICTIONS))
    return store.read(P.T_OUTPUT).select(*OUTPUT_COLUMNS)


def store_prediction_rows(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Keep the earlier scoring run's predictions as the predictions table."""
    store.overwrite(read_prediction_rows(spark, data_dir), P.T_PREDICTIONS)
    return store.read(P.T_PREDICTIONS)


def published_output(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Merge, store the prediction rows and publish; returns the output table."""
    batch = merge_customer_batch(spark, data_dir, store)
    preds = store_prediction_rows(spark, data_dir, store)
    return publish(store, batch, preds)


def stored_output(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """The published output as the store holds it; published first if it holds none."""
    if store.exists(P.T_OUTPUT):
        return store.read(P.T_OUTPUT).select(*OUTPUT_COLUMNS)
    return published_output(spark, data_dir, store)


PUBLISH_PREDICTIONS_SQL = f"""
SELECT b.*, p.Churn_Prediction AS Churn, p.Churn_Confidence AS Churn_Probability
FROM ({MERGE_CUSTOMER_BATCH_SQL}) b LEFT JOIN prediction_rows p USING (CustomerID)
"""


def publish_predictions(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Join stored predictions to the merged batch and replace the published output."""
    store = store or TableStore(spark, fresh_work_dir(spark, "publish"))
    return published_output(spark, data_dir, store)


UNSCORED_CUSTOMERS_SQL = f"""
SELECT CustomerID, source FROM ({MERGE_CUSTOMER_BATCH_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM prediction_rows p WHERE p.CustomerID = b.CustomerID)
"""


def unscored_customers(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Batch customers with no stored prediction row at all."""
    store = store or TableStore(spark, fresh_work_dir(spark, "unscored"))
    batch = merge_customer_batch(spark, data_dir, store)
    preds = read_prediction_rows(spark, data_dir)
    return batch.join(predicted_keys(preds), P.KEY, "left_anti").select(P.KEY, "source")


ORPHAN_PREDICTIONS_SQL = f"""
SELECT * FROM prediction_rows p
WHERE NOT EXISTS (SELECT 1 FROM ({MERGE_CUSTOMER_BATCH_SQL}) b WHERE p.CustomerID = b.CustomerID)
"""


def orphan_predictions(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Stored prediction rows whose key is not in the merged batch."""
    store = store or TableStore(spark, fresh_work_dir(spark, "orphans"))
    batch = merge_customer_batch(spark, data_dir, store)
    preds = read_prediction_rows(spark, data_dir)
    return preds.join(batch.select(P.KEY), P.KEY, "left_anti")


RETENTION_TARGET_LIST_SQL = f"""
WITH o AS ({PUBLISH_PREDICTIONS_SQL}),
c AS (SELECT * FROM o WHERE Churn_Probability IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY Churn_Probability DESC) = 1)
SELECT row_number() OVER (ORDER BY Churn_Probability DESC, CustomerID COLLATE "C")::INTEGER AS rank,
       CustomerID, Churn_Probability, ContractType, MonthlyCharges
FROM c QUALIFY rank <= 100
"""


def top_customers(output: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest churn probability, ranked from 1.

    Each customer counts once, with its highest probability. The top k are a
    distributed top-k (each task keeps its k best); only k rows are ranked.
    """
    best = pick_per_key(output.where(F.col("Churn_Probability").isNotNull()),
                        [P.KEY], [F.col("Churn_Probability")])
    top = best.orderBy(F.col("Churn_Probability").desc(), F.col(P.KEY)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("Churn_Probability").desc(), F.col(P.KEY)))
    return top.select(rank.cast("int").alias("rank"), P.KEY, "Churn_Probability",
                      "ContractType", "MonthlyCharges")


def retention_target_list(spark: SparkSession, data_dir: str, k: int = 100,
                          store: TableStore | None = None) -> DataFrame:
    """Top customers by churn probability in the published output."""
    store = store or TableStore(spark, fresh_work_dir(spark, "retention"))
    return top_customers(stored_output(spark, data_dir, store), k)


PREDICTION_SUMMARY_BY_CONTRACT_SQL = f"""
SELECT ContractType, count(*)::BIGINT AS n_rows, count(Churn_Probability)::BIGINT AS n_scored,
       (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS n_yes, avg(Churn_Probability) AS mean_probability
FROM ({PUBLISH_PREDICTIONS_SQL}) GROUP BY ContractType
"""


def prediction_summary_by_contract(spark: SparkSession, data_dir: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Predicted churn share and mean probability by contract type."""
    store = store or TableStore(spark, fresh_work_dir(spark, "summary"))
    out = stored_output(spark, data_dir, store)
    return out.groupBy("ContractType").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("Churn_Probability").cast("bigint").alias("n_scored"),
        F.count_if(F.col("Churn") == P.POSITIVE).cast("bigint").alias("n_yes"),
        F.avg("Churn_Probability").alias("mean_probability"))


PREVIEW_PUBLISHED_ROWS_SQL = f"""
SELECT * FROM ({PUBLISH_PREDICTIONS_SQL})
ORDER BY CustomerID COLLATE "C", Churn_Probability DESC NULLS LAST LIMIT 10
"""


def preview_published_rows(spark: SparkSession, data_dir: str, n: int = 10,
                           store: TableStore | None = None) -> DataFrame:
    """The first n published rows by key, then probability (NULL last)."""
    store = store or TableStore(spark, fresh_work_dir(spark, "preview"))
    out = stored_output(spark, data_dir, store)
    return out.orderBy(F.col(P.KEY), F.col("Churn_Probability").desc_nulls_last()).limit(n)


def export_csv(output: DataFrame, path: str) -> DataFrame:
    """Write the published output as a CSV folder and read it back as text."""
    files.write_csv(output, path)
    return files.read_csv_as_text(output.sparkSession, path, output.columns)


def export_predictions_csv(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """The published output as a CSV folder with a header, read back as text."""
    store = store or TableStore(spark, fresh_work_dir(spark, "export-csv"))
    out = stored_output(spark, data_dir, store)
    return export_csv(out, store.path("exports.prediction_output_csv"))


def export_external(output: DataFrame, url: str, table: str,
                    options: dict | None = None) -> DataFrame:
    """Replace an external table's rows with the published output; read it back."""
    write_external(output, url, table, mode="overwrite", options=options)
    reader = output.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()

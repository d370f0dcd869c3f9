"""Merge job: one current record per customer across both feeds.

A key present in feed A takes a feed A row, otherwise a feed B row; within
the chosen feed the latest ``updated_at`` wins (NULL last), then the latest
``extracted_at``. The whole row comes from that one input row.

The batch table is overwritten. The master table is partitioned by
``batch_id`` and the batch is written as a dynamic overwrite of its own
partition, so running the job again for the same batch (after a stop between
the two writes, or simply twice) leaves the master holding the batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators.dedupe import dedupe_by_priority, tag_source, union_sources
from ebbtide.plans.ingest import (
    INGEST_FEED_A_SQL,
    INGEST_FEED_B_SQL,
    RECORD_TIEBREAK_SQL,
    ingest_feed_a,
    ingest_feed_b,
    staging_rows,
)
from ebbtide.session import fresh_work_dir
from ebbtide.sources.tables import TableStore

BATCH_COLUMNS = P.RECORD_COLUMNS + ["source"]
BATCH_ID = "batch_id"


def current_record_order() -> list:
    """Preference within one feed: latest updated_at (NULL last), then extracted_at."""
    return [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("extracted_at")]


def merge_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """One whole row per exact-text CustomerID, feed A over feed B."""
    tagged = union_sources([tag_source(feed_a, P.FEED_A), tag_source(feed_b, P.FEED_B)])
    picked = dedupe_by_priority(tagged, P.KEY, "source", P.SOURCE_PRIORITY,
                                current_record_order())
    return picked.select(*BATCH_COLUMNS)


def batch_id_of(feed_a: DataFrame, feed_b: DataFrame) -> str:
    """The batch's name: the Monday of the latest extraction in either feed."""
    latest = (feed_a.select("extracted_at").unionByName(feed_b.select("extracted_at"))
              .agg(utc_monday(F.max("extracted_at"))).first()[0])
    return "empty" if latest is None else latest.isoformat()


def write_batch(store: TableStore, feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """First write: replace the current batch table; returns it as stored."""
    store.overwrite(merge_feeds(feed_a, feed_b), P.T_BATCH)
    return store.read(P.T_BATCH).select(*BATCH_COLUMNS)


def append_batch_to_master(store: TableStore, batch: DataFrame, batch_id: str) -> None:
    """Second write: put the batch into the master, replacing a rerun's rows."""
    store.overwrite_partition(batch, P.T_MASTER, BATCH_ID, batch_id)


def master_rows(store: TableStore, batch_id: str | None = None) -> DataFrame:
    """The master table's rows, or one batch's rows of it."""
    df = store.read(P.T_MASTER)
    if batch_id is not None:
        df = df.where(F.col(BATCH_ID) == batch_id)
    return df


def run_merge(store: TableStore, batch_id: str | None = None) -> DataFrame:
    """Merge the two staging tables into the batch and master tables."""
    a = staging_rows(store, P.T_FEED_A_STAGING)
    b = staging_rows(store, P.T_FEED_B_STAGING)
    batch_id = batch_id or batch_id_of(a, b)
    batch = write_batch(store, a, b)
    append_batch_to_master(store, batch, batch_id)
    return batch


def ingest_and_merge(spark: SparkSession, data_dir: str, store: TableStore,
                     batch_id: str | None = None) -> DataFrame:
    """Ingest both feeds into the store, then merge them."""
    ingest_feed_a(spark, data_dir, store)
    ingest_feed_b(spark, data_dir, store)
    return run_merge(store, batch_id)


def merge_customer_batch(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Ingest both feeds, merge them and store the batch; returns the batch."""
    store = store or TableStore(spark, fresh_work_dir(spark, "merge"))
    return ingest_and_merge(spark, data_dir, store)


def restart_merge_after_stop(spark: SparkSession, data_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Recovery run: a merge stopped between its two writes, then finished twice.

    The first attempt writes only the batch table. The job is then started
    again and runs to the end, and once more for the same batch. Returns the
    master table's rows, which hold the batch exactly once.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "merge-restart"))
    ingest_feed_a(spark, data_dir, store)
    ingest_feed_b(spark, data_dir, store)
    a = staging_rows(store, P.T_FEED_A_STAGING)
    b = staging_rows(store, P.T_FEED_B_STAGING)
    batch_id = batch_id_of(a, b)
    write_batch(store, a, b)            # stopped here, before the master write
    run_merge(store, batch_id)          # restarted and finished
    run_merge(store, batch_id)          # the whole job once more
    return master_rows(store).select(*BATCH_COLUMNS)


MERGE_CUSTOMER_BATCH_SQL = f"""
WITH u AS (
  SELECT *, 'feed_a' AS source, 1 AS prio FROM ({INGEST_FEED_A_SQL})
  UNION ALL SELECT *, 'feed_b', 0 FROM ({INGEST_FEED_B_SQL}))
SELECT CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType, PaymentMethod, source
FROM u QUALIFY row_number() OVER (PARTITION BY CustomerID
  ORDER BY prio DESC, updated_at DESC NULLS LAST, extracted_at DESC, {RECORD_TIEBREAK_SQL}) = 1
"""

RESTART_MERGE_AFTER_STOP_SQL = MERGE_CUSTOMER_BATCH_SQL

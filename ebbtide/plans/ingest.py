"""Ingest jobs: conform each feed and replace its staging table.

The conformed feed is written once, partitioned by ``row_status``: the
``kept`` partition is the staging table and the ``quarantined`` partition
holds rows with a NULL or over-long key plus the reason. One pass over the
source produces both, and readers address a partition folder directly.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide import presets as P
from ebbtide.session import fresh_work_dir
from ebbtide.sources import feeds
from ebbtide.sources.tables import TableStore

log = logging.getLogger(__name__)

STATUS = "row_status"
KEPT = "kept"
QUARANTINED = "quarantined"


@dataclass
class IngestCounts:
    """Rows read, kept and quarantined by one ingest."""
    read: int
    kept: int
    quarantined: int


def with_status(conformed: DataFrame) -> DataFrame:
    """Add ``row_status``: kept, or quarantined when the key cannot be stored."""
    return conformed.withColumn(
        STATUS, F.when(F.col(feeds.REASON).isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINED)))


def write_staging(store: TableStore, conformed: DataFrame, name: str) -> IngestCounts:
    """Replace a feed's staging table from its conformed rows; returns row counts."""
    read = store.overwrite(with_status(conformed), name, partition_by=[STATUS])
    # Rows per partition value: the scan needs only the folder names and footers.
    per_status = {r[STATUS]: r["n"] for r in store.read(name).groupBy(STATUS)
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    return IngestCounts(read, per_status.get(KEPT, 0), per_status.get(QUARANTINED, 0))


def staging_rows(store: TableStore, name: str) -> DataFrame:
    """The staging table: conformed rows with a storable key."""
    try:
        df = store.read(name, partition={STATUS: KEPT})
    except AnalysisException:
        # Every row was quarantined, so the kept partition has no folder.
        return store.spark.createDataFrame([], feeds.CONFORMED_SCHEMA)
    return df.select(*feeds.CONFORMED_COLUMNS)


def quarantine_rows(store: TableStore, name: str) -> DataFrame:
    """Rows set aside by the ingest, with the reason."""
    try:
        return store.read(name, partition={STATUS: QUARANTINED})
    except AnalysisException:
        schema = T.StructType(feeds.CONFORMED_SCHEMA.fields
                              + [T.StructField(feeds.REASON, T.StringType(), True)])
        return store.spark.createDataFrame([], schema)


def run_ingest(store: TableStore, conformed: DataFrame, name: str) -> IngestCounts:
    """Replace a staging table from conformed rows and log the row counts."""
    counts = write_staging(store, conformed, name)
    log.info("%s: read %d, kept %d, quarantined %d rows",
             name, counts.read, counts.kept, counts.quarantined)
    return counts


def ingest_feed_a(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform the feed A text extract and replace its staging table.

    Returns the staging rows as stored. Row counts read, kept and quarantined
    are logged, and the write log records the rows written.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "ingest-a"))
    run_ingest(store, feeds.conform_feed_a(feeds.read_feed_a(spark, data_dir)),
               P.T_FEED_A_STAGING)
    return staging_rows(store, P.T_FEED_A_STAGING)


def ingest_feed_b(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform the whole feed B query result and replace its staging table."""
    store = store or TableStore(spark, fresh_work_dir(spark, "ingest-b"))
    run_ingest(store, feeds.conform_feed_b(feeds.read_feed_b(spark, data_dir)),
               P.T_FEED_B_STAGING)
    return staging_rows(store, P.T_FEED_B_STAGING)


# The conformed feeds, before quarantine, stated in DuckDB SQL.
CONFORMED_FEED_A_SQL = """
SELECT CustomerID,
       CASE WHEN regexp_full_match(trim(Age, ' '), '[+-]?[0-9]+(\\.0+)?')
            THEN TRY_CAST(regexp_extract(trim(Age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS Age,
       Gender,
       CASE WHEN regexp_full_match(trim(TenureInMonths, ' '), '[+-]?[0-9]+(\\.0+)?')
            THEN TRY_CAST(regexp_extract(trim(TenureInMonths, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS Tenure,
       CASE WHEN regexp_full_match(trim(MonthlyCharge, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(trim(MonthlyCharge, ' ') AS DOUBLE) END AS MonthlyCharges,
       CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges,
       Contract AS ContractType, PaymentMethod,
       extracted_at::TIMESTAMP AS extracted_at, updated_at::TIMESTAMP AS updated_at
FROM feed_a_extract
"""

CONFORMED_FEED_B_SQL = """
SELECT CustomerID, Age, Gender, TenureInMonths AS Tenure,
       CASE WHEN isnan(MonthlyCharge) THEN NULL ELSE MonthlyCharge END AS MonthlyCharges,
       CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END AS TotalCharges,
       Contract AS ContractType, PaymentMethod,
       loaded_at::TIMESTAMP AS extracted_at, updated_at::TIMESTAMP AS updated_at
FROM feed_b_query_rows
"""

# Among rows tied on the ordering columns, the pick keeps the row whose record
# values are largest, compared in column order with NULL lowest.
RECORD_TIEBREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "Age", "Gender", "Tenure", "MonthlyCharges", "TotalCharges", "ContractType", "PaymentMethod"))

INGEST_FEED_A_SQL = f"""
SELECT * FROM ({CONFORMED_FEED_A_SQL}) WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10
"""

INGEST_FEED_B_SQL = f"""
SELECT * FROM ({CONFORMED_FEED_B_SQL}) WHERE CustomerID IS NOT NULL AND length(CustomerID) <= 10
"""

"""Customer master across weekly batches: the latest record per customer and
a versioned history of each customer's record.

A feed row belongs to the week (Monday, UTC) of its extraction time, and each
week's batch is the merge of that week's conformed rows. Weekly batches are kept
partitioned by week. Applying a week updates the master and the history only for
the customers of that week: both are keyed tables, of which only the parts with
such customers are read and rewritten. A week may come late, come again with other
rows, or be withdrawn; the tables end as if the weeks had come in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators.dedupe import pick_per_key, tag_source, union_sources
from ebbtide.plans.ingest import INGEST_FEED_A_SQL, INGEST_FEED_B_SQL, RECORD_TIEBREAK_SQL
from ebbtide.plans.merge import BATCH_COLUMNS, current_record_order
from ebbtide.session import cut_lineage, fresh_work_dir
from ebbtide.sources import feeds
from ebbtide.sources.keyed import KeyedTable
from ebbtide.sources.tables import TableStore

WEEK = "batch_week"
T_WEEKLY = "raw.customer_master_weeks"
T_CURRENT = "raw.customer_master_current"
T_HISTORY = "raw.customer_master_history"

_RECORD = [*[feeds.CONFORMED_SCHEMA[c] for c in P.RECORD_COLUMNS], T.StructField("source", T.StringType())]
MASTER_SCHEMA = T.StructType([*_RECORD, T.StructField(WEEK, T.DateType())])
HISTORY_SCHEMA = T.StructType([
    *_RECORD, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()), T.StructField("weeks", T.ArrayType(T.DateType()))])

#: The week whose batch proved faulty.
FAULTY_WEEK = date(2026, 6, 15)


def week_of(ts: Column) -> Column:
    """The Monday (UTC) of the extraction week."""
    return utc_monday(ts)


def weekly_batches(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """One merged row per (week, customer): feed A over feed B, then the latest
    updated_at (NULL last) and extracted_at within the week."""
    tagged = union_sources([tag_source(feed_a, P.FEED_A), tag_source(feed_b, P.FEED_B)])
    tagged = tagged.withColumn(WEEK, week_of(F.col("extracted_at")))
    rank = F.when(F.col("source") == P.FEED_A, F.lit(2)).otherwise(F.lit(1))
    picked = pick_per_key(tagged, [WEEK, P.KEY], [rank, *current_record_order()])
    return picked.select(*BATCH_COLUMNS, WEEK)


def latest_per_customer(weekly: DataFrame) -> DataFrame:
    """Each customer's row from its latest week."""
    return pick_per_key(weekly, [P.KEY], [F.col(WEEK)]).select(*BATCH_COLUMNS, WEEK)


def versions(weekly: DataFrame) -> DataFrame:
    """One row per customer and period of unchanged record and source.

    A version starts where the record differs from the customer's previous
    weekly row (NULLs equal); weeks without the customer do not end it. ``weeks``
    lists those in which the version was seen.
    """
    by_week = Window.partitionBy(P.KEY).orderBy(WEEK)
    fields = [c for c in BATCH_COLUMNS if c != P.KEY]
    unchanged = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(by_week)) for c in fields])
    first = F.row_number().over(by_week) == 1
    started = F.when(first | ~unchanged, 1).otherwise(0)
    seen = (weekly.withColumn("_new", started).withColumn("_version", F.sum("_new").over(by_week))
            .groupBy(P.KEY, "_version")
            .agg(F.first(F.struct(*fields)).alias("_r"), F.array_sort(F.collect_list(WEEK)).alias("weeks")))
    following = F.lead(F.col("weeks")[0]).over(Window.partitionBy(P.KEY).orderBy("_version"))
    return seen.select(P.KEY, "_r.*", F.col("weeks")[0].alias("valid_from"), following.alias("valid_to"),
                       following.isNull().alias("is_current"), "weeks")


def master_table(store: TableStore) -> KeyedTable:
    """The latest record per customer, with the week it comes from."""
    return KeyedTable(store.spark, store.path(T_CURRENT), P.KEY, MASTER_SCHEMA)


def history_table(store: TableStore) -> KeyedTable:
    """All versions of each customer's record."""
    return KeyedTable(store.spark, store.path(T_HISTORY), P.KEY, HISTORY_SCHEMA)


def stored_weeks(store: TableStore) -> DataFrame:
    """The weekly batches applied so far."""
    if not store.exists(T_WEEKLY):
        return store.spark.createDataFrame([], MASTER_SCHEMA)
    return store.read(T_WEEKLY, MASTER_SCHEMA).select(*MASTER_SCHEMA.names)


def update_master(store: TableStore, batches: DataFrame, earlier: DataFrame, weeks: list) -> None:
    """Bring the master up to date with the new rows of ``weeks``; ``earlier`` are their old ones.

    A customer whose record came from one of the weeks and who is no longer in it
    falls back to the latest record from the other weeks.
    """
    table = master_table(store)
    parts = table.parts_of(earlier.select(P.KEY).unionByName(batches.select(P.KEY)))
    now = table.read(parts)
    left = now.where(F.col(WEEK).isin(weeks)).join(batches, [P.KEY, WEEK], "left_anti").select(P.KEY)
    rows = now.where(~F.col(WEEK).isin(weeks)).unionByName(batches)
    if not left.isEmpty():
        others = stored_weeks(store).where(~F.col(WEEK).isin(weeks))
        rows = rows.unionByName(others.join(left, P.KEY, "left_semi"))
    store.log_write(T_CURRENT, "WRITE", table.replace(latest_per_customer(rows), parts))


def update_history(store: TableStore, batches: DataFrame, earlier: DataFrame, weeks: list) -> None:
    """Bring the versions of the customers in ``weeks`` up to date; others stay as they are."""
    table = history_table(store)
    keys = earlier.select(P.KEY).unionByName(batches.select(P.KEY)).distinct()
    parts = table.parts_of(keys)
    now = table.read(parts)
    seen = (now.join(keys, P.KEY, "left_semi").select(*BATCH_COLUMNS, F.explode("weeks").alias(WEEK))
            .where(~F.col(WEEK).isin(weeks)))
    rows = now.join(keys, P.KEY, "left_anti").unionByName(versions(seen.unionByName(batches)))
    store.log_write(T_HISTORY, "WRITE", table.replace(rows, parts))


def apply_weeks(store: TableStore, batches: DataFrame, updates: Sequence[Callable],
                weeks: Sequence[date] | None = None) -> None:
    """Replace weekly batches and run ``updates`` (of master, history or both) for them.

    ``weeks`` are those that ``batches`` hold unless given; a given week without rows
    is withdrawn. The weekly batches are written last, so a job that stopped is
    finished by running it again.
    """
    batches = cut_lineage(batches.select(*MASTER_SCHEMA.names))
    if weeks is None:
        weeks = [r[0] for r in batches.select(WEEK).distinct().collect()]  # one date per week
    earlier = stored_weeks(store).where(F.col(WEEK).isin(weeks))
    for update in updates:
        update(store, batches, earlier, weeks)
    filled = {r[0] for r in batches.select(WEEK).distinct().collect()}
    store.overwrite_partitions(batches, T_WEEKLY, [WEEK])
    for week in set(weeks) - filled:
        store.empty_partition(T_WEEKLY, MASTER_SCHEMA, WEEK, week.isoformat())


def withdraw_week(store: TableStore, week: date, updates: Sequence[Callable]) -> None:
    """Take a week back out, as if its rows had never arrived."""
    apply_weeks(store, store.spark.createDataFrame([], MASTER_SCHEMA), updates, [week])


def upsert_customer_master(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Apply every week's merged batch to the master; returns the current master."""
    store = store or TableStore(spark, fresh_work_dir(spark, "master"))
    apply_weeks(store, weekly_batches(*feeds.conformed_feeds(spark, data_dir)), [update_master])
    return master_table(store).read()


def withdraw_weekly_batch(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          week: date = FAULTY_WEEK) -> DataFrame:
    """Apply all weeks to the master, then withdraw a faulty one; returns the master."""
    store = store or TableStore(spark, fresh_work_dir(spark, "withdraw"))
    upsert_customer_master(spark, data_dir, store)
    withdraw_week(store, week, [update_master])
    return master_table(store).read()


def customer_master_history(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Versioned history of each customer's record across weekly batches."""
    store = store or TableStore(spark, fresh_work_dir(spark, "history"))
    apply_weeks(store, weekly_batches(*feeds.conformed_feeds(spark, data_dir)), [update_history])
    return history_table(store).read().drop("weeks")


WEEKLY_BATCHES_SQL = f"""
WITH u AS (
  SELECT *, 'feed_a' AS source, 1 AS prio FROM ({INGEST_FEED_A_SQL})
  UNION ALL SELECT *, 'feed_b', 0 FROM ({INGEST_FEED_B_SQL}))
SELECT CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType, PaymentMethod, source,
       date_trunc('week', extracted_at)::DATE AS batch_week
FROM u QUALIFY row_number() OVER (PARTITION BY date_trunc('week', extracted_at), CustomerID
  ORDER BY prio DESC, updated_at DESC NULLS LAST, extracted_at DESC, {RECORD_TIEBREAK_SQL}) = 1
"""

UPSERT_CUSTOMER_MASTER_SQL = f"""
SELECT * FROM ({WEEKLY_BATCHES_SQL})
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY batch_week DESC) = 1
"""

WITHDRAW_WEEKLY_BATCH_SQL = f"""
SELECT * FROM ({WEEKLY_BATCHES_SQL}) WHERE batch_week <> DATE '{FAULTY_WEEK}'
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY batch_week DESC) = 1
"""

CUSTOMER_MASTER_HISTORY_SQL = f"""
WITH w AS ({WEEKLY_BATCHES_SQL}),
s AS (SELECT *, (lag(batch_week) OVER k IS NULL
                 OR lag(Age) OVER k IS DISTINCT FROM Age OR lag(Gender) OVER k IS DISTINCT FROM Gender
                 OR lag(Tenure) OVER k IS DISTINCT FROM Tenure
                 OR lag(MonthlyCharges) OVER k IS DISTINCT FROM MonthlyCharges
                 OR lag(TotalCharges) OVER k IS DISTINCT FROM TotalCharges
                 OR lag(ContractType) OVER k IS DISTINCT FROM ContractType
                 OR lag(PaymentMethod) OVER k IS DISTINCT FROM PaymentMethod
                 OR lag(source) OVER k IS DISTINCT FROM source) AS is_new
      FROM w WINDOW k AS (PARTITION BY CustomerID ORDER BY batch_week))
SELECT CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType, PaymentMethod, source,
       batch_week AS valid_from, lead(batch_week) OVER (PARTITION BY CustomerID ORDER BY batch_week) AS valid_to,
       lead(batch_week) OVER (PARTITION BY CustomerID ORDER BY batch_week) IS NULL AS is_current
FROM s WHERE is_new
"""

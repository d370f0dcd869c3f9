"""Streaming jobs over feed files as they land.

Each job reads the Parquet files that land in a folder (one folder per feed)
as a stream, keeps its progress in a checkpoint folder on shared storage and
can be stopped and started again at any point: a restart resumes from the
last committed micro-batch, and every sink is either Spark's exactly-once
file sink or an idempotent ``foreachBatch`` write (a replayed micro-batch
rewrites the same partition). ``run_until_caught_up`` processes what has
landed and returns; on a schedule it can run after each arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ebbtide import presets as P
from ebbtide.operators import models as M
from ebbtide.operators.dedupe import pick_per_key
from ebbtide.plans.history import WEEK, apply_weeks, master_table, update_master, week_of
from ebbtide.plans.ingest import KEPT, STATUS, with_status
from ebbtide.plans.merge import current_record_order
from ebbtide.sources import feeds
from ebbtide.sources.tables import TableStore

# Windows of the weekly counts start on Mondays: 1970-01-05 is a Monday,
# four days after the epoch on which Spark aligns windows.
MONDAY_OFFSET = "4 days"
LATENESS = "70 days"

# Arrivals as the master upsert stages them, and the last of them that it applied.
STAGED_SCHEMA = T.StructType([
    *feeds.CONFORMED_SCHEMA, T.StructField("source", T.StringType()),
    T.StructField(WEEK, T.DateType()), T.StructField("epoch", T.LongType())])
T_APPLIED = "raw.customer_master_applied"


def feed_stream(spark: SparkSession, landing: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the files landing in ``landing``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def conformed_stream(spark: SparkSession, landing_a: str | None, landing_b: str | None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds conformed and tagged with ``source``; quarantined rows removed."""
    parts = []
    if landing_a:
        a = feeds.conform_feed_a(feed_stream(spark, landing_a, feeds.FEED_A_SCHEMA,
                                             max_files_per_trigger))
        parts.append(feeds.kept_rows(a).withColumn("source", F.lit(P.FEED_A)))
    if landing_b:
        b = feeds.conform_feed_b(feed_stream(spark, landing_b, feeds.FEED_B_SCHEMA,
                                             max_files_per_trigger))
        parts.append(feeds.kept_rows(b).withColumn("source", F.lit(P.FEED_B)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_until_caught_up(query: StreamingQuery | MasterUpsertRun) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- ingest -------------------------------------------------------------------


def start_ingest_feed_a(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arrival of feed A to staging; bad keys go to the quarantine partition."""
    raw = feed_stream(spark, landing, feeds.FEED_A_SCHEMA, max_files_per_trigger)
    rows = with_status(feeds.conform_feed_a(raw))
    return (rows.writeStream.format("parquet").partitionBy(STATUS)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .outputMode("append").start(staging_path))


def read_stream_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Committed staging rows (the file sink's log hides files of failed batches)."""
    return (spark.read.parquet(staging_path).where(F.col(STATUS) == KEPT)
            .select(*feeds.CONFORMED_COLUMNS))


# -- master upsert --------------------------------------------------------------


class WeeklyMasterUpsert:
    """``foreachBatch`` handler that keeps the weekly batches and the master current.

    Rows of each micro-batch are staged under (week, epoch), so replaying a
    micro-batch rewrites the same partitions. Once as many rows wait there as were
    applied before, and when the stream has caught up (``finish``), the weeks they
    touch are merged again from all their staged rows, late rows included, and
    applied to the master. So many small arrivals cost little more than one large
    one. A stop at any point leaves the last master in place; what waited then is
    applied by the next run.
    """

    def __init__(self, spark: SparkSession, staged_path: str, root: str):
        self.staged_path = staged_path
        self.store = TableStore(spark, root)
        self.applied_rows = 0
        self.waiting_rows = 0
        self.waiting_weeks: set[date] = set()
        self.epoch = -1
        self._resume()

    def _staged(self) -> DataFrame:
        return self.store.spark.read.schema(STAGED_SCHEMA).parquet(self.staged_path)

    def _resume(self) -> None:
        """Find out what earlier runs staged and how much of it they applied."""
        try:
            staged = self._staged().groupBy(WEEK, "epoch").count().collect()  # reads file footers only
        except AnalysisException:
            return
        applied = -1
        if self.store.exists(T_APPLIED):
            applied = self.store.read(T_APPLIED).agg(F.max("epoch")).first()[0]
        for week, epoch, n in staged:
            self.epoch = max(self.epoch, epoch)
            if epoch <= applied:
                self.applied_rows += n
            else:
                self.waiting_rows += n
                self.waiting_weeks.add(week)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn(WEEK, week_of(F.col("extracted_at"))).withColumn(
            "epoch", F.lit(epoch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (rows.hint("rebalance", WEEK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(WEEK, "epoch").parquet(self.staged_path))
            per_week = dict(rows.groupBy(WEEK).count().collect())  # one line per week
        finally:
            rows.unpersist()
        self.epoch = max(self.epoch, epoch_id)
        self.waiting_rows += sum(per_week.values())
        self.waiting_weeks |= set(per_week)
        if self.waiting_rows >= self.applied_rows:
            self.finish()

    def finish(self) -> None:
        """Apply the staged rows that wait to the weekly batches and the master."""
        if not self.waiting_weeks:
            return
        staged = self._staged().where(F.col(WEEK).isin(self.waiting_weeks))
        rank = F.when(F.col("source") == P.FEED_A, F.lit(2)).otherwise(F.lit(1))
        merged = pick_per_key(staged.drop("epoch"), [WEEK, P.KEY], [rank, *current_record_order()])
        apply_weeks(self.store, merged, [update_master])
        (self.store.spark.createDataFrame([(self.epoch,)], "epoch long").coalesce(1)
         .write.mode("append").parquet(self.store.path(T_APPLIED)))
        self.applied_rows += self.waiting_rows
        self.waiting_rows = 0
        self.waiting_weeks = set()


class MasterUpsertRun:
    """A started master upsert: the streaming query, and what is left to do at its end."""

    def __init__(self, query: StreamingQuery, upsert: WeeklyMasterUpsert):
        self.query = query
        self.upsert = upsert

    def awaitTermination(self) -> None:  # named as in StreamingQuery
        """Wait until all that has landed is in the master."""
        self.query.awaitTermination()
        if self.query.exception() is None:
            self.upsert.finish()

    def __getattr__(self, name: str):
        return getattr(self.query, name)


def start_master_upsert(spark: SparkSession, landing_a: str, landing_b: str, staged_path: str,
                        root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> MasterUpsertRun:
    """Bring the weekly batches and the master in the table store at ``root`` up to date.

    They hold every landed row once ``awaitTermination`` of the result returns.
    """
    rows = conformed_stream(spark, landing_a, landing_b, max_files_per_trigger)
    upsert = WeeklyMasterUpsert(spark, staged_path, root)
    return MasterUpsertRun(rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
                           .trigger(availableNow=True).start(), upsert)


def read_current_master(spark: SparkSession, root: str) -> DataFrame:
    """The master kept current by the upsert stream (one row per customer)."""
    return master_table(TableStore(spark, root)).read()


# -- weekly counts ----------------------------------------------------------------


class AppendByEpoch:
    """``foreachBatch`` handler writing each micro-batch to its own epoch partition."""

    def __init__(self, path: str, partition_by: tuple[str, ...] = ()):
        self.path = path
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "epoch").parquet(self.path))


def start_weekly_counts(spark: SparkSession, landing_a: str, landing_b: str, updates_path: str,
                        checkpoint: str, lateness: str = LATENESS,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-key counts in 7-day event-time windows starting Mondays (updated_at).

    The stateful aggregation keeps one count per (source, window, key), spread
    over the state store by key, and emits changed counts in update mode; rows
    later than ``lateness`` behind the newest event time are dropped by the
    watermark. Each micro-batch's updates land in their own epoch partition.
    """
    def events_of(source: str, landing: str, schema) -> DataFrame:
        # A row without an event time belongs to no window. Each feed has its own
        # watermark: the slower feed decides what is too late.
        return (feed_stream(spark, landing, schema, max_files_per_trigger)
                .select(F.lit(source).alias("source"), "CustomerID", "updated_at")
                .where(F.col("updated_at").isNotNull()).withWatermark("updated_at", lateness))

    events = events_of(P.FEED_A, landing_a, feeds.FEED_A_SCHEMA).unionByName(
        events_of(P.FEED_B, landing_b, feeds.FEED_B_SCHEMA))
    counts = events.groupBy(
        "source", F.window("updated_at", "7 days", "7 days", MONDAY_OFFSET).alias("w"),
        "CustomerID").agg(F.count(F.lit(1)).alias("n"))
    updates = counts.select("source", F.col("w.start").alias("window_start"), "CustomerID", "n")
    return (updates.writeStream.outputMode("update")
            .foreachBatch(AppendByEpoch(updates_path, ("window_start",)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def weekly_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current counts per source and window: each key's latest update, summed."""
    updates = spark.read.parquet(updates_path)
    latest = pick_per_key(updates, ["source", "window_start", "CustomerID"], [F.col("epoch")])
    return latest.groupBy("source", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("CustomerID").cast("bigint").alias("n_keys"))


# -- scoring ----------------------------------------------------------------------


def start_scoring(spark: SparkSession, model: PipelineModel, landing_a: str, landing_b: str,
                  scores_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score each valid arriving row with the saved model and append the scores."""
    rows = conformed_stream(spark, landing_a, landing_b, max_files_per_trigger)
    scored = M.score(model, rows, [P.KEY, "source", "extracted_at"])
    return (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).outputMode("append").start(scores_path))


def run_in_two_parts(land: Callable[[int], None],
                     start: Callable[[], StreamingQuery | MasterUpsertRun]) -> None:
    """Land the first part of the arrivals, run, stop; land the rest and restart.

    The second run resumes from the checkpoint of the first.
    """
    land(0)
    run_until_caught_up(start())
    land(1)
    run_until_caught_up(start())

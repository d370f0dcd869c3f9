"""Streaming jobs on landing folders built here from the smallest tables:
results after a stop and restart equal the batch results, and streamed
scores equal scoring the same rows in batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from ebbtide import presets as P
from ebbtide.operators import models as M
from ebbtide.plans import history, ingest, training
from ebbtide.session import fresh_work_dir
from ebbtide.sources import feeds
from ebbtide.sources.keyed import KeyedTable
from ebbtide.sources.tables import TableStore
from ebbtide.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Feed rows landed in two parts, split at the middle extraction time."""
    work = fresh_work_dir(spark, "test-stream")
    a = feeds.read_feed_a(spark, small_dir)
    b = feeds.read_feed_b(spark, small_dir)
    lo, hi = a.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    cut = lo + (hi - lo) / 2

    landed_parts: set[int] = set()

    def land(part: int) -> None:
        if part in landed_parts:
            return
        landed_parts.add(part)
        keep_a = F.col("extracted_at") < F.lit(cut) if part == 0 else F.col("extracted_at") >= F.lit(cut)
        keep_b = F.col("loaded_at") < F.lit(cut) if part == 0 else F.col("loaded_at") >= F.lit(cut)
        a.where(keep_a).write.mode("append").parquet(f"{work}/landing/a")
        b.where(keep_b).write.mode("append").parquet(f"{work}/landing/b")

    return work, land


def test_ingest_after_restart_equals_batch(spark, small_dir, landed):
    work, land = landed
    jobs.run_in_two_parts(land, lambda: jobs.start_ingest_feed_a(
        spark, f"{work}/landing/a", f"{work}/staging", f"{work}/chk-ingest", 1))
    got = jobs.read_stream_staging(spark, f"{work}/staging")
    con = oracle.duck(small_dir)
    oracle.assert_same_rows(oracle.rows_of_spark(got, got.columns),
                            oracle.rows_of_sql(con, ingest.INGEST_FEED_A_SQL, got.columns))


def test_master_upsert_stream_equals_batch(spark, small_dir, landed):
    work, land = landed
    land(0)
    land(1)
    def run():
        jobs.run_until_caught_up(jobs.start_master_upsert(
            spark, f"{work}/landing/a", f"{work}/landing/b", f"{work}/staged", f"{work}/master",
            f"{work}/chk-master", 1))

    run()
    got = jobs.read_current_master(spark, f"{work}/master")
    con = oracle.duck(small_dir)
    oracle.assert_same_rows(oracle.rows_of_spark(got, got.columns),
                            oracle.rows_of_sql(con, history.UPSERT_CUSTOMER_MASTER_SQL, got.columns))
    run()  # over the same arrivals: changes nothing
    assert jobs.read_current_master(spark, f"{work}/master").count() == got.count()


def test_streamed_scores_equal_batch_scores(spark, small_dir, landed):
    work, land = landed
    land(0)
    land(1)
    store = TableStore(spark, f"{work}/tables")
    model = M.load_model(training.ensure_model(spark, small_dir, store))
    jobs.run_until_caught_up(jobs.start_scoring(
        spark, model, f"{work}/landing/a", f"{work}/landing/b", f"{work}/scores", f"{work}/chk-score"))
    streamed = spark.read.parquet(f"{work}/scores")
    a, b = feeds.conformed_feeds(spark, small_dir)
    rows = a.withColumn("source", F.lit(P.FEED_A)).unionByName(b.withColumn("source", F.lit(P.FEED_B)))
    batch = M.score(model, rows, [P.KEY, "source", "extracted_at"])
    cols = streamed.columns
    oracle.assert_same_rows(oracle.rows_of_spark(streamed, cols), oracle.rows_of_spark(batch, cols),
                            digits=12)


def test_master_survives_a_stop_during_its_write(spark, small_dir, landed, monkeypatch):
    work, land = landed
    land(0)
    land(1)
    switch, calls = KeyedTable._switch, []

    def stopped(self, lines):
        calls.append(lines)
        if len(calls) == 2:
            raise RuntimeError("stopped while the master was written")
        switch(self, lines)

    def run():
        jobs.run_until_caught_up(jobs.start_master_upsert(
            spark, f"{work}/landing/a", f"{work}/landing/b", f"{work}/staged-2", f"{work}/master-2",
            f"{work}/chk-master-2", 1))

    monkeypatch.setattr(KeyedTable, "_switch", stopped)
    with pytest.raises(Exception, match="stopped while"):
        run()
    run()
    got = jobs.read_current_master(spark, f"{work}/master-2")
    oracle.assert_same_rows(
        oracle.rows_of_spark(got, got.columns),
        oracle.rows_of_sql(oracle.duck(small_dir), history.UPSERT_CUSTOMER_MASTER_SQL, got.columns))


def test_many_small_arrivals_rewrite_the_master_few_times(spark, small_dir, monkeypatch):
    work = fresh_work_dir(spark, "test-arrivals")
    feeds.read_feed_a(spark, small_dir).repartition(10).write.parquet(f"{work}/a")
    feeds.read_feed_b(spark, small_dir).repartition(10).write.parquet(f"{work}/b")
    replace, calls = KeyedTable.replace, []
    monkeypatch.setattr(KeyedTable, "replace", lambda *args: calls.append(1) or replace(*args))
    jobs.run_until_caught_up(jobs.start_master_upsert(
        spark, f"{work}/a", f"{work}/b", f"{work}/staged", f"{work}/master", f"{work}/checkpoint", 1))
    assert len(calls) <= 5  # after 1, 2, 4 and 8 of the 10 micro-batches, and at the end
    got = jobs.read_current_master(spark, f"{work}/master")
    oracle.assert_same_rows(
        oracle.rows_of_spark(got, got.columns),
        oracle.rows_of_sql(oracle.duck(small_dir), history.UPSERT_CUSTOMER_MASTER_SQL, got.columns))


def test_weekly_counts_lose_no_row_of_many_files(spark, small_dir):
    work = fresh_work_dir(spark, "test-counts")
    sources = {"a": (feeds.read_feed_a(spark, small_dir), "extracted_at"),
               "b": (feeds.read_feed_b(spark, small_dir), "loaded_at")}
    cut = F.lit("2026-04-01").cast("timestamp")

    def land(part: int) -> None:
        for name, (rows, arrival) in sources.items():
            landing = rows.where(F.col(arrival) < cut if part == 0 else F.col(arrival) >= cut)
            landing.repartition(12).write.mode("append").parquet(f"{work}/{name}")

    jobs.run_in_two_parts(land, lambda: jobs.start_weekly_counts(
        spark, f"{work}/a", f"{work}/b", f"{work}/updates", f"{work}/checkpoint"))
    counted = jobs.weekly_counts(spark, f"{work}/updates").agg(F.sum("n_rows")).first()[0]
    assert counted == sum(rows.where("updated_at is not null").count() for rows, _ in sources.values())

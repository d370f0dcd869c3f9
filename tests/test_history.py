"""The customer master and its history after new, late, repeated and withdrawn weeks."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from ebbtide.plans import history as H
from ebbtide.session import fresh_work_dir
from ebbtide.sources.keyed import KeyedTable
from ebbtide.sources.tables import TableStore

MONDAYS = [date(2026, 1, 5) + timedelta(weeks=i) for i in range(6)]
BOTH = [H.update_master, H.update_history]


def made_up_week(spark, week, seed, customers=60):
    """A weekly batch of invented customers; about a third of them miss it."""
    draw = Random(f"{week}{seed}")
    rows = [(f"{i:04d}-AAAAA", draw.choice([30, 31, None]), None, 5, 20.0, None, "One Year", None, "feed_a", week)
            for i in range(customers) if draw.random() < 0.65]
    return spark.createDataFrame(rows, H.MASTER_SCHEMA)


def rows_of(df):
    return sorted(map(str, df.collect()))


def check(store, batches):
    """Master and history equal those built from ``batches`` (by week) at once."""
    weekly = [b for b in batches.values() if b is not None]
    whole = weekly[0]
    for batch in weekly[1:]:
        whole = whole.unionByName(batch)
    assert rows_of(H.master_table(store).read()) == rows_of(H.latest_per_customer(whole))
    assert rows_of(H.history_table(store).read()) == rows_of(H.versions(whole))


def test_weeks_in_any_order_give_the_tables_of_all_at_once(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-history"))
    batches = {}
    for number in (0, 1, 4, 2):  # the last one comes late
        week = MONDAYS[number]
        batches[week] = made_up_week(spark, week, 1)
        H.apply_weeks(store, batches[week], BOTH)
    check(store, batches)
    batches[MONDAYS[4]] = made_up_week(spark, MONDAYS[4], 2)  # again, with other customers
    H.apply_weeks(store, batches[MONDAYS[4]], BOTH)
    check(store, batches)
    for _ in range(2):
        H.withdraw_week(store, MONDAYS[4], BOTH)
        check(store, batches | {MONDAYS[4]: None})
    H.apply_weeks(store, batches[MONDAYS[4]], BOTH)
    check(store, batches)


def test_a_small_week_rewrites_only_its_parts(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-parts"))
    H.apply_weeks(store, made_up_week(spark, MONDAYS[0], 1), BOTH)
    tables = [H.master_table(store), H.history_table(store)]
    before = [table._index() for table in tables]
    one = made_up_week(spark, MONDAYS[1], 1).limit(1)
    H.apply_weeks(store, one, BOTH)
    for table, index in zip(tables, before):
        changed = [part for part, line in table._index().items() if line != index.get(part)]
        assert changed == table.parts_of(one)
    plan = tables[0].read([3])._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "key_part" in plan.split("PartitionFilters: [")[1]


def test_a_stop_before_the_switch_leaves_the_old_rows(spark, monkeypatch):
    table = KeyedTable(spark, fresh_work_dir(spark, "test-keyed"), "k",
                       spark.createDataFrame([], "k string, v int").schema, parts=4)
    rows = spark.range(50).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    assert table.read().count() == 0
    assert table.replace(rows, range(4)) == 50
    switch = KeyedTable._switch

    def stopped(self, lines):
        raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "_switch", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(table.read().withColumn("v", F.lit(2)), range(4))
    monkeypatch.setattr(KeyedTable, "_switch", switch)
    assert table.read().agg(F.count("*"), F.sum("v")).first()[:] == (50, 50)
    for value in (2, 3):
        table.replace(table.read().withColumn("v", F.lit(value)), range(4))
        assert table.read().agg(F.count("*"), F.sum("v")).first()[:] == (50, 50 * value)
    assert table.replace(rows.limit(0), range(4)) == 0
    assert table.read().count() == 0

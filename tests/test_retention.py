"""Erasure, survival and training labels on small tables made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.plans import erasure, retention
from ebbtide.session import fresh_work_dir
from ebbtide.sources.tables import TableStore


def test_erasure_leaves_no_row_of_a_request_and_all_others(spark, small_dir):
    store = TableStore(spark, fresh_work_dir(spark, "test-erasure"))
    report = erasure.erase_customers(spark, small_dir, store)
    requests = report.select("common_key").distinct()
    cleaned = {name: store.read(erasure.cleaned_table(name)) for name in erasure.CUSTOMER_TABLES}
    gone = {r[0]: r[1] for r in report.groupBy("table_name").agg(F.sum("n_erased")).collect()}
    for name, copy in cleaned.items():
        given = spark.read.parquet(f"{small_dir}/{name}.parquet")
        assert copy.count() == given.count() - gone[name]
        assert given.exceptAll(copy).count() == gone[name]
    again = TableStore(spark, fresh_work_dir(spark, "test-erasure"))
    assert erasure.erase(again, cleaned, requests).agg(F.sum("n_erased")).first()[0] == 0


def test_survival_counts_customers_who_have_not_left(spark):
    rows = spark.createDataFrame(
        [("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 3, True), (None, 2, False)],
        "g string, t int, gone boolean")
    got = {(r["g"], r["month"]): (r["n_at_risk"], r["n_churned"], round(r["survival"], 9))
           for r in retention.survival_curves(rows, "g", "t", F.col("gone")).collect()}
    assert got == {("a", 1): (4, 1, 0.75), ("a", 2): (2, 1, 0.375), ("a", 3): (1, 1, 0.0),
                   (None, 1): (5, 1, 0.8), (None, 2): (3, 1, round(0.8 * 2 / 3, 9)), (None, 3): (1, 1, 0.0)}


def test_expected_months_follow_the_curve(spark):
    curves = spark.createDataFrame([("a", 5, 0.5), ("a", 7, 0.25), (None, 6, 0.0)],
                                   "ContractType string, month int, survival double")
    customers = spark.createDataFrame([("a", 0), ("a", 5), ("a", -1), (None, 6), (None, 5)], "curve string, Tenure int")
    got = {tuple(r)[:2]: r[2] for r in retention.expected_months(customers, curves, 3).collect()}
    assert got == {("a", 0): 3.0, ("a", 5): pytest.approx(1 + 0.5 + 0.5), (None, 6): None, (None, 5): 0.0}

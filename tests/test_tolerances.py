"""Queries whose answer is a tolerance or a law rather than one fixed table."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import oracle
from ebbtide.plans import features, publish, training_reports
from ebbtide.session import fresh_work_dir
from ebbtide.sources.tables import TableStore

NUMERIC = ["Age", "Tenure", "MonthlyCharges", "TotalCharges"]


def _values(data_dir: str, col: str) -> list[float]:
    con = oracle.duck(data_dir)
    rows = con.execute(f"SELECT {col}::DOUBLE FROM churn_training_rows "
                       f"WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE)").fetchall()
    return sorted(r[0] for r in rows)


def _rank_ok(values: list[float], v: float, target: float) -> bool:
    """Some tied rank of v (from 1) lies within 0.01 * n + 1 of target."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    tol = 0.01 * n + 1
    return v in values and lo - tol <= target <= hi + tol


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_medians_and_quartiles_are_within_rank_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    med = {r["column"]: r["median"]
           for r in training_reports.approx_column_medians(spark, data_dir).collect()}
    desc = {r["column"]: r for r in training_reports.approx_describe_numeric(spark, data_dir).collect()}
    for col in NUMERIC:
        values = _values(data_dir, col)
        n = len(values)
        assert _rank_ok(values, med[col], n / 2)
        for key, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, desc[col][key], p * n), (col, key)
        assert desc[col]["count"] == n and desc[col]["min"] == values[0] and desc[col]["max"] == values[-1]


def test_split_quotas_and_repeatability(spark, mid_dir):
    first = features.stratified_split(spark, mid_dir)
    rows = first.collect()
    n = len(rows)
    sizes: dict = {}
    tests: dict = {}
    for r in rows:
        sizes[r["Churn"]] = sizes.get(r["Churn"], 0) + 1
        tests[r["Churn"]] = tests.get(r["Churn"], 0) + int(r["is_test"])
    assert sum(tests.values()) == math.ceil(0.25 * n)
    for label, size in sizes.items():
        share = size / n
        assert abs(tests[label] - 0.25 * n * share) <= 1.0
    again = {r["source_line"]: r["is_test"]
             for r in features.stratified_split(spark, mid_dir).repartition(3).collect()}
    assert again == {r["source_line"]: r["is_test"] for r in rows}


def test_csv_export_reads_back_as_published(spark, small_dir):
    store = TableStore(spark, fresh_work_dir(spark, "test-export"))
    text = publish.export_predictions_csv(spark, small_dir, store)
    published = store.read("datamart.prediction_output").select(*text.columns)
    numeric = {"Age", "Tenure", "MonthlyCharges", "TotalCharges", "Churn_Probability"}

    def normal(row, parse):
        return tuple(None if v is None else (float(v) if parse and c in numeric else v)
                     for c, v in zip(text.columns, row))

    got = Counter(normal(r, True) for r in text.collect())
    want = Counter(normal(r, False) for r in published.collect())
    assert got == want

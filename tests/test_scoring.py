"""Score explanations add up to the model's log-odds; missing weeks are filled in once."""

from __future__ import annotations

import math

import pytest

from ebbtide.plans import scoring, training
from ebbtide.plans.merge import merge_customer_batch
from ebbtide.session import fresh_work_dir
from ebbtide.sources.tables import TableStore


def test_contributions_explain_the_log_odds(spark, small_dir):
    customers: dict = {}
    for r in scoring.explain_customer_scores(spark, small_dir).collect():
        customers.setdefault(r["CustomerID"], []).append(r)
    assert len(customers) == merge_customer_batch(spark, small_dir).count()
    rests = []
    for rows in customers.values():
        in_order = sorted(rows, key=lambda r: (-r["contribution"], r["field"]))
        assert [r["reason_rank"] for r in in_order] == list(range(1, 8))
        p = rows[0]["Churn_Probability"]
        assert {r["Churn_Probability"] for r in rows} == {p}
        rests.append(math.log(p / (1 - p)) - sum(r["contribution"] for r in rows))
    assert max(rests) - min(rests) < 1e-6


def test_explained_probability_is_the_score_of_the_saved_model(spark, small_dir):
    store = TableStore(spark, fresh_work_dir(spark, "test-explain"))
    training.train_logistic(spark, small_dir, store)
    model = training.M.load_model(store.path(training.LOGISTIC_PATH))
    scored = training.M.score(model, merge_customer_batch(spark, small_dir), ["CustomerID"])
    want = {r["CustomerID"]: r["Churn_Confidence"] for r in scored.collect()}
    for r in scoring.explain_customer_scores(spark, small_dir).collect():
        assert r["Churn_Probability"] == pytest.approx(want[r["CustomerID"]], abs=1e-6)


def test_missing_weeks_are_scored_once_and_published_ones_stay(spark, small_dir, monkeypatch):
    store = TableStore(spark, fresh_work_dir(spark, "test-backfill"))
    with monkeypatch.context() as patch:
        def stopped(*_):
            raise RuntimeError("stopped before scoring")
        patch.setattr(scoring, "score_weeks", stopped)
        with pytest.raises(RuntimeError):
            scoring.backfill_missing_weeks(spark, small_dir, store)
    first = sorted(map(tuple, scoring.backfill_missing_weeks(spark, small_dir, store).collect()))
    published = spark.read.parquet(f"{small_dir}/published_scores.parquet").count()
    assert len({r[:2] for r in first}) == len(first) > 0
    assert store.count(scoring.T_ARCHIVE) == published + len(first)
    again = sorted(map(tuple, scoring.backfill_missing_weeks(spark, small_dir, store).collect()))
    assert again == first and store.count(scoring.T_ARCHIVE) == published + len(first)

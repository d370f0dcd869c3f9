"""Model laws: exact optimum of the logistic objectives, a useful and
repeatable forest, identical scores after reloading, and scores that do not
depend on the rest of the batch."""

from __future__ import annotations

from threading import Event

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import evaluate as ev
from ebbtide.operators import models as M
from ebbtide.operators.forest import forest_probability
from ebbtide.plans import training, weekly
from ebbtide.plans.merge import merge_customer_batch
from ebbtide.session import fresh_work_dir
from ebbtide.sources.tables import TableStore


def _newton(X, y, penalised, iters=60):
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) + penalised * w
        H = (X.T * (p * (1 - p))) @ X + np.diag(penalised)
        w -= np.linalg.solve(H, g)
    return w


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    rows = training.training_rows(spark, small_dir)
    prep = M.fit_preparation(rows)
    cols = prep.features()
    pdf = prep.transform(rows).select(*cols, "label").toPandas()
    X = np.hstack([pdf[cols].to_numpy(float), np.ones((len(pdf), 1))])
    return cols, X, pdf["label"].to_numpy(float)


def _close(a, b):
    return abs(a - b) <= 1e-4 * max(1.0, abs(b))


def test_logistic_reaches_the_exact_minimiser(spark, small_dir, prepared):
    cols, X, y = prepared
    exact = _newton(X, y, np.r_[np.ones(len(cols)), 0.0])
    got = {r["feature"]: r["weight"] for r in training.train_logistic(spark, small_dir).collect()}
    for i, name in enumerate(cols + ["intercept"]):
        assert _close(got[name], exact[i]), name


def test_penalised_intercept_reaches_the_exact_minimiser(spark, small_dir, prepared):
    cols, X, y = prepared
    exact = _newton(X, y, np.ones(len(cols) + 1))
    got = {r["feature"]: r["weight"]
           for r in training.train_logistic_penalized_intercept(spark, small_dir).collect()}
    for i, name in enumerate(cols + ["intercept"]):
        assert _close(got[name], exact[i]), name


def test_forest_beats_chance_and_repeats(spark, mid_dir):
    first = training.train_random_forest(spark, mid_dir)
    scores = first.select(F.lit("rf").alias("g"), "actual", F.col("probability").alias("score"))
    assert ev.roc_auc(scores, ["g"], "actual", "score").first()["roc_auc"] >= 0.65
    again = training.train_random_forest(spark, mid_dir)
    a = {r["source_line"]: r["probability"] for r in first.collect()}
    b = {r["source_line"]: r["probability"] for r in again.collect()}
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())


def test_reloaded_model_scores_the_same(spark, small_dir):
    rows = training.model_save_reload(spark, small_dir).collect()
    assert rows and all(r["Churn_Confidence"] == r["reloaded_confidence"] for r in rows)


def test_training_and_merge_run_side_by_side(spark, small_dir, monkeypatch):
    merging, train, merge = Event(), training.train_and_select, training.merge_customer_batch

    def train_during_merge(*args):
        assert merging.wait(60)
        return train(*args)

    def merge_batch(*args):
        merging.set()
        return merge(*args)

    monkeypatch.setattr(training, "train_and_select", train_during_merge)
    monkeypatch.setattr(training, "merge_customer_batch", merge_batch)
    assert not training.model_save_reload(spark, small_dir).isEmpty()


def test_selection_and_scores_do_not_depend_on_the_batch(spark, small_dir):
    store = TableStore(spark, fresh_work_dir(spark, "test-score"))
    metrics, _ = training.train_and_select(training.training_rows(spark, small_dir), store)
    assert sum(r["selected"] for r in metrics) == 1
    assert all(0 <= r[k] <= 1 for r in metrics for k in ("accuracy", "precision", "recall", "f1"))
    assert all(r["recall"] > 0 for r in metrics)
    batch = merge_customer_batch(spark, small_dir, store)
    whole = {r["CustomerID"]: r["Churn_Confidence"] for r in training.score_batch(store, batch).collect()}
    some = batch.orderBy("CustomerID").limit(7)
    part = {r["CustomerID"]: r["Churn_Confidence"] for r in training.score_batch(store, some).collect()}
    assert part and all(whole[k] == v for k, v in part.items())


def test_weekly_job_publishes_one_scored_row_per_customer(spark, small_dir):
    out = weekly.weekly_scoring_job(spark, small_dir).collect()
    keys = [r["CustomerID"] for r in out]
    assert len(keys) == len(set(keys))
    assert all((r["Churn"] == "Yes") == (r["Churn_Probability"] > 0.5) for r in out)


def test_forest_does_not_depend_on_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(M, "FOREST_ROWS_PER_PARTITION", 100)
    rows = spark.range(600).selectExpr(
        "id", "cast(hash(id) % 100 as double) as x", "cast(hash(id, 1) % 100 as double) as y",
        f"cast(hash(id) % 100 > hash(id, 2) % 60 as double) as {M.LABEL_COL}")
    trees = []
    for partitions in ("2", "4"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        trees.append(M.fit_random_forest(rows, ["x", "y"], "id", n_trees=5).toDebugString.split("\n", 1)[1])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert trees[0] == trees[1]


def test_forest_partitions_grow_slower_than_the_rows():
    assert [M.forest_partitions(n) for n in (0, 1, 5_000, 30_000)] == [1, 1, 1, 6]
    # Every partition shuffles statistics of all nodes: a hundred times the rows, four times the shuffle.
    assert M.forest_partitions(3_000_000) <= 4 * M.forest_partitions(30_000)
    # Still no task holds more than its share of a large table.
    assert 10**9 / M.forest_partitions(10**9) <= M.FOREST_FULL_PARTITION


def test_large_forests_keep_similar_rows_together_and_no_list_of_nodes(spark, monkeypatch):
    made = {}
    forest = M.RandomForestClassifier
    monkeypatch.setattr(M, "RandomForestClassifier", lambda **params: made.update(params) or forest(**params))
    rows = spark.range(600).selectExpr(
        "id", "cast(hash(id) % 3 as double) as x", f"cast(hash(id) % 3 > hash(id, 2) % 3 as double) as {M.LABEL_COL}")

    def fit():
        return M.fit_random_forest(rows, ["x"], "id", n_trees=5).toDebugString.split("\n", 1)[1]

    fit()
    assert made["cacheNodeIds"]
    monkeypatch.setattr(M, "FOREST_LARGE", 599)
    assert fit() == fit() and not made["cacheNodeIds"]
    placed = [r["x"] for r in rows.coalesce(1).sortWithinPartitions(*M.forest_order(600, ["x"], "id")).collect()]
    assert placed == sorted(placed)


def test_a_model_stopped_in_mid_save_is_trained_again(spark, small_dir, monkeypatch):
    store = TableStore(spark, fresh_work_dir(spark, "test-stop"))

    def stopped(model, path):
        spark.createDataFrame([("partly written",)], "t string").write.text(f"{path}/metadata")
        raise RuntimeError("stopped while the model was saved")

    with monkeypatch.context() as patch:
        patch.setattr(M, "save_model", stopped)
        with pytest.raises(RuntimeError):
            training.ensure_model(spark, small_dir, store)
    M.load_model(training.ensure_model(spark, small_dir, store))
    assert training.model_is_complete(store) and store.count(P.T_MODEL_METRICS) > 0


def test_a_forest_scores_batches_of_rows_as_mllib_scores_single_ones(spark):
    rows = spark.range(3000).select(
        F.rand(1).alias("a"), F.when(F.rand(2) > 0.1, F.randn(3)).alias("b"), (F.rand(4) > 0.5).cast("int").alias("c"),
        "id").withColumn("label", (F.col("a") + 0.3 * F.col("c") + 0.2 * F.rand(5) > 0.8).cast("double"))
    cols = ["a", "b", "c"]
    forest = M.fit_random_forest(rows.fillna(0.0, ["b"]), cols, "id", n_trees=7, max_depth=6)
    own = forest_probability(spark, forest, cols)
    both = forest.transform(M.assembler(cols).transform(rows)).select(
        vector_to_array("probability")[1].alias("mllib"), own.alias("own")).toPandas()
    assert both["mllib"].nunique() > 20
    assert (both["mllib"] == both["own"]).all()

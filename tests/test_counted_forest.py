"""Forests of large tables: as good as MLlib's, and the same however the rows are dealt."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ebbtide.operators import models as M
from ebbtide.operators.counted_forest import CountedForestModel, value_bounds
from ebbtide.session import fresh_work_dir

COLS = ["a", "b", "c", "d"]


def _rows(spark):
    return spark.range(4000).select(
        "id", F.rand(1).alias("a"), F.when(F.rand(2) > 0.1, F.randn(3)).alias("b"),
        (F.rand(4) > 0.5).cast("int").alias("c"), F.lit(None).cast("double").alias("d")).withColumn(
        M.LABEL_COL, (F.col("a") + 0.3 * F.col("c") + 0.2 * F.rand(5) > 0.8).cast("double")).localCheckpoint()


def test_tables_of_many_rows_get_a_counted_forest(spark, monkeypatch):
    rows = _rows(spark)
    usual = M.fit_random_forest(rows.fillna(0.0, ["b", "d"]), COLS, "id", n_trees=20, max_depth=6)
    monkeypatch.setattr(M, "FOREST_COUNTED", 3999)
    first = M.fit_random_forest(rows, COLS, "id", n_trees=20, max_depth=6)
    again = M.fit_random_forest(rows.repartition(5, "a"), COLS, "id", n_trees=20, max_depth=6)
    assert isinstance(first, CountedForestModel)
    assert first.node_table().equals(again.node_table())

    path = fresh_work_dir(spark, "test-counted")
    first.write().save(path)
    vectors = M.assembler(COLS).transform(rows)
    p = [vector_to_array("probability")[1].alias(name) for name in ("own", "usual")]
    own = CountedForestModel.load(path).transform(vectors).select("id", M.LABEL_COL, p[0])
    both = own.join(usual.transform(vectors).select("id", p[1]), "id").toPandas()
    right = {name: ((both[name] > 0.5) == (both[M.LABEL_COL] > 0)).mean() for name in ("own", "usual")}
    assert right["own"] > 0.9 and right["own"] > right["usual"] - 0.02
    assert np.corrcoef(both["own"], both["usual"])[0, 1] > 0.97


def test_each_tree_counts_its_sample_exactly(spark):
    rows = _rows(spark)
    nodes = M.fit_counted_forest(rows, COLS, M.LABEL_COL, "id", n_trees=3, max_depth=4).node_table()
    for _, tree in nodes.groupby("treeID"):
        size = (tree["no"] + tree["yes"]).to_numpy()
        assert abs(size[0] - 4000) < 300  # as many draws as rows, on average
        inner = tree[tree["leftChild"] >= 0]
        assert len(inner) > 5
        assert (size[inner["leftChild"]] + size[inner["rightChild"]] == size[inner["id"]]).all()


def test_bounds_cut_values_into_even_parts(spark):
    rows = spark.range(10_000).select((F.col("id") % 2).alias("flag"), F.exp(F.col("id") / 1000).alias("x"))
    flag, x = value_bounds(rows, ["flag", "x"], 8)
    assert flag.tolist() == [0.5]
    values = np.exp(np.arange(10_000) / 1000)
    parts = np.bincount(np.searchsorted(x, values))
    assert len(parts) == 8 and parts.min() > 1200 and parts.max() < 1300

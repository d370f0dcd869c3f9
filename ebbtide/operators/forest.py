"""Scores of a fitted random forest for many rows at a time.

MLlib follows all trees for one row before it turns to the next, and the trees together
are larger than a processor's cache. Here each tree is followed for a whole batch of
rows, so its nodes stay in the cache. The votes are added in the same order as in
MLlib, so the probabilities are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ebbtide.session import fresh_work_dir


#: The nodes of one tree as arrays; node 0 is the top, and a leaf leads to itself:
#: - the tree's depth,
#: - the feature that each node asks for, and its bound,
#: - what follows: node ``i`` leads to number ``2 * i + 1`` of this array for values up to
#:   its bound, else to number ``2 * i``,
#: - the share of the first and of the second class among a node's training rows.
Tree = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fitted_trees(spark: SparkSession, forest: RandomForestClassificationModel) -> list[Tree]:
    """The trees of a forest with two classes and numeric features, in their order."""
    path = fresh_work_dir(spark, "forest")
    forest.write().session(spark).save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("bound"),
        F.col("nodeData.impurityStats")[0].alias("no"), F.col("nodeData.impurityStats")[1].alias("yes"))
    # As many rows as the model has nodes, whatever the size of the data.
    return [tree_of_nodes(own.sort_values("id")) for _, own in nodes.toPandas().groupby("treeID", sort=True)]


def tree_of_nodes(nodes: pd.DataFrame) -> Tree:
    """One tree from its nodes in the order of their ids; a leaf has no children (-1)."""
    own = np.arange(len(nodes))
    left, right = (nodes[side].to_numpy(np.int64) for side in ("leftChild", "rightChild"))
    leaf = left < 0
    following = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=1)
    depth, level = 0, own[:1]
    while len(level := level[~leaf[level]]):
        depth, level = depth + 1, following[level].ravel()
    no, yes = nodes["no"].to_numpy(), nodes["yes"].to_numpy()
    total = np.where(no + yes == 0, 1, no + yes)
    return (depth, np.where(leaf, 0, nodes["feature"]).astype(np.int64),
            np.where(leaf, 0, nodes["bound"]).astype(float), following.ravel(), no / total, yes / total)


def batch_scorer(trees: list[Tree]) -> Callable[[np.ndarray], np.ndarray]:
    """A function from features (features x rows) to each row's probability of the second class.

    It needs numpy alone, so tasks can run it without this library.
    """

    def chances(values: np.ndarray) -> np.ndarray:
        n = values.shape[1]
        flat, rows = values.ravel(), np.arange(n)
        first, second = np.zeros(n), np.zeros(n)
        node, at = np.empty(n, np.int64), np.empty(n, np.int64)
        value, limit = np.empty(n), np.empty(n)
        for depth, feature, bound, following, no, yes in trees:
            starts = feature * n
            node[:] = 0
            for _ in range(depth):
                # All places are inside the arrays; clipping is the quick way to take them.
                starts.take(node, out=at, mode="clip")
                at += rows
                flat.take(at, out=value, mode="clip")
                bound.take(node, out=limit, mode="clip")
                node += node
                node += value <= limit  # false for NaN
                following.take(node, out=at, mode="clip")
                node, at = at, node
            first += no.take(node)
            second += yes.take(node)
        total = first + second
        return second / np.where(total == 0, 1, total)

    return chances


def forest_probability(spark: SparkSession, forest: RandomForestClassificationModel,
                       features: list[str]) -> Column:
    """The forest's probability of the second class, from the feature columns."""
    return probability_of(fitted_trees(spark, forest), [F.col(c) for c in features])


def probability_of(trees: list[Tree], features: list[Column]) -> Column:
    """The probability of the second class that the trees give to the features."""
    chances = batch_scorer(trees)

    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(chances(np.array([c.to_numpy(float) for c in columns])))

    return probability(*[c.cast("double") for c in features])

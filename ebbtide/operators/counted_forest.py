"""A random forest of two classes for tables of many millions of rows.

The trees grow level by level, as in MLlib. Each pass counts the rows of both classes by
tree, node, feature and bin of values, tree after tree for whole blocks of rows, so the
counts of one tree stay in the processor's cache; the counts of all tasks are then added
up per tree, and each node takes the bound that separates the classes best.

Everything counted is a whole number and a row's place in the trees' samples follows from
a hash of its key, so the forest depends on the rows alone, not on how they are dealt.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.forest import Tree, probability_of, tree_of_nodes

#: Rows per task of a pass, once there are ``TASKS`` of them. A row takes some 20 bytes.
FULL_TASK = 1_000_000
TASKS = 24
#: Steps per unit of the logarithmic scale on which values are counted to find the bins.
STEPS = 512

NODES = ["treeID", "id", "leftChild", "rightChild", "feature", "bound", "no", "yes"]


class CountedForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest; its nodes are a parameter, so it is saved with its pipeline."""

    nodes = Param(Params._dummy(), "nodes", "the nodes of all trees, as packed arrays",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, nodes: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> "CountedForestModel":
        """A model of nodes in the columns ``NODES``."""
        packed = io.BytesIO()
        np.savez_compressed(packed, **{c: nodes[c].to_numpy() for c in NODES})
        return cls(nodes=base64.b64encode(packed.getvalue()).decode())

    def node_table(self) -> pd.DataFrame:
        with np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.nodes)))) as arrays:
            return pd.DataFrame({c: arrays[c] for c in NODES})

    def trees(self) -> list[Tree]:
        return [tree_of_nodes(own) for _, own in self.node_table().groupby("treeID", sort=True)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array("features")
        n_features = int(self.node_table()["feature"].max()) + 1
        yes = probability_of(self.trees(), [values[i] for i in range(n_features)])
        return dataset.withColumn("_yes", yes).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_yes"), F.col("_yes")))).drop("_yes")


def value_bounds(rows: DataFrame, cols: Sequence[str], bins: int) -> list[np.ndarray]:
    """Ascending bounds that cut each column into at most ``bins`` parts of about equal counts.

    All rows are counted, on a fine logarithmic scale; a bound lies halfway between the
    values beside it.
    """
    value = F.col("value")
    step = F.round(F.signum(value) * F.log1p(F.abs(value)) * STEPS)
    counted = (rows.select(*[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(cols)])
               .unpivot([], [str(i) for i in range(len(cols))], "feature", "value")
               .where(value.isNotNull() & ~F.isnan(value)).groupBy("feature", step.alias("step"))
               .agg(F.min("value").alias("least"), F.max("value").alias("most"), F.count(F.lit(1)).alias("n"))
               .toPandas().sort_values("least"))  # one row per step in use, whatever the size of the table
    bounds = []
    for i in range(len(cols)):
        own = counted[counted["feature"] == str(i)]
        upto = own["n"].to_numpy().cumsum()
        ends = np.ones(max(len(own) - 1, 0), bool)
        if len(own) > bins:
            ends = np.diff(upto * bins // upto[-1], prepend=0)[:-1] > 0
        bounds.append((own["most"].to_numpy()[:-1][ends] + own["least"].to_numpy()[1:][ends]) / 2)
    return bounds


def binned_blocks(rows: DataFrame, cols: Sequence[str], label: str, key: str, bounds: list[np.ndarray],
                  seed: int) -> DataFrame:
    """Blocks of rows, packed: a hash of each row's key, and ``2 * bin + label`` for each feature."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yes = (batch["label"].to_numpy() > 0).astype(np.uint8)
            codes = [2 * np.searchsorted(b, batch[str(i)].to_numpy(float)).astype(np.uint8) + yes
                     for i, b in enumerate(bounds)]  # NaN comes last
            yield pd.DataFrame({"hashes": [batch["hash"].to_numpy(np.int64).tobytes()],
                                "codes": [np.array(codes, np.uint8).tobytes()]})

    return rows.select(F.xxhash64(F.lit(seed), key).alias("hash"), F.col(label).alias("label"),
                       *[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(cols)]
                       ).mapInPandas(pack, "hashes binary, codes binary")


def level_counter(levels: list[tuple[np.ndarray, np.ndarray]], chosen: np.ndarray, active: np.ndarray,
                  widths: np.ndarray, seed: int) -> Callable:
    """A function that counts a task's blocks for the nodes of one level.

    ``levels`` holds the feature and the last code to the left of each node above, by
    tree; ``chosen`` the features that each node of this level may ask for, and
    ``active`` which nodes are to be split. Counts of a tree stand in the order of its
    active nodes, their features, bins and classes.
    """
    n_trees, _, n_chosen = chosen.shape
    n_features = len(widths)
    # How often a row is in a tree's sample: Poisson draws of mean 1, looked up by 16 random bits.
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    draws = np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    mixers = np.random.default_rng(seed).integers(0, 1 << 63, n_trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = [row for batch in batches for row in zip(batch["hashes"], batch["codes"])]
        blocks = []
        for i in range(0, len(packed), 10):  # larger blocks, as each one costs a pass over the counts
            part = packed[i:i + 10]
            hashes = np.concatenate([np.frombuffer(h, np.uint64) for h, _ in part])
            codes = np.concatenate([np.frombuffer(c, np.uint8).reshape(n_features, -1) for _, c in part], axis=1)
            blocks.append((hashes, codes.ravel()))
        for tree in range(n_trees if blocks else 0):
            # Where the counts of each node and feature start; nodes that are not split share a place at the end.
            size = np.where(active[tree][:, None], 2 * widths[chosen[tree]], 0)
            ends = size.ravel().cumsum()
            if not ends[-1]:
                continue
            starts = np.where(active[tree][:, None], ends.reshape(size.shape) - size, ends[-1])
            total = np.zeros(ends[-1] + 2 * widths.max(), np.int64)
            for hashes, codes in blocks:
                n = len(hashes)
                times = draws.take((hashes * mixers[tree]) >> np.uint64(48))
                rows = np.flatnonzero(times)
                weights = times.take(rows).astype(float)
                node = np.zeros(len(rows), np.int64)
                for feature, last in levels:
                    at = (feature[tree] * n).take(node)
                    at += rows
                    right = codes.take(at) > last[tree].take(node)
                    node += node
                    node += right
                for j in range(n_chosen):
                    at = (chosen[tree][:, j] * n).take(node)
                    at += rows
                    place = starts[:, j].take(node)
                    place += codes.take(at)
                    total += np.bincount(place, weights, len(total)).astype(np.int64)
            yield pd.DataFrame({"tree": [tree], "counts": [total[:ends[-1]].tobytes()]})

    return count


def best_splits(chosen: np.ndarray, active: np.ndarray, widths: np.ndarray) -> Callable:
    """A function from all counts of a tree to the best split of each active node (Gini impurity)."""

    def best(own: pd.DataFrame) -> pd.DataFrame:
        tree = int(own["tree"].iloc[0])
        counts = np.zeros(len(own["counts"].iloc[0]) // 8, np.int64)
        for part in own["counts"]:
            counts += np.frombuffer(part, np.int64)
        counts = counts.reshape(-1, 2)  # one line per node, feature and bin
        nodes = np.flatnonzero(active[tree])
        features = chosen[tree][nodes].ravel()
        size = widths[features]
        first = size.cumsum() - size
        group = np.repeat(np.arange(len(size)), size)
        totals = np.add.reduceat(counts, first)[group].astype(float)
        before = np.concatenate([[[0, 0]], counts.cumsum(axis=0)])
        left = (before[1:] - before[first][group]).astype(float)
        right = totals - left
        n, n_left, n_right = totals.sum(axis=1), left.sum(axis=1), right.sum(axis=1)
        pure = (left**2).sum(axis=1) / np.maximum(n_left, 1) + (right**2).sum(axis=1) / np.maximum(n_right, 1)
        gain = (pure - (totals**2).sum(axis=1) / np.maximum(n, 1)) / np.maximum(n, 1)
        gain[(n_left == 0) | (n_right == 0)] = 0
        of_node = group // chosen.shape[2]
        highest = np.maximum.reduceat(gain, first[::chosen.shape[2]])
        lines = np.flatnonzero(gain == highest[of_node])
        lines = lines[np.unique(of_node[lines], return_index=True)[1]]  # the first of equal ones
        return pd.DataFrame({
            "tree": tree, "node": nodes, "feature": features[group[lines]], "bin": lines - first[group[lines]],
            "gain": highest, "no": totals[lines, 0], "yes": totals[lines, 1],
            "left_no": left[lines, 0], "left_yes": left[lines, 1]})

    return best


SPLITS = ("tree int, node long, feature long, bin long, gain double, no double, yes double,"
          " left_no double, left_yes double")


def fit_counted_forest(rows: DataFrame, cols: Sequence[str], label: str, key: str, n_trees: int = 100,
                       seed: int = 42, max_depth: int = 10, bins: int = 64) -> CountedForestModel:
    """Forest of ``n_trees`` trees, each split choosing among sqrt(p) of the feature columns.

    ``key`` decides how often a row is in each tree's sample. The driver holds the
    model's nodes only.
    """
    bounds = value_bounds(rows, cols, bins)
    widths = np.array([len(b) + 1 for b in bounds])
    tasks = max(TASKS, math.ceil(rows.count() / FULL_TASK))
    blocks = binned_blocks(rows, cols, label, key, bounds, seed).repartition(tasks).persist(
        StorageLevel.MEMORY_AND_DISK)
    random = np.random.default_rng(seed)
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    found = []
    active = np.ones((n_trees, 1), bool)
    for depth in range(max_depth):
        if not active.any():
            break
        order = random.random((*active.shape, len(cols))).argsort(axis=2)
        chosen = order[:, :, :math.ceil(math.sqrt(len(cols)))]
        splits = (blocks.mapInPandas(level_counter(levels, chosen, active, widths, seed), "tree int, counts binary")
                  .groupBy("tree").applyInPandas(best_splits(chosen, active, widths), SPLITS).toPandas())
        splits["depth"] = depth
        found.append(splits)
        real = splits[splits["gain"] > 1e-12]
        tree, node = real["tree"].to_numpy(), real["node"].to_numpy()
        feature, last = np.zeros(active.shape, np.int64), np.full(active.shape, 255, np.uint8)
        feature[tree, node], last[tree, node] = real["feature"], 2 * real["bin"] + 1
        levels.append((feature, last))
        active = np.zeros((n_trees, 2 * active.shape[1]), bool)
        left = real[["left_no", "left_yes"]].to_numpy()
        active[tree, 2 * node] = left.min(axis=1) > 0
        active[tree, 2 * node + 1] = (real[["no", "yes"]].to_numpy() - left).min(axis=1) > 0
    blocks.unpersist()
    return CountedForestModel.of(_node_table(pd.concat(found), bounds))


def _node_table(splits: pd.DataFrame, bounds: list[np.ndarray]) -> pd.DataFrame:
    """All nodes of the trees, leaves included, numbered from 0 in each tree."""
    splits = splits.assign(place=2 ** splits["depth"] - 1 + splits["node"], real=splits["gain"] > 1e-12)
    real = splits[splits["real"]]
    top = splits[splits["depth"] == 0]
    sides = [top[["tree", "place", "no", "yes"]],
             pd.DataFrame({"tree": real["tree"], "place": 2 * real["place"] + 1,
                           "no": real["left_no"], "yes": real["left_yes"]}),
             pd.DataFrame({"tree": real["tree"], "place": 2 * real["place"] + 2,
                           "no": real["no"] - real["left_no"], "yes": real["yes"] - real["left_yes"]})]
    nodes = pd.concat(sides).merge(real[["tree", "place", "feature", "bin"]], "left", ["tree", "place"])
    nodes = nodes.sort_values(["tree", "place"], ignore_index=True)
    nodes["id"] = nodes.groupby("tree").cumcount()
    number = nodes.set_index(["tree", "place"])["id"]
    split = nodes["feature"].notna().to_numpy()
    for side, step in (("leftChild", 1), ("rightChild", 2)):
        child = pd.MultiIndex.from_arrays([nodes["tree"], 2 * nodes["place"] + step])
        nodes[side] = number.reindex(child).fillna(-1).to_numpy(np.int64)
    nodes["bound"] = 0.0
    nodes.loc[split, "bound"] = [bounds[int(f)][int(b)] for f, b in
                                 nodes.loc[split, ["feature", "bin"]].itertuples(index=False)]
    nodes["feature"] = nodes["feature"].fillna(0).astype(np.int64)
    return nodes.rename(columns={"tree": "treeID"})[NODES]

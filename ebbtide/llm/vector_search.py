"""Exact search for the vectors with the highest inner product.

Vectors are turned into integers, so scores are exact and ties are real ties.
A vector is summed up at several resolutions: cut into few long or many short
segments, each with its mean and its deviation from it. For two vectors x and y
the inner product of a segment of n components is at most
n * (mean x * mean y + deviation x * deviation y). With the vectors' lengths
this is the familiar lower bound of their distance; here the shared lengths
cancel out and the bound is kept as an upper bound of the inner product.

Queries and candidates are packed into blocks, and each block of queries meets
each block of candidates. There, the coarse bounds of all pairs pick the most
promising candidates of each query; their exact scores give a threshold that
the others must reach, first by the coarse, then by the finer bounds. Only the
survivors are scored exactly, and every block pair passes on at most ``k`` rows
per query.

Results for unusual rows: vectors that are NULL, or hold a NULL or non-finite
component, take no part; shorter vectors count as filled up with zeros; a row
without an id takes no part; rows that repeat an id are candidates of their own
but never answers to a query with that id; an empty table gives an empty result.
Scores must fit 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.common import read_table, stored

NEIGHBOURS = 10
SCALE = 1024
QUERY_STEP = 100
#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
#: Components per segment, from coarse to fine.
RESOLUTIONS = (16, 4)

BLOCK = "ids binary, vectors binary, n int"


def packed(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Blocks of integer vectors (id, values), each block one row of two arrays."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(at, rows_per_block)
                values = part.column(1)
                sizes = np.diff(values.offsets.to_numpy())
                table = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
                table[np.arange(table.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"ids": [part.column(0).to_numpy().tobytes()], "vectors": [table.tobytes()],
                     "n": pa.array([len(sizes)], pa.int32())})

    return vectors.select("id", "values").mapInArrow(blocks, BLOCK)


def unpacked(ids: bytes, vectors: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(n, -1)


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that their product is the bound."""
    parts = vectors.reshape(len(vectors), -1, size).astype(float)
    mean = parts.mean(axis=2)
    deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).mean(axis=2))
    return np.hstack([mean, deviation]) * np.sqrt(size)


def top_of_block(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray],
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: (query id, candidate ids, scores) of its ``k`` best in a block."""
    (query_ids, q), (ids, c) = queries, candidates
    width = -max(q.shape[1], c.shape[1]) // RESOLUTIONS[0] * -RESOLUTIONS[0]
    q, c = widened(q, width), widened(c, width)
    levels = [(segment_statistics(q, size), segment_statistics(c, size)) for size in RESOLUTIONS]
    # Rounding must never push a bound below the true score.
    slack = 1e-9 * np.linalg.norm(q.astype(float), axis=1) * np.linalg.norm(c.astype(float), axis=1).max() + 1e-6
    bounds = levels[0][0] @ levels[0][1].T
    for row, query_id in enumerate(query_ids):
        others = ids != query_id
        bound = np.where(others, bounds[row], -np.inf)
        threshold = -np.inf
        if others.sum() > k:
            likely = np.argpartition(-bound, k - 1)[:k]
            threshold = (c[likely] @ q[row]).min() - slack[row]
        left = np.flatnonzero(others & (bound >= threshold))
        for of_queries, of_candidates in levels[1:]:
            left = left[of_candidates[left] @ of_queries[row] >= threshold]
        scores = c[left] @ q[row]
        best = np.lexsort((ids[left], -scores))[:k]
        yield query_id, ids[left][best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` highest inner products of each query: (query_id, rank, vec_id, score).

    Both tables have an ``id`` and an array ``values`` of long integers. Ties go
    to the smaller id; a candidate with the query's own id is left out. A query id
    that occurs several times is asked once, with its smallest vector.
    """
    queries = queries.groupBy("id").agg(F.min("values").alias("values"))
    # The blocks are read many times, so they are written once.
    asked = stored(packed(queries, QUERY_BLOCK), "query-blocks")
    offered = stored(packed(vectors, CANDIDATE_BLOCK), "vector-blocks")
    pairs = offered.crossJoin(asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                ids, vecs, n, q_ids, q_vecs, q_n = (c[pair].as_py() for c in batch.columns)
                found = list(top_of_block(unpacked(q_ids, q_vecs, q_n), unpacked(ids, vecs, n), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                     pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str,
                    scale: int = SCALE) -> DataFrame:
    """(id, values) with each component x as floor(scale * x); unusable vectors left out."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("values")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other vectors of every hundredth row of ``embeddings``."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))

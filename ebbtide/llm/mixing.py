"""Mix sources to target weights by taking whole documents.

Every source gets a share of all words by its weight. It can't give more than
``MAX_REPEATS`` times its own words; what is beyond goes to the other sources
by weight. Each document is then taken a whole number of times, so that the
words taken from a source come as close to its target as whole documents allow:

1. all documents are taken as often as the target holds the source in full;
2. for the rest, documents are counted by exact length, and the same fraction
   of each length is planned;
3. the words still missing are fitted by a bounded knapsack over the lengths
   (which sums can be reached with the documents left?), solved exactly;
4. of each length, the planned number of documents is drawn by a seeded hash.

Only counts by length meet in one place: the plan of a source is made from its
table of lengths, whatever number of documents stands behind it.

Results for unusual rows: NULL, empty and wordless texts have size 0 and add
nothing; a NULL source is a source of its own, sorted last; repeated rows are
documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.common import numbered, positions, read_table, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_011
#: Below this many missing words the knapsack takes over from the even plan.
KNAPSACK_WORDS = 1 << 16

PLAN = ("source string, size long, n long, source_size long, target double, rounds int,"
        " extra long")

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take per source: all words by weight, none above its limit."""
    goal, free, left = [0.0] * len(sizes), set(range(len(sizes))), Fraction(sum(sizes))
    while free:
        total = sum(Fraction(weights[i]) for i in free)
        share = {i: left * Fraction(weights[i]) / total for i in free}
        over = {i for i in free if share[i] > repeats * sizes[i]}
        for i in over or free:
            goal[i] = float(repeats * sizes[i] if i in over else share[i])
        if not over:
            break
        left -= sum(repeats * sizes[i] for i in over)
        free -= over
    return goal


def closest_sum(lengths: np.ndarray, counts: np.ndarray, goal: int) -> np.ndarray:
    """How many of each length to take so that the sum is as near below ``goal`` as possible.

    Bounded knapsack: bit s of an integer says whether sum s can be reached.
    Counts are split into powers of two, each taken or not.
    """
    reached, within, steps = 1, (1 << (goal + 1)) - 1, []
    for at in np.flatnonzero((lengths > 0) & (lengths <= goal) & (counts > 0)):
        length, left, pack = int(lengths[at]), min(int(counts[at]), goal // int(lengths[at])), 1
        while left and not reached >> goal & 1:
            pack = min(pack, left)
            steps.append((at, pack, reached))
            reached |= reached << length * pack & within
            left, pack = left - pack, 2 * pack
    taken, rest = np.zeros(len(lengths), np.int64), reached.bit_length() - 1
    for at, pack, before in reversed(steps):
        if not before >> rest & 1:
            taken[at] += pack
            rest -= int(lengths[at]) * pack
    return taken


def plan_lengths(lengths: np.ndarray, counts: np.ndarray, goal: int) -> np.ndarray:
    """How many documents of each length to take for ``goal`` words (below their sum)."""
    total = int((lengths * counts).sum())
    if goal <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    exact = [int(n) * goal for n in counts]
    taken = np.array([x // total for x in exact], np.int64)
    missing = goal - int((lengths * taken).sum())
    for at in sorted(range(len(exact)), key=lambda i: -(exact[i] % total)):
        if missing <= KNAPSACK_WORDS:
            break
        if 0 < lengths[at] <= missing and taken[at] < counts[at]:
            taken[at] += 1
            missing -= int(lengths[at])
    return taken + closest_sum(lengths, counts - taken, missing)


def mix(docs: DataFrame, id_column: str, source_column: str = "source", text_column: str = "text",
        weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS,
        seed: int = SEED) -> DataFrame:
    """One row (id, size, source_size, target, copies) per document.

    ``id_column`` tells the documents apart. Sources sorted by code point take
    the ``weights`` in turn, starting over at the end. There is one weight per
    source, so the list of sources is taken to be short enough for the driver.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              n_words(F.col(text_column)).alias("size")), "document-sizes")
    by_length = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    totals = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()
    totals = sorted(totals, key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [int(r[1]) for r in totals]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], repeats)
    per_source = [(r[0], size, goal, int(min(goal // size, repeats)) if size else 0)
                  for r, size, goal in zip(totals, sizes, goals)]
    sources = docs.sparkSession.createDataFrame(
        per_source, "source string, source_size long, target double, rounds int")

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        first = lengths.iloc[0]
        goal = 0 if first.rounds >= repeats else round(first.target - first.rounds * first.source_size)
        lengths = lengths.sort_values("size", ignore_index=True)
        return lengths.assign(extra=plan_lengths(lengths["size"].to_numpy(), lengths["n"].to_numpy(), goal))

    joined = by_length.alias("l").join(
        F.broadcast(sources).alias("s"), F.col("l.source").eqNullSafe(F.col("s.source")))
    joined = joined.select("l.source", "size", "n", "source_size", "target", "rounds")
    plans = stored(joined.groupBy("source").applyInPandas(
        plan, PLAN), "mixing-plan")
    drawn = positions(rows.withColumn("draw", F.xxhash64("id", F.lit(seed))),
                      ["source", "size"], ["draw", "id"])
    return (drawn.alias("d")
            .join(plans.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                  & (F.col("d.size") == F.col("p.size")))
            .select("id", "d.size", "source_size", "target",
                    (F.col("rounds") + (F.col("position") < F.col("extra")).cast("int")).alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: some left out, some repeated, columns unchanged."""
    rows = numbered(docs, "documents")
    texts = rows.select("row_id", F.col("row.source").alias("source"), F.col("row.text").alias("text"))
    copies = mix(texts, "row_id", **settings).where("copies > 0").select(
        F.col("id").alias("row_id"), "copies")
    return (rows.join(copies, "row_id")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    mixed = mix(read_table(spark, data_dir, "documents"), "doc_id")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))

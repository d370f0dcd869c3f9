"""Deal documents over shards of equal row counts, keeping linked ones together.

Documents with equal texts are linked, and a link is cut when its ends lie in
different shards. Shards are found by balanced label propagation: linked
documents start in shards drawn by hash; in every round those whose text has
more company in another shard ask to move there, and each shard admits as many
as it has room for and as leave it. Rounds go on until no more links can be
mended. Documents without links then fill the shards up, so that
row counts differ by one at most (the law ``rows``).

A text with more copies than a shard holds must be cut somewhere. Its copies
are therefore dealt over up to ``PARTS`` nodes that move on their own, and no
step gathers the rows of one text in one task.

All steps are DataFrame operations; only row counts by pair of shards (and hashed
draw) reach the driver.
Results for unusual rows: a NULL text is linked with empty ones and has size 1;
documents without an id and repeated rows are placed like any other; an empty
table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.common import positions, read_table, stored

SHARDS = 8
PARTS = 64
#: Documents that ask to move are admitted by hashed draws, so many for each pair of shards.
DRAWS = 1024
#: Propagation ends after so many rounds in a row that moved no larger share of the asking documents.
IDLE_ROUNDS, LEAST_MOVED = 3, 0.001
#: A shard that admits a smaller share counts as full, and its askers look for another.
LEAST_ADMITTED = 0.1


def by_shard(values: list[int], shard: str = "shard") -> Column:
    """The value that belongs to the number in column ``shard``."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def counts_by_shard(rows: DataFrame, n: Column, shards: int) -> list[int]:
    found = dict(rows.groupBy("shard").agg(F.sum(n)).collect())
    return [int(found.get(s) or 0) for s in range(shards)]


def admitted(asked: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many draws of each (from, to) may move without filling a shard past its room.

    ``asked`` holds documents by (from, to, draw). All moves are allowed at first;
    then arrivals are taken back until each shard gets at most its free places
    and those of the documents that leave it. So full shards exchange documents,
    also in a ring of several shards.
    """
    moving = asked.sum(axis=2)
    while True:
        arriving, most = moving.sum(axis=0), np.maximum(room + moving.sum(axis=1), 0)
        if (arriving < most + 0.5).all():
            break
        moving = moving * np.minimum(most / np.maximum(arriving, 1e-9), 1)
    reached = np.concatenate([np.zeros((*room.shape, len(room), 1)), asked.cumsum(axis=2)], axis=2)
    draws = (reached <= moving[:, :, None] + 0.5).sum(axis=2) - 1
    moving = np.take_along_axis(reached, draws[:, :, None], axis=2)[:, :, 0]
    left = room + moving.sum(axis=1) - moving.sum(axis=0)
    for way in np.ndindex(draws.shape):  # whole draws leave places over, which others may fit
        source, to = way
        draws[way] = max(draws[way], (reached[way] <= moving[way] + left[to]).sum() - 1)
        more = reached[way][draws[way]] - moving[way]
        left[source], left[to] = left[source] + more, left[to] - more
    return draws


def propagate(nodes: DataFrame, quotas: list[int]) -> DataFrame:
    """Move ``nodes`` (group, part, n, shard) towards the shards of their groups.

    ``n`` is the number of documents in a node; ``quotas`` are the rows that
    each shard can hold. Every move brings documents to a shard where their text
    has at least as much company, so the rounds come to an end.
    """
    shards, full, turn, idle = len(quotas), set(), 0, 0
    while idle < IDLE_ROUNDS:
        is_open = ~F.col("shard").isin(list(full))
        # Of equal company, that in a shard with room counts more; else a new draw decides
        # in every round, so that about as many ask for one direction as for the other.
        pull = F.struct(F.sum("n").alias("n"), is_open.alias("open"),
                        F.xxhash64("group", "shard", F.lit(turn)).alias("draw"), "shard")
        support = nodes.groupBy("group", "shard").agg(pull.alias("pull"))
        best = (support.where(is_open).groupBy("group")
                .agg(F.max("pull").alias("best")))
        asking = stored(
            nodes.join(support, ["group", "shard"]).join(best, "group", "left")
            .select("group", "part", "n", "shard",
                    F.when(F.col("best") > F.col("pull"), F.col("best.shard")).alias("to"),
                    F.pmod(F.xxhash64("group", "part", F.lit(turn)), F.lit(DRAWS)).cast("int").alias("draw")),
            "moves")
        held, asked = np.zeros(shards), np.zeros((shards, shards, DRAWS))
        draw = F.when(F.col("to").isNotNull(), F.col("draw")).alias("draw")
        for shard, to, drawn, n in asking.groupBy("shard", "to", draw).agg(F.sum("n")).collect():
            held[shard] += n
            if to is not None:
                asked[shard, to, drawn] = n
        draws = admitted(asked, np.array(quotas) - held)
        moved = (asked * (np.arange(DRAWS) < draws[:, :, None])).sum(axis=(0, 2))
        wanted = asked.sum(axis=(0, 2))
        if not wanted.any() and not full:
            break
        idle = 0 if moved.sum() > LEAST_MOVED * wanted.sum() else idle + 1
        if wanted.any():
            full |= {s for s in range(shards) if moved[s] < LEAST_ADMITTED * wanted[s]}
        else:
            full = set()  # places may have become free since
        turn += 1
        way = F.col("shard") * shards + F.col("to")
        limit = F.element_at(F.array(*map(F.lit, draws.ravel().tolist())), way + 1)
        nodes = asking.select("group", "part", "n", F.when(
            F.col("to").isNotNull() & (F.col("draw") < limit), F.col("to"))
            .otherwise(F.col("shard")).alias("shard"))
    return nodes


def balanced_shards(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0) to every row.

    ``rows`` has a column ``group`` (never NULL), equal for linked rows. The
    columns of ``order`` tell rows apart.
    """
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS))), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    company = F.sum("n").over(Window.partitionBy("group"))  # of at most PARTS nodes
    linked = (rows.groupBy("group", "part").agg(F.count("*").alias("n"))
              .withColumn("company", company).where("company > 1")
              .select("group", "part", "n", F.pmod(F.xxhash64("group", "part"), F.lit(shards))
                      .cast("int").alias("shard")))
    settled = propagate(stored(linked, "shard-nodes"), quotas)
    placed = stored(rows.join(settled.select("group", "part", "shard"), ["group", "part"], "left")
                    .withColumn("shard", F.coalesce("shard", F.lit(shards))), "placed-rows")
    # The last "shard" holds the rows that have no link. They, and what is above a
    # quota, stand in one line and fill the free places, shard by shard.
    counts = counts_by_shard(placed, F.lit(1), shards + 1)
    limits = [*quotas, 0]
    above = [max(0, n - limit) for n, limit in zip(counts, limits)]
    kept = [min(n, limit) for n, limit in zip(counts, limits)]
    line_starts = [0, *accumulate(above)][:-1]
    fill_ends = list(accumulate(q - k for q, k in zip(quotas, kept)))
    fill_starts = [0, *fill_ends][:-1]
    numbered = positions(placed, ["shard"], order)
    limit = by_shard(limits)
    line = F.when(F.col("position") >= limit, F.col("position") - limit + by_shard(line_starts))
    ahead = F.size(F.filter(F.array(*map(F.lit, fill_ends)), lambda end: end <= F.col("line")))
    return (numbered.withColumn("line", line).withColumn("next", ahead)
            .withColumn("slot", F.when(F.col("line").isNull(), F.col("position")).otherwise(
                F.col("line") - by_shard([*fill_starts, 0], "next") + by_shard([*kept[:-1], 0], "next")))
            .withColumn("shard", F.when(F.col("line").isNull(), F.col("shard"))
                        .otherwise(F.col("next")).cast("int"))
            .drop("part", "position", "line", "next"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; equal texts share a shard where they fit."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
    return balanced_shards(rows, ["doc_id", "group"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

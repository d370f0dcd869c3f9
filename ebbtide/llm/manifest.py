"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group (a language, say) are leaves, numbered by rank. Runs of up
to ``FANOUT`` consecutive nodes are hashed into a node of the next level until
one is left, the group's subroot; the subroots are joined the same way into the
root. A node is labelled with the interval of leaf ranks that it covers. The
labels answer what a proof asks: the parent of a node is the node of the next
level whose interval contains it, found by an equal join on the interval's place
on that level; its siblings cover the parent's interval less its own.

A row's proof is the siblings of its ancestors, level by level. Whoever has a row
and its proof can compute the root again; any change of the row changes it.

Results for unusual rows: NULL fields are hashed as ``-``; rows of a NULL group
form a group, before all others; rows without an id come first in their group;
equal ids are ordered by digest, so repeated rows are leaves beside each other;
an empty table has no nodes and gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.common import id_fold, read_table, stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its size in bytes, ``:`` and its text; NULL as ``-``."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def leaves_of(rows: DataFrame, group: Column, order: Sequence[Column], leaf: Column) -> DataFrame:
    """Stored leaves (part_of, low, high, size, digest, row), ranked by ``order`` in their group.

    ``size`` is the number of leaves in the group; ``row`` holds all columns of
    ``rows``. Tasks sort one range of the rows each; a range starts at the rank
    where the ranges before it end.
    """
    keys = [f"order_{i}" for i in range(len(order))]
    sort = ["part_of", *keys, "digest"]
    place = F.monotonically_increasing_id().alias("place")  # ascends within a task
    dealt = stored(
        stored(rows.select(group.alias("part_of"), *[o.alias(k) for o, k in zip(order, keys)],
                           leaf.alias("digest"), F.struct("*").alias("row")), "manifest-rows")
        .repartitionByRange(*sort).sortWithinPartitions(*sort)
        .select("part_of", "digest", "row", F.spark_partition_id().alias("task"), place),
        "manifest-order")
    group_tasks = Window.partitionBy("part_of")
    earlier = group_tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy("part_of", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("part_of", "task", F.sum("n").over(group_tasks).alias("size"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    same = F.col("d.part_of").eqNullSafe(F.col("r.part_of")) & (F.col("d.task") == F.col("r.task"))
    rank = F.col("place") + F.col("shift")
    return (dealt.alias("d").join(stored(ranges, "manifest-ranges").alias("r"), same)
            .select("d.part_of", rank.alias("low"), (rank + 1).alias("high"), "size", "digest", "row"))


def next_level(nodes: DataFrame, width: int) -> DataFrame:
    """Parents of ``nodes``, each of which covers up to ``width`` leaves.

    A parent also lists its ``children``. The only node of a group goes up as it is.
    """
    low = F.col("low")
    return (nodes.groupBy("part_of", "size", (low - low % (width * FANOUT)).alias("start"))
            .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
            .select("part_of", F.col("start").alias("low"), F.array_max("children.high").alias("high"),
                    "size", "children",
                    F.when(F.col("size") > width, digest(F.array_join("children.digest", "")))
                    .otherwise(F.col("children")[0]["digest"]).alias("digest")))


def levels_over(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves``, stored; the last has one node per group."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [], 1
    while not levels or width < largest:
        levels.append(stored(next_level(levels[-1] if levels else leaves, width), "manifest-level"))
        width *= FANOUT
    return levels


def below(parents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` (up to ``width`` leaves each) with root, subroot and ``steps`` from their parents.

    A step holds the digests before and after a node in its parent; ``steps``
    lead from the node to the root.
    """
    low = F.col("c.low")
    inside = (F.col("c.part_of").eqNullSafe(F.col("p.part_of"))
              & (low - low % (width * FANOUT) == F.col("p.low")))
    before = F.filter("p.children", lambda other: other.high <= F.col("c.low"))
    after = F.filter("p.children", lambda other: other.low >= F.col("c.high"))
    step = F.struct(F.array_join(before.digest, "").alias("before"),
                    F.array_join(after.digest, "").alias("after"))
    return nodes.alias("c").join(parents.alias("p"), inside).select(
        "c.*", "p.subroot", "p.root",
        F.when(F.col("c.size") > width, F.concat(F.array(step), "p.steps"))
        .otherwise(F.col("p.steps")).alias("steps"))


def descend(top: DataFrame, levels: list[DataFrame], leaves: DataFrame) -> DataFrame:
    """``leaves`` with root, subroot and steps, handed down from the ``top`` level."""
    for depth in reversed(range(len(levels))):
        top = below(top, levels[depth - 1] if depth else leaves, FANOUT ** depth)
    return top


def with_proofs(rows: DataFrame, group: Column, order: Sequence[Column], leaf: Column) -> DataFrame:
    """(row, leaf, subroot, root, steps) for each of ``rows``.

    ``leaf`` is the digest of a row, ``group`` its group and ``order`` its place there.
    """
    leaves = leaves_of(rows, group, order, leaf)
    levels = levels_over(leaves)
    subroots = leaves_of(levels[-1].select("part_of", "digest"), F.lit(0), [F.col("part_of")], F.col("digest"))
    joined = levels_over(subroots)
    root = joined[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast("array<struct<before: string, after: string>>").alias("steps"))
    groups = descend(root, joined, subroots).select(
        F.col("row.part_of").alias("name"), F.col("digest").alias("subroot"), "root", "steps")
    top = levels[-1].join(groups, F.col("part_of").eqNullSafe(F.col("name"))).drop("name")
    return descend(top, levels, leaves).select(
        "row", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s.before, s.after)), ""))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by the siblings of a proof."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s.before, node, s.after))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, tried against copies of which a third lost their capitals."""
    docs = read_table(spark, data_dir, "documents").select(*FIELDS)
    lower_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(id_fold("doc_id", 3) == 0,
                      row_digest(*[lower_text if f == "text" else F.col(f) for f in FIELDS]))
    leaf = row_digest(*map(F.col, FIELDS))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.coalesce(received, leaf).alias("received"))
    proven = with_proofs(rows, F.col("lang"), [F.col("doc_id")], F.col("leaf"))
    found = proven.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                          folded_root(F.col("row.received"), F.col("steps")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

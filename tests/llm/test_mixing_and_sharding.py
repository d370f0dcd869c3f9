"""Source targets, exact sums, even shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import mixing, sharding
from ebbtide.llm.common import positions


def test_targets_share_the_excess_by_weight():
    assert mixing.targets([10, 10, 100], [5, 2, 1]) == [30, 30, 60]
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_closest_sum_is_the_best_reachable():
    lengths, counts = np.array([0, 4, 6, 9]), np.array([5, 2, 1, 2])
    sums = {sum(n * x for n, x in zip(lengths, taken))
            for taken in product(*(range(c + 1) for c in counts))}
    for goal in range(33):
        taken = mixing.closest_sum(lengths, counts, goal)
        assert (taken <= counts).all() and (lengths * taken).sum() == max(s for s in sums if s <= goal)


def test_mix_meets_targets_and_repeats_itself(odd_docs, odd_texts, no_docs):
    rows = mixing.mix(odd_docs, "doc_id").collect()
    sizes = {i: len((t or "").encode().split()) for i, t in odd_texts.items()}
    assert {r["id"]: r["size"] for r in rows} == sizes
    taken, targets = Counter(), {}
    for r in rows:
        source = ["a", "b", "~"][r["id"] % 3]
        taken[source] += r["size"] * r["copies"]
        targets[source] = (r["target"], r["source_size"])
        assert 0 <= r["copies"] <= mixing.MAX_REPEATS
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(sizes.values()))
    for source, (target, size) in targets.items():
        largest = max(sizes[i] for i in sizes if ["a", "b", "~"][i % 3] == source)
        assert abs(taken[source] - target) <= largest
    assert sorted(rows) == sorted(mixing.mix(odd_docs, "doc_id").collect())
    assert mixing.mix(no_docs, "doc_id").count() == 0


def test_mixed_documents_repeat_whole_rows(odd_docs, no_docs):
    copies = {r["id"]: r["copies"] for r in mixing.mix(odd_docs, "doc_id").collect()}
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.schema == odd_docs.schema
    assert max(Counter(r["doc_id"] for r in mixed.collect()).values()) <= max(copies.values())
    assert mixing.mixed_documents(no_docs).count() == 0


def test_positions_are_gapless_in_each_group(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"))
    found = defaultdict(list)
    for r in positions(rows, ["k"], ["id"]).collect():
        found[r["k"]].append(r["position"])
    assert len(found) == 3 and all(sorted(p) == list(range(len(p))) for p in found.values())


def test_shards_are_even_and_keep_copies_together(spark):
    """Half of the rows are copies of one text, more than three shards hold."""
    groups = ["hot"] * 500 + [f"pair{i // 2}" for i in range(200)] + [f"single{i}" for i in range(303)]
    rows = spark.createDataFrame(list(enumerate(groups)), "id long, group string")
    found = sharding.balanced_shards(rows, ["id"]).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(groups) and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {125, 126}
    shards = defaultdict(set)
    for r in found:
        shards[r["group"]].add(r["shard"])
    cut = sum(len(s) > 1 for g, s in shards.items() if g.startswith("pair"))
    assert cut <= 10


def test_full_shards_exchange_documents(spark):
    """Every row has one copy, so linked rows leave no place free."""
    rows = spark.range(40_000).withColumn("group", F.concat(F.lit("pair"), F.floor(F.col("id") / 2)))
    found = sharding.balanced_shards(rows, ["id"])
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {5000}
    cut = found.groupBy("group").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert cut <= 40


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_rows(spark, n):
    rows = spark.range(n).withColumn("group", F.lit("same"))
    found = sharding.balanced_shards(rows, ["id"]).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, 0) for s in range(n)]

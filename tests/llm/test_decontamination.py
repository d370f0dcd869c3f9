"""Benchmark items are found with a few edits, and nothing else is."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import decontamination as dc
from tests.llm.conftest import prose


def plain_edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d)))
    return min(row)


def edited(text: str, n: int, seed: int) -> str:
    draw, chars = random.Random(seed), list(text)
    for _ in range(n):
        at = draw.randrange(len(chars))
        chars[at] = draw.choice(["", "q", chars[at] + "q"])
    return "".join(chars)


@pytest.mark.parametrize("seed", range(8))
def test_bit_vectors_equal_the_full_table(seed):
    item, around = prose(seed, 12), prose(seed + 50, 20)
    text = around[:40] + edited(item, seed, seed) + around[40:]
    assert dc.best_occurrence(item, text)[0] == plain_edits(item, text)


def test_items_are_found_within_their_budget(spark, odd_docs, odd_texts, no_docs):
    items = {1: prose(501, 20), 2: prose(502, 40), 3: "  ", 4: None, 5: prose(505, 20)}
    table = spark.createDataFrame([*items.items(), (1, items[1]), (None, prose(506, 20))],
                                  "item_id long, text string")
    budget = dc.edit_budget(items[2])
    planted = {101: "x " + items[1].upper().replace(" ", " \n ") + " y", 102: edited(items[2], budget, 3),
               103: prose(7) + " " + items[1] + " " + items[1], 104: edited(items[5], 40, 1),
               105: items[2][:len(items[2]) // 2]}
    docs = spark.createDataFrame([*planted.items(), *odd_texts.items()], "doc_id long, text string")
    found = docs.select("doc_id", dc.item_matches(table, docs["text"]).alias("m")).collect()
    got = {r["doc_id"]: [(m["item_id"], m["edits"]) for m in r["m"]] for r in found if r["m"]}
    assert got.keys() == {101, 102, 103}
    assert got[101] == [(1, 0)] and got[103] == [(1, 0), (1, 0)]
    assert got[102][0][0] == 2 and 0 < got[102][0][1] <= budget
    match = next(r for r in found if r["doc_id"] == 103)["m"][1]
    assert dc.normal_form(planted[103])[match["start"]:match["end"]] == items[1]


def test_clean_documents_stay(spark, odd_docs, no_docs):
    table = spark.createDataFrame([(1, prose(3, 40)), (2, prose(900, 20))], "item_id long, text string")
    kept = dc.without_benchmark_items(odd_docs, table)
    assert kept.schema == odd_docs.schema
    assert odd_docs.count() - kept.count() == 3  # a text that starts with the item, and its copies
    assert dc.without_benchmark_items(odd_docs, table.limit(0)).count() == odd_docs.count()
    assert dc.without_benchmark_items(no_docs, table).count() == 0


def test_large_item_tables_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(dc, "PASS_CHARS", 300)
    items = [(i, prose(600 + i, 15)) for i in range(9)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in items], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("doc_id", dc.item_matches(table, docs["text"]).alias("m")).collect()
    assert all([m["item_id"] for m in r["m"]] == [r["doc_id"]] for r in rows)


def test_short_items_are_found_as_whole_words_only(spark):
    table = spark.createDataFrame([(1, "Blue whale"), (2, "42!")], "item_id long, text string")
    texts = ["a BLUE\n whale, 42!", "blue whales", "ablue whale", "(blue whale) 142! 42!x", "blue-whale"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", dc.item_matches(table, docs["text"]).alias("m")).collect()
    assert {r["doc_id"]: sorted(m["item_id"] for m in r["m"]) for r in rows} == {
        0: [1, 2], 1: [], 2: [], 3: [1, 2], 4: []}


def test_whole_documents_agree_with_the_full_table(spark):
    items = {i: prose(700 + i, 4) for i in range(6)}
    texts = {i * 10 + n: f"{prose(i, 6)} {edited(items[i], n, n)} {prose(i + 40, 6)}" for i in items for n in range(4)}
    found = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumn(
        "m", dc.item_matches(spark.createDataFrame([*items.items()], "item_id long, text string"), F.col("text")))
    got = {(r["doc_id"], m["item_id"]) for r in found.collect() for m in r["m"]}
    assert got == {(d, i) for d, text in texts.items() for i, item in items.items()
                   if plain_edits(dc.normal_form(item), dc.normal_form(text)) <= dc.edit_budget(item)}

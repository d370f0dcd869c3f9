"""Fingerprints, links and components against plain loops."""

from __future__ import annotations

import random

import pytest
import xxhash

from ebbtide.llm import near_duplicates as nd


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, max_bits: int) -> dict:
    first = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if first[b] < first[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    first[a], changed = first[b], True
    return first


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def test_groups_equal_plain_loops(odd_docs, odd_texts, no_docs):
    rows = {r["id"]: r for r in nd.near_duplicate_groups(odd_docs).collect()}
    prints = {i: plain_simhash(t) for i, t in odd_texts.items()}
    assert {i: r["fingerprint"] for i, r in rows.items()} == {i: signed(p) for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in rows.items()} == plain_components(prints, 2)
    assert nd.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowded", [False, True])
def test_links_lose_nothing(spark, monkeypatch, max_bits, crowded):
    """Families of fingerprints a few bits apart, with and without crowded cells."""
    if crowded:
        monkeypatch.setattr(nd, "PAIRWISE_CELL", 2)
    draw = random.Random(7)
    prints = {0, (1 << 64) - 1, 1 << 63, 1}
    for _ in range(6):
        centre = draw.getrandbits(64)
        prints |= {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(12)}
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    roots = {r["node"]: r["root"] for r in nd.components(nd.close_pairs(table, max_bits)).collect()}
    by_place = dict(enumerate(sorted(prints)))
    wanted = plain_components(by_place, max_bits)
    found = {i: roots.get(signed(p), signed(p)) for i, p in by_place.items()}
    groups = lambda of: {frozenset(i for i in of if of[i] == g) for g in of.values()}
    assert groups(found) == groups(wanted)


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert nd.components(links).select("root").distinct().count() == 1


def test_one_document_of_each_group_stays(odd_docs, odd_texts, no_docs):
    twice = odd_docs.unionByName(odd_docs.where("doc_id in (7, 33)"))
    kept = nd.without_near_duplicates(twice)
    assert kept.schema.names == odd_docs.schema.names
    components = plain_components({i: plain_simhash(t) for i, t in odd_texts.items()}, 2)
    found = [components[r["doc_id"]] for r in kept.collect()]
    assert sorted(found) == sorted(set(components.values()))
    assert nd.without_near_duplicates(no_docs).count() == 0

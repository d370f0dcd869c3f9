"""Running totals and order statistics, against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ebbtide.operators import ordering
from ebbtide.operators.ordering import count_below, running_totals, values_at_ranks


def _rows(n, seed=7):
    rnd = random.Random(seed)
    # Two groups, many ties, and a value shared by a third of the rows.
    out = []
    for i in range(n):
        g = "a" if i % 3 else "b"
        v = 5.0 if i % 3 == 1 else float(rnd.randint(0, 40))
        out.append((g, v, rnd.randint(1, 3)))
    return out


def _brute(rows, descending):
    exp = {}
    for g, v, w in rows:
        exp.setdefault((g, v), 0)
    out = {}
    for (g, v) in exp:
        out[(g, v)] = sum(w for g2, v2, w in rows if g2 == g and (v2 >= v if descending else v2 <= v))
    return out


def test_running_totals_split_matches_brute_force(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "g string, v double, w int")
    for descending in (False, True):
        got = running_totals(df, ["g"], "v", ["w"], descending=descending, ranges=5,
                             rows_per_range=10).collect()
        exp = _brute(rows, descending)
        assert len(got) == len(rows)
        for r in got:
            assert r["cum_w"] == exp[(r["g"], r["v"])]


def test_running_totals_without_split_and_without_groups(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = running_totals(df, [], "v", ["w"]).collect()
    for r in got:
        assert r["cum_w"] == sum(w for _, v, w in rows if v <= r["v"])


def test_running_positions_with_tiebreak_are_unique(spark):
    rows = [(1.0, i) for i in range(50)] + [(0.5, i) for i in range(50, 60)]
    df = spark.createDataFrame(rows, "v double, id int").withColumn("one", F.lit(1))
    got = running_totals(df, [], "v", ["one"], tiebreak=["id"], ranges=4, rows_per_range=5)
    ranks = sorted(r["cum_one"] for r in got.collect())
    assert ranks == list(range(1, 61))


def test_values_at_ranks_is_exact(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([("x", v) for v in vals], "column string, value double")
    ranks = spark.createDataFrame([("x", "r", r) for r in range(1, 9)],
                                  "column string, target string, r bigint")
    got = {r["r"]: r["value"] for r in values_at_ranks(df, ["column"], "value", ranks).collect()}
    assert got == dict(enumerate(sorted(vals), start=1))


def test_values_at_ranks_finds_far_close_and_special_values(spark):
    rnd = random.Random(5)
    inf = float("inf")
    groups = {
        "far": [10.0 ** rnd.randint(-300, 300) * rnd.choice([-1, 1]) for _ in range(300)],
        "close": [1.0 + i * 2.0 ** -52 for i in range(100)] + [1e18, -1e18],
        None: [7.0] * 200 + [inf, -inf, -0.0, 0.0, 8.0],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    wanted = {(g, r): sorted(vs)[r - 1] for g, vs in groups.items() for r in (1, 2, 3, 50, 99, len(vs))}
    ranks = spark.createDataFrame([(g, "x", r) for g, r in wanted], "g string, target string, r bigint")
    got = values_at_ranks(df.repartition(5), ["g"], "v", ranks).collect()
    assert {(r["g"], r["r"]): r["value"] for r in got} == wanted


def test_values_at_ranks_sends_counts_not_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BINS", 8)
    df = spark.range(0, 100_000, 1, 4).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    ranks = spark.createDataFrame([("a", "x", 1 + 77_777)], "g string, target string, r bigint")
    counted = []
    plain = ordering.join_small

    def watched(big, small, *args):
        if "_upto" in big.columns:
            counted.append(big.count())
        return plain(big, small, *args)

    monkeypatch.setattr(ordering, "join_small", watched)
    assert values_at_ranks(df, ["g"], "v", ranks).first()["value"] == 77_777.0
    assert len(counted) > 1 and max(counted) <= 8


def test_count_below_is_a_binary_search(spark):
    import bisect

    rnd = random.Random(3)
    rows = []
    for _ in range(500):
        size = rnd.choice([0, 1, 2, 5, 63, 64, 100])
        bounds = sorted(rnd.choice([0.1, 0.2, 0.5, rnd.random()]) for _ in range(size))
        rows.append((bounds, rnd.choice([0.1, 0.2, 0.5, rnd.random(), -1.0, 2.0])))
    df = spark.createDataFrame(rows, "b array<double>, k double")
    got = [r[0] for r in df.select(count_below(F.col("b"), F.col("k"), 127)).collect()]
    assert got == [bisect.bisect_left(b, k) for b, k in rows]


def test_null_groups_have_equal_totals_split_and_whole(spark):
    df = spark.createDataFrame([(g, i, 1) for g in ("a", None) for i in range(40)],
                               "g string, v int, w int")
    whole = running_totals(df, ["g"], "v", ["w"])
    split = running_totals(df, ["g"], "v", ["w"], ranges=4, rows_per_range=5)
    assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))
    assert split.where("g is null and cum_w is null").count() == 0

"""Shuffle joins equal broadcast joins and copy nothing; salted top-k equals brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadlake.operators.joins import sized_join
from threadlake.operators.ranking import top_k_per_group


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(11)
    # A third of the big side sits on one key; some keys have no match and one is null.
    keys = ["hot"] * 300 + [f"k{rng.randint(0, 40)}" for _ in range(600)] + [None] * 5
    big = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, row long")
    small = spark.createDataFrame([("hot", 1), *[(f"k{i}", i) for i in range(0, 40, 2)], (None, 99)], "key string, v long")
    return big, small


def test_shuffle_join_does_not_copy_the_small_side(sides):
    big, small = sides
    plan = sized_join(big, small, ["key"], "inner", small_rows=10, max_rows=5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_join_equals_broadcast(sides, how):
    big, small = sides
    broadcast = Counter(map(tuple, sized_join(big, small, ["key"], how, small_rows=1).collect()))
    shuffled = Counter(map(tuple, sized_join(big, small, ["key"], how, small_rows=10, max_rows=5).collect()))
    assert broadcast == shuffled and sum(broadcast.values()) > 0


def test_top_k_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("hot", f"a{i:03d}", rng.randint(0, 5)) for i in range(400)]
    rows += [(f"g{g}", f"a{i:03d}", rng.randint(0, 5)) for g in range(5) for i in range(rng.randint(1, 15))]
    df = spark.createDataFrame(rows, "grp string, item string, score long")
    got = {(r["grp"], r["rank"]): r["item"] for r in top_k_per_group(
        df, ["grp"], [F.col("score").desc(), F.col("item").asc()], 10, spread_by=["item"]).collect()}
    expected = {}
    for grp in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[2], r[1]))[:10]
        for rank, r in enumerate(ranked, start=1):
            expected[(grp, rank)] = r[1]
    assert got == expected

"""Frequent itemsets against the eight-basket example and brute-force enumeration."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from conftest import baskets_df

GOLDEN = [[2, 10, 3], [2, 10, 3, 7], [2, 10], [2, 10, 7], [2, 3], [2, 99], [10, 3], [2, 7]]

GOLDEN_ITEMSETS = {
    (10,): 5, (2, 10): 4, (2,): 7, (3,): 4, (3, 10): 3, (2, 3, 10): 2,
    (2, 3): 3, (7,): 3, (7, 10): 2, (2, 7, 10): 2, (2, 7): 3,
}


def brute_force(rows, min_count, max_len=None):
    """Every itemset held by at least ``min_count`` baskets, by enumeration."""
    counts = Counter()
    for row in rows:
        if row is None:
            continue
        items = sorted(set(row))
        for k in range(1, len(items) + 1):
            if max_len is not None and k > max_len:
                break
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= max(min_count, 1)}


def mined(spark, rows, min_count, **kw):
    weighted = B.compact(baskets_df(spark, rows).where(F.col("items").isNotNull()).select(
        F.array_sort(F.array_distinct("items")).alias("items")))
    out = M.mine_weighted(weighted, min_count, **kw).collect()
    return {tuple(r["items"]): r["freq"] for r in out}


def test_golden_itemsets(spark):
    n = len(GOLDEN)
    assert M.min_count_for(0.25, n) == 2
    assert mined(spark, GOLDEN, 2) == GOLDEN_ITEMSETS


def test_threshold_uses_double_ceiling():
    assert M.min_count_for(0.07, 100) == 8
    assert M.min_count_for(0.0, 10) == 0
    with pytest.raises(ValueError):
        M.min_count_for(1.1, 10)


def test_empty_and_null_baskets(spark):
    # Empty baskets count towards N and hold nothing.
    assert mined(spark, [[1], [], []], M.min_count_for(0.5, 3)) == {}
    # No rows: no itemsets and no error.
    assert mined(spark, [], 1) == {}


def test_support_zero_reports_only_occurring_sets(spark):
    assert mined(spark, [[1], [2]], 0) == {(1,): 1, (2,): 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [rnd.sample(range(-3, 12), rnd.randint(0, 7)) for _ in range(150)]
    rows += [[5]] * 60  # a hot one-item basket
    rows += [[0, 1, 2, 3, 4, 5, 6]] * 3
    for min_count in (3, 10, 40):
        assert mined(spark, rows, min_count) == brute_force(rows, min_count)
    assert mined(spark, rows, 5, max_len=2) == brute_force(rows, 5, max_len=2)


def test_weighted_equals_unweighted_and_partition_count(spark):
    rnd = random.Random(7)
    rows = [sorted(set(rnd.sample(range(8), rnd.randint(1, 5)))) for _ in range(300)]
    plain = mined(spark, rows, 12)
    weighted = B.compact(baskets_df(spark, rows).repartition(5))
    again = {tuple(r["items"]): r["freq"] for r in M.mine_weighted(weighted, 12).collect()}
    assert plain == again == brute_force(rows, 12)


def test_anchored_slices_partition_the_result(spark):
    rnd = random.Random(11)
    rows = [sorted(set(rnd.sample(range(10), rnd.randint(1, 6)))) for _ in range(200)]
    weighted = B.compact(baskets_df(spark, rows))
    full = {tuple(r["items"]): r["freq"] for r in M.mine_weighted(weighted, 15).collect()}
    parts = {}
    for anchors in ([0, 1, 2], [3, 4, 5, 6], [7, 8, 9]):
        got = {tuple(r["items"]): r["freq"] for r in M.mine_weighted(weighted, 15, anchors=anchors).collect()}
        assert not set(got) & set(parts)
        parts.update(got)
    assert parts == full


def test_closed_and_maximal(spark):
    rows = GOLDEN
    frequent = brute_force(rows, 2)
    df = spark.createDataFrame([(list(k), v) for k, v in frequent.items()], "items array<int>, freq bigint")
    maximal = {tuple(r["items"]) for r in M.maximal_itemsets(df).collect()}
    closed = {tuple(r["items"]) for r in M.closed_itemsets(df).collect()}

    def supersets(a):
        return [b for b in frequent if set(a) < set(b)]

    assert maximal == {a for a in frequent if not supersets(a)}
    assert closed == {a for a in frequent if all(frequent[b] < frequent[a] for b in supersets(a))}


def test_rank_items_breaks_ties_by_item(spark):
    weighted = B.compact(baskets_df(spark, [[5, 4], [4, 5], [6]]))
    ranked = M.rank_items(M.frequent_items(weighted, 1)).orderBy("rank").collect()
    assert [(r["item"], r["rank"]) for r in ranked] == [(4, 0), (5, 1), (6, 2)]


def test_grouped_mining_uses_each_groups_threshold(spark):
    rows = [(0, [1, 2], 1)] * 4 + [(0, [3], 1)] + [(1, [1, 2], 1)] * 2 + [(1, [4], 1)] * 3
    df = spark.createDataFrame(rows, "group bigint, items array<int>, weight bigint")
    th = spark.createDataFrame([(0, 4), (1, 3)], "group bigint, min_count bigint")
    got = {(r["group"], tuple(r["items"])): r["freq"] for r in M.mine_grouped(df, th).collect()}
    assert got == {(0, (1,)): 4, (0, (2,)): 4, (0, (1, 2)): 4, (1, (4,)): 3}


def test_support_threshold_table(spark):
    weighted = B.compact(baskets_df(spark, [[1]] * 7 + [[2]] * 93))
    row = M.support_threshold(weighted, 0.07).first()
    assert (row["n_baskets"], row["min_count"]) == (100, math.ceil(0.07 * 100))

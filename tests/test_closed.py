"""Direct search for closed and maximal itemsets against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from basketlab.operators.closed import closed_weighted


def search(spark, baskets, min_count):
    rows = [(sorted(items), weight) for items, weight in baskets]
    found = closed_weighted(spark.createDataFrame(rows, "items array<int>, weight bigint"), min_count).collect()
    sets = {tuple(r["items"]): (r["freq"], r["maximal"]) for r in found}
    assert len(sets) == len(found)
    return sets


def brute_force(baskets, min_count):
    items = sorted(set().union(*(b for b, _ in baskets)))
    count = lambda s: sum(w for b, w in baskets if s <= b)
    frequent = {s: count(set(s)) for n in range(1, len(items) + 1) for s in combinations(items, n)}
    frequent = {s: n for s, n in frequent.items() if n >= max(min_count, 1)}
    larger = {s: [n for t, n in frequent.items() if set(s) < set(t)] for s in frequent}
    return {s: (n, not larger[s]) for s, n in frequent.items() if n not in larger[s]}


def test_closed_sets_match_brute_force(spark):
    draw = random.Random(5)
    for share, min_count in ((0.3, 1), (0.6, 3), (0.8, 0)):
        baskets = [({i - 2 for i in range(8) if draw.random() < share}, draw.randint(1, 3)) for _ in range(25)]
        baskets += [({1, 2, 3}, 4), (set(), 9)]
        assert search(spark, baskets, min_count) == brute_force(baskets, min_count)


def test_dense_baskets_have_few_closed_sets(spark):
    whole = set(range(40))
    assert search(spark, [(whole, 1)] * 30, 2) == {tuple(range(40)): (30, True)}
    # Items that always come in pairs: one closed set for each choice of pairs.
    pairs = [({2 * k, 2 * k + 1}, 1) for k in range(20)]
    found = search(spark, [(whole, 5), *pairs], 1)
    assert found == {tuple(range(40)): (5, True)} | {tuple(sorted(p)): (6, False) for p, _ in pairs}


def test_no_frequent_item(spark):
    assert search(spark, [({1}, 1), (set(), 1)], 5) == {}

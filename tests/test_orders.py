"""Revenue of item sets and purchase sequences against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from basketlab.operators.revenue import revenue_itemsets


@pytest.mark.parametrize("min_share", [0.02, 0.2, 1.0])
def test_revenue_itemsets_match_brute_force(spark, min_share):
    draw = random.Random(3)
    lines = [(draw.randrange(60), draw.choice("ABCDEFé"), float(draw.choice([1, 2, 5, 400]))) for _ in range(200)]
    orders = defaultdict(lambda: defaultdict(float))
    for order, item, revenue in lines:
        orders[order][item] += revenue
    least = min_share * sum(r for _, _, r in lines)
    expected = {}
    for n in range(1, 8):
        for items in combinations("ABCDEFé", n):
            holding = [o for o in orders.values() if set(items) <= set(o)]
            revenue = sum(o[i] for o in holding for i in items)
            if holding and revenue >= least:
                expected[items] = (len(holding), revenue)
    rows = revenue_itemsets(spark.createDataFrame(lines, "order_id bigint, item string, revenue double"), min_share).collect()
    assert {tuple(r["items"]): (r["n_orders"], r["revenue"]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_a_set_may_earn_enough_although_no_part_does(spark):
    lines = [(1, "a", 4.0), (1, "b", 4.0), (2, "c", 2.0)]
    rows = revenue_itemsets(spark.createDataFrame(lines, "order_id bigint, item string, revenue double"), 0.8).collect()
    assert [tuple(r) for r in rows] == [(["a", "b"], 1, 8.0)]
    assert revenue_itemsets(spark.createDataFrame([], "order_id bigint, item string, revenue double"), 0.5).count() == 0


def all_sequences(history):
    """Every sequence that a history has."""
    found = {()}
    for items in history:
        subsets = [s for n in range(1, len(items) + 1) for s in combinations(sorted(items), n)]
        found |= {(*before, s) for before in found for s in subsets}
    return found - {()}

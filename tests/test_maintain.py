"""Itemsets and border after each run against counting everything anew (the baskets are made up)."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest

from basketlab.plans import maintain
from basketlab.sources.tables import WEIGHTED_BASKETS_SCHEMA


def direct(rows, support):
    """Itemsets and border of each batch's latest load, level by level."""
    last = {}
    for _, batch, *_, loaded in rows:
        last[batch] = max(last.get(batch, loaded), loaded)
    baskets = [({x for x in items if x is not None}, weight) for _, batch, items, weight, loaded in rows
               if loaded == last[batch] and items is not None and weight is not None and weight > 0]
    least = max(math.ceil(support * float(sum(w for _, w in baskets))), 1)
    found, level = {}, [(x,) for x in sorted({x for b, _ in baskets for x in b})]
    while level:
        counts = {items: sum(w for b, w in baskets if b.issuperset(items)) for items in level}
        found |= {items: (n, "frequent" if n >= least else "border") for items, n in counts.items()}
        frequent = {items for items, n in counts.items() if n >= least}
        known = sorted({x for items in frequent for x in items})
        size = len(level[0]) + 1
        level = [c for c in combinations(known, size) if all(s in frequent for s in combinations(c, size - 1))]
    return found


@pytest.fixture(scope="module")
def loads():
    """Loads in order of arrival; some batches come twice, one of them with its older load last."""
    draw = random.Random(17)
    made, row = [], 0
    for batch, day, items in ((1, 1, 6), (2, 2, 6), (3, 3, 9), (1, 4, 4), (4, 9, 9), (4, 5, 3), (3, 8, 0)):
        load = []
        for _ in range(40 if items else 3):
            basket = [draw.choice([*range(items), None, 0, 1]) if items else None for _ in range(draw.randint(0, 5))]
            weight = draw.choice([1, 2, 30, None, 0, -4])
            load.append((row, batch, None if draw.random() < 0.05 or not items else basket, weight, datetime(2026, 1, day)))
            row += 1
        made.append(load)
    return made


def as_found(table):
    return {tuple(r["items"]): (r.freq, r.status) for r in table.collect()}


def test_each_run_equals_counting_everything(spark, loads, scratch_dir):
    state, seen = f"{scratch_dir}/state", []
    for load in loads:
        seen += load
        table = spark.createDataFrame(seen, WEIGHTED_BASKETS_SCHEMA)
        want = direct(seen, 0.15)
        assert as_found(maintain.maintain_itemsets(spark, table, state, 0.15)) == want
    assert {status for _, status in want.values()} == {"frequent", "border"}
    assert as_found(maintain.maintain_itemsets(spark, table, state, 0.15)) == want  # nothing new


def test_a_stopped_run_is_taken_again(spark, loads, scratch_dir, monkeypatch):
    state = f"{scratch_dir}/state"
    first, both = loads[0], loads[0] + loads[1]
    maintain.maintain_itemsets(spark, spark.createDataFrame(first, WEIGHTED_BASKETS_SCHEMA), state, 0.1)

    def stop(*_):
        raise RuntimeError("stopped")

    table = spark.createDataFrame(both, WEIGHTED_BASKETS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(maintain, "updated_border", stop)
        maintain.maintain_itemsets(spark, table, state, 0.1)
    assert as_found(maintain.maintained_itemsets(spark, state)) == direct(first, 0.1)
    assert as_found(maintain.maintain_itemsets(spark, table, state, 0.1)) == direct(both, 0.1)


def test_known_counts_spare_a_pass_over_all_baskets(spark, loads, scratch_dir, monkeypatch):
    """A load that repeats the baskets of another changes no threshold, so nothing is counted anew."""
    state = f"{scratch_dir}/state"
    copies = [(row, 99, items, weight, loaded) for row, _, items, weight, loaded in loads[0]]
    maintain.maintain_itemsets(spark, spark.createDataFrame(loads[0], WEIGHTED_BASKETS_SCHEMA), state, 0.1)
    passes = Counter()
    original = maintain.updated_border
    monkeypatch.setattr(maintain, "updated_border", lambda known, change, baskets, least: original(
        known, change, lambda: passes.update(["all"]) or baskets(), least))
    table = spark.createDataFrame(loads[0] + copies, WEIGHTED_BASKETS_SCHEMA)
    assert as_found(maintain.maintain_itemsets(spark, table, state, 0.1)) == direct(loads[0] + copies, 0.1)
    assert not passes


def test_no_loads(spark, scratch_dir):
    none = spark.createDataFrame([], WEIGHTED_BASKETS_SCHEMA)
    assert maintain.maintain_itemsets(spark, none, f"{scratch_dir}/state").count() == 0

"""Pruning, encoding and pattern bases against direct computation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from basketlab.operators import baskets as B
from conftest import baskets_df

RANKS = {5: 0, 3: 1, 9: 2, 1: 3}


@pytest.fixture(scope="module")
def made():
    draw = random.Random(4)
    return [sorted(draw.sample([1, 3, 5, 9, 20, 21], draw.randint(0, 6))) for _ in range(80)] + [[], [20], [20, 21]]


@pytest.fixture(scope="module")
def ranked(spark):
    return spark.createDataFrame(list(RANKS.items()), "item int, rank int")


@pytest.fixture(scope="module")
def patterns(made):
    found = Counter()
    for basket in made:
        known = sorted((x for x in basket if x in RANKS), key=RANKS.get)
        found.update((x, tuple(known[:at])) for at, x in enumerate(known))
    return found


def test_pruned_and_encoded_baskets_keep_every_basket(spark, made, ranked):
    baskets = baskets_df(spark, made)
    pruned = {r.basket_id: r["items"] for r in B.prune_items(baskets, ranked).collect()}
    assert pruned == {i: [x for x in b if x in RANKS] for i, b in enumerate(made)}
    encoded = {r.basket_id: r.ranks for r in B.encode_ranks(baskets, ranked).collect()}
    assert encoded == {i: sorted(RANKS[x] for x in b if x in RANKS) for i, b in enumerate(made)}


def as_counts(table):
    return {(r["item"], tuple(r.prefix)): r.weight for r in table.collect()}


@pytest.mark.parametrize("item", [None, 9, 20])
def test_patterns_of_all_items_or_one(spark, made, ranked, patterns, item):
    want = {k: n for k, n in patterns.items() if item in (None, k[0])}
    assert as_counts(B.conditional_baskets(baskets_df(spark, made), ranked, item)) == want


def test_a_question_about_one_item_reads_one_bucket(spark, made, ranked, patterns, scratch_dir, capsys):
    path = f"{scratch_dir}/patterns"
    B.write_conditional_baskets(B.conditional_baskets(baskets_df(spark, made), ranked), path)
    assert as_counts(B.read_conditional_baskets(spark, path)) == patterns
    for item in (5, 1, 20):
        found = B.read_conditional_baskets(spark, path, item)
        assert as_counts(found) == {k: n for k, n in patterns.items() if k[0] == item}
        found.explain()
        plan = capsys.readouterr().out
        assert re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d+\)\]", plan)
        assert f"EqualTo(item,{item})" in plan

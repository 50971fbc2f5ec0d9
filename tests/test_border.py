"""Itemsets found in a sample and proved over all baskets."""

from __future__ import annotations

import os
import random

import pytest

from basketlab.operators.border import mine_by_sample, next_candidates
from basketlab.plans import batch, estimates
from test_mining import brute_force

SCHEMA = "items array<int>, weight bigint"


def as_counts(table):
    return {tuple(r["items"]): r.freq for r in table.collect()}


def test_a_fair_sample_is_proved_and_a_poor_one_found_out(spark):
    draw = random.Random(31)
    baskets = [sorted(draw.sample(range(9), draw.randint(0, 6))) for _ in range(300)]
    table = lambda rows: spark.createDataFrame([(b, 1) for b in rows], SCHEMA)
    everything = baskets * 3  # so that the third taken as a sample is like the rest
    want = brute_force(everything, 120)
    found, complete = mine_by_sample(table(everything), table(baskets), 120)
    assert complete and as_counts(found) == want
    # A sample without item 0: its itemsets are missing, which its own count gives away.
    found, complete = mine_by_sample(table(everything), table([b for b in baskets if 0 not in b]), 120)
    assert not complete
    assert as_counts(found).items() < want.items()
    found, complete = mine_by_sample(table([]), table([]), 1)
    assert complete and found.count() == 0


def test_candidates_have_only_frequent_parts(spark):
    known = [(1,), (2,), (3,), (4,), (1, 2), (1, 3), (2, 3), (3, 4)]
    table = spark.createDataFrame([(list(k),) for k in known], "items array<int>")
    got = {tuple(r["items"]) for r in next_candidates(table).collect()} - set(known)
    assert got == {(1, 4), (2, 4), (1, 2, 3)}


@pytest.mark.parametrize("fraction", [0.5, 0.001])
def test_plan_equals_full_mining(spark, data_dir, fraction):
    folder = os.path.join(data_dir, "sf0.001")
    got = estimates.frequent_itemsets_by_sample(spark, folder, 0.02, fraction)
    assert as_counts(got) == as_counts(batch.frequent_itemsets(spark, folder, 0.02))

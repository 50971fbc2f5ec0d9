"""Cases that once failed: very long lines, narrow anchors, clean store loads, odd file names."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.plans import jobs


def _mined(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_a_line_of_fifty_thousand_items_parses(spark):
    long = " ".join(map(str, range(50_000)))
    rows = B.with_parse(spark.createDataFrame([(0, long), (1, long + " x")], "line_id bigint, line string"))
    found = {r["line_id"]: (r["reason"], len(r["tokens"] or [])) for r in rows.select("line_id", "reason", "tokens").collect()}
    assert found[0] == (None, 50_000)
    assert found[1][0] == "not_integer"


def test_anchors_find_every_itemset(spark):
    rows = [([1, 2, 3], 5), ([1], 5), ([2], 4)]
    weighted = spark.createDataFrame(rows, "items array<int>, weight bigint")
    assert _mined(M.mine_weighted(weighted, 5, anchors=[3])) == {(3,): 5, (1, 3): 5, (2, 3): 5, (1, 2, 3): 5}


def test_slices_by_anchor_add_up_on_sparse_baskets(spark):
    draw = random.Random(4)
    rows = [(sorted(draw.sample(range(9), draw.randint(1, 4))), draw.randint(1, 3)) for _ in range(25)]
    weighted = spark.createDataFrame(rows, "items array<int>, weight bigint")
    expected = {}
    for items, weight in rows:
        for size in range(1, len(items) + 1):
            for part in combinations(items, size):
                expected[part] = expected.get(part, 0) + weight
    expected = {k: v for k, v in expected.items() if v >= 4}
    assert _mined(M.mine_weighted(weighted, 4)) == expected
    slices = {}
    for anchors in ([0, 1, 2], [3, 4, 5], [6, 7, 8]):
        part = _mined(M.mine_weighted(weighted, 4, anchors=anchors))
        assert not slices.keys() & part.keys()
        slices.update(part)
    assert slices == expected


def test_long_baskets_are_mined_at_a_selective_support(spark):
    rows = [(list(range(k * 1000, k * 1000 + 998)) + [-1, -2], 1) for k in range(4)]
    weighted = spark.createDataFrame(rows, "items array<int>, weight bigint")
    assert _mined(M.mine_weighted(weighted, 4)) == {(-1,): 4, (-2,): 4, (-2, -1): 4}


def test_store_takes_clean_and_invalid_loads_in_any_order(spark, scratch_dir):
    day = lambda d: datetime(2026, 1, d)
    clean = [(1, 7, [1, 2], 3, day(1)), (2, 7, [2, 1], 1, day(1))]
    invalid = [(3, 8, [5], 0, day(2))]
    again = [(4, 7, [1, 2], 5, day(3))]
    frame = lambda rows: spark.createDataFrame(
        rows, "row_id bigint, batch_id bigint, items array<int>, weight bigint, loaded_at timestamp_ntz"
    )
    for k, loads in enumerate(([clean, invalid, again, again], [again, invalid, clean])):
        store, held = f"{scratch_dir}/store-{k}", f"{scratch_dir}/held-{k}"
        for load in loads:
            jobs.merge_store_loads(spark, frame(load), store, held)
        table = {tuple(r["items"]): (r["weight"], r["n_rows"]) for r in jobs.weighted_store_table(spark, store).collect()}
        assert table == {(1, 2): (5, 1)}

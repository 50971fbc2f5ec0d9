"""Hard-negative mining against a direct search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from basketlab.llm import hard_negatives
from basketlab.llm.hard_negatives import inner_products, mine_hard_negatives

# The last columns clash with names that the operator uses.
SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, key string, positives int"


def direct(rows, anchors, n_positives=5, n_negatives=10, window=(30, 90)):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor in sorted({a for a in anchors if a in usable}):
        label, vector = usable[anchor]
        score = {i: sum(a * b for a, b in zip(vector, other)) for i, (_, other) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == label and i != anchor][:n_positives]:
            fits = [i for i in order if usable[i][0] != label
                    and window[0] * score[positive] <= 100 * score[i] <= window[1] * score[positive]]
            found += [(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(fits[:n_negatives])]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    made = [(k, [draw.choice([-0.5, 0.1, 0.2, 0.7]) for _ in range(3)], draw.randint(0, 2)) for k in range(-40, 120)]
    odd = [(200, None, 1), (201, [0.1, None, 0.1], 1), (202, [0.1, float("nan"), 0.1], 1), (203, [float("inf")] * 3, 1),
           (204, [0.7, 0.7, 0.7], None), (None, [0.7, 0.7, 0.7], 1), (205, [], 1), (206, [0.7], 1), (207, [0.0] * 3, 2),
           (208, [0.0] * 3, 2)]
    return made + odd + made[:30]  # with repeated rows, many ties and a vector of zeros


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_negatives_match_a_direct_search(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 1 << 16 if block > 100 else 40)
    monkeypatch.setattr(hard_negatives, "HELD_SCORES", block)
    data = table(spark, rows)
    for options in ({}, {"n_positives": 2, "n_negatives": 3, "window": (10, 100)}):
        got = sorted(map(tuple, mine_hard_negatives(data, data.where("vec_id % 9 = 0 OR vec_id > 199"), **options).collect()))
        want = direct(rows, [i for i, *_ in rows if i is not None and (i % 9 == 0 or i > 199)], **options)
        assert want and got == want


def test_empty_tables_and_absent_anchors(spark, rows):
    data = table(spark, rows)
    assert mine_hard_negatives(data.limit(0), data).count() == 0
    assert mine_hard_negatives(data, data.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10, 1 << 20, 1 << 40])
def test_inner_products_are_exact(size):
    draw = random.Random(size)
    a, b = ([[draw.randint(-size, size) for _ in range(4)] for _ in range(5)] for _ in range(2))
    limit = 1 << 63
    want = [[max(-limit, min(limit - 1, sum(x * y for x, y in zip(p, q)))) for q in b] for p in a]
    assert inner_products(np.array(a, "f8"), np.array(b, "f8")).tolist() == want

"""Plans over receipts against direct counting (the receipts are made up)."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations

import pytest

from basketlab.operators import periods as P
from basketlab.plans import receipts as plans
from test_rules import brute_recommend, brute_rules

SCHEMA = "receipt_id bigint, store_id bigint, batch_id bigint, bought_at timestamp_ntz, items array<int>"


def counted(baskets):
    """How many baskets hold each set of items."""
    found = Counter()
    for basket in baskets:
        items = sorted(set(basket))
        found.update(c for n in range(1, len(items) + 1) for c in combinations(items, n))
    return found


def frequent(baskets, support):
    least = max(math.ceil(support * float(len(baskets))), 1)
    return {items: n for items, n in counted(baskets).items() if n >= least}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(21)
    made = []
    for month, weight in ((1, 90), (2, 60), (4, 70), (5, 40)):  # no receipts in March
        for _ in range(weight):
            items = [draw.choice([1, 1, 2, 3, 4, 5, month]) for _ in range(draw.randint(0, 5))]
            if month == 2 and 4 in items:
                items = [9 if x == 4 else x for x in items]  # item 4 isn't sold at all
            made.append((datetime(2026, month, draw.randint(1, 28)), items))
    made += [(None, [1, 2]), (datetime(2026, 2, 1), None), (datetime(2026, 2, 1), [None, 1]), (datetime(2026, 5, 31, 23), [None])]
    return [(i, 1, 1, *r) for i, r in enumerate(made)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("receipts"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/receipts.parquet")
    return path


@pytest.fixture(scope="module")
def by_month(rows):
    found = defaultdict(list)
    for *_, bought, items in rows:
        if bought is not None and items is not None:
            found[date(bought.year, bought.month, 1)].append([x for x in items if x is not None])
    return found


@pytest.mark.parametrize("support", [0.02, 0.1, 0.9])
def test_backtest_matches_month_by_month_mining(spark, folder, by_month, support):
    want = []
    for month in sorted(by_month)[1:]:
        training = [b for m, baskets in by_month.items() if m < month for b in baskets]
        rules = brute_rules(frequent(training, support))
        tested = [b for b in by_month[month] if len(b) >= 2 and b[-1] not in b[:-1]]
        answers = [brute_recommend(b[:-1], rules)[0] for b in tested]
        hits = sum(a == b[-1] for a, b in zip(answers, tested, strict=True))
        want.append((month, len(training), len(tested), sum(a is not None for a in answers), hits,
                     hits / len(tested) if tested else None))
    assert sorted(map(tuple, plans.backtest_job(spark, folder, support).collect())) == want


@pytest.mark.parametrize("support, factor", [(0.05, 1.5), (0.3, 1.1), (0.02, 3.0)])
def test_growth_alerts_match_direct_counts(spark, folder, by_month, support, factor):
    want = []
    for month, before in ((date(2026, 2, 1), date(2026, 1, 1)), (date(2026, 5, 1), date(2026, 4, 1))):
        now, earlier = by_month[month], by_month[before]
        all_now, all_earlier = counted(now), counted(earlier)
        for items in frequent(now, support).keys() | frequent(earlier, support).keys():
            a, b = Fraction(all_now[items], len(now)), Fraction(all_earlier[items], len(earlier))
            limit = Fraction(str(factor))
            change = "rose" if a > limit * b else "fell" if b > limit * a else None
            if change:
                want.append((month, list(items), all_now[items], all_earlier[items], all_now[items] / len(now),
                             all_earlier[items] / len(earlier), change))
    assert any(w[2] == 0 for w in want) and any(w[3] == 0 for w in want) or support > 0.1
    got = [tuple(r) for r in plans.itemset_growth_alerts(spark, folder, support, factor).collect()]
    assert sorted(got) == sorted(want)


def test_windows_of_a_single_month_and_of_none(spark):
    for rows in ([], [(1, [1, 2], 5)]):
        dated = spark.createDataFrame(rows, "period int, items array<int>, weight bigint")
        windows = P.growing_windows(dated, 0.5)
        assert windows.count() == 0
        assert P.mine_growing(dated, windows).count() == 0


def test_an_itemset_can_leave_and_come_back(spark):
    """{1} is frequent before months 2 and 5, but not before 3 and 4."""
    rows = [(1, [1], 6), (2, [2], 30), (3, [2], 4), (4, [1], 60), (6, [2], 1)]
    dated = spark.createDataFrame(rows, "period int, items array<int>, weight bigint")
    got = {(r.period, r["items"][0]): r.freq for r in P.mine_growing(dated, P.growing_windows(dated, 0.5)).collect()}
    assert got == {(2, 1): 6, (3, 2): 30, (4, 2): 34, (6, 1): 66}

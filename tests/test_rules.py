"""Rules, matching and recommendation against the worked example and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketlab.operators import rules as R
from conftest import baskets_df
from test_mining import GOLDEN_ITEMSETS, brute_force


def itemsets_df(spark, itemsets):
    return spark.createDataFrame([(list(k), v) for k, v in itemsets.items()], "items array<int>, freq bigint")


def brute_rules(itemsets):
    out = {}
    for items, freq in itemsets.items():
        if len(items) < 2:
            continue
        for x in items:
            ante = tuple(i for i in items if i != x)
            out[(ante, x)] = freq / itemsets[ante]
    return out


def brute_recommend(basket, rules):
    best = None
    for (ante, cons), conf in rules.items():
        if set(ante) <= set(basket) and cons not in basket:
            key = (-conf, cons)
            if best is None or key < best:
                best = key
    return (None, None) if best is None else (best[1], -best[0])


def test_golden_rules(spark):
    rules = R.all_rules(itemsets_df(spark, GOLDEN_ITEMSETS)).collect()
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules}
    assert got == brute_rules(GOLDEN_ITEMSETS)
    assert len(got) == 16
    strong = R.rules_above(R.all_rules(itemsets_df(spark, GOLDEN_ITEMSETS)), 0.8).collect()
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in strong} == {((7,), 2), ((10,), 2), ((7, 10), 2)}


def test_golden_recommendations(spark):
    rules = R.all_rules(itemsets_df(spark, GOLDEN_ITEMSETS))
    queries = [[3], [2], [2, 10], [2, 3, 10], [7, 99], [2, 3, 7, 10], [99]]
    got = {r["basket_id"]: (r["item"], r["confidence"]) for r in R.recommend(baskets_df(spark, queries), rules).collect()}
    assert got == {
        0: (2, 3 / 4),
        1: (10, 4 / 7),
        2: (3, 3 / 5),
        3: (7, 2 / 4),
        4: (2, 3 / 3),
        5: (None, None),
        6: (None, None),
    }


def test_random_recommend_and_match_match_brute_force(spark):
    rnd = random.Random(5)
    train = [rnd.sample(range(12), rnd.randint(1, 6)) for _ in range(200)] + [[0]] * 80
    itemsets = brute_force(train, 12)
    rules = brute_rules(itemsets)
    queries = [rnd.sample(range(14), rnd.randint(0, 5)) for _ in range(120)] + [[0]] * 20
    rules_df = R.all_rules(itemsets_df(spark, itemsets))
    got = {r["basket_id"]: (r["item"], r["confidence"]) for r in
           R.recommend(baskets_df(spark, [sorted(set(q)) for q in queries]), rules_df).collect()}
    want = {i: brute_recommend(q, rules) for i, q in enumerate(queries)}
    assert got == want

    with_ids = spark.createDataFrame(
        [(i, list(a), c, v) for i, ((a, c), v) in enumerate(sorted(rules.items()))] + [(10_000, [], 3, 0.5)],
        "rule_id bigint, antecedent array<int>, consequent int, confidence double",
    )
    pairs = R.match_rules(baskets_df(spark, [sorted(set(q)) for q in queries], "line_id"), with_ids).collect()
    all_rules = {i: (set(a), c) for i, ((a, c), _) in enumerate(sorted(rules.items()))}
    all_rules[10_000] = (set(), 3)
    want_pairs = sorted(
        (qi, ri) for qi, q in enumerate(queries) for ri, (a, c) in all_rules.items() if a <= set(q) and c not in q
    )
    assert sorted((r["line_id"], r["rule_id"]) for r in pairs) == want_pairs


def test_top_k_scores_items_by_best_rule(spark):
    rules = spark.createDataFrame(
        [([1], 5, 0.9), ([2], 5, 0.4), ([1], 6, 0.5), ([], 7, 0.5), ([1, 2], 8, 0.1), ([3], 9, 0.99)],
        "antecedent array<int>, consequent int, confidence double",
    )
    got = R.recommend_top_k(baskets_df(spark, [[1, 2], [6]]), rules, k=3).orderBy("basket_id", "rank").collect()
    assert [(r["basket_id"], r["rank"], r["item"], r["score"]) for r in got] == [
        (0, 1, 5, 0.9), (0, 2, 6, 0.5), (0, 3, 7, 0.5), (1, 1, 7, 0.5),
    ]


def test_rule_coverage_counts(spark):
    rules = spark.createDataFrame(
        [(1, [1], 2), (2, [], 2), (3, [9], 1)], "rule_id bigint, antecedent array<int>, consequent int"
    )
    got = {r["rule_id"]: (r["n_hold"], r["n_apply"]) for r in
           R.rule_coverage(baskets_df(spark, [[1, 2], [1], [3]]), rules).collect()}
    assert got == {1: (2, 1), 2: (3, 2), 3: (0, 0)}


@pytest.mark.parametrize("n_bytes", [0, None])
@pytest.mark.parametrize("long_basket", [2, 256])
def test_split_keys_and_cut_baskets_give_the_same_answers(spark, monkeypatch, n_bytes, long_basket):
    monkeypatch.setattr(R, "KEY_ROWS", 7)
    monkeypatch.setattr(R, "LONG_BASKET", long_basket)
    rnd = random.Random(8)
    # Item 0 is in most baskets, and most rules have it.
    train = [sorted({0, *rnd.sample(range(12), rnd.randint(1, 6))}) for _ in range(150)]
    itemsets = brute_force(train, 12)
    rules = brute_rules(itemsets) | {((), 5): 0.001}
    rules_df = spark.createDataFrame(
        [(list(a), c, v) for (a, c), v in rules.items()], "antecedent array<int>, consequent int, confidence double"
    )
    queries = [sorted({0, *rnd.sample(range(30), rnd.randint(0, 9))}) for _ in range(200)] + [[], [99]]
    got = R.recommend(baskets_df(spark, queries), rules_df, n_bytes=n_bytes).collect()
    assert {r.basket_id: (r.item, r.confidence) for r in got} == {i: brute_recommend(q, rules) for i, q in enumerate(queries)}


def test_no_task_gets_most_baskets_of_a_best_seller(spark, monkeypatch):
    monkeypatch.setattr(R, "KEY_ROWS", 500)
    baskets = spark.range(20_000).select(F.col("id").alias("basket_id"), F.array(F.lit(1)).alias("items"))
    rules = spark.createDataFrame([([1], 2, 0.5), ([], 3, 0.1)], "antecedent array<int>, consequent int, confidence double")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        pairs = R.match_antecedents(baskets, rules)
        rows = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(rows) == 40_000
    assert max(rows) < 10_000


def test_rule_tables_side_by_side(spark):
    """Baskets only meet rules of their own month."""
    rnd = random.Random(12)
    rules, itemsets = {}, []
    for month in (1, 2, 3):
        found = brute_force([rnd.sample(range(8), rnd.randint(1, 5)) for _ in range(60)], 5)
        rules[month] = brute_rules(found)
        itemsets += [(month, list(k), v) for k, v in found.items()]
    table = R.all_rules(spark.createDataFrame(itemsets, "month int, items array<int>, freq bigint"), ["month"])
    queries = [(i, i % 4, sorted(rnd.sample(range(9), rnd.randint(0, 5)))) for i in range(150)]
    baskets = spark.createDataFrame(queries, "basket_id bigint, month int, items array<int>")
    for n_bytes in (0, None):
        got = R.recommend(baskets, table, n_bytes=n_bytes, by=["month"]).collect()
        want = {i: brute_recommend(q, rules.get(month, {})) for i, month, q in queries}
        assert {r.basket_id: (r.item, r.confidence) for r in got} == want


@pytest.mark.parametrize("waves", [(), (0.8,), (0.9, 0.6, 0.6, 0.0), (1.0,)])
def test_waves_give_the_same_answers(spark, waves):
    rnd = random.Random(6)
    made = {(tuple(sorted(rnd.sample(range(9), rnd.randint(0, 3)))), rnd.randrange(9)): rnd.randint(1, 9) / 10 for _ in range(80)}
    rules = {k: v for k, v in made.items() if k[0]}  # many equal confidences, and baskets without an answer
    rules_df = spark.createDataFrame(
        [(list(a), c, v) for (a, c), v in rules.items()], "antecedent array<int>, consequent int, confidence double"
    )
    queries = [sorted(rnd.sample(range(9), rnd.randint(0, 6))) for _ in range(120)]
    got = R.recommend_in_waves(baskets_df(spark, queries), rules_df, waves=waves).collect()
    assert len(got) == len(queries)
    assert {r.basket_id: (r.item, r.confidence) for r in got} == {i: brute_recommend(q, rules) for i, q in enumerate(queries)}
    none = R.recommend_in_waves(baskets_df(spark, queries), rules_df.limit(0), waves=waves).collect()
    assert {r.item for r in none} == {None}


def test_repeated_rules_are_matched_once_and_returned_each(spark, monkeypatch):
    monkeypatch.setattr(R, "RULES_PER_ROW", 4)
    rules = spark.createDataFrame(
        [(i, [1], 2 + i % 2, None if i == 5 else i / 10) for i in range(10)] + [(10, [], 9, 0.5), (11, [1, 3], 9, 0.5)],
        "rule_id bigint, antecedent array<int>, consequent int, confidence double",
    )
    matched = []
    match = R.match_antecedents
    monkeypatch.setattr(R, "match_antecedents", lambda *a, **k: matched.append(match(*a, **k)) or matched[-1])
    got = R.match_rules(baskets_df(spark, [[1], [1, 3], [4]], "line_id"), rules).collect()
    want = [(0, i, 2 + i % 2, None if i == 5 else i / 10) for i in range(10)] + [(b, 10, 9, 0.5) for b in range(3)]
    want += [(1, i, 2, i / 10) for i in range(0, 10, 2)] + [(1, 11, 9, 0.5)]
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert matched[0].count() < len(got)


def test_baskets_in_one_file_are_matched_in_many_tasks(spark):
    baskets = spark.range(4000, numPartitions=1).select(F.col("id").alias("basket_id"), F.array(F.lit(1)).alias("items"))
    rules = spark.createDataFrame([([1], 2, 0.5)], "antecedent array<int>, consequent int, confidence double")
    pairs = R.match_antecedents(baskets, rules, n_bytes=R.table_bytes(rules))
    rows = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 4000
    assert max(rows) < 1000


@pytest.mark.parametrize("first_wave", [5, 1000])
def test_top_k_in_waves_gives_the_same_items(spark, monkeypatch, first_wave):
    monkeypatch.setattr(R, "FIRST_WAVE", first_wave)
    monkeypatch.setattr(R, "WAVE_GROWTH", 3)
    rnd = random.Random(16)
    rules = [(sorted(rnd.sample(range(9), rnd.randint(0, 3))), rnd.randrange(9), rnd.randint(1, 9) / 10) for _ in range(70)]
    rules_df = spark.createDataFrame(rules, "antecedent array<int>, consequent int, confidence double")
    queries = [sorted(rnd.sample(range(9), rnd.randint(0, 8))) for _ in range(60)]
    want = []
    for i, basket in enumerate(queries):
        scores = {}
        for antecedent, item, confidence in rules:
            if set(antecedent) <= set(basket) and item not in basket:
                scores[item] = max(confidence, scores.get(item, 0))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]
        want += [(i, rank, item, score) for rank, (item, score) in enumerate(best, 1)]
    got = R.recommend_top_k_in_waves(baskets_df(spark, queries), rules_df, 3).collect()
    assert sorted(map(tuple, got)) == want
    met = []
    monkeypatch.setattr(R, "recommend_top_k", lambda b, *a, f=R.recommend_top_k: met.append(b.count()) or f(b, *a))
    R.recommend_top_k_in_waves(baskets_df(spark, queries), rules_df, 3)
    assert met[0] == 60
    assert met[-1] < 60 or first_wave == 1000

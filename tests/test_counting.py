"""Counts of given itemsets against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketlab.operators import rules as R
from basketlab.operators.counting import count_itemsets


def test_counts_match_brute_force(spark):
    rnd = random.Random(4)
    baskets = [(sorted(rnd.sample(range(-3, 12), rnd.randint(0, 9))), rnd.randint(1, 5)) for _ in range(150)]
    wanted = {tuple(sorted(rnd.sample(range(-3, 14), rnd.randint(1, 5)))) for _ in range(120)}
    weighted = spark.createDataFrame(baskets, "items array<int>, weight bigint")
    sets = spark.createDataFrame([(list(w),) for w in wanted] * 2, "items array<int>")
    got = [(tuple(r["items"]), r["n"]) for r in count_itemsets(weighted, sets).collect()]
    want = {w: sum(n for items, n in baskets if set(w) <= set(items)) for w in wanted}
    assert len(got) == len(dict(got))
    assert dict(got) == {w: n for w, n in want.items() if n}
    assert count_itemsets(weighted.limit(0), sets).collect() == []
    assert count_itemsets(weighted, sets.limit(0)).collect() == []


def test_coverage_lists_no_pairs(spark, monkeypatch):
    """Many baskets times many rules are more pairs than any cluster could list."""
    monkeypatch.setattr(R, "match_antecedents", None)
    baskets = spark.range(30_000).select(F.lit(2).cast("bigint").alias("weight"), F.array(F.lit(1), F.lit(2)).alias("items"))
    rules = spark.range(30_000).select(
        F.col("id").alias("rule_id"), F.array(F.lit(1)).alias("antecedent"), (F.col("id") % 3).cast("int").alias("consequent")
    )
    counts = R.rule_coverage(baskets, rules).groupBy(F.col("rule_id") % 3, "n_hold", "n_apply").count().collect()
    assert {tuple(r) for r in counts} == {(0, 60_000, 60_000, 10_000), (1, 60_000, 0, 10_000), (2, 60_000, 0, 10_000)}

"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets as B
from basketlab.plans import estimates as X
from basketlab.sources import tables as T


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    return B.training_baskets(T.basket_lines(spark, folder), ["received_at"]).cache()


def test_distinct_baskets_within_five_percent(spark, folder, exact):
    row = X.approx_distinct_baskets(spark, folder).first()
    d = exact.select("items").distinct().count()
    assert row["n_lines"] == exact.count()
    assert abs(row["est_distinct"] - d) <= 0.05 * d


def test_distinct_items_by_month_within_five_percent(spark, folder, exact):
    got = {r["month"]: (r["n_lines"], r["est_items"]) for r in X.approx_distinct_items_by_month(spark, folder).collect()}
    month = F.trunc(F.col("received_at").cast("date"), "month")
    lines = {r[0]: r[1] for r in exact.groupBy(month).count().collect()}
    items = {r[0]: r[1] for r in exact.select(month.alias("m"), F.explode("items").alias("i")).groupBy("m")
             .agg(F.countDistinct("i")).collect()}
    assert set(got) == set(lines)
    for m, (n, est) in got.items():
        assert n == lines[m]
        assert abs(est - items[m]) <= 0.05 * items[m]


def test_length_quantiles_within_rank_error(spark, folder, exact):
    sizes = [r[0] for r in exact.select(F.size("items")).collect()]
    n = len(sizes)
    for r in X.approx_basket_length_quantiles(spark, folder).collect():
        below = sum(1 for s in sizes if s < r["value"])
        at_or_below = sum(1 for s in sizes if s <= r["value"])
        assert r["value"] in sizes
        assert below <= (r["p"] + 0.001) * n
        assert at_or_below >= (r["p"] - 0.001) * n


def test_pair_counts_bounds(spark, folder, exact):
    n = exact.count()
    a = exact.select("basket_id", F.explode("items").alias("a"))
    b = exact.select("basket_id", F.explode("items").alias("b"))
    pairs = a.join(b, "basket_id").where(F.col("a") < F.col("b")).groupBy("a", "b").count()
    truth = {(r["a"], r["b"]): r["count"] for r in pairs.where(F.col("count") >= 0.004 * n).collect()}
    got = {(r["item_a"], r["item_b"]): r["est_count"] for r in X.approx_pair_counts(spark, folder).collect()}
    for pair, c in truth.items():
        if c >= 0.005 * n:
            assert pair in got
    for pair, est in got.items():
        assert pair in truth
        assert truth[pair] <= est <= truth[pair] + 0.001 * n


def test_sampled_itemsets_scale_up(spark, folder):
    got = X.sampled_frequent_itemsets(spark, folder, fraction=1.0, min_support=0.05).collect()
    assert got and all(r["est_freq"] == r["sample_freq"] for r in got)


def test_tuning_marks_one_best_setting(spark, folder):
    rows = X.tune_rule_thresholds(spark, folder, supports=(0.01, 0.02), confidences=(0.0, 0.2)).collect()
    assert len(rows) == 4
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["hit_rate"] == max(r["hit_rate"] for r in rows)
    # A higher threshold never keeps more rules.
    by = {(r["min_support"], r["min_confidence"]): r["n_rules"] for r in rows}
    assert by[(0.02, 0.2)] <= by[(0.01, 0.2)] <= by[(0.01, 0.0)]


def test_tuning_keeps_one_row_for_each_matched_rule(spark, tmp_path):
    """Settings of the grid are told apart after the best rules are known, not for every matched rule."""
    now = datetime(2026, 1, 1)
    lines = [(i, "f", i, "1 2 3" if i % 2 else "1 2", now) for i in range(20)]
    queries = [(i, "f", i, "1", now, 2 if i < 3 else 3) for i in range(5)]
    spark.createDataFrame(lines, T.BASKET_LINES_SCHEMA).write.parquet(str(tmp_path / "basket_lines.parquet"))
    spark.createDataFrame(queries, T.QUERY_LINES_SCHEMA).write.parquet(str(tmp_path / "query_lines.parquet"))
    tuned = X.tune_rule_thresholds(spark, str(tmp_path), supports=(0.1, 0.6), confidences=(0.0, 1.0))
    assert {(r["min_support"], r["min_confidence"]): r["n_hits"] for r in tuned.collect()} == {
        (0.1, 0.0): 3, (0.1, 1.0): 3, (0.6, 0.0): 3, (0.6, 1.0): 3,
    }
    # Only the count of rules for each setting copies rows for the grid.
    assert tuned._jdf.queryExecution().optimizedPlan().toString().count("explode(filter(") == 1

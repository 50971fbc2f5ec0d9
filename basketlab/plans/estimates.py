"""Estimates and tuning over the training and query lines.

Sketch-based counts (HyperLogLog++ distinct counts and Greenwald-Khanna
quantiles, both built into Spark) keep a small, fixed-size state per group
whatever the data size, and merge partial states from every task before the
shuffle.  Pair counts are exact, but only for pairs of items frequent
enough to matter.  Itemsets from a sample scale their counts up.  Threshold
tuning scores a grid of support and confidence settings in one pass over
the matched rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.operators.border import mine_by_sample
from basketlab.plans.batch import compacted_baskets, prepared_baskets, query_baskets
from basketlab.session import materialize
from basketlab.sources import tables as T

# Relative standard deviation asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: the rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def approx_distinct_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines (exact) and the estimated number of distinct baskets.

    A basket is hashed as its sorted item set; the estimate is a HyperLogLog++
    count of the hashes.
    """
    baskets = B.training_baskets(T.basket_lines(spark, folder))
    return baskets.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(F.xxhash64("items"), DISTINCT_RSD).cast("bigint").alias("est_distinct"),
    )


def approx_distinct_items_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of arrival: parsed lines (exact) and the estimated number of distinct items."""
    baskets = B.training_baskets(T.basket_lines(spark, folder), ["received_at"])
    per_month = baskets.select(
        F.trunc(F.col("received_at").cast("date"), "month").alias("month"), "items"
    )
    lines = per_month.groupBy("month").agg(F.count(F.lit(1)).alias("n_lines"))
    items = (
        per_month.select("month", F.explode("items").alias("item"))
        .groupBy("month")
        .agg(F.approx_count_distinct("item", DISTINCT_RSD).cast("bigint").alias("est_items"))
    )
    return lines.join(items, "month", "left").select(
        "month", "n_lines", F.coalesce("est_items", F.lit(0)).cast("bigint").alias("est_items")
    )


def approx_basket_length_quantiles(spark: SparkSession, folder: str,
                                   probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of the number of distinct items per parsed line: ``p, value``."""
    baskets = B.training_baskets(T.basket_lines(spark, folder))
    qs = baskets.agg(
        F.percentile_approx(F.size("items"), list(probabilities), QUANTILE_ACCURACY).alias("v")
    )
    return qs.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("int"),
    )


def approx_pair_counts(spark: SparkSession, folder: str, min_share: float = 0.004) -> DataFrame:
    """Item pairs held together by at least ``min_share`` of the parsed lines.

    A pair held by ``min_share * N`` lines has both items held that often, and
    at most ``1 / min_share`` items can be, so only pairs of those items are
    counted (at most ``1 / (2 * min_share^2)`` pairs whatever the data size).
    Each basket is cut to its frequent items with a literal set, so the
    pair rows leave each task already summed.  Counts are exact, which is
    within any error bound.
    """
    baskets = prepared_baskets(spark, folder)
    n = baskets.count()
    min_count = max(int(-(-float(min_share) * n // 1)), 1)
    items = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("c"))
    frequent = [r["item"] for r in items.where(F.col("c") >= min_count).select("item").collect()]
    if len(frequent) < 2:
        return spark.createDataFrame([], "item_a int, item_b int, est_count bigint")
    kept = baskets.select(F.array_intersect("items", F.array(*[F.lit(int(i)) for i in frequent])).alias("items"))
    kept = kept.where(F.size("items") >= 2)
    a = kept.select(F.posexplode("items").alias("pos", "item_a"), "items")
    pairs = a.select("item_a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("est_count"))
    return counted.where(F.col("est_count") >= min_count)


def sampled_frequent_itemsets(spark: SparkSession, folder: str, fraction: float = 0.1,
                              min_support: float = 0.01, seed: int = 810) -> DataFrame:
    """Frequent itemsets estimated from a seeded sample of lines.

    The sample is mined at 90% of the minimum support, so itemsets near the
    threshold are not lost to sampling noise, and counts are scaled up by
    ``1 / fraction``.  Returns ``items, sample_freq, est_freq, est_support``.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    M.check_support(min_support)
    lines = B.sample_by_hash(T.basket_lines(spark, folder).select("line_id", "line"), fraction, seed)
    weighted = materialize(B.compact(B.training_baskets(lines)), "sampled")
    n = M.total_weight(weighted)
    found = M.mine_weighted(weighted, M.min_count_for(min_support * 0.9, n), materialized=True)
    scale = 1.0 / float(fraction)
    return found.select(
        "items",
        F.col("freq").alias("sample_freq"),
        F.round(F.col("freq") * F.lit(scale)).cast("bigint").alias("est_freq"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("est_support"),
    )


def frequent_itemsets_by_sample(spark: SparkSession, folder: str, min_support: float = 0.01, fraction: float = 0.1,
                                seed: int = 810) -> DataFrame:
    """The exact frequent itemsets, mined in a sample of the lines and proved in one pass over all of them.

    Where the sample missed an itemset, all lines are mined after all.
    """
    M.check_support(min_support)
    lines = T.basket_lines(spark, folder).select("line_id", "line")
    weighted = compacted_baskets(spark, folder)
    sample = materialize(B.compact(B.training_baskets(B.sample_by_hash(lines, fraction, seed))), "sample")
    min_count = M.min_count_for(min_support, M.total_weight(weighted))
    itemsets, complete = mine_by_sample(weighted, sample, min_count)
    return itemsets if complete else M.mine_weighted(weighted, min_count, materialized=True)


def tune_rule_thresholds(spark: SparkSession, folder: str,
                         supports: tuple[float, ...] = (0.005, 0.01, 0.02, 0.05),
                         confidences: tuple[float, ...] = (0.0, 0.05, 0.1, 0.2, 0.3)) -> DataFrame:
    """Hit rate of the top-1 recommendation for each support and confidence setting.

    Itemsets are mined once at the lowest support; the rules of a higher
    support are those whose itemset count reaches its minimum count.  Every
    labelled query basket is matched once against all rules and keeps its best
    rule for each support; a setting's recommendation is that rule, if it is
    confident enough.  Returns ``min_support, min_confidence, n_rules, n_labeled,
    n_hits, hit_rate, chosen``; ``chosen`` marks the best hit rate (ties to
    the higher support, then the higher confidence: fewer rules).
    """
    for s in supports:
        M.check_support(s)
    weighted = compacted_baskets(spark, folder)
    n = M.total_weight(weighted)
    grid = [(i, float(s), M.min_count_for(s, n), float(c))
            for i, (s, c) in enumerate((s, c) for s in supports for c in confidences)]
    itemsets = materialize(M.mine_weighted(weighted, min(g[2] for g in grid), materialized=True), "itemsets")
    rules = materialize(R.all_rules(itemsets), "rules")
    grid_col = F.array(*[
        F.struct(F.lit(i).alias("g"), F.lit(mc).cast("bigint").alias("mc"), F.lit(c).alias("c"))
        for i, _, mc, c in grid
    ])

    labeled = materialize(
        query_baskets(spark, folder, ["next_item"]).where(F.col("next_item").isNotNull())
        .select("basket_id", "items", "next_item"),
        "labeled",
    )
    n_labeled = labeled.count()
    pairs = R.match_antecedents(labeled.select("basket_id", "items"), rules, "basket_id", R.table_bytes(rules))
    applying = pairs.where(~F.array_contains("items", F.col("consequent")))
    # The best rule of a support is also the best of those above a confidence, if it is above it.
    offer = F.struct((-F.col("confidence")).alias("neg"), F.col("consequent").alias("item"))
    counts_needed = sorted({mc for _, _, mc, _ in grid})
    best = applying.groupBy("basket_id").agg(
        *[F.min(F.when(F.col("n_rule") >= mc, offer)).alias(f"best_{mc}") for mc in counts_needed]
    )
    hit = [
        F.when((F.col(f"best_{mc}.item") == F.col("next_item")) & (-F.col(f"best_{mc}.neg") >= c), F.lit(i))
        for i, _, mc, c in grid
    ]
    hits = (
        best.join(labeled.select("basket_id", "next_item"), "basket_id")
        .select(F.explode(F.array_compact(F.array(*hit))).alias("g"))
        .groupBy("g")
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    counts = rules.select(
        F.explode(F.filter(grid_col, lambda g: (F.col("n_rule") >= g["mc"]) & (F.col("confidence") >= g["c"])))
        .alias("s")
    ).groupBy(F.col("s.g").alias("g")).agg(F.count(F.lit(1)).alias("n_rules"))
    settings = spark.createDataFrame([(i, s, c) for i, s, _, c in grid],
                                     "g int, min_support double, min_confidence double")
    scored = (
        settings.join(counts, "g", "left")
        .join(hits, "g", "left")
        .select(
            "min_support",
            "min_confidence",
            F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
            F.lit(n_labeled).cast("bigint").alias("n_labeled"),
            F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
        )
        .withColumn("hit_rate", F.when(F.col("n_labeled") > 0, F.col("n_hits") / F.col("n_labeled")))
    )
    top = scored.orderBy(F.desc("hit_rate"), F.desc("min_support"), F.desc("min_confidence")).limit(1)
    return scored.join(top.select("min_support", "min_confidence", F.lit(True).alias("chosen")),
                       ["min_support", "min_confidence"], "left").select(
        "min_support", "min_confidence", "n_rules", "n_labeled", "n_hits", "hit_rate",
        F.coalesce("chosen", F.lit(False)).alias("chosen"),
    )

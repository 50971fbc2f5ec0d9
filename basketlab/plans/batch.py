"""Batch queries over a folder of basket tables.

Every function takes ``(spark, folder)``, reads the folder's tables with their
declared schemas and returns a DataFrame.  Parameters default to the values
used in day-to-day reports; the mining jobs in :mod:`basketlab.plans.jobs` use
the production constants (sample 2%, seed 810, support 0.092).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.parse import item_set
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.operators.closed import closed_weighted
from basketlab.operators.ranking import row_positions, top_per_group
from basketlab.session import materialize
from basketlab.sources import tables as T
from basketlab.sources.text import parse_item_list, parse_itemset_lines


# ---------------------------------------------------------------- shared steps


def prepared_baskets(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed, de-duplicated training baskets, written once for reuse.

    ``basket_id, items, n_tokens`` plus the ``keep`` columns of the lines.
    """
    return materialize(B.training_baskets(T.basket_lines(spark, folder), keep), "baskets")


def compacted_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The training baskets collapsed into ``items, weight``, written once."""
    return materialize(B.compact(B.training_baskets(T.basket_lines(spark, folder))), "compacted")


def mine_training(spark: SparkSession, folder: str, min_support: float, max_len: int | None = None,
                  anchors=None) -> tuple[DataFrame, int]:
    """Frequent itemsets of the training lines and the number of baskets."""
    M.check_support(min_support)
    weighted = compacted_baskets(spark, folder)
    n = M.total_weight(weighted)
    itemsets = M.mine_weighted(weighted, M.min_count_for(min_support, n), max_len, anchors, materialized=True)
    return itemsets, n


def query_baskets(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed query baskets ``basket_id, items, ...``, written once; malformed lines are left out.

    Unlike training lines, query lines are never delivered twice.
    """
    return materialize(B.parsed_baskets(T.query_lines(spark, folder), keep).drop("n_tokens"), "query-baskets")


def usable_given_rules(spark: SparkSession, folder: str, need_confidence: bool = True) -> DataFrame:
    return R.clean_rules(T.given_rules(spark, folder), need_confidence)


def _month(col: str = "received_at"):
    return F.trunc(F.col(col).cast("date"), "month")


# ---------------------------------------------------------------- lines


def parse_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Query lines as item arrays in written order; any malformed line fails the query."""
    return B.parse_strict(T.query_lines(spark, folder).select("line_id", "line"))


def validate_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed training line with its reason: the ingest quarantine."""
    return B.malformed_lines(B.distinct_lines(T.basket_lines(spark, folder), ["line_id", "line"]))


def malformed_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed training lines per delivered file and reason, to send bad deliveries back."""
    lines = B.distinct_lines(T.basket_lines(spark, folder), ["line_id", "line", "file_name", "line_no"])
    bad = B.with_parse(lines).where(F.col("reason").isNotNull())
    return bad.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def read_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The saved itemset file as ``line_id, items, freq``."""
    return parse_itemset_lines(T.read_table(spark, folder, "saved_itemsets"))


def read_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """The saved frequent-item list (first line only) as ``item, rank``."""
    return parse_item_list(T.read_table(spark, folder, "saved_item_lists"))


def sample_baskets(spark: SparkSession, folder: str, fraction: float = 0.02, seed: int = 810) -> DataFrame:
    """Seeded sample of whole training lines, before any parsing."""
    lines = T.basket_lines(spark, folder).select("line_id", "line")
    return B.distinct_lines(B.sample_by_hash(lines, fraction, seed))


def basket_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of basket sizes, with how many lines repeat an item."""
    baskets = B.training_baskets(T.basket_lines(spark, folder))
    return (
        baskets.select(F.size("items").alias("n_items"), (F.col("n_tokens") > F.size("items")).alias("rep"))
        .groupBy("n_items")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("rep"), 1)).alias("n_with_repeats"))
    )


# ---------------------------------------------------------------- item statistics


def support_threshold(spark: SparkSession, folder: str, min_support: float = 0.092) -> DataFrame:
    """Number of parsed training baskets and the absolute minimum count."""
    baskets = B.training_baskets(T.basket_lines(spark, folder))
    return M.support_threshold(baskets.select(F.lit(1).cast("bigint").alias("weight")), min_support)


def _frequent_items(spark: SparkSession, folder: str, min_support: float) -> tuple[DataFrame, DataFrame]:
    """The frequent items, written once, and the distinct baskets with their weights."""
    M.check_support(min_support)
    weighted = compacted_baskets(spark, folder)
    min_count = M.min_count_for(min_support, M.total_weight(weighted))
    return materialize(M.frequent_items(weighted, min_count), "freq-items"), weighted


def frequent_items(spark: SparkSession, folder: str, min_support: float = 0.03) -> DataFrame:
    """Items held by at least the minimum count of training baskets."""
    return _frequent_items(spark, folder, min_support)[0]


def rank_items(spark: SparkSession, folder: str, min_support: float = 0.03) -> DataFrame:
    """Frequent items ranked from 0 by descending count, ties by item."""
    return M.rank_items(_frequent_items(spark, folder, min_support)[0])


def prune_baskets(spark: SparkSession, folder: str, min_support: float = 0.03) -> DataFrame:
    """Query baskets reduced to the items frequent in the training baskets."""
    freq, _ = _frequent_items(spark, folder, min_support)
    return B.prune_items(query_baskets(spark, folder).withColumnRenamed("basket_id", "line_id"), freq, "line_id")


def encode_baskets(spark: SparkSession, folder: str, min_support: float = 0.03) -> DataFrame:
    """Training baskets as ascending popularity ranks of their frequent items."""
    freq, _ = _frequent_items(spark, folder, min_support)
    return B.encode_ranks(B.training_baskets(T.basket_lines(spark, folder)), M.rank_items(freq))


def conditional_baskets(spark: SparkSession, folder: str, min_support: float = 0.03,
                        item: int | None = None) -> DataFrame:
    """Conditional pattern base of each frequent item (or only ``item``).

    To ask about many items one by one, store the whole base with
    :func:`basketlab.operators.baskets.write_conditional_baskets`.
    """
    freq, weighted = _frequent_items(spark, folder, min_support)
    return B.conditional_baskets(weighted, M.rank_items(freq), item)


def top_items_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` items held by most baskets in each calendar month of arrival."""
    baskets = B.training_baskets(T.basket_lines(spark, folder), ["received_at"])
    counts = (
        baskets.select(_month().alias("month"), F.explode("items").alias("item"))
        .groupBy("month", "item")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    top = top_per_group(counts, ["month"], [F.desc("n_baskets"), F.asc("item")], k)
    return top.select("month", F.col("rank").cast("int"), "item", "n_baskets")


def compact_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training baskets with the number of lines holding each."""
    return B.compact(B.training_baskets(T.basket_lines(spark, folder)))


def merge_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Store batches (latest loads) and compacted training lines, weights added."""
    lines = B.compact(B.training_baskets(T.basket_lines(spark, folder)))
    store = B.weighted_input(T.weighted_baskets(spark, folder))
    return B.merge_weighted(lines, store)


# ---------------------------------------------------------------- itemsets


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Every itemset held by at least ``ceil(min_support * N)`` training baskets."""
    itemsets, _ = mine_training(spark, folder, min_support)
    return itemsets


def frequent_itemsets_max_length(spark: SparkSession, folder: str, min_support: float = 0.003,
                                 max_len: int = 3) -> DataFrame:
    """Frequent itemsets of at most ``max_len`` items."""
    itemsets, _ = mine_training(spark, folder, min_support, max_len=max_len)
    return itemsets


def anchored_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01, anchors=None) -> DataFrame:
    """Frequent itemsets whose least frequent member is an anchor.

    Without ``anchors`` the anchors are the less popular half of the frequent
    items (rank at least half their number): the long tail, whose itemsets a
    report over the whole catalogue buries under the best sellers.
    """
    M.check_support(min_support)
    weighted = compacted_baskets(spark, folder)
    min_count = M.min_count_for(min_support, M.total_weight(weighted))
    if anchors is None:
        ranked = M.rank_items(M.frequent_items(weighted, min_count))
        n_frequent = ranked.count()
        anchors = ranked.where(F.col("rank") >= n_frequent // 2).select("item")
    return M.mine_weighted(weighted, min_count, anchors=anchors, materialized=True)


def order_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets with members most frequent first."""
    itemsets = materialize(frequent_itemsets(spark, folder, min_support), "itemsets")
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    return M.order_itemsets(itemsets, singles).select(F.col("ordered").alias("items"), "freq")


def format_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Display form ``{a,b,c}: n`` with members most frequent first."""
    itemsets = materialize(frequent_itemsets(spark, folder, min_support), "itemsets")
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    ordered = M.order_itemsets(itemsets, singles)
    text = F.concat(
        F.lit("{"),
        F.array_join(F.transform("ordered", lambda x: x.cast("string")), ","),
        F.lit("}: "),
        F.col("freq").cast("string"),
    )
    return ordered.select("items", text.alias("text"))


def _closed(spark: SparkSession, folder: str, min_support: float) -> DataFrame:
    M.check_support(min_support)
    weighted = compacted_baskets(spark, folder)
    return closed_weighted(weighted, M.min_count_for(min_support, M.total_weight(weighted)))


def closed_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets that no proper superset matches in count."""
    return _closed(spark, folder, min_support).drop("maximal")


def maximal_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    return _closed(spark, folder, min_support).where("maximal").drop("maximal")


def weighted_itemsets(spark: SparkSession, folder: str, min_count: int | None = None,
                      share: float = 0.01) -> DataFrame:
    """Itemsets of the store batches whose summed weight reaches ``min_count``.

    Without ``min_count`` it is ``ceil(share * total weight)``.
    """
    weighted = materialize(B.compact(B.weighted_input(T.weighted_baskets(spark, folder)), "weight"), "store")
    if min_count is None:
        min_count = M.min_count_for(share, M.total_weight(weighted))
    if int(min_count) < 1:
        raise ValueError(f"min_count must be at least 1, got {min_count}")
    return M.mine_weighted(weighted, int(min_count), materialized=True)


def brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as baskets of brand numbers: ``basket_id, items``."""
    lineitem = T.read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    part = T.read_table(spark, folder, "part").select(
        "p_partkey", F.regexp_extract("p_brand", r"Brand#(\d+)", 1).try_cast("int").alias("item")
    )
    joined = lineitem.join(part, lineitem.l_partkey == part.p_partkey).where(F.col("item").isNotNull())
    return joined.groupBy(F.col("l_orderkey").alias("basket_id")).agg(item_set(F.collect_set("item")).alias("items"))


def brand_frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.003) -> DataFrame:
    """Which brands are bought together in one order."""
    M.check_support(min_support)
    weighted = materialize(B.compact(brand_baskets(spark, folder)), "brand-baskets")
    n = M.total_weight(weighted)
    return M.mine_weighted(weighted, M.min_count_for(min_support, n), materialized=True)


def itemsets_by_month(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    """Frequent itemsets of each calendar month, each against its own threshold."""
    M.check_support(min_support)
    baskets = B.training_baskets(T.basket_lines(spark, folder), ["received_at"])
    monthly = materialize(
        baskets.select(_month().alias("month"), "items")
        .groupBy("month", "items")
        .agg(F.count(F.lit(1)).alias("weight"))
        .select(F.unix_date("month").cast("bigint").alias("group"), "month", "items", "weight"),
        "monthly-baskets",
    )
    thresholds = monthly.groupBy("group").agg(
        F.ceil(F.lit(float(min_support)) * F.sum("weight").cast("double")).cast("bigint").alias("min_count")
    )
    found = M.mine_grouped(monthly.drop("month"), thresholds, materialized=True)
    return found.select(F.date_from_unix_date(F.col("group").cast("int")).alias("month"), "items", "freq")


def store_itemsets_by_batch(spark: SparkSession, folder: str, min_support: float = 0.02) -> DataFrame:
    """What each store batch of receipts sells together, against the batch's own threshold.

    Receipts without items are left out; baskets whose items are all unread
    count as empty baskets.
    """
    M.check_support(min_support)
    batch = ["store_id", "batch_id"]
    receipts = T.read_table(spark, folder, "receipts").where(F.col("items").isNotNull())
    baskets = materialize(
        receipts.select(*batch, item_set(F.col("items")).alias("items"))
        .groupBy(*batch, "items").agg(F.count(F.lit(1)).alias("weight")),
        "store-baskets",
    )
    sizes = baskets.groupBy(*batch).agg(F.sum("weight").alias("n"))
    groups = materialize(row_positions(sizes, [F.asc(c) for c in batch], "group"), "store-batches")
    numbered = baskets.join(M.maybe_broadcast(groups, groups.count(), 40), batch).select("group", "items", "weight")
    min_count = F.ceil(F.lit(float(min_support)) * F.col("n").cast("double")).cast("bigint")
    found = M.mine_grouped(numbered, groups.select("group", min_count.alias("min_count")), materialized=False)
    return found.join(groups, "group").select(*batch, "items", "freq", (F.col("freq") / F.col("n")).alias("share"))


def itemset_monthly_support(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Each frequent itemset's basket count and share in every month it occurs."""
    baskets = prepared_baskets(spark, folder, ["received_at"])
    n = baskets.count()
    weighted = baskets.select("items", F.lit(1).cast("bigint").alias("weight"))
    itemsets = materialize(M.mine_weighted(B.compact(weighted, "weight"), M.min_count_for(min_support, n)),
                           "itemsets")
    monthly = baskets.select(_month().alias("month"), "items").groupBy("month", "items").agg(
        F.count(F.lit(1)).alias("weight")
    )
    month_sizes = monthly.groupBy("month").agg(F.sum("weight").alias("n_month"))
    keyed = monthly.select(F.monotonically_increasing_id().alias("basket_id"), "month", "items", "weight")
    counted_sets = itemsets.select(F.col("items").alias("antecedent"))
    pairs = R.match_antecedents(keyed, counted_sets, n_bytes=R.table_bytes(counted_sets))
    counted = pairs.groupBy(F.col("antecedent").alias("items"), "month").agg(F.sum("weight").alias("freq"))
    return counted.join(month_sizes, "month").select(
        "items", "month", "freq", (F.col("freq") / F.col("n_month")).alias("share")
    )


def item_pair_stats(spark: SparkSession, folder: str, min_support: float = 0.003) -> DataFrame:
    """Item pairs bought together often enough, with support, both confidences and lift."""
    itemsets, n = mine_training(spark, folder, min_support, max_len=2)
    itemsets = materialize(itemsets, "pairs")
    pairs = itemsets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), F.col("freq").alias("n_ab")
    )
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("n"))
    a = singles.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    total = F.lit(float(n))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a",
        "item_b",
        "n_ab",
        (F.col("n_ab") / total).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("conf_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("conf_ba"),
        (F.col("n_ab") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


# ---------------------------------------------------------------- rules


def _mined_rules(spark: SparkSession, folder: str, min_support: float) -> tuple[DataFrame, DataFrame, int]:
    itemsets, n = mine_training(spark, folder, min_support)
    itemsets = materialize(itemsets, "itemsets")
    return materialize(R.all_rules(itemsets), "rules"), itemsets, n


def all_rules(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Every single-consequent rule of the frequent itemsets, no threshold."""
    rules, _, _ = _mined_rules(spark, folder, min_support)
    return rules.select("antecedent", "consequent", "confidence")


def rules_above_confidence(spark: SparkSession, folder: str, min_support: float = 0.01,
                           min_confidence: float = 0.8) -> DataFrame:
    """Rules whose confidence reaches ``min_confidence``."""
    rules, _, _ = _mined_rules(spark, folder, min_support)
    return R.rules_above(rules, min_confidence).select("antecedent", "consequent", "confidence")


def rule_metrics(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """All rules with support, confidence and lift."""
    itemsets, n = mine_training(spark, folder, min_support)
    return R.rule_metrics(materialize(itemsets, "itemsets"), n)


def rules_by_lift(spark: SparkSession, folder: str, min_support: float = 0.01, min_lift: float = 10.0) -> DataFrame:
    """Rules of at least ``min_lift``, highest first: what is worth promoting together.  Equal lifts share a rank."""
    rules, itemsets, n = _mined_rules(spark, folder, min_support)
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent")
    )
    whole = lambda count: count.cast("decimal(19,0)")  # products of counts stay exact
    lift = (whole(F.col("n_rule")) * whole(F.lit(n))).cast("double") / (
        whole(F.col("n_antecedent")) * whole(F.col("n_consequent"))
    ).cast("double")
    lifted = materialize(rules.join(singles, "consequent").withColumn("lift", lift).where(F.col("lift") >= min_lift), "lifts")
    placed = row_positions(lifted, [F.desc("lift"), F.asc("antecedent"), F.asc("consequent")])
    return placed.select(
        (F.min("pos").over(Window.partitionBy("lift")) + 1).alias("rank"),
        "antecedent", "consequent", (F.col("n_rule") / F.lit(float(n))).alias("support"), "lift",
    )


def top_rules_per_consequent(spark: SparkSession, folder: str, min_support: float = 0.01, k: int = 5) -> DataFrame:
    """The ``k`` most confident mined rules predicting each item."""
    rules, _, _ = _mined_rules(spark, folder, min_support)
    top = top_per_group(
        rules,
        ["consequent"],
        [F.desc("confidence"), F.asc(F.size("antecedent")), F.asc("antecedent")],
        k,
    )
    return top.select("consequent", F.col("rank").cast("int"), "antecedent", "confidence")


def recommend(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Top-1 item per parsed query line from all rules mined on the training lines."""
    rules, _, _ = _mined_rules(spark, folder, min_support)
    queries = query_baskets(spark, folder)
    recs = R.recommend(queries, rules, "basket_id", R.table_bytes(rules))
    return recs.withColumnRenamed("basket_id", "line_id")


def recommend_with_fallback(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """An item for every query line: by the best mined rule, or else the most popular item it lacks."""
    rules, itemsets, _ = _mined_rules(spark, folder, min_support)
    queries = query_baskets(spark, folder)
    by_rule = materialize(R.recommend(queries, rules, "basket_id", R.table_bytes(rules)), "by-rule")
    ranked = materialize(
        M.rank_items(itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")), "ranked"
    )
    open_baskets = queries.join(by_rule.where(F.col("item").isNull()), "basket_id", "left_semi")
    # Ranks ascend without repeats, so those equal to their place are the popular items held without a gap.
    lacking = B.encode_ranks(open_baskets, ranked).select(
        "basket_id", F.size(F.filter("ranks", lambda rank, place: rank == place)).alias("rank")
    )
    popular = lacking.join(
        M.maybe_broadcast(ranked.select("rank", F.col("item").alias("popular")), ranked.count(), 16), "rank"
    )
    source = F.when(F.col("item").isNotNull(), "rule").when(F.col("popular").isNotNull(), "popular")
    return by_rule.join(popular, "basket_id", "left").select(
        F.col("basket_id").alias("line_id"), F.coalesce("item", "popular").alias("item"), "confidence", source.alias("source")
    )


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every (query line, supplied rule) pair where the rule applies."""
    rules = usable_given_rules(spark, folder, need_confidence=False)
    queries = query_baskets(spark, folder)
    return R.match_rules(queries, rules, "basket_id").withColumnRenamed("basket_id", "line_id")


def recommend_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best distinct items per query line from the supplied rules."""
    rules = usable_given_rules(spark, folder)
    queries = query_baskets(spark, folder)
    return R.recommend_top_k_in_waves(queries, rules, k).withColumnRenamed("basket_id", "line_id")


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplied rule, query lines holding its antecedent and lines it applies to."""
    rules = usable_given_rules(spark, folder, need_confidence=False)
    queries = query_baskets(spark, folder)
    return R.rule_coverage(queries, rules)


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often the top supplied-rule recommendation is the item added next."""
    rules = usable_given_rules(spark, folder)
    labeled = query_baskets(spark, folder, ["next_item"]).where(F.col("next_item").isNotNull())
    recs = R.recommend_in_waves(labeled, rules)
    return hit_rate(recs.join(labeled.select("basket_id", "next_item"), "basket_id"))


def hit_rate(scored: DataFrame) -> DataFrame:
    """``n_labeled, n_recommended, n_hits, hit_rate, precision`` of ``item`` vs ``next_item``."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_labeled"),
        F.count("item").alias("n_recommended"),
        F.count(F.when(F.col("item") == F.col("next_item"), 1)).alias("n_hits"),
    )
    return agg.select(
        "n_labeled",
        "n_recommended",
        "n_hits",
        F.when(F.col("n_labeled") > 0, F.col("n_hits") / F.col("n_labeled")).alias("hit_rate"),
        F.when(F.col("n_recommended") > 0, F.col("n_hits") / F.col("n_recommended")).alias("precision"),
    )


def type_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as baskets of part types: ``basket_id, types`` (distinct strings)."""
    lineitem = T.read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    part = T.read_table(spark, folder, "part").select("p_partkey", "p_type")
    joined = lineitem.join(part, lineitem.l_partkey == part.p_partkey).where(F.col("p_type").isNotNull())
    return joined.groupBy(F.col("l_orderkey").alias("basket_id")).agg(F.collect_set("p_type").alias("types"))


def type_recommendations(spark: SparkSession, folder: str, min_support: float = 0.092) -> DataFrame:
    """A part type for each order from rules mined on the orders' own type baskets.

    Type strings are dictionary-encoded as integers in binary string order,
    so mining, matching and tie-breaking run on integers and the smaller
    code is the smaller string.
    """
    M.check_support(min_support)
    baskets = materialize(type_baskets(spark, folder), "type-baskets")
    dictionary = materialize(
        M.rank_items(
            baskets.select(F.explode("types").alias("item")).distinct().select("item", F.lit(0).alias("freq"))
        ).select(F.col("item").alias("type"), F.col("rank").alias("code")),
        "type-codes",
    )
    exploded = baskets.select("basket_id", F.explode("types").alias("type")).join(dictionary, "type")
    coded = exploded.groupBy("basket_id").agg(F.array_sort(F.collect_list("code")).alias("items"))
    coded = materialize(coded, "coded-baskets")
    weighted = B.compact(coded)
    n = coded.count()
    itemsets = materialize(M.mine_weighted(weighted, M.min_count_for(min_support, n)), "itemsets")
    rules = materialize(R.all_rules(itemsets), "rules")
    recs = R.recommend(coded, rules, "basket_id", R.table_bytes(rules))
    return recs.join(dictionary, recs.item == dictionary.code, "left").select(
        "basket_id", F.col("type").alias("item"), "confidence"
    )

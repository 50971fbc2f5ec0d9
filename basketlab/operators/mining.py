"""Frequent itemset mining on weighted baskets, as level-wise DataFrame jobs.

Input is a weighted table (``items`` as item sets, ``weight``) such as
:func:`basketlab.operators.baskets.compact` returns, so equal baskets are
already collapsed and a hot basket is one row.

The miner is a projected-database search expressed with joins and grouping:

* Items below the minimum count are dropped and the rest are encoded as
  ``rank << 32 | item`` (rank 0 is the most frequent item), sorted so that
  the least frequent item comes first.
* A *row* is ``(prefix, rest, weight)``: a frequent prefix and the items of a
  basket that come after the prefix in that order.  Round 1 takes every
  position of every basket.
* Each round extends every prefix by one item of its rest (``posexplode``),
  counts the extended prefixes with a partial-then-final aggregate, keeps
  those at or above the minimum count, and collapses equal ``(prefix, rest)``
  rows, which is the table form of FP-tree prefix sharing.

Every itemset is produced exactly once, by the round equal to its size.  Each
round's tables are written to the scratch folder, so plans stay short and a
lost executor recomputes from files.  Shuffles are keyed by whole prefixes,
never by a single item, and each carries partially aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.ranking import row_positions
from basketlab.session import materialize, remove_materialized

# Broadcast a table only when its estimated size is below this many bytes.
BROADCAST_BYTES = 64 * 1024 * 1024

_SHIFT = 4294967296  # 2^32: the rank goes above the item in a code
_BIAS = 2147483648  # 2^31: makes a signed 32-bit item non-negative


def check_support(min_support: float) -> float:
    """Validate a relative minimum support, which must lie in [0, 1]."""
    if min_support is None or not 0.0 <= float(min_support) <= 1.0:
        raise ValueError(f"min_support must lie in [0, 1], got {min_support}")
    return float(min_support)


def min_count_for(min_support: float, n_baskets: int) -> int:
    """``ceil(min_support * n_baskets)`` in double arithmetic (0.07 * 100 -> 8)."""
    import math

    return int(math.ceil(check_support(min_support) * float(n_baskets)))


def total_weight(weighted: DataFrame) -> int:
    """Sum of weights: the number of baskets a weighted table stands for."""
    value = weighted.agg(F.sum("weight")).first()[0]
    return int(value or 0)


def support_threshold(weighted: DataFrame, min_support: float) -> DataFrame:
    """One row: ``n_baskets`` (total weight) and ``min_count``."""
    s = check_support(min_support)
    n = F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint")
    return weighted.agg(n.alias("n_baskets")).select(
        "n_baskets", F.ceil(F.lit(s) * F.col("n_baskets").cast("double")).cast("bigint").alias("min_count")
    )


def item_counts(weighted: DataFrame) -> DataFrame:
    """``item, freq``: total weight of the baskets holding each item."""
    return (
        weighted.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("freq"))
    )


def frequent_items(weighted: DataFrame, min_count: int) -> DataFrame:
    """Items held by at least ``max(min_count, 1)`` baskets: ``item, freq``."""
    return item_counts(weighted).where(F.col("freq") >= max(int(min_count), 1))


def rank_items(freq_items: DataFrame, n_items: int | None = None) -> DataFrame:
    """``item, freq, rank``: rank 0 is the most frequent; equal counts by item."""
    ranked = row_positions(freq_items, [F.desc("freq"), F.asc("item")], "rank", n_items)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _decode(code: Column) -> Column:
    return (code % F.lit(_SHIFT) - F.lit(_BIAS)).cast("int")


def item_code(rank: Column, item: Column) -> Column:
    """One positive number for an item and its rank; less frequent items have larger ones."""
    return rank.cast("bigint") * F.lit(_SHIFT) + (item.cast("bigint") + F.lit(_BIAS))


def maybe_broadcast(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Hint a broadcast only when ``n_rows * row_bytes`` is below the limit."""
    if n_rows * row_bytes <= BROADCAST_BYTES:
        return F.broadcast(df)
    return df


def order_itemsets(itemsets: DataFrame, item_freq: DataFrame) -> DataFrame:
    """Members of each itemset most frequent first, equal counts by ascending item.

    ``itemsets`` has ``items`` and ``freq``; ``item_freq`` has ``item`` and
    ``freq`` (the single-item counts).  Returns ``ordered, items, freq``.
    """
    singles = item_freq.select("item", F.col("freq").alias("_item_freq"))
    exploded = itemsets.select("items", "freq", F.explode("items").alias("item")).join(singles, "item")
    grouped = exploded.groupBy("items", "freq").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_item_freq")).alias("k"), F.col("item")))).alias("o")
    )
    return grouped.select(F.transform("o", lambda x: x["item"]).alias("ordered"), "items", "freq")


def _encode(weighted: DataFrame, keep: DataFrame | None, ranked: DataFrame, n_ranked: int) -> DataFrame:
    """Weighted baskets as ``group, codes, weight`` with codes of kept items only.

    Codes are descending, so the least frequent item comes first; baskets
    holding no kept item are dropped.  ``keep`` lists ``group, item`` pairs
    (items frequent in their group); without it every ranked item is kept.

    Items are exploded, joined with their codes and regrouped.
    """
    keyed = weighted.select(F.monotonically_increasing_id().alias("_bid"), "group", "items", "weight")
    codes = ranked.select("item", item_code(F.col("rank"), F.col("item")).alias("code"))
    exploded = keyed.select("_bid", "group", "weight", F.explode("items").alias("item"))
    if keep is not None:
        exploded = exploded.join(keep, ["group", "item"], "left_semi")
    joined = exploded.join(maybe_broadcast(codes, n_ranked, 24), "item")
    return joined.groupBy("_bid", "group", "weight").agg(
        F.sort_array(F.collect_list("code"), asc=False).alias("codes")
    )


def _first_rows(encoded: DataFrame) -> DataFrame:
    """Round-1 rows: every position of every basket as a one-item prefix."""
    return encoded.select("group", F.posexplode("codes").alias("pos", "code"), "codes", "weight").select(
        "group",
        F.array("code").alias("prefix"),
        F.slice("codes", F.col("pos") + 2, F.size("codes") - F.col("pos") - 1).alias("rest"),
        "weight",
    )


def _extend(rows: DataFrame) -> DataFrame:
    """Extend each prefix by each item of its rest."""
    return rows.select("group", "prefix", F.posexplode("rest").alias("pos", "code"), "rest", "weight").select(
        "group",
        F.concat("prefix", F.array("code")).alias("prefix"),
        F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
        "weight",
    )


def prefix_rows(weighted: DataFrame, ranked: DataFrame, n_ranked: int) -> DataFrame:
    """Round-1 rows of baskets cut to the ranked items: ``group, prefix, rest, weight``."""
    return _first_rows(_encode(weighted, None, ranked, n_ranked)).where(F.size("rest") > 0)


def encoded_baskets(weighted: DataFrame, ranked: DataFrame, n_ranked: int) -> DataFrame:
    """Baskets cut to the ranked items: ``codes, weight``, with the least frequent item first."""
    one_group = weighted.select(F.lit(0).alias("group"), "items", "weight")
    return _encode(one_group, None, ranked, n_ranked).select("codes", "weight")


def decoded_items(codes: Column) -> Column:
    """The items of an array of codes, ascending."""
    return F.array_sort(F.transform(codes, _decode))


def extend_rows(rows: DataFrame, following: DataFrame, n_following: int, size: int = 8) -> DataFrame:
    """Rows of the next round: only frequent prefixes go on, and only with items that are frequent after them.

    ``following`` has each frequent ``prefix`` (and ``group``, if it has one)
    with the codes ``next`` to it.
    """
    keys = [c for c in ("group", "prefix") if c in following.columns]
    kept = rows.join(maybe_broadcast(following, n_following, 24 + 8 * size), keys).select(
        "group", "prefix", F.array_intersect("rest", "next").alias("rest"), "weight"
    )
    return (
        _extend(kept).where(F.size("rest") > 0).groupBy("group", "prefix", "rest").agg(F.sum("weight").alias("weight"))
    )


def _anchor_table(spark, anchors) -> DataFrame:
    if isinstance(anchors, DataFrame):
        return anchors.select(F.col(anchors.columns[0]).cast("int").alias("item")).distinct()
    return spark.createDataFrame([(int(a),) for a in set(anchors)], "item int")


def mine_weighted(
    weighted: DataFrame,
    min_count: int,
    max_len: int | None = None,
    anchors: Iterable[int] | DataFrame | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Every non-empty itemset whose support (sum of weights) is at least ``min_count``.

    Returns ``items`` (ascending) and ``freq``.  ``min_count`` below 1 means 1:
    only itemsets that occur are reported.  ``max_len`` bounds the itemset
    size.  ``anchors`` (items, or a one-column table) restricts the result to
    itemsets whose least frequent member is an anchor; ranks come from all
    baskets, so disjoint anchor sets give disjoint slices of the full result.
    ``materialized`` says that ``weighted`` is already a written table, so it
    is not written again.
    """
    grouped = weighted.select(F.lit(0).cast("bigint").alias("group"), "items", "weight")
    return mine_grouped(grouped, max(int(min_count), 1), max_len, anchors, materialized).drop("group")


def mine_grouped(
    weighted: DataFrame,
    thresholds: DataFrame | int,
    max_len: int | None = None,
    anchors: Iterable[int] | DataFrame | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Frequent itemsets of several groups of baskets in one run.

    ``weighted`` has ``group`` (bigint), ``items`` and ``weight``;
    ``thresholds`` is one minimum count for all groups, or a table of
    ``group`` and ``min_count`` (values below 1 mean 1).  Returns
    ``group, items, freq`` for every group, each against its own minimum
    count.  All groups share the rounds and the shuffles, so the number of
    jobs depends only on the longest itemset.
    """
    if max_len is not None and int(max_len) < 1:
        raise ValueError(f"max_len must be at least 1, got {max_len}")
    spark = weighted.sparkSession
    empty = spark.createDataFrame([], "group bigint, items array<int>, freq bigint")

    if isinstance(thresholds, DataFrame):
        limits = materialize(
            thresholds.select(
                F.col("group").cast("bigint"),
                F.greatest(F.col("min_count").cast("bigint"), F.lit(1)).alias("mc"),
            ),
            "thresholds",
        )
        limits_b = maybe_broadcast(limits, limits.count(), 24)

        def frequent(df: DataFrame, count_col: str) -> DataFrame:
            return df.join(limits_b, "group").where(F.col(count_col) >= F.col("mc")).drop("mc")
    else:
        mc = max(int(thresholds), 1)

        def frequent(df: DataFrame, count_col: str) -> DataFrame:
            return df.where(F.col(count_col) >= F.lit(mc))

    source = weighted.select("group", "items", "weight")
    if not materialized:
        source = materialize(source, "weighted")
    counts = (
        source.select("group", F.explode("items").alias("item"), "weight")
        .groupBy("group", "item")
        .agg(F.sum("weight").alias("freq"))
    )
    single_group = not isinstance(thresholds, DataFrame)
    if single_group:
        found = materialize(frequent(counts, "freq").select("group", "item", "freq"), "freq-items")
        n_items = found.count()
        if n_items == 0:
            return empty
        freq = ranked = materialize(rank_items(found, n_items), "ranked-items")
        keep = None
    else:
        freq = materialize(frequent(counts, "freq"), "freq-items")
        if freq.count() == 0:
            return empty
        totals = freq.groupBy("item").agg(F.sum("freq").alias("freq"))
        n_items = totals.count()
        ranked = materialize(rank_items(totals, n_items), "ranked-items")
        keep = freq.select("group", "item")

    singles = freq
    if anchors is not None:
        # The least frequent member is the one ranked last over all baskets.
        singles = freq.join(_anchor_table(spark, anchors), "item", "left_semi")
    levels = [singles.select("group", F.array("item").alias("items"), "freq")]
    if max_len is not None and int(max_len) == 1:
        return levels[0]

    first = _first_rows(_encode(source, keep, ranked, n_items))
    if anchors is not None:
        anchor_codes = ranked.join(_anchor_table(spark, anchors), "item", "left_semi").select(
            item_code(F.col("rank"), F.col("item")).alias("code")
        )
        first = first.join(
            maybe_broadcast(anchor_codes, n_items, 16), F.col("prefix")[0] == F.col("code"), "left_semi"
        )
    rows = materialize(
        first.where(F.size("rest") > 0)
        .groupBy("group", "prefix", "rest")
        .agg(F.sum("weight").alias("weight")),
        "rows-1",
    )
    if not materialized:
        remove_materialized(source)

    size = 1
    # An itemset one larger needs all of its subsets of this size to be frequent.
    # With anchors only those that keep the anchored member are found here.
    spared = 1 if anchors is None else 0
    while max_len is None or size < int(max_len):
        size += 1
        counted = materialize(
            frequent(
                rows.select("group", "prefix", F.explode("rest").alias("code"), "weight")
                .groupBy("group", "prefix", "code")
                .agg(F.sum("weight").alias("freq")),
                "freq",
            ),
            f"itemsets-{size}",
        )
        n_level = counted.count()
        if n_level == 0:
            break
        members = F.concat("prefix", F.array("code"))
        levels.append(
            counted.select("group", F.array_sort(F.transform(members, _decode)).alias("items"), F.col("freq"))
        )
        if n_level < size + spared or size == max_len:
            break
        following = counted.groupBy("group", "prefix").agg(F.collect_set("code").alias("next"))
        extended = materialize(extend_rows(rows, following, n_level, size), f"rows-{size}")
        remove_materialized(rows)
        rows = extended
    remove_materialized(rows)

    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def _immediate_subsets(itemsets: DataFrame) -> DataFrame:
    """For each itemset of two or more items and each member, the subset without it.

    Returns ``items`` (the subset) and ``super_freq`` (the larger set's count).
    """
    return (
        itemsets.where(F.size("items") >= 2)
        .select("items", "freq", F.explode("items").alias("x"))
        .select(F.array_remove("items", F.col("x")).alias("items"), F.col("freq").alias("super_freq"))
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent proper superset.

    By downward closure a frequent proper superset implies a frequent superset
    with exactly one more item, so an anti-join on immediate subsets suffices.
    """
    covered = _immediate_subsets(itemsets).select("items")
    return itemsets.join(covered, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets that no proper superset matches in count.

    A superset with an equal count implies a one-item-larger superset with an
    equal count, so only immediate supersets are compared.
    """
    equal = _immediate_subsets(itemsets).select("items", F.col("super_freq").alias("freq"))
    return itemsets.join(equal, ["items", "freq"], "left_anti")

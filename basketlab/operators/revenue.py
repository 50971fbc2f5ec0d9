"""Item sets that bring in the most revenue.

The revenue of a set is that of its items in the orders that hold all of it.
It may grow when an item joins a set, so counts and support cannot prune the
search.  Another figure can: the revenue of a set together with that of all
items that may still join it.  It never grows, so a set below the threshold
by this figure is left, with everything that contains it as a prefix
(Liu and Qu, "Mining high utility itemsets without candidate generation").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining import maybe_broadcast
from basketlab.session import materialize, remove_materialized


def _revenue(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["revenue"])


def merged_orders(lines: DataFrame) -> DataFrame:
    """Orders with the same items as one row: ``parts`` (``item, revenue``, by item) and ``n_orders``.

    ``lines`` has ``order_id, item, revenue``.  Revenues of equal item sets add
    up item by item, so the search never needs single orders.
    """
    each = lines.groupBy("order_id", "item").agg(F.sum("revenue").alias("revenue"))
    orders = each.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("parts"))
    sums = (
        orders.select(F.col("parts.item").alias("items"), F.explode("parts").alias("part"))
        .groupBy("items", "part.item")
        .agg(F.sum("part.revenue").alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    )
    return sums.groupBy("items").agg(
        F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("parts"), F.first("n_orders").alias("n_orders")
    ).drop("items")


def revenue_itemsets(lines: DataFrame, min_share: float) -> DataFrame:
    """Every item set whose revenue is at least ``min_share`` of all revenue: ``items, n_orders, revenue``.

    ``lines`` has ``order_id, item, revenue`` with no nulls and revenues above
    0.  A set may be found although none of its subsets is.  Items are
    ascending.  Without lines there are no sets.
    """
    if not 0.0 < float(min_share) <= 1.0:
        raise ValueError(f"min_share must lie above 0 and up to 1, got {min_share}")
    orders = materialize(merged_orders(lines), "merged-orders")
    total = orders.agg(F.sum(_revenue(F.col("parts")))).first()[0] or 0.0
    least = float(min_share) * total
    item_type = lines.schema["item"].dataType.simpleString()

    # No set with an item can earn more than the orders that hold the item.
    held = orders.select(F.explode("parts.item").alias("item"), _revenue(F.col("parts")).alias("most")).groupBy("item").agg(
        F.sum("most").alias("most")
    )
    useful = materialize(held.where(F.col("most") >= least * (1 - 1e-9)).select("item"), "useful-items")
    # Numbered first: beside an explode, each item would get a number of its own.
    numbered = orders.withColumn("_row", F.monotonically_increasing_id())
    parts = numbered.select("_row", "n_orders", F.explode("parts").alias("part")).withColumn("item", F.col("part.item"))
    parts = parts.join(maybe_broadcast(useful, useful.count(), 64), "item", "left_semi")
    rows = parts.groupBy("_row", "n_orders").agg(F.array_sort(F.collect_list("part")).alias("rest")).select(
        F.array().cast(f"array<{item_type}>").alias("items"), F.lit(0.0).alias("own"), "rest", "n_orders"
    )
    rows = materialize(rows, "revenue-rows")

    found = []
    while True:
        grown = rows.select("items", "own", "rest", "n_orders", F.posexplode("rest").alias("pos", "part")).select(
            F.concat("items", F.array("part.item")).alias("items"), (F.col("own") + F.col("part.revenue")).alias("own"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"), "n_orders",
        )
        sums = grown.groupBy("items").agg(
            F.sum("n_orders").alias("n_orders"), F.sum("own").alias("revenue"),
            F.sum(F.col("own") + _revenue(F.col("rest"))).alias("most"),
        )
        # Sums taken in another order may differ in their last digits.
        level = materialize(sums.where(F.col("most") >= least * (1 - 1e-9)), "revenue-itemsets")
        found.append(level.where(F.col("revenue") >= least).drop("most"))
        n_level = level.count()
        if n_level == 0:
            break
        going = maybe_broadcast(level.select("items"), n_level, 32 * (len(found) + 1))
        following = materialize(grown.where("size(rest) > 0").join(going, "items", "left_semi"), "revenue-rows")
        remove_materialized(rows)
        rows = following
    remove_materialized(rows)

    result = found[0]
    for some in found[1:]:
        result = result.unionByName(some)
    return result

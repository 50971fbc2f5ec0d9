"""Counting given itemsets: how many baskets hold each of them.

Pairs of a basket and an itemset are never listed.  With their members ordered
least frequent first, itemsets that begin alike share a branch of a tree.
Baskets descend the tree one member a round.  A row has the members passed, the
items of a basket that still matter below them, and the number of baskets it
stands for; rows that become equal are added up, so the many baskets that
differ only in items of no interest are soon one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining import BROADCAST_BYTES, encoded_baskets, item_code, item_counts, rank_items
from basketlab.session import materialize


def _tree(coded: DataFrame) -> DataFrame:
    """Each step down the tree: after ``prefix`` comes ``code``, and below that only codes in ``later``."""
    size = F.size("codes")
    steps = coded.select("codes", F.explode(F.sequence(F.lit(1), size)).alias("nth"))
    return (
        steps.select(
            F.slice("codes", F.lit(1), F.col("nth") - 1).alias("prefix"),
            F.element_at("codes", F.col("nth")).alias("code"),
            F.slice("codes", F.col("nth") + 1, size).alias("later"),
        )
        .groupBy("prefix", "code")
        .agg(F.array_distinct(F.flatten(F.collect_set("later"))).alias("later"))
    )


def count_itemsets(weighted: DataFrame, itemsets: DataFrame) -> DataFrame:
    """How many baskets hold each itemset: ``items, n``, without itemsets that none holds.

    ``weighted`` is a written table of ``items`` and ``weight``; ``itemsets``
    has ``items`` as sets of one or more items, which may be repeated.
    """
    sets = materialize(itemsets.select("items").distinct(), "counted-sets")
    named = sets.select(F.explode("items").alias("item")).distinct()
    held = materialize(item_counts(weighted).join(named, "item", "left_semi"), "named-items")
    n_held = held.count()
    ranked = materialize(rank_items(held, n_held), "ranked-items")
    codes = ranked.select("item", item_code(F.col("rank"), F.col("item")).alias("code"))
    coded = materialize(
        sets.select("items", F.explode("items").alias("item"))
        .join(codes, "item")
        .groupBy("items")
        .agg(F.sort_array(F.collect_list("code"), asc=False).alias("codes"))
        .where(F.size("codes") == F.size("items")),
        "coded-sets",
    )
    tree = materialize(_tree(coded).withColumn("depth", F.size("prefix")), "itemset-tree")
    n_bytes = F.sum(64 + 8 * (F.size("prefix") + F.size("later")))
    depths = tree.groupBy("depth").agg(n_bytes.alias("n_bytes")).orderBy("depth").collect()  # one row per itemset size

    rows = encoded_baskets(weighted, ranked, n_held).select(
        F.array().cast("array<bigint>").alias("prefix"), F.col("codes").alias("rest"), "weight"
    )
    rows = materialize(rows.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight")), "rows")
    counts = rows.select("prefix", F.col("weight").alias("n")).limit(0)
    for depth, size in depths:
        steps = tree.where(F.col("depth") == depth).drop("depth")
        taken = rows.select("prefix", "rest", "weight", F.explode("rest").alias("code")).join(
            F.broadcast(steps) if size <= BROADCAST_BYTES else steps, ["prefix", "code"]
        )
        # Only codes below the one taken are in ``later``.
        rows = taken.select(
            F.concat("prefix", F.array("code")).alias("prefix"), F.array_intersect("rest", "later").alias("rest"), "weight"
        )
        rows = materialize(rows.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight")), "rows")
        counts = counts.unionByName(rows.groupBy("prefix").agg(F.sum("weight").alias("n")))
    return coded.join(counts.withColumnRenamed("prefix", "codes"), "codes").select("items", "n")

"""Frequent itemsets with their border, kept exact while baskets come and go.

The *border* holds the itemsets that aren't frequent although all their
non-empty proper subsets are, so an itemset is frequent exactly when it
contains no border set.  With exact counts for both, a change of the baskets
only needs the changed baskets to be counted, unless a border set becomes frequent:
then the sets above it are new, and only the baskets that hold it are mined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining import item_counts, mine_weighted, total_weight
from basketlab.operators.periods import count_itemsets
from basketlab.operators.rules import match_antecedents, table_bytes
from basketlab.session import materialize


def _with_frequent_parts(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    """The ``itemsets`` all of whose subsets with one item less are in ``frequent`` (or empty)."""
    parts = itemsets.select("items", F.explode("items").alias("x")).select(
        F.col("items").alias("whole"), F.array_remove("items", F.col("x")).alias("items")
    )
    held = parts.where("size(whole) > 1").join(frequent.select("items"), "items", "left_semi").groupBy("whole").count()
    whole = held.where("count = size(whole)").select(F.col("whole").alias("items"))
    return itemsets.where("size(items) = 1").unionByName(itemsets.join(whole, "items", "left_semi"))


def next_candidates(frequent: DataFrame) -> DataFrame:
    """Itemsets of two or more items all of whose smaller subsets are in ``frequent``: ``items``.

    Two sets that differ in their last item only make a set of one item more;
    sets of all sizes are joined at once.
    """
    split = frequent.select(F.expr("slice(items, 1, size(items) - 1)").alias("prefix"), F.element_at("items", -1).alias("last"))
    pairs = split.join(split.withColumnRenamed("last", "next"), "prefix").where("last < next")
    return _with_frequent_parts(pairs.select(F.concat("prefix", F.array("last", "next")).alias("items")), frequent)


def updated_border(known: DataFrame | None, change: DataFrame, baskets: Callable[[], DataFrame],
                   min_count: int) -> DataFrame:
    """Bring itemsets and border up to date: ``items, freq, status`` (``frequent`` or ``border``).

    ``known`` has ``items, freq`` of the last result, if there is one.
    ``change`` has the baskets that came (``weight`` above 0) and left (below
    0) since, and ``min_count`` is the new threshold.  ``baskets`` gives all
    current baskets as a written table; it is only called for itemsets without a known count.
    """
    change = materialize(change, "changed-baskets")
    items = change.select(F.explode("items").alias("item"), "weight").groupBy("item").agg(F.sum("weight").alias("freq"))
    singles = items.select(F.array("item").alias("items"), "freq")
    if known is None:
        counts = singles
    else:
        added = count_itemsets(change, known.where("size(items) > 1"), by=()).unionByName(singles)
        counts = known.select("items", "freq").unionByName(added).groupBy("items").agg(F.sum("freq").alias("freq"))
    counts = materialize(counts.where("freq > 0 OR size(items) > 1"), "known-itemsets")

    least = max(int(min_count), 1)
    common = F.col("freq") >= least

    def uncounted() -> DataFrame:
        candidates = next_candidates(counts.where(common))
        return materialize(candidates.join(counts, "items", "left_anti"), "uncounted")

    missing = uncounted()
    if not missing.isEmpty():
        everything = baskets().withColumn("basket_id", F.monotonically_increasing_id())
        counted = materialize(count_itemsets(everything, missing, by=()), "counted")
        counts = counts.unionByName(counted)
        promoted = counted.where(common).select(F.col("items").alias("antecedent"))
        if not promoted.isEmpty():
            # All other new itemsets contain one of these, so the baskets that hold one have their whole counts.
            holding = match_antecedents(everything, promoted, n_bytes=table_bytes(promoted)).select("basket_id").distinct()
            larger = mine_weighted(everything.join(holding, "basket_id", "left_semi").select("items", "weight"), least)
            counts = counts.unionByName(materialize(larger.join(counts, "items", "left_anti"), "larger-itemsets"))
            counts = counts.unionByName(materialize(count_itemsets(everything, uncounted(), by=()), "counted"))
    frequent = counts.where(common)
    border = _with_frequent_parts(counts.where(~common), frequent)
    status = lambda name: F.lit(name).alias("status")
    return frequent.select("*", status("frequent")).unionByName(border.select("*", status("border")))


def mine_by_sample(weighted: DataFrame, sample: DataFrame, min_count: int, slack: float = 0.8) -> tuple[DataFrame, bool]:
    """Frequent itemsets with exact counts, found in a sample and proved in one pass over all baskets.

    The sample is mined at ``slack`` times the threshold, which makes it
    unlikely that a frequent itemset is missed.  Then all baskets count what
    was found, and its border (Toivonen, "Sampling large databases for
    association rules").  If no border set is frequent, nothing was missed
    and the second value is True.  Otherwise the result lacks itemsets
    above that border set, and all baskets need to be mined.
    Both tables have ``items`` and ``weight`` and should be written tables.
    """
    least = max(int(min_count), 1)
    share = total_weight(sample) / max(total_weight(weighted), 1)
    guessed = materialize(mine_weighted(sample, int(slack * least * share), materialized=True).select("items"), "guessed")
    above = next_candidates(guessed).join(guessed, "items", "left_anti")
    wanted = materialize(guessed.where("size(items) > 1").unionByName(above), "sets-to-prove")
    singles = item_counts(weighted).select(F.array("item").alias("items"), "freq")
    counts = singles.unionByName(count_itemsets(weighted, wanted, by=()))
    found = materialize(counts.where(F.col("freq") >= least), "proved-itemsets")
    return found, found.join(guessed, "items", "left_anti").isEmpty()

"""Direct search for closed and maximal itemsets.

A closed itemset has no proper superset with the same count.  Dense baskets
have few of them but very many frequent itemsets (30 equal baskets of 40 items
have one closed set and 2^40 frequent ones), so they are searched for directly:

* Items are ordered from the least to the most frequent.  A row is
  ``(prefix, before, rest, weight)``: a prefix, and the basket's other items
  that were passed over on the way to it and that may still follow.
* Each round counts both kinds of items for every prefix.  A passed-over item
  that all baskets of a prefix hold shows that neither the prefix nor anything
  grown from it is closed, so it ends there.
* Items still to follow that all its baskets hold join the prefix at once,
  which gives a closed set.  It then grows by each other frequent item.

Every closed itemset is found once.  The rounds are as many as the longest
chain of such steps, not as many as the items of the largest set.  Each round
is written to the scratch folder, and shuffles are keyed by whole prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining import decoded_items, encoded_baskets, frequent_items, item_code, maybe_broadcast, rank_items
from basketlab.session import materialize, remove_materialized

# Passed-over items are kept as negative codes, so both kinds are counted in one pass.
_ROWS = ("prefix", "before", "rest")


def _grown(rows: DataFrame) -> DataFrame:
    """Grow each prefix by each item of its rest; the items before that one are passed over."""
    each = rows.select("prefix", "before", "rest", "weight", F.posexplode("rest").alias("pos", "code"))
    return (
        each.select(
            F.concat("prefix", F.array("code")).alias("prefix"),
            F.concat("before", F.transform(F.slice("rest", F.lit(1), F.col("pos")), lambda c: -c)).alias("before"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
        .where("size(before) + size(rest) > 0")
        .groupBy(*_ROWS)
        .agg(F.sum("weight").alias("weight"))
    )


def closed_weighted(weighted: DataFrame, min_count: int) -> DataFrame:
    """The closed itemsets with a count of at least ``min_count`` (below 1 means 1).

    ``weighted`` has ``items`` (sets) and ``weight``, and should be a written
    table.  Returns ``items`` (ascending), ``freq`` and ``maximal``: whether no
    frequent itemset contains this one.
    """
    least = max(int(min_count), 1)
    frequent = materialize(frequent_items(weighted, least), "freq-items")
    n_items = frequent.count()
    ranked = materialize(rank_items(frequent, n_items), "ranked-items")
    codes = encoded_baskets(weighted, ranked, n_items).select(
        F.array().cast("array<bigint>").alias("prefix"), F.array().cast("array<bigint>").alias("before"),
        F.col("codes").alias("rest"), "weight",
    )
    rows = materialize(_grown(codes), "closed-rows")
    level = ranked.select(F.array(item_code(F.col("rank"), F.col("item"))).alias("prefix"), "freq")

    found = []
    while True:
        counts = (
            rows.select("prefix", F.explode(F.concat("before", "rest")).alias("code"), "weight")
            .groupBy("prefix", "code")
            .agg(F.sum("weight").alias("n"))
            .where(F.col("n") >= least)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("code", "n")).alias("others"))
        )
        others = F.coalesce("others", F.array().cast("array<struct<code: bigint, n: bigint>>"))
        told = level.join(counts, "prefix", "left").select(
            "prefix", "freq",
            F.transform(F.filter(others, lambda o: o["n"] == F.col("freq")), lambda o: o["code"]).alias("always"),
            F.filter(others, lambda o: o["n"] < F.col("freq")).alias("next"),
        )
        told = materialize(told.where(~F.exists("always", lambda c: c < 0)), "closed-itemsets")
        whole = F.concat("prefix", "always")
        found.append(told.select(decoded_items(whole).alias("items"), "freq", (F.size("next") == 0).alias("maximal")))

        level = told.select(whole.alias("prefix"), F.explode("next").alias("o")).where("o.code > 0")
        level = level.select(F.concat("prefix", F.array("o.code")).alias("prefix"), F.col("o.n").alias("freq"))
        if level.isEmpty():
            break
        n_level, n_codes = told.agg(F.count(F.lit(1)), F.sum(F.size("prefix") + F.size("always") + F.size("next"))).first()
        growing = told.where(F.exists("next", lambda o: o["code"] > 0))
        growing = growing.select("prefix", "always", F.col("next.code").alias("next"))
        kept = rows.join(maybe_broadcast(growing, 1, 64 * n_level + 8 * n_codes), "prefix").select(
            whole.alias("prefix"), F.array_intersect("before", "next").alias("before"),
            F.array_intersect("rest", "next").alias("rest"), "weight",
        )
        grown = materialize(_grown(kept), "closed-rows")
        remove_materialized(rows)
        rows = grown
    remove_materialized(rows)

    result = found[0]
    for some in found[1:]:
        result = result.unionByName(some)
    return result

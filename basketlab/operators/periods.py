"""Itemsets over time: mining windows that grow, and recounting given itemsets.

A *dated table* has ``period`` (a month, say), ``items`` (item sets) and
``weight``: each distinct basket of a period once, with how often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.session import materialize, remove_materialized


def growing_windows(dated: DataFrame, min_support: float) -> DataFrame:
    """For each period but the first, all baskets before it: ``period, place, n_baskets, min_count``.

    ``place`` numbers the periods that occur, from 0 for the first.  One row per period.
    """
    support = M.check_support(min_support)
    in_order = Window.orderBy("period")  # one row per period
    sizes = dated.groupBy("period").agg(F.sum("weight").alias("n"))
    before = F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = sizes.select("period", (F.row_number().over(in_order) - 1).alias("place"), before.alias("n_baskets"))
    return numbered.where("place > 0").withColumn(
        "min_count", F.greatest(F.ceil(F.lit(support) * F.col("n_baskets").cast("double")), F.lit(1)).cast("bigint")
    )


def mine_growing(dated: DataFrame, windows: DataFrame) -> DataFrame:
    """The frequent itemsets of every growing window: ``period, items, freq``.

    A window holds all baskets before its period and has its own threshold.
    No basket is counted once per window: each round counts extended prefixes
    by period, and running totals over the periods give the counts of all
    windows.  A prefix goes on while it is frequent in any window.
    ``dated`` must be a written table; ``windows`` is :func:`growing_windows`.
    """
    spark = dated.sparkSession
    windows = materialize(windows, "windows")
    n_windows = windows.count()
    kind = dict(dated.dtypes)["period"]
    nothing = spark.createDataFrame([], f"period {kind}, items array<int>, freq bigint")
    if n_windows == 0:
        return nothing

    def small(table: DataFrame, row_bytes: int = 64) -> DataFrame:
        return M.maybe_broadcast(table, n_windows + 1, row_bytes)

    # Baskets of a period first count for the window after it; those of the last period never do.
    following = F.lead("period").over(Window.orderBy("period"))
    places = dated.select("period").distinct().withColumn("next", following).join(
        windows.withColumnRenamed("period", "next"), "next"
    )
    places = materialize(places.select("period", F.col("place").cast("bigint").alias("group"), "min_count"), "places")
    source = dated.join(small(places.select("period", "group")), "period").select("group", "items", "weight")

    def frequent(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add running totals (``freq``) and the group before which each holds; keep what is frequent in any window."""
        whole = Window.partitionBy(*keys)
        by_time = whole.orderBy("group")
        return (
            counts.join(small(places.select("group", "min_count")), "group")
            .withColumn("freq", F.sum("n").over(by_time))
            .withColumn("until", F.lead("group").over(by_time))
            .withColumn("ever", F.max(F.col("freq") >= F.col("min_count")).over(whole))
            .where("ever")
            .drop("ever", "min_count")
        )

    counts = source.select("group", F.explode("items").alias("item"), "weight").groupBy("item", "group").agg(
        F.sum("weight").alias("n")
    )
    singles = materialize(frequent(counts, ["item"]), "growing-items")
    ranked = materialize(M.rank_items(singles.groupBy("item").agg(F.sum("n").alias("freq"))), "ranked-items")
    n_items = ranked.count()
    if n_items == 0:
        return nothing
    levels = [singles.select(F.array("item").alias("items"), "group", "until", "freq")]
    rows = materialize(
        M.prefix_rows(source, ranked, n_items).groupBy("group", "prefix", "rest").agg(F.sum("weight").alias("weight")),
        "growing-rows",
    )
    size = 1
    while True:
        size += 1
        extended = rows.select("group", "prefix", F.explode("rest").alias("code"), "weight")
        counted = materialize(
            frequent(
                extended.groupBy("prefix", "code", "group").agg(F.sum("weight").alias("n")), ["prefix", "code"]
            ),
            "growing-itemsets",
        )
        n_found = counted.where("until IS NULL").count()  # one row per itemset
        if n_found == 0:
            break
        levels.append(counted.select(
            M.decoded_items(F.concat("prefix", F.array("code"))).alias("items"), "group", "until", "freq"
        ))
        if n_found <= size:
            break  # a larger itemset needs all of its subsets of this size
        following = counted.groupBy("prefix").agg(F.collect_set("code").alias("next"))
        longer = materialize(M.extend_rows(rows, following, n_found, size), "growing-rows")
        remove_materialized(rows)
        rows = longer
    remove_materialized(rows)

    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    # A running total stays the count of all windows up to the itemset's next period.
    last = F.least(F.coalesce("until", F.lit(n_windows)), F.lit(n_windows))
    spread = found.withColumn("place", F.explode(F.sequence("group", last))).where(
        F.col("until").isNull() | (F.col("place") < F.col("until"))
    )
    return (
        spread.join(small(windows), "place").where("freq >= min_count").select("period", "items", "freq")
    )


def count_itemsets(baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """How many baskets hold each given itemset: ``items, freq`` and the ``by`` columns.

    ``baskets`` has ``items`` and ``weight``; ``itemsets`` has distinct
    ``items``.  An itemset is counted among the baskets that agree with it in
    the ``by`` columns.  Counts are exact however rare an itemset is, and 0
    where no basket holds it.  Weights may be negative, for baskets that leave.
    """
    wanted = itemsets.select(*by, F.col("items").alias("antecedent"))
    keyed = baskets.select(*by, "items", "weight", F.monotonically_increasing_id().alias("basket_id"))
    pairs = R.match_antecedents(keyed, wanted, n_bytes=R.table_bytes(wanted), by=by)
    counted = pairs.groupBy(*by, F.col("antecedent").alias("items")).agg(F.sum("weight").alias("freq"))
    return itemsets.select(*by, "items").join(counted, [*by, "items"], "left").select(
        *by, "items", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq")
    )

"""Plans over till receipts, which carry their store and time.

A basket is the set of a receipt's items without unread (null) ones; receipts
without items, and where time matters those without a time, are left out.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.parse import item_set
from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.operators.periods import count_itemsets, growing_windows, mine_growing
from basketlab.session import materialize
from basketlab.sources import tables as T


def monthly_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts with items and a time: ``period`` (the first day of their month), ``scanned`` (read items in order)."""
    receipts = T.read_table(spark, folder, "receipts").where("items IS NOT NULL AND bought_at IS NOT NULL")
    return receipts.select(
        F.trunc(F.col("bought_at").cast("date"), "month").alias("period"),
        F.filter("items", lambda x: x.isNotNull()).alias("scanned"),
    )


def monthly_baskets(receipts: DataFrame) -> DataFrame:
    """Each month's distinct baskets with how often they were bought, written once."""
    return materialize(
        receipts.select("period", item_set(F.col("scanned")).alias("items"))
        .groupBy("period", "items")
        .agg(F.count(F.lit(1)).alias("weight")),
        "monthly-receipts",
    )


def backtest_job(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """How well rules mined from earlier receipts predict the last item of each month's receipts.

    Every month but the first is tested with the rules of all months before
    it.  A receipt is tested if it has two or more items and its last one is
    new to it.  Returns ``month, n_train, n_tested, n_recommended, n_hits, hit_rate``.
    """
    M.check_support(min_support)
    receipts = monthly_receipts(spark, folder)
    dated = monthly_baskets(receipts)
    windows = materialize(growing_windows(dated, min_support), "windows")
    itemsets = materialize(mine_growing(dated, windows), "window-itemsets")
    rules = materialize(R.all_rules(itemsets, ["period"]), "window-rules")

    # Equal baskets of a month get one answer, whatever their last items are.
    earlier = F.slice("scanned", 1, F.size("scanned") - 1)
    tested = (
        receipts.where("size(scanned) >= 2")
        .select("period", earlier.alias("earlier"), F.element_at("scanned", -1).alias("last"))
        .where(~F.array_contains("earlier", F.col("last")))
        .join(M.maybe_broadcast(windows.select("period"), windows.count(), 16), "period", "left_semi")
    )
    asked = materialize(
        tested.groupBy("period", item_set(F.col("earlier")).alias("items"), "last")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("basket_id", F.monotonically_increasing_id()),
        "tested-receipts",
    )
    answers = R.recommend(asked.select("basket_id", "period", "items"), rules, "basket_id", R.table_bytes(rules), ["period"])
    scored = asked.join(answers, "basket_id").groupBy("period").agg(
        F.sum("n").alias("n_tested"),
        F.sum(F.when(F.col("item").isNotNull(), F.col("n"))).alias("n_recommended"),
        F.sum(F.when(F.col("item") == F.col("last"), F.col("n"))).alias("n_hits"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (
        windows.join(scored, "period", "left")
        .select(F.col("period").alias("month"), F.col("n_baskets").alias("n_train"), *map(count, ("n_tested", "n_recommended", "n_hits")))
        .withColumn("hit_rate", F.when(F.col("n_tested") > 0, F.col("n_hits") / F.col("n_tested")))
    )


def _exceeds(a: Column, n_a: Column, b: Column, n_b: Column, factor: Fraction) -> Column:
    """Whether ``a / n_a > factor * b / n_b``, in whole numbers."""
    whole = lambda x: x.cast("decimal(19,0)")
    return whole(a) * whole(n_b) * F.lit(factor.denominator) > whole(b) * whole(n_a) * F.lit(factor.numerator)


def itemset_growth_alerts(spark: SparkSession, folder: str, min_support: float = 0.02, factor: float = 1.5) -> DataFrame:
    """Itemsets whose share of baskets rose or fell by more than ``factor`` from one calendar month to the next.

    Compares itemsets that are frequent in either month.  Where one of the
    counts fell below the month's threshold, the itemset is counted again, so
    both are exact.  Returns ``month`` (the later one), ``items, freq,
    prev_freq, share, prev_share, change`` (``rose`` or ``fell``).
    """
    support = M.check_support(min_support)
    dated = monthly_baskets(monthly_receipts(spark, folder))
    # Months by number, so that neighbours are one apart.
    number = lambda day: (F.year(day) * 12 + F.month(day)).cast("bigint")
    numbered = dated.select(number("period").alias("group"), "items", "weight")
    sizes = materialize(
        dated.groupBy("period").agg(F.sum("weight").alias("n")).withColumn("group", number("period")), "month-sizes"
    )
    limits = sizes.select("group", F.ceil(F.lit(support) * F.col("n").cast("double")).cast("bigint").alias("min_count"))
    frequent = materialize(M.mine_grouped(numbered, limits), "monthly-itemsets")

    small = lambda table: M.maybe_broadcast(table, sizes.count(), 40)
    now = sizes.select("group", "period", "n")
    before = sizes.select((F.col("group") + 1).alias("group"), F.col("period").alias("prev_period"), F.col("n").alias("prev_n"))
    pairs = materialize(now.join(before, "group"), "month-pairs")
    # An itemset frequent in a month is compared with the month before and the month after.
    compared = (
        frequent.select("group", "items")
        .union(frequent.select(F.col("group") + 1, "items"))
        .distinct()
        .join(small(pairs), "group")
    )
    known = frequent.join(small(sizes.select("group", "period")), "group").select("period", "items", "freq")
    asked = compared.select("period", "items").union(compared.select("prev_period", "items")).distinct()
    missing = materialize(asked.join(known, ["period", "items"], "left_anti"), "itemsets-to-count")
    counts = materialize(known.unionByName(count_itemsets(dated, missing)), "itemset-counts")

    both = compared.join(counts, ["period", "items"]).join(
        counts.select(F.col("period").alias("prev_period"), "items", F.col("freq").alias("prev_freq")), ["prev_period", "items"]
    )
    exact = Fraction(str(factor))
    freq, n, prev_freq, prev_n = (F.col(c) for c in ("freq", "n", "prev_freq", "prev_n"))
    change = F.when(_exceeds(freq, n, prev_freq, prev_n, exact), "rose").when(_exceeds(prev_freq, prev_n, freq, n, exact), "fell")
    return both.select(
        F.col("period").alias("month"), "items", "freq", "prev_freq", (freq / n).alias("share"),
        (prev_freq / prev_n).alias("prev_share"), change.alias("change"),
    ).where("change IS NOT NULL")

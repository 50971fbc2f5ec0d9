"""Rules, containment matching and recommendation.

A rule table has ``antecedent`` (an item set), ``consequent`` and
``confidence``.  A rule *applies* to a basket that holds its whole antecedent
and lacks its consequent.

Matching baskets against antecedents is a containment join.  Instead of
comparing every basket with every rule, each antecedent is keyed by one of
its items (the one held by the fewest query baskets), the exploded basket
items are equi-joined on that key, and the remaining antecedent items are
checked on the joined pairs.  Empty antecedents apply everywhere: every
basket carries one marker key.

A rule table that is small enough is broadcast.  Otherwise the join shuffles
by key, and the keys that most baskets hold (best sellers and the marker) are
split: their baskets are dealt over several slices, and each slice gets a copy
of the key's antecedents.

Several rule tables can be matched in one run.  The columns named in ``by``
(a month, say) are then part of every key, so a basket only meets the rules
that agree with it in all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.parse import item_set
from basketlab.operators.counting import count_itemsets
from basketlab.operators.mining import BROADCAST_BYTES
from basketlab.operators.ranking import top_per_group
from basketlab.session import materialize

# Join key shared by every basket and every empty antecedent; it lies outside
# the 32-bit item range, so it never equals an item.
_EVERY_BASKET = 1 << 40
# A key held by more baskets is split into slices of about this size.
KEY_ROWS = 1 << 20
# Baskets of more items are cut to those that rules name before they are
# copied for each of their keys.
LONG_BASKET = 256
# Waves of recommendation: about so many of the most confident rules are tried
# first, and each later wave has so many times more.
FIRST_WAVE = 1000
WAVE_GROWTH = 8
# Repeats of one rule that are carried in one row.
RULES_PER_ROW = 1000


def all_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every single-consequent rule ``I minus {x} -> x`` of the frequent itemsets.

    ``itemsets`` has ``items`` (ascending) and ``freq``.  Returns
    ``antecedent, consequent, confidence, n_rule, n_antecedent`` where
    ``confidence = freq(I) / freq(I minus {x})`` as one double division.  The
    antecedent's count is found by an equi-join on the sorted item array.
    Itemsets that differ in a ``by`` column belong to different rule tables.
    """
    expanded = (
        itemsets.where(F.size("items") >= 2)
        .select(*by, "items", "freq", F.explode("items").alias("consequent"))
        .select(
            *by,
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            F.col("freq").alias("n_rule"),
        )
    )
    antecedents = itemsets.select(*by, F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    return expanded.join(antecedents, [*by, "antecedent"]).select(
        *by,
        "antecedent",
        "consequent",
        (F.col("n_rule").cast("double") / F.col("n_antecedent").cast("double")).alias("confidence"),
        "n_rule",
        "n_antecedent",
    )


def rules_above(rules: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Rules whose confidence reaches ``min_confidence`` (inclusive)."""
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def rule_metrics(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """All rules with support, confidence and lift over ``n_baskets`` baskets."""
    rules = all_rules(itemsets)
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent")
    )
    n = F.lit(float(n_baskets))
    return rules.join(singles, "consequent").select(
        "antecedent",
        "consequent",
        (F.col("n_rule") / n).alias("support"),
        "confidence",
        (F.col("confidence") * n / F.col("n_consequent")).alias("lift"),
    )


def without_redundant(rules: DataFrame) -> DataFrame:
    """Drop rules that never decide a recommendation.

    A rule is redundant if another with its consequent needs only some of its
    items and is at least as confident.  Antecedents are matched like baskets,
    among the rules of one consequent.  ``rules`` must be a written table of distinct rules.
    """
    as_baskets = rules.select(
        "consequent", F.col("antecedent").alias("items"), F.col("confidence").alias("own"),
        F.size("antecedent").alias("n_items"), F.monotonically_increasing_id().alias("basket_id"),
    )
    wider = match_antecedents(
        as_baskets, rules.select("antecedent", "consequent", "confidence"), n_bytes=table_bytes(rules), by=["consequent"]
    ).where((F.size("antecedent") < F.col("n_items")) & (F.col("confidence") >= F.col("own")))
    redundant = wider.select("consequent", F.col("items").alias("antecedent")).distinct()
    return rules.join(redundant, ["consequent", "antecedent"], "left_anti")


def clean_rules(rules: DataFrame, need_confidence: bool = True) -> DataFrame:
    """Supplied rules as usable rules: antecedent as a set, NULLs dropped."""
    cond = F.col("consequent").isNotNull()
    if need_confidence:
        cond = cond & F.col("confidence").isNotNull()
    return rules.where(cond & F.col("antecedent").isNotNull()).withColumn(
        "antecedent", item_set(F.col("antecedent"))
    )


def table_bytes(rules: DataFrame) -> int:
    """About how much memory a broadcast copy of a rule table takes."""
    return rules.agg(F.sum(F.size("antecedent") * 8 + 150)).first()[0] or 0


def _keyed_antecedents(antecedents: DataFrame, held: DataFrame, by: Sequence[str]) -> DataFrame:
    """Give each distinct antecedent its join key: its item held by fewest baskets.

    ``held`` counts the baskets of each key.  Antecedents holding an item that
    no basket holds can never match and are dropped.  Returns ``by,
    antecedent, key``.
    """
    distinct = antecedents.select(*by, "antecedent").distinct()
    members = distinct.where(F.size("antecedent") > 0).select(
        *by, "antecedent", F.explode(F.col("antecedent").cast("array<bigint>")).alias("key")
    )
    keyed = (
        members.join(held, [*by, "key"], "left")
        .groupBy(*by, "antecedent")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("key"))).alias("k"))
        .where(F.col("k.n") > 0)
        .select(*by, "antecedent", F.col("k.key").alias("key"))
    )
    empty = distinct.where(F.size("antecedent") == 0).withColumn("key", F.lit(_EVERY_BASKET).cast("bigint"))
    return keyed.unionByName(empty)


def _cut_long(baskets: DataFrame, antecedents: DataFrame) -> DataFrame:
    """Cut long baskets to the items that rules name, so that copies of them stay short."""
    named = antecedents.select(F.explode("antecedent").alias("item"))
    if "consequent" in antecedents.columns:
        named = named.union(antecedents.select("consequent"))
    if "offers" in antecedents.columns:
        named = named.union(antecedents.select(F.explode("offers.item")))
    others = [c for c in baskets.columns if c != "items"]
    long = baskets.where(F.size("items") > LONG_BASKET).select(*others, F.explode("items").alias("item"))
    cut = (
        long.join(named.distinct().withColumn("named", F.col("item")), "item", "left")
        .groupBy(*others)
        .agg(F.sort_array(F.collect_list("named")).alias("items"))  # baskets without a named item stay, empty
    )
    return baskets.where(F.size("items") <= LONG_BASKET).unionByName(cut)


def holds(items: Column, antecedent: Column) -> Column:
    """Whether the basket ``items`` holds every item of ``antecedent``."""
    return F.size(F.array_except(antecedent, items)) == 0


def match_antecedents(baskets: DataFrame, antecedents: DataFrame, id_col: str = "basket_id",
                      n_bytes: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Pairs ``(basket, antecedent)`` where the basket holds the antecedent.

    ``baskets`` has a unique ``id_col`` and ``items`` (sets); ``antecedents``
    has ``antecedent`` plus any payload columns, which are carried along.
    Returns the columns of both tables.  Of long baskets, ``items`` may lack
    items that ``antecedents`` names neither in ``antecedent`` nor in
    ``consequent`` or ``offers``.  A table of ``n_bytes`` (see
    :func:`table_bytes`) that is small enough is broadcast.
    """
    small = n_bytes is not None and n_bytes <= BROADCAST_BYTES
    if not small:
        baskets = _cut_long(baskets, antecedents)
    keys = F.concat(F.col("items").cast("array<bigint>"), F.array(F.lit(_EVERY_BASKET).cast("bigint")))
    exploded = baskets.select("*", F.explode(keys).alias("key"))
    held = exploded.groupBy(*by, "key").agg(F.count(F.lit(1)).alias("n"))
    on = [*by, "key"]
    if small:
        table = F.broadcast(antecedents.join(_keyed_antecedents(antecedents, held, by), [*by, "antecedent"]))
        # Baskets are small next to their pairs and often lie in few files, so they are spread over all tasks first.
        spread = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        exploded = baskets.repartition(spread, id_col).select("*", F.explode(keys).alias("key"))
    else:
        held = materialize(held, "key-counts")
        table = antecedents.join(_keyed_antecedents(antecedents, held, by), [*by, "antecedent"])
        # At most one key in KEY_ROWS exploded rows is split, so this table stays small.
        split = F.broadcast(
            held.where(F.col("n") > KEY_ROWS).select(*on, F.ceil(F.col("n") / KEY_ROWS).cast("int").alias("slices"))
        )
        slices = F.coalesce("slices", F.lit(1))
        exploded = exploded.join(split, on, "left").withColumn("slice", F.pmod(F.xxhash64(id_col), slices).cast("int"))
        table = table.join(split, on, "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
        exploded, table, on = exploded.drop("slices"), table.drop("slices"), [*on, "slice"]
    # The key itself is held, so only longer antecedents have to be looked up.
    held = (F.size("antecedent") <= 1) | holds(F.col("items"), F.col("antecedent"))
    return exploded.join(table, on).where(held).drop("key", "slice")


def _unowned(k: int) -> Column:
    """The first ``k`` offers that a basket lacks; it owns no more of them than it has items."""
    first = F.slice("offers", F.lit(1), F.size("items") + k)
    return F.slice(F.filter(first, lambda o: ~F.array_contains(F.col("items"), o["item"])), 1, k)


def _offers(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per antecedent, its consequents best first: ``antecedent, offers``.

    Repeated rules keep their highest confidence.  ``offers`` is an array of
    ``(neg_confidence, item)`` sorted ascending, i.e. by confidence descending,
    then item ascending.
    """
    best = rules.groupBy(*by, "antecedent", "consequent").agg(F.max("confidence").alias("confidence"))
    return best.groupBy(*by, "antecedent").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("confidence")).alias("neg"), F.col("consequent").alias("item")))
        ).alias("offers")
    )


def recommend_top_k(baskets: DataFrame, rules: DataFrame, k: int = 3, id_col: str = "basket_id",
                    n_bytes: int | None = None) -> DataFrame:
    """The ``k`` best distinct items for each basket, scored by their best applying rule.

    Returns ``id_col, rank, item, score`` for baskets with at least one
    applying rule.  An item's score is the highest confidence among applying
    rules that recommend it; scores are never summed.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    offers = _offers(rules)
    pairs = match_antecedents(baskets, offers, id_col, n_bytes)
    # Per matched antecedent only its first k unowned consequents can reach
    # the basket's top k, because its offers are already in score order.
    firsts = pairs.select(
        id_col,
        F.explode(_unowned(int(k))).alias("o"),
    )
    scored = firsts.groupBy(id_col, F.col("o.item").alias("item")).agg(
        F.min(F.col("o.neg")).alias("neg")
    )
    top = top_per_group(scored, [id_col], [F.asc("neg"), F.asc("item")], int(k))
    return top.select(id_col, F.col("rank").cast("int"), "item", (-F.col("neg")).alias("score"))


def recommend(baskets: DataFrame, rules: DataFrame, id_col: str = "basket_id",
              n_bytes: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Top-1 recommendation per basket: ``id_col, item, confidence``.

    Highest confidence wins and a tie goes to the smaller item.  Every input
    basket gets exactly one row; ``item`` and ``confidence`` are NULL when no
    rule applies.
    """
    offers = _offers(rules, by)
    pairs = match_antecedents(baskets, offers, id_col, n_bytes, by)
    firsts = pairs.select(
        id_col,
        F.try_element_at(_unowned(1), F.lit(1)).alias("o"),
    ).where(F.col("o").isNotNull())
    best = firsts.groupBy(id_col).agg(F.min("o").alias("o"))
    return baskets.select(id_col).join(best, id_col, "left").select(
        id_col, F.col("o.item").alias("item"), (-F.col("o.neg")).alias("confidence")
    )


def _wave_limits(rules: DataFrame, waves: Sequence[float] | None) -> list[float]:
    """The confidences that part the waves, highest first."""
    if waves is None:
        n, size, waves = rules.count(), FIRST_WAVE, []
        while size * 2 < n:
            waves.append(1 - size / n)
            size *= WAVE_GROWTH
    quantiles = rules.agg(F.percentile_approx("confidence", list(waves))).first()[0] if waves else None
    return sorted(set(quantiles or []), reverse=True)


def recommend_in_waves(baskets: DataFrame, rules: DataFrame, id_col: str = "basket_id",
                       waves: Sequence[float] | None = None, written: list[DataFrame] | None = None) -> DataFrame:
    """As :func:`recommend`, but confident rules are tried first and answered baskets leave.

    No later rule can beat an answer of an earlier wave, so most baskets never
    meet the many weak rules.  This pays where there are many rules for each
    basket.  ``waves`` gives the share of rules that each wave but the last
    leaves to the ones after it; by default the first wave has a fixed size.
    Each wave is written, and added to ``written`` for a caller that removes
    them.  ``baskets`` and ``rules`` should be written tables.
    """
    limits = _wave_limits(rules, waves)
    tried = F.col("confidence")
    bands = [tried > a if b is None else (tried > a) & (tried <= b) for a, b in zip(limits, [None, *limits], strict=False)]
    rest = tried <= limits[-1] if limits else F.lit(True)
    waiting, answered = baskets.select(id_col, "items"), []
    for band in [*bands, rest]:
        part = rules.where(band)
        found = recommend(waiting, part, id_col, table_bytes(part)).withColumnRenamed(id_col, "_id")
        wave = materialize(waiting.join(found, F.col(id_col) == F.col("_id")).drop("_id"), "wave")
        if written is not None:
            written.append(wave)
        answered.append(wave.where("item IS NOT NULL"))
        waiting = wave.where("item IS NULL").select(id_col, "items")
        if waiting.isEmpty():
            break
    result = waiting.withColumns({"item": F.lit(None).cast("int"), "confidence": F.lit(None).cast("double")})
    for wave in answered:
        result = result.unionByName(wave)
    return result.select(id_col, "item", "confidence")


def recommend_top_k_in_waves(baskets: DataFrame, rules: DataFrame, k: int = 3, id_col: str = "basket_id",
                             waves: Sequence[float] | None = None) -> DataFrame:
    """As :func:`recommend_top_k`, but confident rules are tried first and baskets with ``k`` items leave.

    Baskets that are left meet the rules of earlier waves again, which are few
    next to the new ones.  ``baskets`` and ``rules`` should be written tables.
    """
    waiting, done = baskets.select(id_col, "items"), []
    for limit in _wave_limits(rules, waves):
        part = rules.where(F.col("confidence") > limit)
        top = materialize(recommend_top_k(waiting, part, k, id_col, table_bytes(part)), "wave")
        full = top.where(F.col("rank") == int(k)).select(id_col)
        done.append(top.join(full, id_col, "left_semi"))
        waiting = materialize(waiting.join(full, id_col, "left_anti"), "waiting")
        if waiting.isEmpty():
            break
    else:
        done.append(recommend_top_k(waiting, rules, k, id_col, table_bytes(rules)))
    result = done[0]
    for wave in done[1:]:
        result = result.unionByName(wave)
    return result


def match_rules(baskets: DataFrame, rules: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Every (basket, rule) pair where the rule applies.

    ``rules`` has ``rule_id, antecedent, consequent, confidence``.  Returns
    ``id_col, rule_id, consequent, confidence``; repeated rules give separate
    rows.  Rules that repeat an antecedent and consequent are matched as one
    and taken apart last, so only the result grows with their number.
    """
    same = ["antecedent", "consequent"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("rule_id"))
    grouped = (
        rules.withColumn("_part", F.floor(place / RULES_PER_ROW))
        .groupBy(*same, "_part")
        .agg(F.collect_list(F.struct("rule_id", "confidence")).alias("repeats"))
        .drop("_part")
    )
    grouped = materialize(grouped, "distinct-rules")
    n_bytes = table_bytes(grouped) + (grouped.agg(F.sum(F.size("repeats") * 24)).first()[0] or 0)
    pairs = match_antecedents(baskets, grouped, id_col, n_bytes)
    applying = pairs.where(~F.array_contains("items", F.col("consequent")))
    return applying.select(id_col, "consequent", F.explode("repeats").alias("r")).select(
        id_col, "r.rule_id", "consequent", "r.confidence"
    )


def rule_coverage(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: ``n_hold`` baskets hold its antecedent, ``n_apply`` of them lack its consequent.

    ``baskets`` is a written table and may carry a ``weight`` column, the
    number of baskets a row stands for.  Only the distinct itemsets of the
    rules are counted, with and without the consequent, so neither repeated
    rules nor pairs of a basket and a rule cost anything.
    """
    if "weight" not in baskets.columns:
        baskets = baskets.withColumn("weight", F.lit(1).cast("bigint"))
    n_all = F.lit(baskets.agg(F.sum("weight")).first()[0] or 0).cast("bigint")
    whole = item_set(F.concat("antecedent", F.array("consequent")))
    sets = rules.select("rule_id", "antecedent", whole.alias("whole"))
    wanted = sets.select(F.explode(F.array("antecedent", "whole")).alias("items")).where(F.size("items") > 0)
    counts = materialize(count_itemsets(baskets, wanted), "itemset-counts")
    held = F.when(F.size("antecedent") == 0, n_all).otherwise(F.coalesce("n_hold", F.lit(0)))
    return (
        sets.join(counts.select(F.col("items").alias("antecedent"), F.col("n").alias("n_hold")), "antecedent", "left")
        .join(counts.select(F.col("items").alias("whole"), F.col("n").alias("n_both")), "whole", "left")
        .select("rule_id", held.alias("n_hold"), (held - F.coalesce("n_both", F.lit(0))).alias("n_apply"))
    )

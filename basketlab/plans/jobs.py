"""End-to-end jobs that read lines, mine or recommend, and write outputs.

Every job takes its output paths as arguments and refuses to overwrite an
existing text output.  Jobs that must fail on a malformed line check a
written copy of their parsed input first, so a failure writes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.parse import item_set, value_set
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.session import materialize, path_exists, remove_materialized, scratch_path
from basketlab.sources import tables as T
from basketlab.sources.releases import move_together, publish_release, read_release
from basketlab.sources.text import (
    itemset_lines,
    parse_itemset_lines,
    read_lines,
    with_string_positions,
    write_lines,
    write_recommendations,
)

# The production job's constants: sample fraction and seed, minimum support.
SAMPLE_FRACTION = 0.02
SAMPLE_SEED = 810
JOB_MIN_SUPPORT = 0.092


class MalformedLineError(ValueError):
    """A job that accepts only well-formed lines met a malformed one."""


def _parsed_or_fail(lines: DataFrame, what: str) -> DataFrame:
    """Parse lines, failing before any output is written if one is malformed.

    Returns ``line_id, tokens`` (token values in written order).
    """
    parsed = materialize(B.with_parse(lines).select("line_id", "line", "reason", "tokens"), what)
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").limit(1).collect()
    if bad:
        raise MalformedLineError(f"malformed {what} line {bad[0]['line_id']}: {bad[0]['reason']}")
    return parsed.select("line_id", "tokens")


def _rendered(itemsets: DataFrame, with_freq: bool) -> DataFrame:
    """Itemsets as text lines, least frequent item first, with ``pos`` in string order."""
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    ordered = M.order_itemsets(itemsets, singles).select(F.col("ordered").alias("items"), "freq")
    return with_string_positions(itemset_lines(ordered, with_freq))


def _write_and_read_back(lines: DataFrame, dst: str) -> DataFrame:
    write_lines(lines, dst)
    return read_lines(lines.sparkSession, dst).select(F.col("line_id").alias("pos"), "line")


def sampled_itemsets(spark: SparkSession, lines: DataFrame, fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED, min_support: float = JOB_MIN_SUPPORT) -> tuple[DataFrame, DataFrame]:
    """Sample lines by hash, parse them (failing on a malformed one) and mine.

    Returns the itemsets and the sampled baskets (``basket_id, items``).
    """
    M.check_support(min_support)
    sampled = B.distinct_lines(B.sample_by_hash(lines.select("line_id", "line"), fraction, seed))
    parsed = _parsed_or_fail(sampled, "training")
    baskets = materialize(parsed.select(F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items")),
                          "sampled-baskets")
    n = baskets.count()
    itemsets = M.mine_weighted(B.compact(baskets), M.min_count_for(min_support, n))
    return materialize(itemsets, "sampled-itemsets"), baskets


def mine_job(spark: SparkSession, lines: DataFrame, dst: str, fraction: float = SAMPLE_FRACTION,
             seed: int = SAMPLE_SEED, min_support: float = JOB_MIN_SUPPORT) -> DataFrame:
    """Sample, parse, mine and write the itemsets as sorted text lines to ``dst``.

    Returns the written lines read back as ``pos, line``.
    """
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    itemsets, _ = sampled_itemsets(spark, lines, fraction, seed, min_support)
    return _write_and_read_back(_rendered(itemsets, with_freq=False), dst)


def validated_mine_job(spark: SparkSession, lines: DataFrame, dst: str, quarantine: str,
                       fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                       min_support: float = JOB_MIN_SUPPORT) -> DataFrame:
    """As :func:`mine_job`, but malformed sampled lines go to ``quarantine``."""
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    M.check_support(min_support)
    sampled = materialize(
        B.with_parse(B.distinct_lines(B.sample_by_hash(lines.select("line_id", "line"), fraction, seed))),
        "sampled",
    )
    sampled.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine)
    baskets = sampled.where(F.col("reason").isNull()).select(value_set(F.col("tokens")).alias("items"))
    n = baskets.count()
    itemsets = materialize(M.mine_weighted(B.compact(baskets), M.min_count_for(min_support, n)), "itemsets")
    return _write_and_read_back(_rendered(itemsets, with_freq=False), dst)


def write_itemsets_job(spark: SparkSession, lines: DataFrame, dst: str, min_support: float = 0.01) -> DataFrame:
    """Mine every line that parses and write ``items... count`` lines in string order."""
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    M.check_support(min_support)
    weighted = materialize(B.compact(B.training_baskets(lines)), "compacted")
    n = M.total_weight(weighted)
    itemsets = materialize(M.mine_weighted(weighted, M.min_count_for(min_support, n), materialized=True), "itemsets")
    return _write_and_read_back(_rendered(itemsets, with_freq=True), dst)


def recommend_job(spark: SparkSession, lines: DataFrame, queries: DataFrame, dst: str,
                  fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                  min_support: float = JOB_MIN_SUPPORT) -> DataFrame:
    """Mine the sampled training lines, build every rule and recommend per query line.

    Writes one text line per query line in ``line_id`` order (the item, or 0)
    and returns ``line_id, item, confidence``.  A malformed training or query
    line fails the job before anything is written.
    """
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    itemsets, _ = sampled_itemsets(spark, lines, fraction, seed, min_support)
    parsed = _parsed_or_fail(B.distinct_lines(queries.select("line_id", "line")), "query")
    rules = materialize(R.all_rules(itemsets), "rules")
    frequent = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"))
    query_sets = parsed.select(F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items"))
    pruned = B.prune_items(query_sets, frequent)
    recs = materialize(
        R.recommend(pruned, rules, "basket_id", R.table_bytes(rules)).withColumnRenamed("basket_id", "line_id"), "recs"
    )
    write_recommendations(recs, dst)
    return recs


def recommend_given_rules_job(spark: SparkSession, queries: DataFrame, rules: DataFrame, dst: str) -> DataFrame:
    """Recommend one item per query line from a supplied rule table and write it as text."""
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    parsed = _parsed_or_fail(B.distinct_lines(queries.select("line_id", "line")), "query")
    query_sets = parsed.select(F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items"))
    usable = materialize(R.clean_rules(rules), "given-rules")
    recs = materialize(R.recommend_in_waves(query_sets, usable).withColumnRenamed("basket_id", "line_id"), "recs")
    write_recommendations(recs, dst)
    return recs


def export_rules_job(spark: SparkSession, lines: DataFrame, dst: str, quarantine: str,
                     min_support: float = JOB_MIN_SUPPORT, min_confidence: float = 0.8) -> DataFrame:
    """Mine every line that parses and write the confident rules as a Parquet table.

    Malformed lines are written to ``quarantine`` with their reason.
    """
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    M.check_support(min_support)
    distinct = materialize(B.with_parse(B.distinct_lines(lines.select("line_id", "line"))), "lines")
    distinct.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine)
    baskets = distinct.where(F.col("reason").isNull()).select(value_set(F.col("tokens")).alias("items"))
    weighted = materialize(B.compact(baskets), "compacted")
    n = M.total_weight(weighted)
    itemsets = materialize(M.mine_weighted(weighted, M.min_count_for(min_support, n), materialized=True), "itemsets")
    rules = R.rules_above(R.all_rules(itemsets), min_confidence).select(
        "antecedent", "consequent", "confidence", (F.col("n_rule") / F.lit(float(max(n, 1)))).alias("support")
    )
    rules.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def basket_files_job(spark: SparkSession, training: str, queries: str, itemsets_dst: str, recommendations_dst: str,
                     min_support: float = JOB_MIN_SUPPORT) -> DataFrame:
    """From folders of basket files to itemset and recommendation files.

    Mines every training line, then writes the frequent itemsets in string
    order and one recommended item (or 0) per query line.  Both outputs appear
    together, or neither: a malformed line, an output folder that exists or a
    failed write leaves nothing visible.  Returns the written lines as ``output, pos, line``.
    """
    M.check_support(min_support)
    for dst in (itemsets_dst, recommendations_dst):
        if path_exists(spark, dst):
            raise FileExistsError(f"output path already exists: {dst}")
    baskets = [
        _parsed_or_fail(read_lines(spark, path), what).select(
            F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items")
        )
        for path, what in ((training, "training"), (queries, "query"))
    ]
    weighted = materialize(B.compact(baskets[0]), "compacted")
    min_count = M.min_count_for(min_support, M.total_weight(weighted))
    itemsets = materialize(M.mine_weighted(weighted, min_count, materialized=True), "itemsets")
    rules = materialize(R.all_rules(itemsets), "rules")
    recs = materialize(R.recommend(baskets[1], rules, "basket_id", R.table_bytes(rules)), "recs")
    # Beside their final places, so that moving them is a rename within one file system.
    mark = scratch_path(spark, "staged").rsplit("/", 1)[-1]
    staged = {f"{dst.rstrip('/')}.{mark}": dst for dst in (itemsets_dst, recommendations_dst)}
    first, second = staged
    write_lines(_rendered(itemsets, with_freq=False), first)
    write_recommendations(recs, second, "basket_id")
    move_together(spark, staged)
    outputs = [
        read_lines(spark, dst).select(F.lit(name).alias("output"), F.col("line_id").alias("pos"), "line")
        for name, dst in (("itemsets", itemsets_dst), ("recommendations", recommendations_dst))
    ]
    return outputs[0].unionByName(outputs[1])


def publish_model_job(spark: SparkSession, lines: DataFrame, path: str, min_support: float = 0.01) -> DataFrame:
    """Mine every line that parses and publish the model for serving as one release in ``path``.

    A release has ``items`` (ranked), ``itemsets`` and ``rules`` without
    redundant ones, which give every basket the same recommendation as all
    rules.  Readers see the earlier release until the new one is whole.
    Returns the published rules as ``antecedent, consequent, confidence``.
    """
    M.check_support(min_support)
    weighted = materialize(B.compact(B.training_baskets(lines)), "compacted")
    min_count = M.min_count_for(min_support, M.total_weight(weighted))
    itemsets = materialize(M.mine_weighted(weighted, min_count, materialized=True), "itemsets")
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = materialize(R.all_rules(itemsets).select("antecedent", "consequent", "confidence"), "rules")
    tables = {"items": M.rank_items(singles), "itemsets": itemsets, "rules": R.without_redundant(rules)}
    publish_release(path, tables)
    return read_release(spark, path, "rules").select("antecedent", "consequent", "confidence")


def rescore_rules_job(spark: SparkSession, lines: DataFrame, rules: DataFrame, dst: str, quarantine: str) -> DataFrame:
    """Give supplied rules the confidence that they have over all training lines, as a new table.

    Rules with equal antecedent sets and consequents are one.  Rules without a
    consequent, or with it in the antecedent, go to ``quarantine``.  Rules that
    no basket supports stay, with counts of 0.
    """
    if path_exists(spark, dst):
        raise FileExistsError(f"output path already exists: {dst}")
    named = rules.withColumn("_set", item_set(F.coalesce("antecedent", F.array().cast("array<int>"))))
    usable = F.col("consequent").isNotNull() & ~F.array_contains("_set", F.col("consequent"))
    usable = F.coalesce(usable, F.lit(False))
    named.where(~usable).drop("_set").write.mode("errorifexists").parquet(quarantine)
    distinct = (
        named.where(usable)
        .groupBy(F.col("_set").alias("antecedent"), "consequent")
        .agg(F.max("confidence").alias("given_confidence"))
    )
    numbered = materialize(distinct.withColumn("rule_id", F.monotonically_increasing_id()), "distinct-rules")
    counts = R.rule_coverage(materialize(B.compact(B.training_baskets(lines)), "compacted"), numbered)
    n_both = F.col("n_hold") - F.col("n_apply")
    numbered.join(counts, "rule_id").select(
        "antecedent", "consequent", "given_confidence", F.col("n_hold").alias("n_antecedent"), n_both.alias("n_both"),
        F.when(F.col("n_hold") > 0, n_both / F.col("n_hold")).alias("confidence"),
    ).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def answer_check_job(spark: SparkSession, lines: DataFrame, saved: DataFrame,
                     fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                     min_support: float = JOB_MIN_SUPPORT) -> DataFrame:
    """Compare the sampled mining result with a saved itemset file.

    Returns ``items, mined_count, saved_count, status`` with status
    ``match``, ``count_differs``, ``missing`` (saved only) or ``extra``
    (mined only).  On the saved side an item set repeated on several lines
    takes the line with the greatest ``line_id``.
    """
    mined, _ = sampled_itemsets(spark, lines, fraction, seed, min_support)
    parsed = parse_itemset_lines(saved).select("line_id", item_set(F.col("items")).alias("items"), "freq")
    parsed = parsed.where(F.size("items") > 0)
    latest = parsed.groupBy("items").agg(F.max_by("freq", "line_id").alias("saved_count"))
    both = mined.select("items", F.col("freq").alias("mined_count")).join(latest, "items", "full_outer")
    status = (
        F.when(F.col("mined_count").isNull(), F.lit("missing"))
        .when(F.col("saved_count").isNull(), F.lit("extra"))
        .when(F.col("mined_count") == F.col("saved_count"), F.lit("match"))
        .otherwise(F.lit("count_differs"))
    )
    return both.select("items", "mined_count", "saved_count", status.alias("status"))


# ---------------------------------------------------------------- ingestion


def _append_new(rows: DataFrame, table: str, key: str) -> None:
    """Append the rows whose ``key`` the table does not hold yet (idempotent)."""
    spark = rows.sparkSession
    if path_exists(spark, table):
        existing = spark.read.parquet(table).select(F.col(key).alias("_k"))
        rows = rows.join(existing, rows[key] == existing["_k"], "left_anti")
    staged = materialize(rows, "append")
    staged.write.mode("append").parquet(table)
    remove_materialized(staged)


def ingest_basket_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load raw training lines into a basket table, quarantining malformed lines.

    Only lines not yet in the table (or quarantine) are appended, so a rerun
    or a resume after a stop never adds a line twice.
    """
    parsed = materialize(
        B.with_parse(B.distinct_lines(lines, ["line_id", "line", "file_name", "received_at"])), "ingest"
    )
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("basket_id"),
        value_set(F.col("tokens")).alias("items"),
        F.size("tokens").alias("n_tokens"),
        "file_name",
        "received_at",
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    _append_new(good, table, "basket_id")
    _append_new(bad, quarantine, "line_id")
    return spark.read.parquet(table)


def ingest_query_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load raw query lines with their labels into a query-basket table."""
    parsed = materialize(
        B.with_parse(B.distinct_lines(lines, ["line_id", "line", "next_item", "received_at"])), "ingest"
    )
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("basket_id"),
        value_set(F.col("tokens")).alias("items"),
        "next_item",
        "received_at",
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    _append_new(good, table, "basket_id")
    _append_new(bad, quarantine, "line_id")
    return spark.read.parquet(table)


# ---------------------------------------------------------------- weighted store


def _store_rows(spark: SparkSession, path: str) -> DataFrame:
    """A store or quarantine table, which may hold no files yet."""
    return spark.read.schema(
        "row_id bigint, items array<int>, weight bigint, loaded_at timestamp_ntz, batch_id bigint"
    ).parquet(path)


def merge_store_loads(spark: SparkSession, loads: DataFrame, store: str, quarantine: str) -> None:
    """Merge store batch loads into ``store``; a later load replaces a batch.

    The store keeps, per ``batch_id`` partition, the rows of the batch's latest
    load; invalid rows of that load go to the ``quarantine`` partition of the
    batch instead.  Only the partitions of batches in ``loads`` are rewritten,
    and merging the same load twice (or loads in any order) gives the same store.
    """
    cols = ["row_id", "batch_id", "items", "weight", "loaded_at"]
    incoming = loads.select(*cols)
    if path_exists(spark, store):
        stored = _store_rows(spark, store).select(*cols)
        held = _store_rows(spark, quarantine).select(*cols) if path_exists(spark, quarantine) else None
        touched = incoming.select("batch_id").distinct()
        previous = stored.join(touched, "batch_id", "left_semi")
        if held is not None:
            previous = previous.unionByName(held.join(touched, "batch_id", "left_semi"))
        incoming = incoming.unionByName(previous)
    latest = B.latest_loads(incoming).dropDuplicates(["row_id", "batch_id", "loaded_at"])
    staged = materialize(latest.withColumn("invalid", B.invalid_weight_row()), "store-merge")
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    for path, keep in ((store, ~F.col("invalid")), (quarantine, F.col("invalid"))):
        part = staged.where(keep).select("row_id", "items", "weight", "loaded_at", "batch_id")
        part.write.mode("overwrite").options(**writer_opts).partitionBy("batch_id").parquet(path)
    # A batch whose latest load has no valid (or no invalid) rows must not keep
    # an older partition on the other side: rewrite those partitions empty.
    for path, keep in ((store, ~F.col("invalid")), (quarantine, F.col("invalid"))):
        if not path_exists(spark, path):
            continue
        present = staged.where(keep).select("batch_id").distinct()
        stale = (
            _store_rows(spark, path)
            .join(staged.select("batch_id").distinct(), "batch_id", "left_semi")
            .join(present, "batch_id", "left_anti")
            .select("batch_id")
            .distinct()
            .collect()
        )
        for row in stale:
            _drop_partition(spark, path, row["batch_id"])
    remove_materialized(staged)


def _drop_partition(spark: SparkSession, path: str, batch_id: int) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def weighted_store_table(spark: SparkSession, store: str) -> DataFrame:
    """The compacted view of the store: ``items, weight, n_rows``."""
    rows = _store_rows(spark, store).select(item_set(F.col("items")).alias("items"), "weight")
    return rows.groupBy("items").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows"))


def upsert_weighted_store(spark: SparkSession, weighted: DataFrame, store: str, quarantine: str,
                          steps: int = 1) -> DataFrame:
    """Merge all loads of ``weighted`` into the store in ``steps`` slices of load time."""
    if steps <= 1:
        merge_store_loads(spark, weighted, store, quarantine)
    else:
        # Load times are few (one per delivered load), so one window orders them.
        loads = weighted.select("loaded_at").distinct().withColumn(
            "step", F.ntile(int(steps)).over(Window.orderBy("loaded_at"))
        )
        for step in range(1, int(steps) + 1):
            part = weighted.join(loads.where(F.col("step") == step).select("loaded_at"), "loaded_at", "left_semi")
            merge_store_loads(spark, part, store, quarantine)
    return weighted_store_table(spark, store)


# ---------------------------------------------------------------- incremental mining


def _progress(spark: SparkSession, state: str) -> tuple[date | None, str | None]:
    """The last day folded in and the current compacted table, from the progress log."""
    log = f"{state}/progress"
    if not path_exists(spark, log):
        return None, None
    last = spark.read.parquet(log).orderBy(F.desc("day")).limit(1).collect()
    if not last:
        return None, None
    return last[0]["day"], last[0]["compacted"]


def fold_days(spark: SparkSession, lines: DataFrame, state: str, days: list[date]) -> None:
    """Fold received days of lines into the stored compacted basket table.

    ``days`` ascend and follow the last day folded in.  They are folded
    together, so catching up on many days reads and writes the stored tables
    once.  Lines already seen (any earlier day) are skipped; malformed lines go
    to the quarantine.  The new compacted table is written to a fresh folder and
    becomes current only when the progress log records the days, so a stop at
    any point leaves the previous state intact.
    """
    last_day, current = _progress(spark, state)
    day = F.to_date("received_at")
    # A line belongs to the first day that brought it.
    fresh = (
        lines.where(day.between(F.lit(days[0]), F.lit(days[-1])))
        .groupBy("line_id").agg(F.first("line").alias("line"), F.min(day).alias("day"))
    )
    seen_root = f"{state}/seen"
    if last_day is not None and path_exists(spark, seen_root):
        seen = spark.read.parquet(seen_root).where(F.col("day") <= F.lit(last_day)).select("line_id")
        fresh = fresh.join(seen, "line_id", "left_anti")
    bad = F.col("reason").isNotNull()
    parsed = materialize(
        B.with_parse(fresh).select(
            "line_id", "day", "reason", F.when(bad, F.col("line")).alias("line"), value_set(F.col("tokens")).alias("items")
        ),
        "fold",
    )
    parsed.select("line_id").write.mode("overwrite").parquet(f"{seen_root}/day={days[-1].isoformat()}")
    # Malformed lines are few, so each day gets one file.
    parsed.where(bad).select("line_id", "line", "reason", "day").repartition("day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(f"{state}/quarantine")
    merged = B.compact(parsed.where(~bad))
    if current:
        merged = B.merge_weighted(merged, spark.read.parquet(current))
    target = f"{state}/compacted/{days[-1].isoformat()}-{scratch_path(spark, 'v').rsplit('-', 1)[-1]}"
    merged.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(d, target) for d in days], "day date, compacted string").coalesce(1).write.mode(
        "append"
    ).parquet(f"{state}/progress")
    remove_materialized(parsed)


def incremental_mine_job(spark: SparkSession, lines: DataFrame, state: str, min_support: float = 0.01,
                         max_days: int | None = None) -> DataFrame:
    """Fold the new received days into the stored baskets, then re-mine.

    Takes the days after the last one folded in (at most ``max_days`` of
    them), then replaces the itemset table ``<state>/itemsets``.  Returns the
    current itemsets.
    """
    M.check_support(min_support)
    last_day, _ = _progress(spark, state)
    days = lines.select(F.to_date("received_at").alias("day")).distinct()
    if last_day is not None:
        days = days.where(F.col("day") > F.lit(last_day))
    pending = [r["day"] for r in days.orderBy("day").collect()]
    if max_days is not None:
        pending = pending[: int(max_days)]
    if pending:
        fold_days(spark, lines, state, pending)
    _, current = _progress(spark, state)
    if current is None:
        return spark.createDataFrame([], "items array<int>, freq bigint")
    weighted = spark.read.parquet(current)
    n = M.total_weight(weighted)
    itemsets = M.mine_weighted(weighted, M.min_count_for(min_support, n), materialized=True)
    target = f"{state}/itemsets/{scratch_path(spark, 'v').rsplit('-', 1)[-1]}"
    itemsets.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(target,)], "path string").write.mode("overwrite").parquet(f"{state}/itemsets_current")
    return spark.read.parquet(target)


# ---------------------------------------------------------------- runs over a folder of tables
#
# Each run reads the folder's tables and writes its outputs to fresh folders
# under the session's scratch area.


def run_mine_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production mining job over ``basket_lines``: ``pos, line``."""
    return mine_job(spark, T.basket_lines(spark, folder), scratch_path(spark, "mine-job"))


def run_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production recommendation job: ``line_id, item, confidence``."""
    return recommend_job(spark, T.basket_lines(spark, folder), T.query_lines(spark, folder),
                         scratch_path(spark, "recommend-job"))


def run_validated_mine_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mining job with a quarantine for malformed sampled lines."""
    return validated_mine_job(spark, T.basket_lines(spark, folder), scratch_path(spark, "validated-mine"),
                              scratch_path(spark, "quarantine"))


def run_write_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Itemsets with counts written as sorted saved-itemset lines: ``pos, line``."""
    return write_itemsets_job(spark, T.basket_lines(spark, folder), scratch_path(spark, "itemset-lines"),
                              min_support)


def run_export_rules_job(spark: SparkSession, folder: str, min_support: float = 0.01,
                         min_confidence: float = 0.8) -> DataFrame:
    """Confident rules of all parsed lines as a table."""
    return export_rules_job(spark, T.basket_lines(spark, folder), scratch_path(spark, "rules"),
                            scratch_path(spark, "quarantine"), min_support, min_confidence)


def run_answer_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled mining result compared with the saved itemset file."""
    return answer_check_job(spark, T.basket_lines(spark, folder), T.read_table(spark, folder, "saved_itemsets"))


def run_ingest_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines loaded into a fresh basket table."""
    return ingest_basket_lines(spark, T.basket_lines(spark, folder), scratch_path(spark, "baskets"),
                               scratch_path(spark, "quarantine"))


def run_ingest_query_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Query lines loaded into a fresh query-basket table."""
    return ingest_query_lines(spark, T.query_lines(spark, folder), scratch_path(spark, "queries"),
                              scratch_path(spark, "quarantine"))


def run_upsert_weighted_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store batches merged load by load into a fresh weighted store."""
    return upsert_weighted_store(spark, T.weighted_baskets(spark, folder), scratch_path(spark, "store"),
                                 scratch_path(spark, "quarantine"), steps=3)


def run_recommend_given_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """One recommendation per query line from the supplied rules, written as text."""
    return recommend_given_rules_job(spark, T.query_lines(spark, folder), T.given_rules(spark, folder),
                                     scratch_path(spark, "given-recs"))


def run_publish_model_job(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """The model of all training lines, published in a fresh folder."""
    return publish_model_job(spark, T.basket_lines(spark, folder), scratch_path(spark, "model"), min_support)


def run_rescore_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied rules with their confidence over all training lines."""
    return rescore_rules_job(spark, T.basket_lines(spark, folder), T.given_rules(spark, folder),
                             scratch_path(spark, "rescored-rules"), scratch_path(spark, "quarantine"))


def run_incremental_mine_job(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Day-by-day mining in two runs (the second resumes the first)."""
    state = scratch_path(spark, "incremental")
    lines = T.basket_lines(spark, folder)
    incremental_mine_job(spark, lines, state, min_support, max_days=2)
    return incremental_mine_job(spark, lines, state, min_support)

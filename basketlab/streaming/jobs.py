"""Streaming jobs: ingest, running counts, compaction, mining and answers.

Every job reads a landing folder of Parquet files with a declared schema, so
files are taken as they land, late ones included.  Progress lives in a
checkpoint folder; a job stopped at any point and started again with the same
folders resumes after the last committed micro-batch.

Copies of a line (rows sharing ``line_id``) are dropped by Spark's streaming
de-duplication, whose state is keyed by ``line_id`` and spread over the
shuffle partitions; the RocksDB state store is used when the session has not
chosen one, so that state lives on local disk rather than on the heap.

Outputs are written per micro-batch with the batch id in the path (see
:mod:`basketlab.streaming.tables`), so a batch that runs again replaces its
own earlier output and nothing is added twice.

Each ``run_*`` function drains what has landed (``availableNow``) and
returns the job's current table; a long-running deployment starts the same
query with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlab.functions.parse import value_set
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import rules as R
from basketlab.session import materialize, remove_materialized
from basketlab.sources.tables import BASKET_LINES_SCHEMA, QUERY_LINES_SCHEMA
from basketlab.streaming.tables import VersionedTable, append_batch, read_batches

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BASKETS_SCHEMA = "basket_id bigint, items array<int>, received_at timestamp_ntz"
QUARANTINE_SCHEMA = "line_id bigint, line string, reason string"
ITEM_COUNTS_SCHEMA = "item int, n_baskets bigint, n_occurrences bigint"
COMPACTED_SCHEMA = "items array<int>, weight bigint"
ANSWERS_SCHEMA = "line_id bigint, item int, confidence double, parsed boolean"
TOP_ITEMS_SCHEMA = "item int, est_baskets bigint"

# Files taken in one micro-batch; each batch adds one small folder to a job's table.
FILES_PER_BATCH = 100


def line_stream(spark: SparkSession, landing: str, schema: str = BASKET_LINES_SCHEMA,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines from a landing folder, ``files_per_batch`` files per micro-batch."""
    if spark.conf.get(_STATE_STORE, None) in (None, ""):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(landing)
    )


def distinct_line_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Basket lines with later copies of a ``line_id`` dropped, parsed.

    Adds ``reason`` (NULL when the line parses) and ``tokens``.
    """
    lines = line_stream(spark, landing, BASKET_LINES_SCHEMA, files_per_batch)
    return B.with_parse(lines.dropDuplicates(["line_id"]))


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _start(stream: DataFrame, handler, checkpoint: str, name: str, read_once: bool = False) -> None:
    """Run ``handler(batch, batch_id)`` on every micro-batch of what has landed.

    A batch is kept in memory unless its handler reads it only once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if read_once:
            handler(batch, batch_id)
            return
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


# ---------------------------------------------------------------- ingest


def ingest_baskets(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append parsed baskets to ``table`` and malformed lines to ``quarantine``.

    Returns the basket table: ``basket_id, items, received_at``, one row per
    distinct ``line_id`` that parses.
    """
    stream = distinct_line_stream(spark, landing, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select(
            F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items"), "received_at"
        )
        append_batch(good, table, batch_id)
        append_batch(batch.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                     quarantine, batch_id)

    _start(stream, handle, checkpoint, "ingest_baskets")
    return read_batches(spark, table, BASKETS_SCHEMA)


# ---------------------------------------------------------------- running counts


def _summed(counts: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])


def _merge_counts(previous: DataFrame, delta: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    """Add ``delta``'s counters to ``previous`` key by key (partial sums before the shuffle)."""
    return _summed(previous.select(*keys, *counters).unionByName(delta.select(*keys, *counters)), keys, counters)


def item_counts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running ``item, n_baskets, n_occurrences`` over the parsed lines.

    ``n_baskets`` counts lines holding the item, ``n_occurrences`` its tokens,
    repeats included.  ``store`` has the counts of each batch; they are summed
    when read.
    """
    stream = distinct_line_stream(spark, landing, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.where(F.col("reason").isNull()).select("line_id", F.explode("tokens").alias("item"))
        per_line = tokens.groupBy("line_id", "item").agg(F.count(F.lit(1)).alias("n"))
        delta = per_line.groupBy("item").agg(
            F.count(F.lit(1)).alias("n_baskets"), F.sum("n").alias("n_occurrences")
        )
        append_batch(delta, store, batch_id)

    _start(stream, handle, checkpoint, "item_counts")
    return _summed(read_batches(spark, store, ITEM_COUNTS_SCHEMA), ["item"], ["n_baskets", "n_occurrences"])


def compact_baskets(spark: SparkSession, landing: str, store: str, checkpoint: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The weighted table of distinct baskets, from the compacted baskets of each batch in ``store``."""
    stream = distinct_line_stream(spark, landing, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select(value_set(F.col("tokens")).alias("items"))
        append_batch(B.compact(good), store, batch_id)

    _start(stream, handle, checkpoint, "compact_baskets")
    return _summed(read_batches(spark, store, COMPACTED_SCHEMA), ["items"], ["weight"])


def frequent_itemsets(spark: SparkSession, landing: str, state: str, checkpoint: str,
                      min_support: float = 0.01, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Frequent itemsets of every line received so far, mined anew once per call.

    What has landed is added to the compacted baskets (``<state>/compacted``);
    these are then mined against ``ceil(min_support * N)`` for the lines so far.
    Call it as often as the itemsets should be refreshed.
    """
    M.check_support(min_support)
    compacted = compact_baskets(spark, landing, f"{state}/compacted", checkpoint, files_per_batch)
    weighted = materialize(compacted, "stream-baskets")
    found = M.mine_weighted(weighted, M.min_count_for(min_support, M.total_weight(weighted)), materialized=True)
    return found.select("items", "freq")


# ---------------------------------------------------------------- daily line statistics


def file_day(file_name: str = "file_name"):
    """The written date in a delivered file name: its second path segment."""
    return F.to_date(F.split(F.col(file_name), "/")[1], "yyyy-MM-dd")


def daily_line_stats(spark: SparkSession, landing: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per day of writing: lines, extra copies, malformed lines, items and files.

    Two queries share the landing folder.  One sees every delivered row and
    keeps row counts per file; the other sees each
    line once and keeps per-day line, malformed-line and item counts.  Lines
    are parsed where they are read, so the de-duplication moves three numbers
    a line.  The result joins the two, with ``n_copies`` as rows minus lines.
    """
    def handle_rows(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(file_day().alias("day"), "file_name")
        append_batch(dated.groupBy("day", "file_name").agg(F.count(F.lit(1)).alias("n_rows")), f"{state}/rows", batch_id)

    def handle_lines(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("bad").alias("n_malformed"), F.sum("n").alias("n_items")
        )
        append_batch(delta, f"{state}/lines", batch_id)

    lines = line_stream(spark, landing, BASKET_LINES_SCHEMA, files_per_batch)
    parsed = F.col("reason").isNull()
    per_line = B.with_parse(lines).select(
        "line_id",
        file_day().alias("day"),
        (~parsed).cast("bigint").alias("bad"),
        F.when(parsed, F.size(F.array_distinct("tokens"))).otherwise(0).alias("n"),
    )
    _start(lines.select("file_name"), handle_rows, f"{state}/checkpoint-rows", "daily_rows", read_once=True)
    _start(per_line.dropDuplicates(["line_id"]), handle_lines, f"{state}/checkpoint-lines", "daily_lines", read_once=True)
    files = _summed(read_batches(spark, f"{state}/rows", "day date, file_name string, n_rows bigint"),
                    ["day", "file_name"], ["n_rows"])
    rows = files.groupBy("day").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
    lines = read_batches(spark, f"{state}/lines", "day date, n_lines bigint, n_malformed bigint, n_items bigint")
    return _summed(lines, ["day"], ["n_lines", "n_malformed", "n_items"]).join(rows, "day").select(
        "day", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("n_copies"), "n_malformed", "n_items", "n_files"
    )


# ---------------------------------------------------------------- approximate top items

# The top-item summary is cut back when it holds more counters than this.
SUMMARY_COUNTERS = 1000
# An estimate may fall short of the true basket count by this share of all baskets.
SUMMARY_ERROR = 0.001


def merge_summary(summary: DataFrame, delta: DataFrame, may_cut: int,
                  counters: int = SUMMARY_COUNTERS) -> tuple[DataFrame, int]:
    """Add exact batch counts to a summary and cut it back; returns it and what was cut.

    When more than ``counters`` items remain, the ``counters + 1``-th largest
    count, but never more than ``may_cut``, is subtracted from all, and items
    left at zero or below are dropped.  Estimates never exceed the true count
    and fall short of it by at most the sum of all cuts.  If ``may_cut`` is too
    small to make room, the summary keeps more counters for now.
    """
    merged = _merge_counts(summary, delta, ["item"], ["est_baskets"])
    largest = merged.orderBy(F.desc("est_baskets")).select("est_baskets").limit(counters + 1)
    held = largest.agg(F.count(F.lit(1)).alias("n"), F.min("est_baskets").alias("least")).first()
    cut = min(int(held["least"]), may_cut) if held["n"] > counters else 0
    lowered = merged.select("item", (F.col("est_baskets") - F.lit(cut)).alias("est_baskets"))
    return lowered.where(F.col("est_baskets") > 0), cut


def approx_top_items(spark: SparkSession, landing: str, state: str, min_share: float = 0.009,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Items bought by at least ``min_share`` of the parsed lines, from a small summary.

    The number of parsed lines and the sum of all cuts are kept beside the
    summary (``<state>/summary``).  The cuts never exceed :data:`SUMMARY_ERROR`
    of the lines, however long the baskets are and in whatever order they
    arrive.  Reported items have an estimate of at least ``min_share * N``.
    """
    summary = VersionedTable(spark, f"{state}/summary", TOP_ITEMS_SCHEMA)
    totals = VersionedTable(spark, f"{state}/lines", "n bigint, cut bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull())
        delta = (
            good.select(F.explode(F.array_distinct("tokens")).alias("item"))
            .groupBy("item")
            .agg(F.count(F.lit(1)).alias("est_baskets"))
        )
        n, cut = totals.before(batch_id).first() or (0, 0)
        n += good.count()
        merged, more = merge_summary(summary.before(batch_id), delta, int(SUMMARY_ERROR * n) - cut)
        summary.write(merged, batch_id)
        totals.write(spark.createDataFrame([(n, cut + more)], totals.schema), batch_id)

    _start(distinct_line_stream(spark, landing, files_per_batch), handle, f"{state}/checkpoint", "top_items")
    n, _ = totals.current().first() or (0, 0)
    return summary.current().where(F.col("est_baskets") >= F.lit(float(min_share) * n))


# ---------------------------------------------------------------- answers


def recommendations(spark: SparkSession, landing: str, rules: DataFrame, answers: str, checkpoint: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One answer per query line from a fixed rule table, exactly once.

    ``rules`` has ``antecedent, consequent, confidence``; it is cleaned and
    written once before the stream starts.  Returns ``line_id, item,
    confidence, parsed``; item and confidence are NULL when no rule applies
    or the line does not parse.
    """
    usable = materialize(R.clean_rules(rules).select("antecedent", "consequent", "confidence"), "stream-rules")
    stream = B.with_parse(line_stream(spark, landing, QUERY_LINES_SCHEMA, files_per_batch).select("line_id", "line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        baskets = batch.where(F.col("reason").isNull()).select(
            F.col("line_id").alias("basket_id"), value_set(F.col("tokens")).alias("items")
        )
        waves: list[DataFrame] = []
        best = R.recommend_in_waves(baskets, usable, written=waves).withColumnRenamed("basket_id", "line_id")
        answered = batch.select("line_id", F.col("reason").isNull().alias("parsed")).join(best, "line_id", "left")
        append_batch(answered.select("line_id", "item", "confidence", "parsed"), answers, batch_id)
        for wave in waves:
            remove_materialized(wave)

    _start(stream, handle, checkpoint, "recommendations")
    return read_batches(spark, answers, ANSWERS_SCHEMA)

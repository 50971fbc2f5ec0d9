"""Basket operators: line de-duplication, parsing, validation, sampling,
compaction, merging, pruning, encoding and conditional pattern bases.

A *line table* has ``line_id`` and ``line`` columns; rows that share a
``line_id`` are copies of one line.  A *basket table* has ``basket_id`` and
``items`` (an item set: distinct, ascending).  A *weighted table* has
``items`` and ``weight``: each distinct basket once, with how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.parse import ascii_line, item_set, reason_of, split_values, value_set


def distinct_lines(lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``line_id``.

    Copies of a line are equal, so any of them may stand for the line.  The
    de-duplication hash-partitions by ``line_id`` with a partial aggregate on
    the map side, so repeated deliveries never skew a task.
    """
    if cols is not None:
        lines = lines.select(*cols)
    return lines.dropDuplicates(["line_id"])


def with_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (NULL when the line parses) and ``tokens`` (int values).

    The stripped line and its values are computed once, as columns of their
    own, and both the reason and the tokens are read from them.
    """
    staged = lines.withColumn("_ascii", ascii_line(F.col(line_col))).withColumn(
        "_values", split_values(F.col("_ascii"))
    )
    return (
        staged.withColumn("reason", reason_of(F.col("_ascii"), F.col("_values")))
        .withColumn("tokens", F.when(F.col("reason").isNull(), F.col("_values")))
        .drop("_ascii", "_values")
    )


def parse_strict(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Token arrays of every line, failing the query on any malformed line.

    Returns ``id_col, items`` with items in written order, repeats kept.  The
    failure is raised from the tasks, so no partial result is returned.
    """
    parsed = with_parse(lines, line_col)
    failure = F.raise_error(
        F.concat(F.lit("malformed line "), F.col(id_col).cast("string"), F.lit(": "), F.col("reason"))
    )
    return parsed.select(
        F.col(id_col),
        F.when(F.col("reason").isNull(), F.col("tokens")).otherwise(failure).alias("items"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, line, reason`` of every line that does not parse."""
    return (
        with_parse(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "line", "reason")
    )


def parsed_baskets(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Baskets of the lines that parse: ``basket_id, items[, n_tokens], keep...``.

    ``items`` is the set of the line's items.  Malformed lines are left out;
    use :func:`malformed_lines` for them.  Lines are not de-duplicated here.
    """
    keep = keep or []
    return (
        with_parse(lines)
        .where(F.col("reason").isNull())
        .select(
            F.col("line_id").alias("basket_id"),
            value_set(F.col("tokens")).alias("items"),
            F.size("tokens").alias("n_tokens"),
            *keep,
        )
    )


def training_baskets(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """De-duplicated, parsed training baskets: ``basket_id, items, n_tokens, keep...``."""
    keep = keep or []
    return parsed_baskets(distinct_lines(lines, ["line_id", "line", *keep]), keep)


def sample_by_hash(df: DataFrame, fraction: float, seed: int = 810, id_col: str = "line_id") -> DataFrame:
    """Seeded Bernoulli sample of whole lines, independent of partitioning.

    A row is kept when the first 8 hex digits of ``md5('<seed>:<id>')`` read
    as an unsigned 32-bit number are below ``fraction * 2^32``.  The test
    depends only on the id, so copies of a line are kept or dropped together
    and the filter can run before parsing, right after the scan.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    key = F.concat(F.lit(f"{int(seed)}:"), F.col(id_col).cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return df.where(bucket < F.lit(fraction * 4294967296.0))


def compact(baskets: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Collapse equal baskets into ``items, weight``.

    ``items`` must already be item sets.  The sum runs as a partial aggregate
    on each map task before the shuffle, so the one-item basket bought by a
    tenth of all shoppers moves as one row per task.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("bigint")
    return (
        baskets.select("items", weight.cast("bigint").alias("weight"))
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )


def latest_loads(weighted: DataFrame) -> DataFrame:
    """Rows of each batch's latest load (greatest ``loaded_at``; ties all count).

    The latest load time per batch is a small partial aggregate that is then
    joined back, so no batch is ever gathered into one task.
    """
    last = weighted.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    return weighted.join(last, ["batch_id", "loaded_at"], "left_semi")


def invalid_weight_row() -> Column:
    """True for a weighted row that must be quarantined."""
    return F.col("items").isNull() | F.col("weight").isNull() | (F.col("weight") <= 0)


def weighted_input(weighted: DataFrame) -> DataFrame:
    """Valid rows of each batch's latest load as ``items`` (item set), ``weight``."""
    rows = latest_loads(weighted).where(~invalid_weight_row())
    return rows.select(item_set(F.col("items")).alias("items"), F.col("weight").cast("bigint").alias("weight"))


def merge_weighted(*tables: DataFrame) -> DataFrame:
    """Bag union of weighted tables, adding the weights of equal baskets."""
    if not tables:
        raise ValueError("merge_weighted needs at least one table")
    union = tables[0].select("items", "weight")
    for t in tables[1:]:
        union = union.unionByName(t.select("items", "weight"))
    return compact(union, "weight")


def _regrouped(baskets: DataFrame, table: DataFrame, value: str, id_col: str, name: str) -> DataFrame:
    """Replace each basket's items by their ``value`` in ``table``, ascending; other items are dropped.

    An outer explode and a left join keep every basket, also those left empty.
    The lookup table is small (frequent items are bounded by total occurrences
    over the minimum count) and Spark broadcasts it when its size allows.
    """
    exploded = baskets.select(id_col, F.explode_outer("items").alias("item"))
    return exploded.join(table, "item", "left").groupBy(id_col).agg(F.sort_array(F.collect_set(value)).alias(name))


def prune_items(baskets: DataFrame, items: DataFrame, id_col: str = "basket_id") -> DataFrame:
    """Keep only the listed items in each basket; baskets left empty stay.

    ``items`` has a column ``item``; ``id_col`` must be unique in ``baskets``.
    """
    listed = items.select("item").distinct().withColumn("_kept", F.col("item"))
    return _regrouped(baskets, listed, "_kept", id_col, "items")


def encode_ranks(baskets: DataFrame, ranked: DataFrame, id_col: str = "basket_id") -> DataFrame:
    """Replace items by their ranks, ascending, dropping unranked items.

    ``ranked`` has ``item`` and ``rank``.  Every basket keeps a row; a basket
    with no ranked item gets an empty array.
    """
    return _regrouped(baskets, ranked.select("item", "rank"), "rank", id_col, "ranks")


def conditional_baskets(baskets: DataFrame, ranked: DataFrame, item: int | None = None) -> DataFrame:
    """Conditional pattern base: ``item, prefix, weight``.

    For each basket and each ranked item ``x`` it holds, the prefix is the
    basket's ranked items that come before ``x`` in rank order.  Equal
    ``(item, prefix)`` pairs are counted; empty prefixes are rows too.
    ``baskets`` may carry a ``weight`` column.  With ``item``, only the baskets
    that hold it are taken apart.
    """
    weight = F.col("weight") if "weight" in baskets.columns else F.lit(1).cast("bigint")
    if item is not None:
        baskets = baskets.where(F.array_contains("items", F.lit(int(item)).cast("int")))
    keyed = baskets.select(F.monotonically_increasing_id().alias("_bid"), "items", weight.alias("weight"))
    exploded = keyed.select("_bid", "weight", F.explode("items").alias("item"))
    joined = exploded.join(ranked.select("item", "rank"), "item")
    ordered = joined.groupBy("_bid", "weight").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("o")
    )
    per_item = ordered.select(
        F.posexplode("o").alias("pos", "x"), F.transform("o", lambda s: s["item"]).alias("all"), "weight"
    )
    if item is not None:
        per_item = per_item.where(F.col("x.item") == F.lit(int(item)))
    return (
        per_item.select(F.col("x.item").alias("item"), F.slice("all", 1, F.col("pos")).alias("prefix"), "weight")
        .groupBy("item", "prefix")
        .agg(F.sum("weight").alias("weight"))
    )


# Folders that a stored pattern base is divided into.
PATTERN_BUCKETS = 64


def _bucket(item: Column) -> Column:
    return F.pmod(F.hash(item.cast("int")), F.lit(PATTERN_BUCKETS)).cast("int")


def write_conditional_baskets(patterns: DataFrame, path: str) -> None:
    """Store a conditional pattern base so that a question about one item reads one bucket of it.

    Buckets are folders, and rows lie sorted by item within a file, so Parquet
    skips what belongs to other items of the bucket.  Rows of one item are
    spread over several tasks by prefix, so a popular item fills no single one.
    """
    bucketed = patterns.withColumn("bucket", _bucket(F.col("item")))
    spread = bucketed.repartition("bucket", F.pmod(F.hash("prefix"), F.lit(4)))
    spread.sortWithinPartitions("bucket", "item").write.partitionBy("bucket").parquet(path)


def read_conditional_baskets(spark: SparkSession, path: str, item: int | None = None) -> DataFrame:
    """A stored pattern base, or only the part of one ``item``: ``item, prefix, weight``."""
    stored = spark.read.schema("item int, prefix array<int>, weight bigint, bucket int").parquet(path)
    if item is not None:
        # Worked out here, because a folder is only skipped for a bucket that is known when the query is planned.
        bucket = spark.range(1).select(_bucket(F.lit(int(item)))).first()[0]
        stored = stored.where((F.col("bucket") == bucket) & (F.col("item") == int(item)))
    return stored.drop("bucket")

"""Exact duplicates by sorting whole texts.

Texts are range-partitioned by splitters that Spark samples, sorted inside
each partition, and compared in full with the text before them, so equal
texts form runs.  The range key is the first characters and a hash of the
text: it keeps equal texts together without sending whole texts to Spark's
driver as samples.  A text with more copies than a fair share of a task is
sorted in slices, and one copy of each slice is then sorted and compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm.common import documents, lower_ascii, shuffle_partitions, whole_text
from basketlab.session import materialize

# Characters of a text in the range key.
HEAD_CHARS = 12


def _runs(rows: DataFrame, place: list[str]) -> DataFrame:
    """Add ``_run``: the number of distinct texts up to here within ``place``."""
    ordered = Window.partitionBy(*place).orderBy("_text", "_id")
    fresh = F.when(F.lag("_text").over(ordered) == F.col("_text"), 0).otherwise(1)
    return rows.withColumn("_fresh", fresh).withColumn("_run", F.sum("_fresh").over(ordered))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal if they are identical after lower-casing A to Z.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; ``keep`` says whether
    the ``largest`` or ``smallest`` id of a group stays.  A null text counts as
    empty.  A null id counts as the last choice, and of rows repeated with the
    same id and text one stays.  Other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("_id"), lower_ascii(whole_text(text)).alias("_text"))
    rows = rows.withColumn("_hash", F.xxhash64("_text"))
    # At most 4 * parts texts can have more copies than this, so their list is small.
    share = docs.count() // (4 * parts) + 1
    large = rows.groupBy("_hash").count().where(F.col("count") > share)
    large = large.select("_hash", F.ceil(F.col("count") / share).alias("_slices"))
    sliced = rows.join(F.broadcast(large), "_hash", "left").select(
        "_id",
        "_text",
        F.substring("_text", 1, HEAD_CHARS).alias("_head"),
        "_hash",
        F.coalesce(F.pmod(F.xxhash64("_id"), F.col("_slices")), F.lit(-1)).alias("_slice"),
    )
    place = ["_head", "_hash", "_slice"]
    ranged = _runs(sliced.repartitionByRange(parts, *place), place)
    best, order = (F.max, F.col("_id").desc_nulls_last()) if keep == "largest" else (F.min, F.col("_id").asc_nulls_last())
    run = Window.partitionBy(*place, "_run")
    grouped = materialize(
        ranged.select(
            "_id", *place, "_run",
            F.sha2("_text", 256).alias("text_sha256"),
            F.when((F.col("_fresh") == 1) & (F.col("_slice") >= 0), F.col("_text")).alias("_text"),
        )
        .withColumn("_best", best("_id").over(run))
        .withColumn("_size", F.count(F.lit(1)).over(run))
        .withColumn("_first", F.row_number().over(run.orderBy(order)) == 1),
        "exact-runs",
    )
    # One row per slice of a text with many copies: a few per partition.
    slices = grouped.where(F.col("_text").isNotNull()).select(*place, "_run", "_text", F.col("_best").alias("_id"), "_size")
    again = _runs(slices.withColumnRenamed("_run", "_slice_run").repartitionByRange(parts, "_head", "_hash"),
                  ["_head", "_hash"])
    whole = Window.partitionBy("_head", "_hash", "_run")
    merged = again.select(
        "_hash", "_slice", F.col("_slice_run").alias("_run"),
        best("_id").over(whole).alias("_all_best"), F.sum("_size").over(whole).alias("_all_size"),
    )
    keep_id = F.coalesce("_all_best", "_best")
    return grouped.drop("_text", "_head").join(F.broadcast(merged), ["_hash", "_slice", "_run"], "left").select(
        F.col("_id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("_all_size", "_size").cast("bigint").alias("group_size"),
        (F.col("_first") & F.col("_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents; the newest document of each stays."""
    return exact_groups(documents(spark, folder))

"""Pieces that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.sources.tables import read_table

# ASCII white space; words are the longest runs of anything else.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return read_table(spark, folder, "documents")


def whole_text(text: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_within(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 for the rows of each ``key``.

    A key may hold most rows, so each key is numbered in slices by a hash of
    ``order``, and every slice starts where the ones before it end.  The same
    rows get the same numbers in every run if ``order`` is unique.  ``rows``
    is read twice, so pass a written table if it is dear to compute; ``key``
    must not be null.
    """
    slices = max(1, shuffle_partitions(rows.sparkSession))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(key, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(key, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(order)) - 1
    return (
        sliced.withColumn("_nth", place)
        .join(starts, [key, "_slice"])
        .withColumn(name, (F.col("_start") + F.col("_nth")).cast("bigint"))
        .drop("_slice", "_nth", "_start")
    )

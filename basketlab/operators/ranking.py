"""Global ranking without gathering all rows into one task.

A window with no partition moves every row to a single task.  That is fine
for a table whose size is bounded and small; beyond that, rows are
range-partitioned by the sort key, numbered within each range, and shifted
by the sizes of the ranges before them (the DataFrame form of
``zipWithIndex``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import materialize

# Tables up to this many rows are ranked with one global window.
SINGLE_TASK_ROWS = 1_000_000


def row_positions(df: DataFrame, order: list[Column], name: str = "pos", n_rows: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (no gaps).

    ``order`` must be a total order, so positions are deterministic.
    """
    if n_rows is None:
        n_rows = df.count()
    if n_rows <= SINGLE_TASK_ROWS:
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    # Range-partition by the order, number rows inside each range, then add
    # the exclusive running total of the range sizes.  The sorted table is
    # written once so both passes see the same range boundaries.
    ranged = materialize(df.orderBy(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per range: a few thousand at most.
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``name`` from 1.

    Spark plans the ``row_number() <= k`` filter with a group limit on the
    map side, so each task sends at most ``k`` rows per group to the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)

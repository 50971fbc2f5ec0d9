"""The job that keeps itemsets and their border up to date as store batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.parse import item_set
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators.border import updated_border
from basketlab.session import materialize, path_exists, scratch_path
from basketlab.sources import tables as T

_LOG = "run int, version string, total_weight bigint"
_ROWS = "batch_id bigint, loaded_at timestamp_ntz, items array<int>, weight bigint"
_LOADS = "batch_id bigint, loaded_at timestamp_ntz"
_ITEMSETS = "items array<int>, freq bigint, status string"


def _runs(spark: SparkSession, state: str) -> list:
    """The finished runs, oldest first (one small row each)."""
    log = f"{state}/runs"
    return spark.read.schema(_LOG).parquet(log).orderBy("run").collect() if path_exists(spark, log) else []


def maintained_itemsets(spark: SparkSession, state: str) -> DataFrame:
    """The itemsets and border after the last finished run: ``items, freq, status``."""
    runs = _runs(spark, state)
    if not runs:
        return spark.createDataFrame([], _ITEMSETS)
    return spark.read.schema(_ITEMSETS).parquet(f"{state}/{runs[-1]['version']}/itemsets")


def maintain_itemsets(spark: SparkSession, weighted: DataFrame, state: str, min_support: float = 0.01) -> DataFrame:
    """Take in the loads of ``weighted`` that no finished run has seen; returns the new itemsets and border.

    A batch loaded again replaces its earlier load, in whatever order the loads
    arrive.  Each run writes a version folder of its own and is finished by one
    row in the log, so a run that stops leaves the earlier result in place and
    the next run takes its loads again.
    """
    support = M.check_support(min_support)
    runs = _runs(spark, state)
    versions = [run["version"] for run in runs]
    read = lambda part, schema: spark.read.schema(schema).parquet(*[f"{state}/{v}/{part}" for v in versions])

    loads = weighted.select("batch_id", "loaded_at").distinct()
    if runs:
        loads = loads.join(read("loads", _LOADS), ["batch_id", "loaded_at"], "left_anti")
    version = f"versions/{scratch_path(spark, 'run').rsplit('/', 1)[-1]}"
    loads.write.parquet(f"{state}/{version}/loads")
    loads = spark.read.schema(_LOADS).parquet(f"{state}/{version}/loads")
    if loads.isEmpty():
        return maintained_itemsets(spark, state)
    valid = weighted.join(loads, ["batch_id", "loaded_at"], "left_semi").where(~B.invalid_weight_row())
    (
        valid.select("batch_id", "loaded_at", item_set(F.col("items")).alias("items"), "weight")
        .groupBy("batch_id", "loaded_at", "items")
        .agg(F.sum("weight").alias("weight"))
        .write.parquet(f"{state}/{version}/baskets")
    )

    def current() -> DataFrame:
        """The baskets of each batch's latest load among all versions read."""
        last = read("loads", _LOADS).groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
        return read("baskets", _ROWS).join(last, ["batch_id", "loaded_at"], "left_semi")

    touched = loads.select("batch_id").distinct()
    before = current().join(touched, "batch_id", "left_semi") if runs else None
    versions.append(version)
    change = B.compact(current().join(touched, "batch_id", "left_semi"), "weight")
    if before is not None:
        left = B.compact(before, "weight").withColumn("weight", -F.col("weight"))
        change = B.merge_weighted(change, left).where("weight <> 0")
    change = materialize(change, "change")

    total = (runs[-1]["total_weight"] if runs else 0) + M.total_weight(change)
    known = maintained_itemsets(spark, state) if runs else None
    everything = lambda: materialize(B.compact(current(), "weight"), "all-baskets")
    updated = updated_border(known, change, everything, M.min_count_for(support, total))
    updated.write.parquet(f"{state}/{version}/itemsets")
    spark.createDataFrame([(len(runs) + 1, version, total)], _LOG).coalesce(1).write.mode("append").parquet(f"{state}/runs")
    return maintained_itemsets(spark, state)


def run_maintain_itemsets_job(spark: SparkSession, folder: str, min_support: float = 0.01, runs: int = 2) -> DataFrame:
    """All store batches of a folder, taken in over several runs in order of their load times."""
    state = scratch_path(spark, "maintained-itemsets")
    weighted = T.weighted_baskets(spark, folder)
    # Load times are few (one per delivered load), so one window orders them.
    steps = weighted.select("loaded_at").distinct().withColumn("step", F.ntile(int(runs)).over(Window.orderBy("loaded_at")))
    for step in range(1, int(runs) + 1):
        part = steps.where(F.col("step") == step).select("loaded_at")
        maintain_itemsets(spark, weighted.join(part, "loaded_at", "left_semi"), state, min_support)
    return maintained_itemsets(spark, state)

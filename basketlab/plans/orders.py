"""Reports on the brands of the order tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import mining as M
from basketlab.operators import revenue as V
from basketlab.operators import sequences as S
from basketlab.session import materialize
from basketlab.sources import tables as T


def _brands(spark: SparkSession, folder: str) -> DataFrame:
    part = T.read_table(spark, folder, "part")
    return part.where("p_brand IS NOT NULL").select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("item"))


def revenue_itemsets(spark: SparkSession, folder: str, min_share: float = 0.003) -> DataFrame:
    """Brand sets that bring in at least a share of all revenue, in the orders that hold the whole set.

    Lines without a brand, or whose revenue is missing, not finite or not
    above 0, are left out, and lines delivered twice count once.
    """
    lines = T.read_table(spark, folder, "lineitem").distinct()
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = lines.select(F.col("l_orderkey").alias("order_id"), "l_partkey", revenue.alias("revenue"))
    lines = lines.where((F.col("revenue") > 0) & (F.col("revenue") < float("inf")))  # NaN is above infinity
    lines = lines.join(_brands(spark, folder), "l_partkey").drop("l_partkey")
    return V.revenue_itemsets(lines, min_share).withColumnRenamed("items", "brands")


def purchase_sequences(spark: SparkSession, folder: str, min_support: float = 0.2) -> DataFrame:
    """Which brands customers buy in later orders after which others.

    A customer's orders of one date count as one.  Lines without an order,
    part, customer, date or brand are left out.
    """
    M.check_support(min_support)
    orders = T.read_table(spark, folder, "orders").where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
    orders = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("customer"),
                           F.col("o_orderdate").alias("time"))
    lines = T.read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    bought = lines.join(_brands(spark, folder), "l_partkey").join(orders, "l_orderkey")
    bought = materialize(bought.select("customer", "time", "item"), "purchases")
    n_customers = bought.select("customer").distinct().count()
    return S.frequent_sequences(bought, math.ceil(min_support * n_customers))

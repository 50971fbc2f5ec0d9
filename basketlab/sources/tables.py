"""Declared schemas and readers for the basket tables.

Each table lives in a folder as ``<folder>/<name>.parquet``.  Readers pass the
declared schema, so a scan never infers types and a stream can be started on
the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw training lines, one basket per text line.
BASKET_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz"
)
# Raw query lines, with the item the shopper added next when it is known.
QUERY_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no int, line string, "
    "received_at timestamp_ntz, next_item int"
)
# Pre-aggregated baskets delivered in store batches.
WEIGHTED_BASKETS_SCHEMA = (
    "row_id bigint, batch_id bigint, items array<int>, weight bigint, loaded_at timestamp_ntz"
)
# Rules supplied from outside.
GIVEN_RULES_SCHEMA = "rule_id bigint, antecedent array<int>, consequent int, confidence double"
# Saved itemset and frequent-item files, one text line per row.
SAVED_LINES_SCHEMA = "line_id bigint, line string"
# Baskets as scanned at the till, with their store, delivery and time.
RECEIPTS_SCHEMA = (
    "receipt_id bigint, store_id bigint, batch_id bigint, bought_at timestamp_ntz, items array<int>"
)

SCHEMAS = {
    "basket_lines": BASKET_LINES_SCHEMA,
    "query_lines": QUERY_LINES_SCHEMA,
    "weighted_baskets": WEIGHTED_BASKETS_SCHEMA,
    "given_rules": GIVEN_RULES_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "saved_itemsets": SAVED_LINES_SCHEMA,
    "saved_item_lists": SAVED_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``; known tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_lines")


def query_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_lines")


def weighted_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weighted_baskets")


def given_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "given_rules")

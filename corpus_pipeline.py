"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: quality rules, exact copies,
near copies, mixing of sources, packing.  All but the last return the columns
of ``documents``.  Documents are known by ``doc_id``; documents without an id
stay if any of them stays.  Missing or empty texts fail the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import documents
from basketlab.llm.exact_dedup import exact_groups
from basketlab.llm.mixing import cycling_weights, mix_documents
from basketlab.llm.packing import pack_documents
from basketlab.llm.quality import judge_documents
from basketlab.llm.simhash import near_duplicates
from basketlab.llm.tokens import default_tokenizer
from basketlab.session import materialize


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in the one column of ``kept``."""
    ids = kept.toDF("_kept_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _keep(docs, judge_documents(docs).where("kept").select("doc_id"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document of each group of equal texts, and one of rows delivered twice."""
    return _keep(docs, exact_groups(docs).where("kept").select("doc_id")).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = near_duplicates(docs, shingle=3, radius=2)
    return _keep(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources meet their target weights."""
    chosen = mix_documents(docs, cycling_weights(docs)).groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats"))
    chosen = chosen.where("repeats > 0")
    copies = F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), chosen["repeats"])
    joined = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]))
    return joined.select(F.explode(copies).alias("copy")).select("copy.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are taken whole as often as
the budget allows; what remains is filled from the number of documents of each
exact length: first the same share of every length, then a bounded knapsack
closes the last gap.  Which documents of a length are taken is a seeded choice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import documents, number_within, whole_text
from basketlab.operators.ranking import row_positions
from basketlab.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A document is taken at most so many times.
REPEATS = 3


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Share all words among sources by weight, none above ``repeats`` times its own words.

    ``sources`` has ``source, source_size, weight``.  What a source cannot take
    is shared again by weight among the others.  Adds ``target``.
    """
    sources = materialize(sources.withColumn("_most", F.col("source_size") * float(repeats)), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit = None
    while True:  # each pass fixes at least one more source at its most
        full = F.lit(False) if unit is None else F.col("weight") * unit >= F.col("_most")
        row = sources.agg(
            F.sum(F.when(full, F.col("_most")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        following = (total - row["fixed"]) / row["weights"] if row["weights"] else unit or 0.0
        if unit is not None and following <= unit:
            break
        unit = following
    return sources.withColumn("target", F.least(F.col("weight") * unit, F.col("_most"))).drop("_most")


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    ``lengths`` are distinct and positive; ``budget`` is below their total.
    """
    total = int((lengths * counts).sum())
    taken = np.array([int(c) * budget // total for c in counts], "i8") if total else np.zeros(len(lengths), "i8")
    gap = budget - int((lengths * taken).sum())
    # One more of each length, longest first, until the gap is below the longest length.
    for k in np.argsort(-lengths):
        if gap < lengths.max():
            break
        if taken[k] < counts[k] and lengths[k] <= gap:
            taken[k] += 1
            gap -= int(lengths[k])
    # Bounded knapsack: bit s of `reached` says that a sum of s words can be made.
    reached, steps, mask = 1, [], (1 << (gap + 1)) - 1
    for k in np.flatnonzero((lengths <= gap) & (taken < counts)):
        left, lot = int(min(counts[k] - taken[k], gap // lengths[k])), 1
        while left and not reached >> gap & 1:
            lot = min(lot, left)
            steps.append((k, lot, reached))
            reached |= reached << (lot * int(lengths[k])) & mask
            left, lot = left - lot, 2 * lot
        if reached >> gap & 1:
            break
    at = reached.bit_length() - 1
    for k, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += lot
            at -= lot * int(lengths[k])
    return taken


def _budgets(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
    target, size = float(group["target"].iloc[0]), int(group["source_size"].iloc[0])
    rounds, rest = divmod(round(target), size) if size else (0, 0)
    group = group.assign(rounds=rounds, extra=0)
    if rest:
        words = group["size"].to_numpy() > 0
        group.loc[words, "extra"] = fill_budget(
            group.loc[words, "size"].to_numpy("i8"), group.loc[words, "n"].to_numpy("i8"), int(rest)
        )
    return group[["_kind", "source_size", "target", "rounds", "extra"]]


def mix_documents(docs: DataFrame, weights: DataFrame, seed: int = 17, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """Choose how often each document enters the mix.

    ``weights`` has ``source, weight`` (a null source is a source of its own).
    Returns ``doc_id, source, size, source_size, target, repeats, taken``: sizes
    are words, ``repeats`` is 0 to :data:`REPEATS`, and ``taken`` is ``size *
    repeats``.  Null texts have no words; documents without words follow their
    source's whole rounds.  An empty table gives no rows.
    """
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint").alias("size"),
        ).withColumn("_kind", F.xxhash64("source", F.col("source").isNull(), "size")),
        "document-sizes",
    )
    lengths = materialize(rows.groupBy("_kind", "source", "size").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weighted = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    targets = materialize(source_targets(weighted.select("source", "source_size", "weight")), "targets")
    named = targets.withColumnRenamed("source", "_source")
    # A group has one row for each length that the source's documents have.
    chosen = (
        lengths.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("source")
        .applyInPandas(_budgets, "_kind bigint, source_size bigint, target double, rounds bigint, extra bigint")
    )
    order = F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "doc_id")
    placed = number_within(rows.withColumn("_order", order), "_kind", "_order", "_place")
    repeats = F.col("rounds") + (F.col("_place") < F.col("extra")).cast("bigint")
    return (
        placed.join(chosen, "_kind")
        .select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
                (F.col("size") * repeats).alias("taken"))
    )


def cycling_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    names = materialize(docs.select(F.col(source).alias("source")).distinct(), "source-names")
    placed = row_positions(names, [F.col("source").asc_nulls_last()])
    return placed.select("source", (F.col("pos") % 3 + 1).alias("weight"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents with weights cycling over the sources."""
    docs = documents(spark, folder)
    return mix_documents(docs, cycling_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )

"""Splitting a corpus into shards of near-equal size without parting equal texts.

Groups of equal texts are packed best-fit decreasing: by falling size, each
group enters the shard with the least room that still holds it.  The shard
capacity is the smallest that needs no more than the wanted number of shards.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import documents, number_within, whole_text
from basketlab.session import materialize

# Groups larger than this part of a shard are packed one by one; the rest
# travel in as many bundles, so the packing never sees more than twice
# shards * PARCELS sizes.
PARCELS = 512
# Bytes that a document takes besides its text.
OVERHEAD = 8


class RoomTree:
    """Shards in a balanced search tree (a treap) ordered by free room."""

    def __init__(self, shards: Sequence[tuple[int, int]]):
        self._random = random.Random(0)
        self._root = None
        for item in shards:
            self.add(item)

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]

    def _cut(self, node, item):
        """Split into what is below ``item`` and the rest."""
        if node is None:
            return None, None
        if node[0] < item:
            low, high = self._cut(node[3], item)
            return (node[0], node[1], node[2], low), high
        low, high = self._cut(node[2], item)
        return low, (node[0], node[1], high, node[3])

    def add(self, item: tuple[int, int]) -> None:
        low, high = self._cut(self._root, item)
        self._root = self._join(self._join(low, (item, self._random.random(), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the ``(room, shard)`` with the least room of at least ``size``."""
        found, node = None, self._root
        while node is not None:
            if node[0][0] >= size:
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found is not None:
            low, high = self._cut(self._root, found)
            self._root = self._join(low, self._cut(high, (found[0], found[1] + 1))[1])
        return found


def best_fit(sizes: Sequence[int], shards: Sequence[int], capacity: int) -> list[int] | None:
    """The shard of each size, given in falling order; None if they don't fit."""
    tree, placed = RoomTree([(capacity, s) for s in shards]), []
    for size in sizes:
        found = tree.take(size)
        if found is None:
            return None
        tree.add((found[0] - size, found[1]))
        placed.append(found[1])
    return placed


def pack_shards(sizes: Sequence[int], n_shards: int) -> list[int]:
    """The shard of each size, given in falling order, with the largest shard as small as can be.

    A size above a fair share gets a shard of its own; the others are spread over what is left.
    """
    total, alone = sum(sizes), 0
    while alone < min(len(sizes), n_shards - 1) and sizes[alone] * (n_shards - alone) > total:
        total -= sizes[alone]
        alone += 1
    rest, shards = sizes[alone:], range(alone, n_shards)
    low = max(math.ceil(total / len(shards)), rest[0] if rest else 0)
    high, placed, step = low, best_fit(rest, shards, low), max(1, low >> 14)
    while placed is None:
        low, high, step = high, high + step, 2 * step
        placed = best_fit(rest, shards, high)
    while high - low > max(1, low >> 14):
        middle = (low + high) // 2
        closer = best_fit(rest, shards, middle)
        low, high, placed = (middle, high, placed) if closer is None else (low, middle, closer)
    return [*range(alone), *placed]


def shard_documents(docs: DataFrame, n_shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into a shard so that the shards' bytes are near equal.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's
    UTF-8 bytes plus :data:`OVERHEAD`, and ``slot`` numbers the documents of a
    shard from 0.  Equal texts share a shard.  A group of copies that exceeds
    a fair share fills a shard alone and is the one exception to near-equal
    sizes.  Null counts as the empty text; repeated rows count each.  An empty
    table gives no rows.
    """
    body = F.encode(whole_text(text), "UTF-8")
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(whole_text(text)) + OVERHEAD).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(whole_text(text)).alias("_a"),
            F.xxhash64(F.lit(1), whole_text(text)).alias("_b"),
        ),
        "shard-sizes",
    )
    groups = materialize(rows.groupBy("_a", "_b").agg(F.sum("size").alias("_bytes")), "shard-groups")
    n_parcels = n_shards * PARCELS
    total = groups.agg(F.coalesce(F.sum("_bytes"), F.lit(0))).first()[0]
    is_large = F.col("_bytes") > total // n_parcels
    # Fewer than n_parcels groups can be larger than 1 / n_parcels of all bytes.
    large = groups.where(is_large).collect()
    parcel = F.pmod("_a", F.lit(n_parcels)).cast("int")
    small = groups.where(~is_large).groupBy(parcel.alias("_parcel")).agg(F.sum("_bytes").alias("_bytes")).collect()
    items = sorted(
        [(g["_bytes"], 1, g["_a"], g["_b"]) for g in large] + [(p["_bytes"], 0, p["_parcel"], 0) for p in small],
        reverse=True,
    )
    placed = pack_shards([i[0] for i in items], n_shards)
    of_parcel, of_group = [0] * n_parcels, []
    for (_, single, a, b), shard in zip(items, placed, strict=True):
        if single:
            of_group.append((a, b, shard))
        else:
            of_parcel[a] = shard
    spark = docs.sparkSession
    singles = spark.createDataFrame(of_group, "_a bigint, _b bigint, _own int")
    parcels = spark.createDataFrame(list(enumerate(of_parcel)), "_parcel int, _shared int")
    sharded = (
        rows.withColumn("_parcel", parcel)
        .join(F.broadcast(singles), ["_a", "_b"], "left")
        .join(F.broadcast(parcels), "_parcel")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    return number_within(sharded, "shard", "doc_id", "slot")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_documents(documents(spark, folder), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

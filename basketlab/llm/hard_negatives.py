"""Hard negatives for contrastive training: wrong rows that score almost as high as right ones.

Every anchor is scored against every row, block by block.  What a block can
add to the answer is sent on as a packed key of anchor, falling score and id.
Spark sorts the keys of each anchor, and one pass over them opens a window of
scores for each positive and emits the negatives that fall into it, so an
anchor's rows are never held together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.common import shuffle_partitions
from basketlab.operators.ranking import top_per_group
from basketlab.session import materialize

# Most rows, and most anchors, that one task scores against each other.
BLOCK_ROWS = 1 << 16
# Scores held at once while a block is worked through.
HELD_SCORES = 1 << 23

# One scored pair, in the order of its bytes: anchor, score from high to low, positives first, id.
_KEY = np.dtype([("anchor", ">u8"), ("falling", ">u8"), ("negative", "u1"), ("id", ">u8")])
_HALF = 1 << 63  # makes a signed 64-bit number non-negative

_RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
           "negative_score bigint")


def _unsigned(numbers: np.ndarray) -> np.ndarray:
    return np.asarray(numbers, np.int64).view(np.uint64) ^ np.uint64(_HALF)


def pair_keys(anchor: int, scores: np.ndarray, negative: bool, ids: np.ndarray) -> np.ndarray:
    """Packed keys of an anchor's pairs."""
    keys = np.empty(len(ids), _KEY)
    keys["anchor"] = anchor + _HALF
    keys["falling"] = ~_unsigned(scores)
    keys["negative"] = negative
    keys["id"] = _unsigned(ids)
    return keys


def _width(table: pa.Table) -> int:
    return int(np.diff(table["vector"].combine_chunks().offsets.to_numpy()).max(initial=0))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The scaled vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = table["vector"].combine_chunks()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy()
    return np.floor(256 * out)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, held at the ends of the 64-bit range."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 1 << 24:  # single precision is exact and twice as fast
        return (a.astype("f4") @ b.astype("f4").T).astype(np.int64)
    if largest < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(np.dot(whole(a), whole(b).T), -_HALF, _HALF - 1).astype(np.int64)


def _first(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Of the places ``among`` (ascending) those with the ``n`` highest scores, ties by place."""
    if len(among) <= n:
        return among
    found = scores[among]
    least = np.partition(found, len(found) - n)[len(found) - n]
    above = among[found > least]
    return np.concatenate([above, among[found == least][: n - len(above)]])


def _block_keys(rows: pa.Table, anchors: pa.Table, n_positives: int, n_negatives: int, window: tuple) -> Iterator:
    """Keys of the pairs of a block that can be in the answer.

    An anchor whose positives aren't known yet gets its best rows of the same
    label; otherwise each positive gets the first negatives in its window.
    """
    rows = rows.take(pa.array(np.argsort(rows["id"].to_numpy(), kind="stable")))  # ties go by id
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    width = max(_width(rows), _width(anchors))
    matrix = _matrix(rows, width)
    step = max(1, HELD_SCORES // max(1, len(ids)))
    for start in range(0, len(anchors), step):
        some = anchors.slice(start, step)
        details = zip(some["id"].to_pylist(), some["label"].to_pylist(), some["positives"].to_pylist(), strict=True)
        for (anchor, label, positives), scores in zip(details, inner_products(_matrix(some, width), matrix), strict=True):
            if positives is None:
                best = _first(scores, np.flatnonzero((labels == label) & (ids != anchor)), n_positives)
                yield pair_keys(anchor, scores[best], False, ids[best])
                continue
            others = np.flatnonzero(labels != label)
            reach = scores[others]
            for score in set(positives):
                low, high = -(-window[0] * score // 100), window[1] * score // 100
                best = _first(scores, others[(reach >= low) & (reach <= high)], n_negatives)
                yield pair_keys(anchor, scores[best], True, ids[best])


def _open_windows(keys: Iterator[tuple[bytes, None]], n_positives: int, n_negatives: int, window: tuple) -> Iterator:
    """Read sorted keys once: positives open windows, and negatives are emitted for the windows they fall into."""
    current = last = None
    windows: list[list[int]] = []
    for key, _ in keys:
        if key == last:
            continue  # found in the windows of several positives
        last = key
        anchor, falling, negative, other = np.frombuffer(key, _KEY)[0].tolist()
        score = _HALF - 1 - falling
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            if len(windows) < n_positives:
                windows.append([other - _HALF, score, 0])
            continue
        for opened in windows:
            positive, best, n = opened
            if n < n_negatives and window[0] * best <= 100 * score <= window[1] * best:
                opened[2] = n + 1
                yield anchor - _HALF, positive, n + 1, other - _HALF, best, score


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                        window: tuple[int, int] = (30, 90), vec_id: str = "vec_id", embedding: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best-scored rows of other labels.

    A component x counts as ``floor(256 * x)`` and a score is an inner product.
    An anchor's positives are its ``n_positives`` best other rows of its label.
    Negatives score between the two percentages ``window`` of the positive's
    score, so positives below zero have none.  Equal scores go by smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows without id or label, and those whose vector is null or holds a null or
    a component that isn't finite, take no part.  Shorter vectors count as if
    they ended in zeros.  Repeated rows count once, and of different anchors
    with one id the least row counts.  Other columns are ignored; empty tables give no rows.
    """
    spark = rows.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall(embedding, lambda x: F.abs(x.cast("double") * 256) < float("inf"))
        return table.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
            F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
            F.col(embedding).alias("vector"),
        )

    chosen = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    asked = materialize(chosen, "anchors")
    anchor_blocks = -(-asked.count() // BLOCK_ROWS) or 1
    row_blocks = max(-(-rows.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)

    def scored(asking: DataFrame) -> DataFrame:
        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            found = list(_block_keys(left, right, n_positives, n_negatives, window)) if len(left) else []
            keys = np.unique(np.concatenate(found)).astype(_KEY) if found else np.empty(0, _KEY)
            packed, size = keys.tobytes(), _KEY.itemsize
            return pa.table({
                "key": pa.array([packed[i : i + size] for i in range(0, len(packed), size)], pa.binary()),
                "id": pa.array((keys["anchor"].astype(np.uint64) ^ np.uint64(_HALF)).view(np.int64)),
                "score": pa.array((~keys["falling"].astype(np.uint64) ^ np.uint64(_HALF)).view(np.int64)),
            })

        block = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = usable(rows).withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks))
        right = asking.withColumn("a", block(anchor_blocks)).withColumn("r", every(row_blocks))
        return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(
            score, "key binary, id bigint, score bigint"
        )

    unknown = asked.withColumn("positives", F.lit(None).cast("array<bigint>"))
    positives = materialize(top_per_group(scored(unknown).distinct(), ["id"], [F.asc("key")], n_positives), "positives")
    known = positives.groupBy("id").agg(F.collect_list("score").alias("positives"))
    negatives = scored(asked.join(known, "id"))
    ordered = (
        positives.select("key").union(negatives.select("key")).rdd.map(lambda row: (bytes(row[0]), None))
        .repartitionAndSortWithinPartitions(shuffle_partitions(spark), lambda key: zlib.crc32(key[:8]))
    )
    return spark.createDataFrame(
        ordered.mapPartitions(lambda keys: _open_windows(keys, n_positives, n_negatives, window)), _RESULT, verifySchema=False
    )

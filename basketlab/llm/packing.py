"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut.  Pieces above a third of the length
are matched, at most two to a sequence; smaller ones go where they leave the
least room.  All pieces of one length are alike, so the plan is made from the
number of pieces of each length and its size does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import documents, number_within, whole_text
from basketlab.llm.tokens import default_tokenizer, text_encoder
from basketlab.session import materialize


class Run(NamedTuple):
    """Pieces of one length, numbered from ``first``, that fill sequences alike."""

    length: int
    first: int
    sequence: int  # of the first piece
    each: int  # pieces in every sequence
    offset: int  # of the first piece in every sequence


class _Plan:
    def __init__(self, capacity: int):
        self.capacity, self.runs, self.sequences = capacity, [], 0
        self.placed: dict[int, int] = defaultdict(int)
        self.rooms: list[int] = []  # ascending
        self.open: dict[int, list[tuple[int, int]]] = {}  # room: first sequence and number of sequences

    def put(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], sequence, each, offset))
        self.placed[length] += n

    def free(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append((sequence, n))

    def start(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Where the pieces of each length go, and how many sequences that takes.

    ``counts`` has the number of pieces for each length from 1 to ``capacity``.
    """
    plan, left = _Plan(capacity), dict(counts)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        fits = bisect_left(large, capacity - length + 1) - 1
        partner = large[fits] if fits >= 0 else 0
        if partner == length and left[length] == 1:
            partner = large[fits - 1] if fits else 0
        if not partner:
            n, room = left[length], capacity - length
            sequence = plan.start(n)
        else:
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            room, sequence = capacity - length - partner, plan.start(n)
            plan.put(partner, n, sequence, 1, length)
            left[partner] -= n
        plan.put(length, n, sequence, 1, 0)
        left[length] -= n
        plan.free(room, sequence, n)
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if left[x]), reverse=True):
        while n := left[length]:
            at = bisect_left(plan.rooms, length)
            if at == len(plan.rooms):
                new = -(-n // (capacity // length))
                plan.free(capacity, plan.start(new), new)
                continue
            room = plan.rooms[at]
            sequence, n_open = plan.open[room].pop()
            if not plan.open[room]:
                del plan.open[room], plan.rooms[at]
            each = min(room // length, n)
            used = min(n_open, n // each)
            plan.put(length, used * each, sequence, each, capacity - room)
            left[length] -= used * each
            plan.free(room - each * length, sequence, used)
            plan.free(room, sequence + used, n_open - used)
    return plan.runs, plan.sequences


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch[0].to_pylist(), encoder.encode(batch[1].to_pylist()), strict=True):
            ids += end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            rows += [
                (doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]))
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False))
            ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        ) if rows else pa.RecordBatch.from_pylist([])


def _place(batches: Iterator[pa.RecordBatch], runs: list[Run]) -> Iterator[pa.RecordBatch]:
    table = np.array(sorted(runs), "i8")
    keys = (table[:, 0] << 44) + table[:, 1]
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
        run = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
        nth = rank - run[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(run[:, 2] + nth // run[:, 3]), pa.array(run[:, 4] + nth % run[:, 3] * length)],
            names=[*batch.schema.names[:-2], "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of at most ``capacity``.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than ``capacity`` are cut; their
    first piece takes the remainder and the others are full.  Null and empty texts
    are the end id alone, repeated rows are packed each, and an empty table gives no rows.
    """
    pieces = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
            lambda batches: _pieces(batches, tokenizer_file, end_id, capacity),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
        ),
        "pieces",
    )
    # At most one row per length from 1 to capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, _ = plan_sequences(counts, capacity)
    if not runs:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    keyed = pieces.withColumn("_key", F.struct("doc_id", "piece"))
    ranked = number_within(keyed, "length", "_key", "_rank").select(*pieces.columns, "_rank", F.lit(0).alias("_end"))
    return ranked.mapInArrow(
        lambda batches: _place(batches, runs),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack_documents(documents(spark, folder), default_tokenizer())

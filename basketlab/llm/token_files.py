"""Tokenised corpora as files of packed ids.

A folder holds one Parquet file per range of document ids.  Each row has the
packed ids of some consecutive documents (see :mod:`token_codec`), the word at
which each block of ids starts, and the documents' ids and lengths.  Parquet is
only the container, so the files can lie in any store that Spark reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm.common import documents, shuffle_partitions, whole_text
from basketlab.llm.token_codec import BLOCK, decode_ids, encode_ids
from basketlab.llm.tokens import default_tokenizer, text_encoder
from basketlab.session import scratch_path

# A row of a file closes after about so many ids.
ROW_IDS = 1 << 19

_ROW = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("block_starts", pa.binary()), ("words", pa.binary()),
])
_ROW_DDL = ("part int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
            "block_starts binary, words binary")


def _packed(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
    part, first = TaskContext.get().partitionId(), 0

    def row(doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(coded), "<u4")
        words, starts = encode_ids(ids)
        values = [part, first, len(ids), doc_ids, [len(c) // 4 for c in coded],
                  starts.astype("<u4").tobytes(), words.astype("<u8").tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _ROW, strict=True)], schema=_ROW)

    for batch in batches:
        doc_ids, texts = batch[0].to_pylist(), batch[1].to_pylist()
        at, coded, n = 0, [], 0
        for k, text in enumerate(texts):
            coded.append(encoder.encode([text])[0] + end)
            n += len(coded[-1]) // 4
            if n >= ROW_IDS or k + 1 == len(texts):
                yield row(doc_ids[at : k + 1], coded)
                first, at, coded, n = first + n, k + 1, [], 0


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents to a new folder, in ascending order of ``doc_id``.

    Each document ends with ``end_id``.  Null texts count as empty, null ids
    come first, and repeated rows are written each.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), whole_text(text).alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _packed(batches, tokenizer_file, end_id), _ROW_DDL).write.parquet(path)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_ids(np.frombuffer(row["words"], "<u8")).astype("<u4").tobytes()
            lengths = np.array(row["lengths"], "i8")
            stops = np.cumsum(lengths)
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip((stops - lengths).tolist(), stops.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + stops - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it in the whole folder.
    """
    files = spark.read.schema(_ROW_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return (
        files.join(F.broadcast(parts), "part")
        .select("doc_ids", "lengths", "words", (F.col("_before") + F.col("first")).alias("start"))
        .mapInArrow(_unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def read_ids(row: dict, block: int) -> np.ndarray:
    """The ids of one block of a file's row, without decoding the others."""
    starts = np.frombuffer(row["block_starts"], "<u4")
    words = np.frombuffer(row["words"], "<u8")
    stop = starts[block + 1] if block + 1 < len(starts) else len(words)
    return decode_ids(words[starts[block] : stop])[: row["n_ids"] - block * BLOCK]


def corpus_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the session's scratch folder and read them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, folder), path, default_tokenizer())
    return read_token_index(spark, path)

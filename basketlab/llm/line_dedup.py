"""Removing lines that many documents repeat.

Documents are dealt into groups.  Each group gets the repeated lines that its
own documents hold, as a minimal perfect hash over the lines' hashes with an
array of fingerprints, of document counts and of last holders.  Documents look
their lines up in these arrays, so no line is joined as text, and a line that
every document holds is one entry for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from basketlab.llm.common import WHITE_SPACE, documents, whole_text
from basketlab.session import materialize

# Documents in a group, about.
GROUP_DOCS = 4000
_NO_ID = -(1 << 63)
# Odd multipliers that spread 64-bit hashes (SplitMix64).
_STEP, _MIX_A, _MIX_B = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class LineIndex:
    """A minimal perfect hash from line hashes to arrays of fingerprints, counts and last holders.

    Keys that share no place with another at one level are settled there; the
    rest go on to the next level.  A key's index is its rank among all settled
    places.  A hash that was never added is told apart by its fingerprint.
    """

    def __init__(self, hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, last: np.ndarray):
        self.levels, left, settled = [], np.arange(len(hashes)), []
        while len(left):
            width = 2 * len(left) + 1
            places = self._places(hashes[left], len(self.levels), width)
            taken = np.bincount(places, minlength=width) == 1
            self.levels.append((taken, np.cumsum(taken) - 1 + sum(map(len, settled))))
            alone = taken[places]
            settled.append(left[alone][np.argsort(places[alone])])
            left = left[~alone]
        order = np.concatenate(settled) if settled else left
        self.fingerprints, self.counts, self.last = fingerprints[order], counts[order], last[order]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(_STEP * (level + 1) % (1 << 64))) * _MIX_A
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX_B
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(width)).astype("i8")

    def find(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """The index of each line, or -1."""
        found, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (taken, rank) in enumerate(self.levels):
            places = self._places(hashes[left], level, len(taken))
            here = taken[places]
            found[left[here]] = rank[places[here]]
            left = left[~here]
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == fingerprints[known]
        return np.where(known, found, -1)


def line_keys(text: str, min_chars: int) -> tuple[list[str], list[int], bytes]:
    """The lines of a text, which of them are long enough to count, and the 16-byte hashes of those."""
    lines = text.split("\n")
    keys = [line.strip(WHITE_SPACE) for line in lines]
    counted = [k for k, key in enumerate(keys) if len(key) >= min_chars]
    return lines, counted, b"".join([xxh3_128_digest(keys[k].encode().lower()) for k in counted])


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, owners = [], []
        for k, text in enumerate(batch["text"].to_pylist()):
            found = np.unique(np.frombuffer(line_keys(text, min_chars)[2], "i8").reshape(-1, 2), axis=0)
            hashes.append(found)
            owners.append(np.full(len(found), k))
        pairs, owner = np.concatenate([np.zeros((0, 2), "i8"), *hashes]), pa.array(np.concatenate([np.zeros(0, "i8"), *owners]))
        yield pa.RecordBatch.from_arrays(
            [batch["group"].take(owner), batch["id"].take(owner), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
            names=["group", "id", "hash", "fingerprint"],
        )


def _without_repeats(docs: pa.Table, entries: pa.Table, min_chars: int) -> pa.Table:
    hashes, prints = (entries[c].to_numpy().view("u8") for c in ("hash", "fingerprint"))
    index = LineIndex(hashes, prints, entries["n_docs"].to_numpy(), entries["last"].to_numpy())
    n_lines, n_dropped, texts = [], [], []
    for own, text in zip(docs["id"].to_pylist(), docs["text"].to_pylist(), strict=True):
        lines, counted, raw = line_keys(text, min_chars)
        keys = np.frombuffer(raw, "u8").reshape(-1, 2)
        at = index.find(keys[:, 0], keys[:, 1])
        drop = {k for k, i in zip(counted, at.tolist(), strict=True) if i >= 0 and index.last[i] != own}
        n_lines.append(len(lines))
        n_dropped.append(len(drop))
        texts.append("\n".join([line for k, line in enumerate(lines) if k not in drop]) if drop else text)
    return pa.table({"doc_id": docs["doc_id"], "n_lines": pa.array(n_lines, pa.int64()),
                     "n_dropped": pa.array(n_dropped, pa.int64()), "text": pa.array(texts, pa.string())})


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Take lines found in at least ``min_docs`` documents out of all but the last one.

    Lines are compared without white space at their ends and with A to Z in
    lower case; those under ``min_chars`` characters always stay.  Returns
    ``doc_id, n_lines, n_dropped, text``.  The last document is the one with
    the largest id; a null id counts as the smallest, and rows that share the
    id keep the line together.  A null text is one empty line.
    """
    groups = docs.count() // GROUP_DOCS + 1
    rows = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id"),
        F.pmod(F.xxhash64(doc_id), F.lit(groups)).cast("int").alias("group"),
        whole_text(text).alias("text"),
    )
    # A line has at most one row here for each group, however many documents hold it.
    held = (
        rows.select("group", "id", "text")
        .mapInArrow(lambda batches: _line_hashes(batches, min_chars), "group int, id bigint, hash bigint, fingerprint bigint")
        .groupBy("hash", "fingerprint", "group")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
    )
    held = materialize(held, "line-hashes")
    repeated = held.groupBy("hash", "fingerprint").agg(F.sum("n").alias("n_docs"), F.max("last").alias("last"))
    entries = held.select("hash", "fingerprint", "group").join(
        repeated.where(F.col("n_docs") >= min_docs), ["hash", "fingerprint"]
    )
    return (
        rows.groupBy("group")
        .cogroup(entries.groupBy("group"))
        .applyInArrow(lambda docs, entries: _without_repeats(docs, entries, min_chars),
                      "doc_id bigint, n_lines bigint, n_dropped bigint, text string")
    )


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines, with a digest of what is left."""
    return drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )

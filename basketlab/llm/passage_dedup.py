"""Removing passages that occur earlier in the corpus, byte by byte.

Equal strings of ``length`` bytes share an anchor: the 32 bytes in them with
the smallest hash.  A string can only repeat if its anchor does, so anchors are
counted first, and only the bytes around repeated anchors go on.  All strings
with one anchor meet in one shard.  Where the bytes around an anchor differ, a
suffix array brings equal strings together.  Each string but the earliest of its kind is removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import documents, whole_text
from basketlab.llm.suffix_array import repeats_before, suffix_array

GRAM = 32
# Size of the filter of repeated anchors, 32 MB whatever the corpus.  The
# fuller it is, the more single anchors pass it; none is ever lost.
FILTER_BITS = 1 << 28
# Bytes looked at together, in a shard, and documents in a group, about.
CHUNK = 1 << 21
SHARD = 1 << 22
GROUP_DOCS = 4000
# Bytes in one suffix array, about; building it takes some 90 times as much memory.
TEXT = 1 << 19
_NO_ID = -(1 << 63)


def anchors(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor in texts laid end to end.

    ``ends`` has the end of each text.  Returns the first and the last start of
    the strings in each run, the hash of the anchor and its place.
    """
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "i8")
    raw, eights = np.append(text, np.zeros(8, "u1")).tobytes(), np.empty(len(text), "u8")
    for k in range(8):
        part = eights[k::8]
        part[:] = np.frombuffer(raw, "<u8", len(part), k)
    hashes = eights[: len(text) - GRAM + 1].copy()
    for k in range(8, GRAM, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        hashes += eights[k:][: len(hashes)]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    # The upper bits choose the anchor, the lower ones tell its place.
    del eights, part
    least, width, wanted = hashes & ~np.uint64((1 << 28) - 1), 1, length - GRAM + 1
    least |= np.arange(len(hashes), dtype="u8")
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least &= np.uint64((1 << 28) - 1)
    place = least.view("i8")
    whole = np.ones(n, bool)  # strings within one text
    for end in ends[:-1].tolist():
        whole[max(0, end - length + 1) : end] = False
    new = np.append(True, (place[1:] != place[:-1]) | ~whole[:-1]) & whole
    first = np.flatnonzero(new)
    last = np.flatnonzero(np.append((place[1:] != place[:-1]) | ~whole[1:], True) & whole)
    return first, last, hashes[place[first]], place[first]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and text ends of some documents at a time; every document is whole."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for own, text in zip(*(map(methodcaller("as_py"), c) for c in batch.columns), strict=True):
            ids.append(own)
            texts.append(text)
            size += len(text)
            if size >= CHUNK:
                yield np.array(ids), np.frombuffer(b"".join(texts), "u1"), np.cumsum(list(map(len, texts)))
                ids, texts, size = [], [], 0
        if ids:
            yield np.array(ids), np.frombuffer(b"".join(texts), "u1"), np.cumsum(list(map(len, texts)))


def _anchor_hashes(batches: Iterator[pa.RecordBatch], length: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    for _, text, ends in _chunks(batches):
        found, n = np.unique(anchors(text, ends, length)[2], return_counts=True)
        found = np.repeat(found, np.minimum(n, 2))  # two are enough to tell a repeat
        buckets, first = np.unique((found >> np.uint64(64 - bucket_bits)).astype("i4"), return_index=True)
        # The bucket has the upper bits, and the next 32 tell hashes apart well enough: at worst, a single anchor passes.
        found = (found << np.uint64(bucket_bits) >> np.uint64(32)).astype("u4")
        parts = [part.tobytes() for part in np.split(found, first[1:])] if len(found) else []
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(parts, pa.binary())], names=["bucket", "hashes"])


def _repeated(group: pa.Table, bucket_bits: int) -> pa.Table:
    """The part of the filter that a bucket's hashes fall into."""
    hashes = np.sort(np.concatenate([np.frombuffer(h, "u4") for h in group["hashes"].to_pylist()]))
    repeated = hashes[1:][hashes[1:] == hashes[:-1]]
    bits = np.zeros(FILTER_BITS >> bucket_bits, bool)
    bits[repeated >> np.uint32(33 - len(bits).bit_length())] = True
    return pa.table({"bucket": group["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - FILTER_BITS.bit_length())).astype("i8")


def _segments(batches: Iterator[pa.RecordBatch], length: int, repeated: Broadcast, shards: int) -> Iterator[pa.RecordBatch]:
    """The bytes around repeated anchors; of equal ones in a chunk, the first goes on and the others are marked.

    ``at`` is the place of the anchor in the bytes; marked ones have no bytes, and ``at`` is their size.
    """
    bits = np.frombuffer(repeated.value, "u1")
    for ids, text, ends in _chunks(batches):
        first, last, hashes, place = anchors(text, ends, length)
        slots = _slots(hashes)
        again = np.flatnonzero(bits[slots >> 3] >> (7 - (slots & 7)).astype("u1") & 1)
        first, last, hashes, place = first[again], last[again], hashes[again], place[again]
        owner = np.searchsorted(ends, first, "right")
        start = first - np.append(0, ends)[owner]
        ids, raw = ids[owner], text.tobytes()
        order, seen, kept = np.lexsort([start, ids]).tolist(), {}, []
        for k, a, b in zip(order, first[order].tolist(), (last[order] + length).tolist(), strict=True):
            earliest = seen.setdefault(raw[a:b], k)
            again = earliest != k and (ids[earliest] != ids[k] or start[earliest] != start[k])
            kept.append(None if again else raw[a:b])
        ids, start, marked = ids[order], start[order], np.array([part is None for part in kept], bool)
        # Marked bytes are settled, so they need not meet: a passage with many copies is spread.
        shard = np.where(marked, ids + start, hashes[order].view("i8")) % shards
        at = np.where(marked, (last - first)[order] + length, (place - first)[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard.astype("i4")), pa.array(ids), pa.array(start), pa.array(at.astype("i4")), pa.array(kept, pa.binary())],
            names=["shard", "id", "start", "at", "bytes"],
        )


def _ranges(group: pa.Table, sizes: pa.ChunkedArray) -> pa.Table:
    return pa.table({"id": group["id"], "start": group["start"], "stop": pc.add(group["start"], sizes.cast(pa.int64()))})


def _repeats_in_shard(group: pa.Table, length: int) -> pa.Table:
    """The strings of a shard that start earlier in another place, as ranges of bytes."""
    marked = group.filter(group["bytes"].is_null())
    group = group.filter(group["bytes"].is_valid()).sort_by([("id", "ascending"), ("start", "ascending")])
    place = np.stack([group["id"].to_numpy(), group["start"].to_numpy()], 1)
    _, first, same = np.unique(group["bytes"].combine_chunks().dictionary_encode().indices, return_index=True, return_inverse=True)
    # Bytes that came before as a whole need no further look, nor do anchors that are left alone.
    whole = group.take(np.flatnonzero((place != place[first[same]]).any(1)))
    group = group.take(np.sort(first))
    anchor = [hash(part[at : at + GRAM]) for at, part in zip(group["at"].to_pylist(), group["bytes"].to_pylist(), strict=True)]
    group = group.append_column("anchor", pa.array(anchor, pa.int64()))
    _, kind, n = np.unique(group["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    varied = _alike_beside_anchor(group.take(np.flatnonzero(n[kind] > 1)), length)
    whole = _ranges(whole, pc.binary_length(whole["bytes"]))
    return pa.concat_tables([_ranges(marked, marked["at"]), whole, *(_repeats_in_text(part, length) for part in _by_anchor(varied))])


def _alike_beside_anchor(group: pa.Table, length: int) -> pa.Table:
    """Leave out bytes that share no string with others.

    A shared string reaches over at least half of its bytes besides the anchor
    on one side of it, so that side and the anchor must occur again.
    """
    half, sides = (length - GRAM + 1) // 2, []
    for at, part in zip(group["at"].to_pylist(), group["bytes"].to_pylist(), strict=True):
        before = part[at - half : at + GRAM] if at >= half else b""
        after = part[at : at + GRAM + half]
        sides.append(((0, before), (1, after if len(after) == GRAM + half else b"")))
    seen = Counter(side for pair in sides for side in pair if side[1])
    return group.filter(pa.array([max(seen[a], seen[b]) > 1 for a, b in sides], pa.bool_()))


def _by_anchor(group: pa.Table) -> Iterator[pa.Table]:
    """The bytes around some anchors at a time: strings with different anchors are never equal."""
    group = group.take(np.argsort(group["anchor"].to_numpy(), kind="stable"))
    anchor, sizes = group["anchor"].to_numpy(), pc.binary_length(group["bytes"]).to_numpy()
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
    part = (np.cumsum(sizes) - sizes)[first] // TEXT
    begin = first[np.flatnonzero(np.diff(part, prepend=-1))]
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(group)], strict=False):
        yield group.slice(a, b - a)


def _repeats_in_text(group: pa.Table, length: int) -> pa.Table:
    ids, starts, parts = group["id"].to_numpy(), group["start"].to_numpy(), group["bytes"].to_pylist()
    sizes = np.array([len(p) for p in parts]) + 1
    text = np.frombuffer(b"".join([p + b"\xff" for p in parts]), "u1")  # 255 never occurs in UTF-8
    order = suffix_array(np.append(text.astype("i4") + 1, 0))
    kind = np.cumsum(~repeats_before(text, order[1:], length))
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    # Places are in the order of the corpus, so the smallest of a kind is the earliest.
    earliest = np.full(kind[-1] + 1, len(text))
    np.minimum.at(earliest, kind, order[1:])
    first = np.empty(len(text), "i8")
    first[order[1:]] = earliest[kind]
    place = np.arange(len(text))
    offset = starts[owner] + place - begin[owner]
    again = (place - begin[owner] + length < sizes[owner]) & (first < place)
    again &= (ids[owner] != ids[owner][first]) | (offset != offset[first])
    edges = np.diff(np.concatenate([[0], again.astype("i1"), [0]]))
    a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return pa.table({"id": ids[owner[a]], "start": offset[a], "stop": offset[b] + length})


def _without_ranges(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    ids, starts, stops = (ranges[c].to_numpy() for c in ("id", "start", "stop"))
    order = np.lexsort([starts, ids])
    ids, starts, stops = ids[order], starts[order], stops[order]
    removed, spans, kept = [], [], []
    for own, text in zip(docs["id"].to_pylist(), docs["text"].to_pylist(), strict=True):
        a, b = np.searchsorted(ids, [own, own + 1]) if own < (1 << 63) - 1 else (np.searchsorted(ids, own), len(ids))
        at, parts, n = 0, [], 0
        for start, stop in zip(starts[a:b].tolist(), stops[a:b].tolist(), strict=True):
            if start > at or not n:
                n += 1
                parts.append(text[at:start])
            at = max(at, stop)
        kept.append(b"".join([*parts, text[at:]]) if n else text)
        removed.append(len(text) - len(kept[-1]))
        spans.append(n)
    return pa.table({"doc_id": docs["doc_id"], "n_bytes": pa.array([len(t) for t in docs["text"].to_pylist()], pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                     "kept": pa.array(kept, pa.binary())})


def drop_repeated_passages(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    strings never cross documents and are judged on the texts as they came.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` are the
    remaining UTF-8 bytes and may end inside a character.  A null text is
    empty, a null id is the smallest, and rows that share the id and the text
    are one document delivered again: neither removes the other.
    """
    spark, n_docs = docs.sparkSession, docs.count()
    own = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("id")
    rows = docs.select(own, F.encode(whole_text(text), "UTF-8").alias("text"))
    bucket_bits = min(24, max(5, (n_docs // GROUP_DOCS).bit_length()))
    parts = (
        rows.mapInArrow(lambda batches: _anchor_hashes(batches, length, bucket_bits), "bucket int, hashes binary")
        .groupBy("bucket")
        .applyInArrow(lambda group: _repeated(group, bucket_bits), "bucket int, bits binary")
        .collect()  # FILTER_BITS in all
    )
    width = FILTER_BITS >> bucket_bits + 3
    bits = bytearray(FILTER_BITS >> 3)
    for part in parts:
        bits[part["bucket"] * width : (part["bucket"] + 1) * width] = part["bits"]
    repeated = spark.sparkContext.broadcast(bytes(bits))
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = n_bytes // SHARD + 1
    ranges = (
        rows.mapInArrow(lambda batches: _segments(batches, length, repeated, shards),
                        "shard int, id bigint, start bigint, at int, bytes binary")
        .groupBy("shard")
        .applyInArrow(lambda group: _repeats_in_shard(group, length), "id bigint, start bigint, stop bigint")
    )
    group = F.pmod(F.xxhash64("id"), F.lit(n_docs // GROUP_DOCS + 1)).alias("group")
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), own, F.encode(whole_text(text), "UTF-8").alias("text"))
    return (
        texts.select(group, "*").groupBy("group")
        .cogroup(ranges.select(group, "*").groupBy("group"))
        .applyInArrow(_without_ranges, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def corpus_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 100 bytes that occur earlier, with a digest of what is left."""
    return drop_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

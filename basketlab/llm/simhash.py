"""Near duplicates by SimHash, compared exactly in tiles.

A fingerprint's four 16-bit lanes have a population count each.  Two
fingerprints can only lie within the radius if their counts differ by no more
than it in total, so fingerprints of equal counts form a tile, tiles whose
counts differ too much are never brought together, and the others are compared
in full with numpy.  A tile reports a spanning forest of its links, not each link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlab.llm.common import documents, whole_text
from basketlab.llm.components import connected, spanning_forest
from basketlab.session import materialize

SEED = 42
LANES = 4
# Fingerprints compared at once on either side.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text over all its word shingles; 0 without words."""
    words = text.lower().split()  # bytes: only ASCII letters and ASCII white space
    if not words:
        return 0
    spans = zip(*[words[k:] for k in range(shingle)], strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(span), SEED) for span in spans], ">u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text, shingle) for text in batch[1].to_pylist()], "u8").view("i8")
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints)], names=["doc_id", "print"])


def _steps(radius: int) -> np.ndarray:
    """The differences in lane counts to half of the tiles within the radius, none first."""
    every = product(range(-radius, radius + 1), repeat=LANES)
    near = [s for s in every if sum(map(abs, s)) <= radius and s >= (0,) * LANES]
    return np.array(sorted(near), "i8")


def _visits(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to its own tile and, as a guest, to half of the tiles near it."""
    steps, scale = _steps(radius), 32 ** np.arange(LANES)
    for batch in batches:
        prints = batch[0].to_numpy()
        for at in range(0, len(prints), 1 << 15):
            part = np.ascontiguousarray(prints[at : at + (1 << 15)])
            tiles = np.bitwise_count(part.view("u2").reshape(-1, LANES)).astype("i8")[:, None] + steps
            real = ((tiles >= 0) & (tiles <= 16)).all(2)
            guest = np.broadcast_to((steps != 0).any(1), real.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array((tiles * scale).sum(2)[real].astype("i4")), pa.array(guest[real]),
                 pa.array(np.broadcast_to(part[:, None], real.shape)[real])],
                names=["tile", "guest", "print"],
            )


def tile_links(own: np.ndarray, guests: np.ndarray, radius: int) -> np.ndarray:
    """A spanning forest, as pairs, of the links from a tile's own fingerprints to each other and to guests."""
    links = np.zeros((0, 2), "i8")
    for a in range(0, len(own), BLOCK):
        left = own[a : a + BLOCK]
        for others in (own[a:], guests):
            for b in range(0, len(others), BLOCK):
                right = others[b : b + BLOCK]
                # bitwise_count takes the absolute value of signed numbers, which has other bits.
                near = np.bitwise_count(left[:, None].view("u8") ^ right.view("u8")) <= radius
                x, y = np.nonzero(near)
                if others is not guests and b == 0:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    links = spanning_forest(np.concatenate([links, np.stack([left[x], right[y]], 1)]))
    return links


def _links(group: pd.DataFrame, radius: int) -> pd.DataFrame:
    group = group.sort_values("tile", kind="stable")
    tiles, prints, guest = (group[c].to_numpy() for c in ("tile", "print", "guest"))
    cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
    found = [
        tile_links(prints[a:b][~guest[a:b]], prints[a:b][guest[a:b]], radius)
        for a, b in zip(cuts, cuts[1:], strict=False)
        if not guest[a:b].all()
    ]
    links = spanning_forest(np.concatenate(found)) if found else np.zeros((0, 2), "i8")
    return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and the near-duplicate group it is in.

    Returns ``doc_id, fingerprint, component_id``.  Documents are linked if their
    fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id that links lead to.  Texts without words (null, empty) share
    the fingerprint zero.  A null id counts as no id: its group takes the
    smallest other one, or null.  Repeated rows stay repeated.
    """
    prints = materialize(
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.encode(whole_text(text), "UTF-8").alias("text"))
        .mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id bigint, print bigint"),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    # About a million visits for each group of tiles.
    buckets = distinct.count() * len(_steps(radius)) // 1_000_000 + 8
    links = (
        distinct.select("print")
        .mapInArrow(lambda batches: _visits(batches, radius), "tile int, guest boolean, print bigint")
        .groupBy(F.pmod(F.hash("tile"), F.lit(buckets)).alias("bucket"))
        .applyInPandas(lambda group: _links(group, radius), "a bigint, b bigint")
    )
    # Only linked fingerprints have a row here.
    parts = connected(materialize(links, "fingerprint-links"))
    placed = distinct.join(parts.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("part", "print").alias("part")
    )
    groups = placed.join(placed.groupBy("part").agg(F.min("first_id").alias("component_id")), "part")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, two bits apart at most."""
    return near_duplicates(documents(spark, folder), shingle=3, radius=2)

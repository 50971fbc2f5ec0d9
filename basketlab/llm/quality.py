"""Quality rules: short, repetitive and boilerplate documents.

Boilerplate is found across documents.  A line that many documents of one host
hold, and that are otherwise unlike each other, is taken off; a document that
loses most of its words with such lines is rejected.  Copies and near copies
of one text do not make its lines boilerplate: documents are told apart by
what is left of them without any line that many documents hold, or that is
nearly such a line.  Two remainders are alike if they share one of several
three-word windows, each the smallest of its text by another hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlab.llm.common import WHITE_SPACE, documents, whole_text
from basketlab.session import materialize

SYMBOLS = b"#*$%&|<>"
# Documents with fewer words, or with more than this share (in percent) of
# their words in repeated three-word windows, are rejected outright.
MIN_WORDS = 50
MAX_REPEATED = 50
# A line is boilerplate beyond so many unlike documents of a host.
MAX_UNLIKE = 20
# Windows that stand for a line.  Near copies share at least one of them.
SAMPLES = 8
# Bits for each window in the filter of common windows, and the most it may have (32 MB).
# A full filter lets more windows pass to the exact join after it; none is lost.
BITS_EACH = 16
MOST_BITS = 1 << 28
# A document must keep at least this share of its words.
MIN_LEFT = 0.5

_MEASURED = ("doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, lines array<bigint>, line_words array<bigint>, samples array<array<int>>")
_SPACE = WHITE_SPACE.encode()
_FACTORS = np.random.default_rng(0).integers(1 << 62, 1 << 63, (SAMPLES, 1), "u8") | np.uint64(1)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def window_samples(lines: list[list[bytes]]) -> list[list[int]]:
    """For each line of words, its smallest three-word window by each of several hashes; short lines are one window."""
    if not lines:
        return []
    sizes = np.array([len(line) for line in lines]) + 2
    starts = np.cumsum(sizes) - sizes
    # Two empty words after each line keep windows from reaching into the next one.
    hashes = np.array([xxh64_intdigest(word) for line in lines for word in (*line, b"", b"")] + [0, 0], "u8")
    mixed = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[1:-1] >> np.uint64(1))
    mixed = (mixed * np.uint64(0xBF58476D1CE4E5B9)) ^ (hashes[2:] >> np.uint64(2))
    mixed ^= mixed >> np.uint64(31)
    drawn = (mixed * _FACTORS) >> np.uint64(33)
    beyond = np.arange(len(mixed)) - np.repeat(starts, sizes) >= np.repeat(np.maximum(sizes - 4, 1), sizes)
    drawn[:, beyond] = (1 << 31) - 1
    return np.minimum.reduceat(drawn, starts, axis=1).T.tolist()


def measure(text: str) -> tuple:
    """The figures of one text and, for each distinct line with words, its hash, its words and its window samples."""
    raw = text.encode()
    words = raw.split()
    seen, repeated, by_line, distinct = set(), 0, Counter(), []
    for line in raw.split(b"\n"):
        if on_line := line.split():
            repeated += line in seen
            seen.add(line)
            folded = line.strip(_SPACE).lower()
            key = _signed(xxh64_intdigest(folded))
            if key not in by_line:
                distinct.append(folded.split())
            by_line[key] += len(on_line)
    spaces = len(raw) - len(raw.translate(None, _SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return (len(words), len(text) - spaces, symbols, repeated, repeated_words(words),
            list(by_line), list(by_line.values()), window_samples(distinct))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.list_(pa.int32()))]
    names = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines",
             "line_words", "samples"]
    for batch in batches:
        columns = list(zip(*map(measure, batch[2].to_pylist()), strict=True)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch[0], batch[1], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names
        )


def _filter_bits(marks: DataFrame, bits: int) -> bytes:
    """A bitmap with the lowest bits of each number in ``marks`` (column ``_mark``) set."""
    place = F.col("_mark").bitwiseAND(F.lit(bits - 1)) + 1
    parts = marks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    whole = bytearray(bits // 8)
    for part, some in parts.toLocalIterator():
        whole[(part - 1) * len(some) : part * len(some)] = some
    return bytes(whole)


def _passing(batches: Iterator[pa.RecordBatch], bitmap: Broadcast) -> Iterator[pa.RecordBatch]:
    """The marks of each line that are in the bitmap: ``_line, _mark``."""
    bits = np.frombuffer(bitmap.value, "u1")
    for batch in batches:
        marks = batch["_marks"].flatten().to_numpy()
        place = marks & (len(bits) * 8 - 1)
        found = np.flatnonzero(bits[place >> 3] >> (place & 7).astype("u1") & 1)
        lines = batch["_line"].to_numpy()[found // SAMPLES]
        yield pa.RecordBatch.from_arrays([pa.array(lines), pa.array(marks[found])], names=["_line", "_mark"])


def edited_lines(rest: DataFrame, held: DataFrame, n_common: int) -> DataFrame:
    """The lines in ``rest`` that share a window sample with a common line in ``held``: ``_line``."""
    marks = F.transform("_samples", lambda sample, k: F.xxhash64("_host", k, sample)).alias("_marks")
    common = materialize(
        held.groupBy("_line").agg(F.first(marks).alias("_marks")).select(F.explode("_marks").alias("_mark")).distinct(),
        "common-windows",
    )
    bits = min(MOST_BITS, 1 << max(15, (BITS_EACH * SAMPLES * n_common).bit_length()))
    bitmap = rest.sparkSession.sparkContext.broadcast(_filter_bits(common, bits))
    passing = rest.select("_line", marks).mapInArrow(partial(_passing, bitmap=bitmap), "_line bigint, _mark bigint")
    return passing.join(common, "_mark", "left_semi").select("_line").distinct()


def _kinds(rest: DataFrame) -> DataFrame:
    """A number for each document in ``rest`` that like documents of its host share: ``_row, _kind``.

    Of its samples, a document takes the one that most documents have.
    """
    least = rest.groupBy("_row", "_host").agg(*[F.min(F.col("_samples")[k]).alias(f"_{k}") for k in range(SAMPLES)])
    marks = least.select("_row", F.explode(F.array(*[F.xxhash64("_host", F.lit(k), f"_{k}") for k in range(SAMPLES)])).alias("_mark"))
    shared = marks.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    best = F.max(F.struct(F.coalesce("_n", F.lit(1)).alias("_n"), "_mark"))
    return marks.join(shared, "_mark", "left").groupBy("_row").agg(best.alias("_best")).select("_row", F.col("_best._mark").alias("_kind"))


def boilerplate_lines(lines: DataFrame, max_unlike: int) -> DataFrame:
    """The lines that more than ``max_unlike`` unlike documents of a host hold: ``_line``."""
    common = materialize(
        lines.groupBy("_line").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_unlike).select("_line"), "common-lines"
    )
    held = lines.join(common, "_line")
    rest = lines.join(common, "_line", "left_anti")
    # An edited common line is no text of the document's own.
    edited = materialize(edited_lines(rest, held, common.count()), "edited-lines")
    kinds = _kinds(rest.join(edited, "_line", "left_anti"))
    # Documents with nothing left count as one.
    return (
        held.select("_row", "_line").join(kinds, "_row", "left")
        .select("_line", F.coalesce("_kind", F.lit(0)).alias("_kind")).distinct()
        .groupBy("_line").agg(F.count(F.lit(1)).alias("_unlike"))
        .where(F.col("_unlike") > max_unlike).select("_line")
    )


def judge_documents(docs: DataFrame, max_unlike: int = MAX_UNLIKE, min_left: float = MIN_LEFT, doc_id: str = "doc_id",
                    text: str = "text", host: str = "source") -> DataFrame:
    """One row per document with its figures and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, boilerplate_words, base_failed, kept``.  A null text has no
    words and fails; documents without a host form a host of their own;
    repeated rows are judged each, but do not make a line boilerplate.
    """
    measured = materialize(
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(host).cast("string").alias("host"),
                    whole_text(text).alias("text"))
        .mapInArrow(_measured, _MEASURED)
        .withColumn("_row", F.monotonically_increasing_id()),
        "measured",
    )
    host_key = F.xxhash64("host", F.col("host").isNull())
    lines = measured.select("_row", host_key.alias("_host"), F.explode(F.arrays_zip("lines", "line_words", "samples")).alias("_l")).select(
        "_row", "_host", F.xxhash64("_host", "_l.lines").alias("_line"), F.col("_l.line_words").alias("_words"),
        F.col("_l.samples").alias("_samples"),
    )
    boilerplate = materialize(boilerplate_lines(lines, max_unlike), "boilerplate-lines")
    lost = lines.join(boilerplate, "_line").groupBy("_row").agg(F.sum("_words").alias("_lost"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    lost_words = F.coalesce("_lost", F.lit(0))
    return measured.join(lost, "_row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        lost_words.alias("boilerplate_words"), failed.alias("base_failed"),
        (~failed & (F.col("n_words") - lost_words >= min_left * F.col("n_words"))).alias("kept"),
    )


def judged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents, with their sources as hosts."""
    return judge_documents(documents(spark, folder))

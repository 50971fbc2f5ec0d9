"""Scoring texts with a log-bilinear language model.

Words fall into 256 classes: the most frequent ones have a class each, the
others share classes by their ending.  The model predicts the class of a word
from the classes of the two before it, and the word within its class by its
count.  Each task trains with noise-contrastive estimation on all of its own
training texts, and the tasks' parameters are averaged.  Two classes of context make
65,536 contexts, so a few matrix products give every normalised probability.

Texts are split into words once.  A block of documents is stored as numbers of
its own word list; counts over the whole corpus come back to the blocks by
joining word lists, not words in texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basketlab.llm.common import documents, whole_text
from basketlab.session import materialize

CLASSES = 256
ENDINGS = 96
END = CLASSES - ENDINGS - 1  # the class of a text's end
WIDTH = 24
NOISE = 48
BATCH = 2048
RATE = 0.1
BLOCK_WORDS = 1_400_000
# No word is white space, so a line end can stand for the end of a text.
_END_WORD = b"\n"
_BLOCK = ("block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, words binary, "
          "hashes binary, endings binary")


class Parameters(NamedTuple):
    context: np.ndarray  # a vector for each class before a word
    first: np.ndarray  # what the nearer and the farther context vector contribute
    second: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def initial_parameters(shares: np.ndarray) -> Parameters:
    """A model that gives each class its share, whatever comes before."""
    draw = np.random.default_rng(0)
    small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype("f4")
    return Parameters(small(CLASSES, WIDTH), small(WIDTH, WIDTH), small(WIDTH, WIDTH), small(CLASSES, WIDTH),
                      np.log(shares).astype("f4"))


def contexts(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each word; ends stand before a text."""
    end = np.array([END], classes.dtype)
    near = np.concatenate([end, classes[:-1]])
    far = np.concatenate([end, near[:-1]])
    far[np.cumsum(lengths) - lengths] = END
    return near, far


def _sums(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` for each class in ``rows``."""
    places = (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(places, values.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH).astype("f4")


def train(model: Parameters, squares: list[np.ndarray], near: np.ndarray, far: np.ndarray, word: np.ndarray,
          shares: np.ndarray, draw: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over the words, changing ``model`` in place."""
    context, first, second, target, bias = model
    offset = np.log(NOISE * shares).astype("f4")
    order = draw.permutation(len(word))
    for at in range(0, len(word), BATCH):
        part = order[at : at + BATCH]
        a, b, w = near[part].astype("i8"), far[part].astype("i8"), word[part].astype("i8")
        query = (context @ first)[a] + (context @ second)[b]
        noise = draw.choice(CLASSES, NOISE, p=shares)  # shared by the batch
        true = 1 / (1 + np.exp((query * target[w]).sum(1) + bias[w] - offset[w]))
        false = -1 / (1 + np.exp(-(query @ target[noise].T + bias[noise] - offset[noise])))
        to_query = true[:, None] * target[w] + false @ target[noise]
        from_near, from_far = _sums(a, to_query), _sums(b, to_query)
        to_target, to_bias = _sums(w, true[:, None] * query), np.bincount(w, true, CLASSES)
        np.add.at(to_target, noise, false.T @ query)
        np.add.at(to_bias, noise, false.sum(0))
        steps = (from_near @ first.T + from_far @ second.T, context.T @ from_near, context.T @ from_far, to_target, to_bias)
        for values, square, step in zip(model, squares, steps, strict=True):
            step = (step / len(part)).astype("f4")
            square += step * step
            values += RATE * step / np.sqrt(square)


def log_probabilities(stored: bytes, near: np.ndarray, far: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 P(class | near, far) for each word's class.

    Words are taken by their nearer class, so that a task holds the scores of
    256 contexts at a time, not of all 65,536.
    """
    context, first, second, target, bias = unpack(stored)
    from_near, from_far = context @ first, context @ second
    found = np.empty(len(word), "f4")
    ends = np.cumsum(np.bincount(near, minlength=CLASSES))
    for k, at in enumerate(np.split(np.argsort(near, kind="stable"), ends[:-1])):
        if len(at):
            scores = (from_near[k] + from_far) @ target.T + bias
            scores -= scores.max(1, keepdims=True)
            total = np.log(np.exp(scores).sum(1))
            found[at] = (scores[far[at], word[at]] - total[far[at]]) / np.log(10)
    return found


def unpack(stored: bytes) -> Parameters:
    shapes = [(CLASSES, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH), (CLASSES, WIDTH), (CLASSES,)]
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return Parameters(*(p.reshape(s).copy() for p, s in zip(np.split(np.frombuffer(stored, "f4"), cuts), shapes, strict=True)))


def pack(model: Parameters) -> bytes:
    return b"".join(p.astype("f4").tobytes() for p in model)


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Word numbers with their lowest bytes first, then the next ones, which compresses well."""
    return numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes()


def unpacked_numbers(stored: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(stored, "u1").reshape(4, -1).T).view("<i4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block of documents."""
    def block() -> pa.RecordBatch:
        listed = list(known)
        hashes = np.array([xxh3_64_intdigest(w) for w in listed], "u8")
        endings = np.array([xxh3_64_intdigest(w[-2:]) % ENDINGS for w in listed], "u1")
        row = [ids, held, list(map(len, coded)), packed_numbers(np.concatenate(coded)), hashes.tobytes(), endings.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    names = ["doc_ids", "held_out", "lengths", "words", "hashes", "endings"]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 3]
    ids, held, coded, n, known = [], [], [], 0, defaultdict(count().__next__)
    for batch in batches:
        for doc_id, out, text in zip(*batch.columns, strict=True):  # one text at a time becomes a Python object
            words = text.as_py().lower().split()
            words.append(_END_WORD)
            coded.append(np.fromiter(map(known.__getitem__, words), "i4", len(words)))
            ids.append(doc_id.as_py())
            held.append(out.as_py())
            n += len(words)
            if n >= BLOCK_WORDS:
                yield block()
                ids, held, coded, n, known = [], [], [], 0, defaultdict(count().__next__)
    if ids:
        yield block()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The blocks one by one, as a batch may hold many of them."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _training(row: dict) -> np.ndarray:
    """Which words of a block are in training texts."""
    return np.repeat(~np.array(row["held_out"], bool), row["lengths"])


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        hashes = np.frombuffer(row["hashes"], "i8")
        counts = np.bincount(unpacked_numbers(row["words"])[_training(row)], minlength=len(hashes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(hashes), row["block"])), pa.array(np.arange(len(hashes), dtype="i4")),
             pa.array(hashes), pa.array(np.frombuffer(row["endings"], "u1").astype("i2")), pa.array(counts)],
            names=["block", "place", "hash", "ending", "n"],
        )


def word_classes(row: dict, frequent: dict[int, int]) -> np.ndarray:
    """The class of each word in a block's list."""
    classes = np.frombuffer(row["endings"], "u1") + np.uint8(END + 1)
    keys, own = np.array(sorted(frequent.items()), "i8").reshape(-1, 2).T
    hashes = np.frombuffer(row["hashes"], "i8")
    at = np.searchsorted(keys, hashes).clip(max=len(keys) - 1)
    return np.where(keys[at] == hashes, own[at], classes).astype("u1")


def _trained(batches: Iterator[pa.RecordBatch], frequent: dict[int, int], shares: np.ndarray) -> Iterator[pa.RecordBatch]:
    model, seen, draw = initial_parameters(shares), 0, np.random.default_rng(1)
    squares = [np.full(p.shape, 1e-6, "f4") for p in model]
    for row in _rows(batches):
        classes, learn = word_classes(row, frequent)[unpacked_numbers(row["words"])], _training(row)
        near, far = contexts(classes, np.array(row["lengths"]))
        train(model, squares, near[learn], far[learn], classes[learn], shares, draw)
        seen += int(learn.sum())
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([pack(model)], pa.binary())], names=["seen", "model"])


def _averaged(group: pa.Table) -> pa.Table:
    seen = group["seen"].to_numpy()
    models = np.stack([np.frombuffer(m, "f4") for m in group["model"].to_pylist()])
    mean = (models * (seen / seen.sum())[:, None]).sum(0).astype("f4")
    return pa.table({"seen": [int(seen.sum())], "model": pa.array([mean.tobytes()], pa.binary())})


def average_models(models: DataFrame) -> bytes | None:
    """The mean of the tasks' parameters, weighted by words, formed 32 at a time."""
    while (n := models.count()) > 1:
        numbered = models.withColumn("g", F.pmod(F.xxhash64("model"), F.lit(n // 32 + 1)))
        merged = numbered.groupBy("g").applyInArrow(lambda t: _averaged(t.drop_columns(["g"])), "seen bigint, model binary")
        models = materialize(merged, "models")
    row = models.first()
    return bytes(row["model"]) if row else None


def _scored(block: pa.Table, counts: pa.Table, totals: np.ndarray, stored: bytes | None) -> pa.Table:
    row = block.to_pylist()[0]
    words, lengths = unpacked_numbers(row["words"]), np.array(row["lengths"])
    known = np.zeros(len(row["endings"]), "i8")
    known[counts["place"].to_numpy()] = counts["n"].to_numpy()
    starts = np.cumsum(lengths) - lengths
    per_text = lambda values: np.add.reduceat(values, starts)
    plain = per_text(np.log10(known + 0.5)[words])
    n, v = totals.sum(0)
    score = plain - lengths * np.log10(n + 0.5 * (v + 1))
    base = score
    if stored:
        of_word = np.frombuffer(row["endings"], "u1") + np.uint8(END + 1)
        frequent = counts.filter(counts["own"].is_valid())
        of_word[frequent["place"].to_numpy()] = frequent["own"].to_numpy()
        classes = of_word[words]
        near, far = contexts(classes, lengths)
        within = np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1))
        score = plain + per_text(log_probabilities(stored, near, far, classes).astype("f8") - within[classes])
    return pa.table({
        "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
        "n_tokens": lengths, "n_known": per_text((known > 0)[words].astype("i8")),
        "train_tokens": np.full(len(lengths), int(n)), "base_score": base, "score": score,
    })


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learnt from four fifths of the documents.

    Documents whose crc32 of the id leaves 1 when divided by 5 are held out.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: log10 probabilities of the whole text by word counts and by the
    model.  A text's tokens are its words, A to Z in lower case, and its end; a null or
    empty text is an end alone.  A null id counts as the empty string.
    Repeated rows count and are scored each.
    """
    held_out = F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 5 == 1
    blocks = materialize(
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), held_out.alias("held_out"),
                    F.encode(whole_text(text), "UTF-8").alias("text"))
        .mapInArrow(_blocks, _BLOCK.removeprefix("block bigint, "))
        .select(F.monotonically_increasing_id().alias("block"), "*"),
        "word-blocks",
    )
    lists = blocks.drop("doc_ids").mapInArrow(_word_lists, "block bigint, place int, hash bigint, ending smallint, n bigint")
    # A word has one row for each block that holds it.
    vocabulary = lists.groupBy("hash", "ending").agg(F.sum("n").alias("n")).where("n > 0").persist(StorageLevel.DISK_ONLY)
    end = np.array([xxh3_64_intdigest(_END_WORD)], "u8").view("i8").tolist()[0]
    top = vocabulary.where(F.col("hash") != end).orderBy(F.desc("n"), "hash").limit(END).collect()
    frequent = {end: END} | {r["hash"]: k for k, r in enumerate(top)}
    # An Arrow table reaches Spark without Python workers of its own.
    own = docs.sparkSession.createDataFrame(
        pa.table({"hash": pa.array(list(frequent), pa.int64()), "own": pa.array(list(frequent.values()), pa.int32())})
    )
    totals = np.zeros((CLASSES, 2))
    for r in (
        vocabulary.join(F.broadcast(own), "hash", "left")
        .groupBy(F.coalesce("own", F.col("ending") + END + 1).alias("class"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    ):
        totals[r["class"]] = r["n"], r["v"]
    shares = (totals[:, 0] + 1) / (totals[:, 0] + 1).sum()
    trained = blocks.mapInArrow(lambda batches: _trained(batches, frequent, shares), "seen bigint, model binary")
    stored = average_models(trained.persist(StorageLevel.DISK_ONLY))
    trained.unpersist()
    # Every word with a class of its own is in the vocabulary, so blocks need no hashes from here on.
    known = vocabulary.select("hash", "n").join(F.broadcast(own), "hash", "left")
    counts = lists.select("block", "place", "hash").join(known, "hash").select("block", "place", "n", "own")
    return blocks.drop("hashes").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        lambda block, counts: _scored(block, counts, totals, stored),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


def scored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(documents(spark, folder))

"""Corpus operators against brute force, on small tables with odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from basketlab.llm import passage_dedup
from basketlab.llm.components import connected
from basketlab.llm.exact_dedup import exact_groups
from basketlab.llm.language_model import CLASSES, Parameters, initial_parameters, log_probabilities, pack, score_documents
from basketlab.llm.line_dedup import drop_repeated_lines
from basketlab.llm.mixing import cycling_weights, mix_documents
from basketlab.llm.packing import pack_documents, plan_sequences
from basketlab.llm.passage_dedup import drop_repeated_passages
from basketlab.llm.quality import judge_documents, repeated_words
from basketlab.llm.sharding import shard_documents
from basketlab.llm.simhash import fingerprint, near_duplicates, tile_links
from basketlab.llm.suffix_array import suffix_array
from basketlab.llm.token_codec import decode_ids, encode_ids
from basketlab.llm.token_files import read_token_index, write_token_files
from basketlab.llm.tokens import TextEncoder, default_tokenizer

SCHEMA = "doc_id bigint, text string, source string, kept boolean, shard string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    line = lambda: " ".join(draw.choice(words) for _ in range(draw.randint(1, 25)))
    shared = [line() for _ in range(5)]
    made = {k: "\n".join(draw.choice([line(), draw.choice(shared)]) for _ in range(draw.randint(1, 8))) for k in range(60)}
    return made | {60: None, 61: "", 62: made[3], 63: made[3].upper(), 64: "x" * 30_000, 65: "a " * 5_000, 66: " \t\n"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns clash with names that operators use.
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", None, None) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_groups, shard_documents, drop_repeated_lines, judge_documents, near_duplicates,
                     drop_repeated_passages, score_documents):
        assert operator(none).count() == 0, operator
    assert pack_documents(none, default_tokenizer()).count() == 0
    assert mix_documents(none, cycling_weights(none)).count() == 0


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for k, t in texts.items():
        groups[lower(t)].append(k)
    for r in exact_groups(docs).collect():
        group = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = shard_documents(docs.where("doc_id <> 64"), 4).collect()
    sizes, slots, of_text = Counter(), defaultdict(list), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert of_text.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == len(texts) - 1 and len(sizes) == 4


def test_lines_stay_in_the_last_document_only(docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    for r in drop_repeated_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        stay = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(stay), "\n".join(stay))


def test_passages_leave_their_first_place_only(docs, texts):
    seen, expected = set(), {}
    for k, t in texts.items():
        raw = (t or "").encode()
        covered = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(raw[at : at + 100])
        expected[k] = np.frombuffer(raw, "u1")[~covered].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in drop_repeated_passages(docs).collect()} == expected


def test_passages_of_a_shard_take_little_memory(monkeypatch):
    monkeypatch.setattr(passage_dedup, "TEXT", 1 << 14, raising=False)
    draw = np.random.default_rng(5)
    raw = np.tile(draw.integers(97, 123, 150_000, "u1"), (2, 1))
    raw[1, ::130] = 48  # the second text repeats the first, but for every 130th letter
    texts = [t.tobytes() for t in raw]
    every = SimpleNamespace(value=b"\xff" * (passage_dedup.FILTER_BITS >> 3))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": texts})
    group = pa.Table.from_batches(passage_dedup._segments(iter([batch]), 100, every, 1))
    tracemalloc.start()
    ranges = passage_dedup._repeats_in_shard(group, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    removed = np.zeros(150_000, bool)
    for r in ranges.to_pylist():
        assert r["id"] == 2
        removed[r["start"] : r["stop"]] = True
    assert (removed == (np.arange(150_000) % 130 > 0)).all()
    assert peak < 15e6


def test_near_duplicates_link_within_two_bits(docs, texts):
    prints = {k: fingerprint((t or "").encode(), 3) for k, t in texts.items()}
    part = {k: k for k in prints}
    for _ in prints:
        part = {a: min(part[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == {
        k: (f"{prints[k]:016x}", part[k]) for k in prints
    }


def test_links_count_every_bit():
    pairs = [(1 << a) | (1 << b) for a in range(64) for b in range(a)]
    triples = [(1 << 63) | (1 << a) | (1 << b) for a in range(63) for b in range(a)]
    for differences, linked in ((pairs, 1), (triples, 0)):
        for bits in np.array(differences, "u8").view("i8"):
            one, other = np.array([5], "i8"), np.array([5 ^ bits], "i8")
            assert len(tile_links(one, other, 2)) == linked
            assert len(tile_links(np.append(one, other), other[:0], 2)) == linked


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)], "a bigint, b bigint")
    assert {(r.node, r.part) for r in connected(chain).collect()} == {(k, 0) for k in range(41)}


def test_boilerplate_rejects_and_copies_do_not(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(9))
    body = lambda n: " ".join(word() for _ in range(n))
    banner, copied, other = body(60), body(80), body(80)
    rows = [(k, f"{banner}\n{body(10)}", "h") for k in range(30)]  # mostly a banner
    rows += [(100 + k, f"{copied} {word()}\n{other}", "h") for k in range(30)]  # near copies
    rows += [(200, body(90), "h"), (201, body(10), "h"), (202, None, None)]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert not any(kept[k] for k in range(30)) and all(kept[100 + k] for k in range(1, 30))
    assert (kept[200], kept[201], kept[202]) == (True, False, False)
    assert repeated_words(b"a b c d a b c".split()) == 6


def test_boilerplate_is_found_whatever_surrounds_it(spark):
    draw = random.Random(3)
    body = lambda n, size: " ".join("".join(draw.choice("abcdefghij") for _ in range(size)) for _ in range(n))
    menu, footer, banner, notice = body(40, 12), body(40, 12), body(60, 9), body(60, 9)
    two_lines = [(k, f"{menu}\n{body(10, 6)}\n{footer}", "two lines") for k in range(30)]
    bare = [(100 + k, f"{banner}\n{body(10, 6)}" if k < 30 else banner, "bare") for k in range(80)]
    twice = [(200 + k, f"{notice}\n{body(10, 6)}", "twice") for k in range(30)] * 2
    # Each copy has one word changed, on one of forty lines.
    text = [body(8, 9).split() for _ in range(40)]
    edited = []
    for k in range(400):
        lines = [list(line) for line in text]
        lines[k % 40][draw.randrange(8)] = body(1, 9)
        edited.append((1000 + k, "\n".join(map(" ".join, lines)), "edited"))
    rows = spark.createDataFrame(two_lines + bare + twice + edited, "doc_id bigint, text string, source string")
    for r in judge_documents(rows).collect():
        assert r.kept == (r.doc_id >= 1000), r


def test_mix_meets_its_targets(docs):
    docs = docs.where("doc_id <> 65")  # one text of 5,000 words is as much as all others
    rows = mix_documents(docs, cycling_weights(docs)).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.repeats <= 3
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)


def test_packing_is_gapless_and_near_the_bound(docs):
    rows = pack_documents(docs, default_tokenizer(), 64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert plan_sequences({700: 2, 300: 2, 24: 2}, 1024)[1] == 2


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path, default_tokenizer())
    encoder, at = TextEncoder(default_tokenizer()), 0
    for r in sorted(read_token_index(spark, path).collect()):
        n = len(encoder.encode([texts[r.doc_id] or ""])[0]) // 4 + 1
        assert (r.start, r.n_tokens) == (at, n)
        at += n


def test_codec_and_suffix_array():
    draw = random.Random(2)
    ids = np.array([draw.getrandbits(draw.randint(1, 59)) for _ in range(3000)], "u8")
    assert (decode_ids(encode_ids(ids)[0]) == ids).all()
    letters = [draw.randint(1, 2) for _ in range(200)] + [0]
    assert suffix_array(np.array(letters)).tolist() == sorted(range(201), key=lambda k: letters[k:])


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held = score_documents(docs).where("held_out").collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scoring_holds_few_contexts_at_a_time():
    draw = np.random.default_rng(5)
    shares = np.full(CLASSES, 1 / CLASSES)
    model = Parameters(*(p + draw.standard_normal(p.shape).astype("f4") for p in initial_parameters(shares)))
    near, far, word = draw.integers(0, CLASSES, (3, 5_000)).astype("u1")
    tracemalloc.start()
    found = log_probabilities(pack(model), near, far, word)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000  # the scores of all contexts take 67 MB
    context, first, second, target, bias = (p.astype("f8") for p in model)
    scores = (context[near] @ first + context[far] @ second) @ target.T + bias
    expected = scores[np.arange(len(word)), word] - np.logaddexp.reduce(scores, axis=1)
    assert np.allclose(found, expected / np.log(10), atol=1e-3)

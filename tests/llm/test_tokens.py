"""Token ids against the tokenizer library's own call."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlab.llm.packing import pack_documents
from basketlab.llm.token_files import read_token_index, write_token_files
from basketlab.llm.tokens import TextEncoder, default_tokenizer


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(default_tokenizer())


def ids(encoder, texts):
    return [np.frombuffer(coded, "u4").tolist() for coded in encoder.encode(texts)]


def test_given_texts(spark, data_dir, encoder, library):
    texts = [r[0] or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    assert ids(encoder, texts) == [library(text) for text in texts]


def test_random_texts(encoder, library):
    draw = random.Random(9)
    parts = ["a", "It's", "word", "ß", "ǅ", "中文", "7", "42", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", " ", "!", "...",
             "'", "'s", "<|endoftext|>", "<|endoftext", "|>", "🙂", "é", "_", "\x00", "\x1c"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    for text, found in zip(texts, ids(encoder, texts), strict=True):
        assert found == library(text), repr(text)


def test_long_lists_without_spaces(encoder, library):
    """Word lists, links and numbers, one to a line, take time in proportion to their length."""
    draw = random.Random(4)
    line = lambda k: draw.choice([f"http://a.example/{k}?q={k * k}", f"word{k}", "word", "x,", str(k), f"it's-{k}"])
    text = "\n".join(line(k) for k in range(100_000))
    start = time.perf_counter()
    found = ids(encoder, [text])[0]
    assert time.perf_counter() - start < 30
    assert found == library(text)


def test_files_and_sequences_hold_the_library_s_ids(spark, scratch_dir, library):
    texts = {1: "one two", 2: None, 3: "a\n" * 3000 + "b", 4: "x <|endoftext|>y", 5: "word " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    checksum = lambda numbers: zlib.crc32(np.array(numbers, "<u4").tobytes())
    write_token_files(docs, f"{scratch_dir}/ids", default_tokenizer())
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in read_token_index(spark, f"{scratch_dir}/ids").collect()}
    whole = {k: library(text or "") for k, text in texts.items()}
    assert found == {k: (len(v) + 1, checksum([*v, 0])) for k, v in whole.items()}
    for r in pack_documents(docs, default_tokenizer()).collect():
        assert r.ids_crc32 == checksum([*whole[r.doc_id], 2][r.start : r.start + r.length])

"""The corpus pipeline over made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

# The last columns clash with names that the stages use.
SCHEMA = "doc_id bigint, text string, lang string, source string, _id string, repeats int, copy string, _kept_id int"


def rows():
    draw = random.Random(13)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
    text = lambda: " ".join(word() for _ in range(draw.randint(80, 200)))
    good = {k: text() for k in range(60)}
    copies = {100 + k: good[k] for k in range(5)} | {110 + k: good[10 + k].upper() for k in range(3)}
    poor = {200: None, 201: "", 202: "too short", 203: "again and " * 300}
    made = [(k, t, "en", None if k % 9 == 0 else f"s{k % 3}") for k, t in (good | copies | poor).items()]
    return [(*r, "x", 7, None, 1) for r in [*made, made[20], (None, text(), None, None)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_filters_drop_poor_texts_and_copies(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None)
    replaced = set(range(5)) | set(range(10, 13))
    assert ids == sorted(set(range(60)) - replaced | set(range(100, 105)) | set(range(110, 113)))


def test_mixing_repeats_whole_rows(spark, docs):
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows())


def test_every_stage_takes_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_run(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source").write.parquet(f"{tmp_path}/documents.parquet")
    lengths = corpus_pipeline.run(spark, str(tmp_path)).groupBy("sequence_id").sum("length").collect()
    assert lengths and max(r[1] for r in lengths) <= 1024

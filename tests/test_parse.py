"""Line parsing: accepted forms, malformed reasons and the strict parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets as B


def _parse(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    rows = B.with_parse(df).orderBy("line_id").collect()
    return [(r["reason"], r["tokens"]) for r in rows]


def test_accepted_lines(spark):
    got = _parse(spark, [" 1 2 ", "\t1 2\t", "+5 -3 007", "2147483647 -2147483648", "１２ 3", "\x001 1 2\x1f"])
    assert got == [
        (None, [1, 2]),
        (None, [1, 2]),
        (None, [5, -3, 7]),
        (None, [2147483647, -2147483648]),
        (None, [12, 3]),
        (None, [1, 1, 2]),
    ]


def test_malformed_reasons(spark):
    lines = ["", "   ", "1  2", "1\t2", "1.5", "a", "2147483648", "-2147483649", "1 ", "+", "1 -", "1 2 x"]
    got = [reason for reason, _ in _parse(spark, lines)]
    assert got == [
        "blank",
        "blank",
        "empty_token",
        "not_integer",
        "not_integer",
        "not_integer",
        "out_of_range",
        "out_of_range",
        None,
        "not_integer",
        "not_integer",
        "not_integer",
    ]


def test_parse_strict_fails_on_bad_line(spark):
    df = spark.createDataFrame([(0, "1 2"), (1, "1  2")], "line_id bigint, line string")
    with pytest.raises(Exception, match="malformed line 1"):
        B.parse_strict(df).collect()


def test_training_baskets_are_sets_and_copies_count_once(spark):
    df = spark.createDataFrame(
        [(0, "3 1 3"), (0, "3 1 3"), (1, "bad"), (2, "7")], "line_id bigint, line string"
    )
    rows = {r["basket_id"]: (r["items"], r["n_tokens"]) for r in B.training_baskets(df).collect()}
    assert rows == {0: ([1, 3], 3), 2: ([7], 1)}


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("line_id"), F.lit("1").alias("line"))
    a = {r[0] for r in B.sample_by_hash(df.repartition(2), 0.1).select("line_id").collect()}
    b = {r[0] for r in B.sample_by_hash(df.repartition(7), 0.1).select("line_id").collect()}
    assert a == b
    assert 350 < len(a) < 650
    with pytest.raises(ValueError):
        B.sample_by_hash(df, 1.5)

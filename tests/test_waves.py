"""Plans that recommend from supplied rules: answered baskets never meet the weaker rules."""

from __future__ import annotations

from datetime import datetime

import pytest

from basketlab.operators import rules as R
from basketlab.plans import batch
from basketlab.sources import tables as T
from basketlab.streaming import jobs as S


@pytest.fixture()
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "FIRST_WAVE", 2)
    now = datetime(2026, 1, 1)
    lines = [(i, "f", i, "1 2" if i < 6 else "7", now, 3 if i % 2 else None) for i in range(8)]
    rules = [(i, [1] if i < 4 else [7], 3 + i, (10 - i) / 10) for i in range(9)]
    spark.createDataFrame(lines, T.QUERY_LINES_SCHEMA).write.parquet(str(tmp_path / "query_lines.parquet"))
    spark.createDataFrame(rules, T.GIVEN_RULES_SCHEMA).write.parquet(str(tmp_path / "given_rules.parquet"))
    return str(tmp_path)


@pytest.fixture()
def met(monkeypatch):
    """How many baskets each wave of rules met."""
    counts = []
    recommend = R.recommend
    monkeypatch.setattr(R, "recommend", lambda b, *a, **k: counts.append(b.count()) or recommend(b, *a, **k))
    return counts


def test_hit_rate(spark, folder, met):
    assert tuple(batch.recommendation_hit_rate(spark, folder).first()) == (4, 4, 3, 0.75, 0.75)
    assert met == [4, 1]


def test_stream_answers(spark, folder, met):
    got = S.recommendations(spark, f"{folder}/query_lines.parquet", T.given_rules(spark, folder), f"{folder}/answers",
                            f"{folder}/checkpoint").collect()
    assert {r["line_id"]: r["item"] for r in got} == {i: 3 if i < 6 else 8 for i in range(8)}
    assert met == [8, 2]

"""Jobs from files to files, and supplied rules scored anew, against brute force."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from basketlab.operators import rules as R
from basketlab.plans import jobs
from basketlab.plans.jobs import MalformedLineError, basket_files_job, publish_model_job, rescore_rules_job
from basketlab.session import path_exists, scratch_path
from basketlab.sources.releases import move_together, publish_release, read_release
from test_rules import brute_recommend

# Lines made up for the tests.
TRAINING = ["1 2 3", "1 2", "2 3 1", "4", "1 2 4", "3", "2 1", "5 5 1"]
QUERIES = ["1", "2 9", "7", "1 2 3 4", "3 1"]


def written(spark, lines):
    path = scratch_path(spark, "test-files")
    spark.createDataFrame([(line,) for line in lines], "line string").repartition(1).write.text(path)
    return path


def expected(training, queries, min_support):
    baskets = [set(map(int, line.split())) for line in training]
    least, items = math.ceil(min_support * len(baskets)), sorted(set().union(*baskets))
    sets = [frozenset(c) for n in range(1, len(items) + 1) for c in combinations(items, n)]
    freq = {s: n for s in sets if (n := sum(s <= b for b in baskets)) >= least}
    text = sorted(" ".join(map(str, sorted(s, key=lambda x: (freq[frozenset([x])], -x)))) for s in freq)
    rules = [(-freq[s] / freq[s - {x}], x, s - {x}) for s in freq if len(s) > 1 for x in s]
    held = [set(map(int, line.split())) for line in queries]
    best = [min([(c, x) for c, x, a in rules if a <= q and x not in q], default=(0, 0))[1] for q in held]
    return [("itemsets", k, t) for k, t in enumerate(text)] + [("recommendations", k, str(x)) for k, x in enumerate(best)]


def test_files_in_and_files_out(spark):
    out = [scratch_path(spark, "itemsets"), scratch_path(spark, "recommendations")]
    training, queries = written(spark, TRAINING), written(spark, QUERIES)
    rows = basket_files_job(spark, training, queries, *out, min_support=0.2)
    assert sorted(map(tuple, rows.collect())) == expected(TRAINING, QUERIES, 0.2)
    with pytest.raises(FileExistsError):
        basket_files_job(spark, training, queries, scratch_path(spark, "itemsets"), out[1])


def test_a_malformed_line_writes_nothing(spark):
    out = [scratch_path(spark, "itemsets"), scratch_path(spark, "recommendations")]
    with pytest.raises(MalformedLineError):
        basket_files_job(spark, written(spark, TRAINING), written(spark, [*QUERIES, "1 x"]), *out)
    assert not any(path_exists(spark, path) for path in out)


def test_a_failed_write_leaves_nothing_visible(spark, monkeypatch):
    out = [scratch_path(spark, "itemsets"), scratch_path(spark, "recommendations")]

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "write_recommendations", fail)
    with pytest.raises(OSError):
        basket_files_job(spark, written(spark, TRAINING), written(spark, QUERIES), *out, min_support=0.2)
    assert not any(path_exists(spark, path) for path in out)


def test_folders_move_together_or_not_at_all(spark):
    first, second, taken = (written(spark, [name]) for name in ("first", "second", "taken"))
    target = scratch_path(spark, "target")
    with pytest.raises(FileExistsError):
        move_together(spark, {first: target, second: taken})
    assert path_exists(spark, first) and path_exists(spark, second) and not path_exists(spark, target)
    move_together(spark, {first: target})
    assert [r[0] for r in spark.read.text(target).collect()] == ["first"]


def test_readers_see_the_earlier_release_until_the_next_is_whole(spark):
    path, numbers = scratch_path(spark, "releases"), lambda n: spark.range(n)
    with pytest.raises(FileNotFoundError):
        read_release(spark, path, "a")
    publish_release(path, {"a": numbers(1), "b": numbers(2)})
    broken = spark.sql("SELECT raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_release(path, {"a": numbers(3), "b": broken})
    assert [read_release(spark, path, name).count() for name in "ab"] == [1, 2]
    publish_release(path, {"a": numbers(5), "b": numbers(6)})
    assert [read_release(spark, path, name).count() for name in "ab"] == [5, 6]


def test_published_rules_recommend_what_all_rules_do(spark):
    lines = spark.createDataFrame([*enumerate(TRAINING * 3 + ["1 2 3 4", "2 4", "3 4 5"])], "line_id bigint, line string")
    path = scratch_path(spark, "model")
    as_rules = lambda table: {(tuple(r.antecedent), r.consequent): r.confidence for r in table.collect()}
    kept = as_rules(publish_model_job(spark, lines, path, 0.05))
    every = as_rules(R.all_rules(read_release(spark, path, "itemsets")))
    assert kept == {
        (a, x): c for (a, x), c in every.items()
        if not any(y == x and set(b) < set(a) and d >= c for (b, y), d in every.items())
    }
    assert 0 < len(kept) < len(every)
    for n in range(6):
        for basket in combinations([1, 2, 3, 4, 5], n):
            assert brute_recommend(basket, kept) == brute_recommend(basket, every)
    ranks = {r["item"]: r["rank"] for r in read_release(spark, path, "items").collect()}
    assert ranks[1] == 0 and sorted(ranks.values()) == list(range(len(ranks)))


def test_rules_get_the_confidence_they_have(spark):
    lines = spark.createDataFrame([*enumerate(TRAINING), (0, TRAINING[0]), (99, "1  2")], "line_id bigint, line string")
    rules = spark.createDataFrame(
        [(1, [2, 1], 3, 0.5), (2, [1, 2, None], 3, 0.7), (3, [], 1, None), (4, [8], 1, 0.9), (5, [1], 1, 0.9),
         (6, [1], None, 0.9), (7, [3], 2, 0.1)],
        "rule_id bigint, antecedent array<int>, consequent int, confidence double",
    )
    dst, quarantine = scratch_path(spark, "rescored"), scratch_path(spark, "quarantine")
    rows = rescore_rules_job(spark, lines, rules, dst, quarantine).collect()
    assert sorted((tuple(r[0]), *r[1:]) for r in rows) == [
        ((), 1, None, 8, 6, 0.75), ((1, 2), 3, 0.7, 5, 2, 0.4), ((3,), 2, 0.1, 3, 2, 2 / 3), ((8,), 1, 0.9, 0, 0, None)
    ]
    assert sorted(r["rule_id"] for r in spark.read.parquet(quarantine).collect()) == [5, 6]


def test_many_lines_are_rescored_without_pairing_them_with_rules(spark, monkeypatch):
    monkeypatch.setattr("basketlab.operators.rules.match_antecedents", None)
    # Made-up lines: every one holds the antecedent of every rule.
    lines = spark.range(20_000).selectExpr("id AS line_id", "concat('1 2 ', 3 + id) AS line")
    rules = spark.range(20_000).selectExpr("id AS rule_id", "array(1, 2) AS antecedent", "int(id + 3) AS consequent", "0.5D AS confidence")
    rows = rescore_rules_job(spark, lines, rules, scratch_path(spark, "rescored"), scratch_path(spark, "quarantine"))
    assert [tuple(r) for r in rows.groupBy("n_antecedent", "n_both").count().collect()] == [(20_000, 1, 20_000)]

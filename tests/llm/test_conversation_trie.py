"""The prefix tree of conversations against one built from all prefixes (all turns are made up)."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from basketlab.llm import conversation_trie
from basketlab.llm.conversation_trie import SIZE, PrefixTrie, conversation_tree, two_fattest

# The last columns clash with names that the operator uses.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string"


def direct(turns, ids=()):
    ordered = defaultdict(list)
    for i in ids:
        ordered[i] = []
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if conv is not None:
            ordered[conv].append((role or "", text or ""))
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, path in ordered.items():
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below[node])
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def tree(spark, turns, ids=None):
    data = spark.createDataFrame([(*t, None, None) for t in turns], SCHEMA)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    return sorted(map(tuple, conversation_tree(data, listed).collect()), key=str)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(5)
    says = ["hello", "héllo", "", None, "x" * 20_000, "a:b"]
    made = [(c, t, draw.choice(["user", None]), draw.choice(says[:3])) for c in range(-20, 60) for t in range(draw.randint(1, 7))]
    made += [(100, t, "user", draw.choice(says)) for t in range(400)]  # a long one
    made += [(101, t, "user", "hello") for t in range(130)] + [(102, t, "user", "hello") for t in range(90)]
    made += [(c, t, "user", "same") for c in range(200, 260) for t in (None, 1, 2)]  # copies
    return made + [(300, 1, "user", "twice")] * 2 + [(None, 1, "user", "nobody"), (301, 1, "a", "b"), (302, 1, "", "ab")]


@pytest.mark.parametrize("held", [1 << 20, 5])
def test_tree_matches_all_prefixes(spark, turns, monkeypatch, held):
    monkeypatch.setattr(conversation_trie, "HELD_TURNS", held)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000 if held > 5 else 3)
    try:
        assert tree(spark, turns) == direct(turns)
        ids = [-99, 0, 500, 500, None]
        assert tree(spark, turns, ids) == direct(turns, ids[:3])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    assert tree(spark, []) == []
    assert tree(spark, [], [7, 3]) == direct([], [7, 3])


def test_fattest_number_of_an_interval():
    for high in range(1, 40):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_search_finds_the_deepest_shared_node():
    draw = random.Random(11)
    trie, paths = PrefixTrie(), []
    for k in range(300):
        text, path = "".join(draw.choice("ab") for _ in range(draw.randint(0, 12))), b""
        for depth in range(len(text)):
            path += hashlib.blake2b(text[: depth + 1].encode(), digest_size=SIZE).digest()
        found = trie.last_shared(path)
        on_path = [n.stop for n in trie.nodes if n.path[: SIZE * n.stop] == path[: SIZE * n.stop]]
        assert found.stop == max(on_path)
        trie.insert([k], [path])
        paths.append(path)
    every = {p[: SIZE * d] for p in paths for d in range(len(p) // SIZE + 1)}
    assert sorted(r[0] for r in trie.expand()) == sorted(p[-SIZE:] for p in every)

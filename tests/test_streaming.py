"""Streaming jobs on small landing folders, stopped and resumed."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from basketlab.streaming import jobs as S
from basketlab.streaming.tables import VersionedTable

SCHEMA = pa.schema([
    ("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()),
    ("line", pa.string()), ("received_at", pa.timestamp("us")),
])


def _land(landing, name, rows, stamp):
    """Write made-up basket lines as one delivered file."""
    os.makedirs(landing, exist_ok=True)
    frame = pd.DataFrame(rows, columns=["line_id", "line"])
    frame["file_name"] = name
    frame["line_no"] = range(len(frame))
    frame["received_at"] = dt.datetime(2026, 1, 1) + dt.timedelta(days=stamp)
    path = os.path.join(landing, name.replace("/", "_") + ".parquet")
    pq.write_table(pa.Table.from_pandas(frame[SCHEMA.names], schema=SCHEMA, preserve_index=False), path)
    t = time.time() + stamp
    os.utime(path, (t, t))


def test_ingest_resumes_without_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = {k: os.path.join(scratch_dir, k) for k in ("t", "q", "c")}
    _land(landing, "baskets/2026-01-01/a.dat", [(1, "3 1 3"), (2, "bad"), (3, "5")], 0)
    first = S.ingest_baskets(spark, landing, out["t"], out["q"], out["c"]).collect()
    assert sorted((r["basket_id"], r["items"]) for r in first) == [(1, [1, 3]), (3, [5])]
    # A later file repeats line 1 and brings a new line.
    _land(landing, "baskets/2026-01-02/b.dat", [(1, "3 1 3"), (4, " 7 8\t")], 1)
    again = S.ingest_baskets(spark, landing, out["t"], out["q"], out["c"]).collect()
    assert sorted((r["basket_id"], r["items"]) for r in again) == [(1, [1, 3]), (3, [5]), (4, [7, 8])]
    quarantine = spark.read.parquet(out["q"]).collect()
    assert [(r["line_id"], r["reason"]) for r in quarantine] == [(2, "not_integer")]


def test_counts_and_daily_stats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(landing, "baskets/2026-01-01/a.dat", [(1, "1 1 2"), (2, "2"), (2, "2"), (3, "x")], 0)
    _land(landing, "baskets/2026-01-01/b.dat", [(4, "2 3")], 1)
    _land(landing, "baskets/2026-01-02/c.dat", [(1, "1 1 2"), (5, "3")], 2)
    counts = S.item_counts(spark, landing, os.path.join(scratch_dir, "ic"), os.path.join(scratch_dir, "icc"))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 1, 2), (2, 3, 3), (3, 2, 2)]
    compacted = S.compact_baskets(spark, landing, os.path.join(scratch_dir, "cb"), os.path.join(scratch_dir, "cbc"))
    assert sorted((tuple(r["items"]), r["weight"]) for r in compacted.collect()) == [
        ((1, 2), 1), ((2,), 1), ((2, 3), 1), ((3,), 1)]
    daily = S.daily_line_stats(spark, landing, os.path.join(scratch_dir, "daily")).collect()
    got = sorted((str(r["day"]), r["n_lines"], r["n_copies"], r["n_malformed"], r["n_items"], r["n_files"])
                 for r in daily)
    assert got == [("2026-01-01", 4, 1, 1, 5, 2), ("2026-01-02", 1, 1, 0, 1, 1)]


def test_top_items_summary_bounds(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = [(i, f"1 {i % 50 + 100} {i % 7 + 10}") for i in range(700)]
    _land(landing, "baskets/2026-01-01/a.dat", rows[:350], 0)
    _land(landing, "baskets/2026-01-02/b.dat", rows[350:], 1)
    got = {r["item"]: r["est_baskets"] for r in
           S.approx_top_items(spark, landing, os.path.join(scratch_dir, "top"), min_share=0.05).collect()}
    assert got[1] == 700
    assert set(got) == {1, 10, 11, 12, 13, 14, 15, 16}


def test_summary_merge_cuts_the_smallest_counts(spark):
    summary = spark.createDataFrame([(1, 10), (2, 5), (3, 1)], "item int, est_baskets bigint")
    delta = spark.createDataFrame([(1, 2), (4, 4)], "item int, est_baskets bigint")
    merged, cut = S.merge_summary(summary, delta, may_cut=9, counters=2)
    # Counts 12, 5, 4, 1: the third largest (4) is subtracted and zeros drop.
    assert ({r["item"]: r["est_baskets"] for r in merged.collect()}, cut) == ({1: 8, 2: 1}, 4)
    merged, cut = S.merge_summary(summary, delta, may_cut=1, counters=2)
    assert ({r["item"]: r["est_baskets"] for r in merged.collect()}, cut) == ({1: 11, 2: 4, 4: 3}, 1)


def test_top_items_stay_within_the_error_for_long_baskets(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "SUMMARY_ERROR", 0.01)
    draw = random.Random(3)
    baskets = [[1] * (k % 3 == 0) + draw.sample(range(2, 6000), 60) for k in range(600)]
    truth = Counter(item for basket in baskets for item in basket)
    rows = [(k, " ".join(map(str, basket))) for k, basket in enumerate(baskets)]
    for name, parts in (("up", (rows[:300], rows[300:])), ("down", (rows[300:], rows[:300]))):
        landing = os.path.join(scratch_dir, name)
        for k, part in enumerate(parts):
            _land(landing, f"baskets/2026-01-0{k + 1}/a.dat", part, k)
        got = S.approx_top_items(spark, landing, os.path.join(scratch_dir, f"{name}-state"), 0.001, files_per_batch=1)
        estimates = {r["item"]: r["est_baskets"] for r in got.collect()}
        assert all(truth[item] - 6 <= estimates.get(item, 0) <= truth[item] for item in truth)


def test_versioned_table_rerun_replaces(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "v"), "k int, n bigint")
    table.write(spark.createDataFrame([(1, 1)], "k int, n bigint"), 0)
    table.write(spark.createDataFrame([(1, 2)], "k int, n bigint"), 1)
    table.write(spark.createDataFrame([(1, 3)], "k int, n bigint"), 1)
    assert [tuple(r) for r in table.before(1).collect()] == [(1, 1)]
    assert [tuple(r) for r in table.current().collect()] == [(1, 3)]

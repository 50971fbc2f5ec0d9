"""Mining day by day: many days at once, copies across days, and resuming."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from basketlab.plans import jobs as J


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, line string, received_at timestamp_ntz")


def test_any_number_of_runs_gives_the_same_itemsets(spark, tmp_path, monkeypatch):
    start = datetime(2026, 1, 1, 9)
    rows = [(i, "1 2" if i % 3 else "2 3", start + timedelta(days=i % 5)) for i in range(40)]
    rows += [(i, "1 2" if i % 3 else "2 3", start + timedelta(days=4)) for i in range(0, 40, 7)]  # copies on a later day
    rows += [(99, "1  2", start + timedelta(days=1))]
    lines = lines_df(spark, rows)
    folds = []
    fold = J.fold_days
    monkeypatch.setattr(J, "fold_days", lambda *a: (folds.append(a[-1]), fold(*a)))
    want = {(1, 2): 26, (1,): 26, (2,): 40, (3,): 14, (2, 3): 14}
    for name, steps in (("once", [None]), ("resumed", [2, 1, None, None])):
        state = str(tmp_path / name)
        for max_days in steps:
            got = J.incremental_mine_job(spark, lines, state, 0.1, max_days).collect()
        assert {tuple(r["items"]): r["freq"] for r in got} == want
        assert [r["line_id"] for r in spark.read.parquet(f"{state}/quarantine").collect()] == [99]
        assert spark.read.parquet(f"{state}/seen").count() == 41
    # A backlog is folded in together, however many days it has.
    assert [len(days) for days in folds] == [5, 2, 1, 2]
    assert folds[0][0] == date(2026, 1, 1)


def test_a_stop_before_the_progress_is_logged_changes_nothing(spark, tmp_path, monkeypatch):
    start = datetime(2026, 1, 1, 9)
    lines = lines_df(spark, [(i, "1 2", start + timedelta(days=i % 4)) for i in range(20)])
    state = str(tmp_path / "state")
    J.incremental_mine_job(spark, lines, state, 0.5, max_days=2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(J.B, "merge_weighted", stop)
        J.incremental_mine_job(spark, lines, state, 0.5)
    got = J.incremental_mine_job(spark, lines, state, 0.5).collect()
    assert {tuple(r["items"]): r["freq"] for r in got} == {(1,): 20, (2,): 20, (1, 2): 20}

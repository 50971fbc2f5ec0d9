"""Daily line statistics: what the streaming de-duplication has to move."""

from __future__ import annotations

from datetime import date, datetime

from basketlab.sources import tables as T
from basketlab.streaming import jobs as S


def test_lines_are_parsed_before_copies_are_dropped(spark, tmp_path, monkeypatch):
    now = datetime(2026, 1, 1)
    rows = [(1, "b/2026-01-01/a.dat", 0, "1 2 2", now), (2, "b/2026-01-01/a.dat", 1, "1  2", now)]
    rows += [rows[0], (3, "b/2026-01-02/b.dat", 0, "5", now)]
    spark.createDataFrame(rows, T.BASKET_LINES_SCHEMA).write.parquet(str(tmp_path / "landing"))
    columns = {}
    start = S._start
    monkeypatch.setattr(S, "_start", lambda stream, handler, checkpoint, name, **k: (
        columns.update({name: stream.columns}), start(stream, handler, checkpoint, name, **k)))
    got = S.daily_line_stats(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert sorted(map(tuple, got)) == [(date(2026, 1, 1), 2, 1, 1, 2, 1), (date(2026, 1, 2), 1, 0, 0, 1, 1)]
    assert columns == {"daily_rows": ["file_name"], "daily_lines": ["line_id", "day", "bad", "n"]}
